"""Days are UTC days whatever the session time zone."""

import datetime

import pytest

from rivulet.functions.dates import utc_date
from rivulet.plans import feed, keyed, visitors
from tests.conftest import bag, duck_for


@pytest.fixture
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_date_ignores_session_zone(los_angeles):
    spark = los_angeles
    df = spark.sql("SELECT TIMESTAMP '2026-11-03 02:30:00 UTC' AS ts, "
                   "TIMESTAMP '1969-12-31 23:59:59 UTC' AS early")
    row = df.select(utc_date("ts").alias("d"), utc_date("early").alias("e")).first()
    assert row.d == datetime.date(2026, 11, 3)
    assert row.e == datetime.date(1969, 12, 31)


@pytest.mark.parametrize("module,name", [(feed, "daily_reservoir_merge"),
                                         (feed, "online_range_assign_resume"),
                                         (feed, "feed_quality_report"),
                                         (keyed, "kv_upsert")])
def test_day_jobs_in_another_zone(los_angeles, data_root, module, name):
    tables = f"{data_root}/sf0.001"
    got = getattr(module, name)(los_angeles, tables).collect()
    expected = duck_for(tables).sql(getattr(module, f"{name.upper()}_SQL")).fetchall()
    assert bag([tuple(r) for r in got]) == bag(expected)


def test_sketch_store_days_in_another_zone(los_angeles, data_root):
    tables = f"{data_root}/sf0.001"
    stored = visitors.visitor_sketch_store(los_angeles, tables).collect()
    listed = duck_for(tables).sql("SELECT count(*) FROM visit_files").fetchall()[0][0]
    assert len(stored) == listed
