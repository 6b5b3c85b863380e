import datetime
import math
import os
import tempfile

import duckdb
import pytest

from rivulet.session import build_session

PROJECT_TABLES = ["visit_files", "visit_lines", "number_feed", "kv_writes", "kv_reads",
                  "record_lines", "relay_feed"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "rivulet-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    """A fresh folder under the session's work folder."""
    from rivulet.session import new_work_dir
    return new_work_dir(spark, "test")


def duck_for(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def bag(rows):
    """Order-insensitive, comparable form of a list of rows."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
