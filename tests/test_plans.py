"""Every job against its reference SQL, estimates against exact counts,
and the shape of the physical plans that matter at scale."""

import collections
import datetime
import glob
import ipaddress
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.functions.dates import last_day_start
from rivulet.operators import ranges, records
from rivulet.plans import feed, keyed, streams, visitors
from tests.conftest import bag, duck_for

WITH_SQL = [
    (visitors, "row_count"), (visitors, "exact_unique_visitors"),
    (visitors, "resent_file_report"), (feed, "feed_quality_report"),
    (feed, "reservoir_sample"), (feed, "reservoir_sample_by_source"),
    (feed, "daily_reservoir_merge"), (feed, "range_boundaries"), (feed, "range_assign"),
    (feed, "range_counts"), (feed, "online_range_assign"), (feed, "online_range_counts"),
    (feed, "range_report"), (feed, "online_range_assign_by_source"),
    (feed, "online_range_assign_resume"), (feed, "sentinel_filter"),
    (feed, "sentinel_project"), (feed, "map_add_constant"), (feed, "co_flat_map"),
    (feed, "csv_sink"), (feed, "superstep_map"), (feed, "bulk_iterate"),
    (feed, "bulk_iteration_job"), (feed, "superstep_trace"), (feed, "feedback_iterate"),
    (feed, "feedback_iterate_until"), (feed, "feed_seq_gaps"), (visitors, "new_visitor_job"),
    (keyed, "kv_upsert"), (keyed, "kv_lookup"), (keyed, "kv_set_get_job"),
    (keyed, "kv_history_job"), (feed, "range_sorted_export_job"),
    (keyed, "kv_miss_job"), (visitors, "visitor_retention_job"), (feed, "feed_uniformity_report"),
    (streams, "relay_outage_job"),
    
    (streams, "stream_reservoir"), (streams, "range_assign_stream"),
    (streams, "co_flat_map_stream"), (streams, "feedback_iteration_job"),
    (streams, "number_feed_ingest_job"), (streams, "range_classifier_job"),
    (streams, "kv_upsert_stream"), (streams, "kv_lookup_stream"),
    (streams, "random_int_stream"), (streams, "random_stream_range_classify"),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("module,name", WITH_SQL, ids=[n for _, n in WITH_SQL])
def test_job_matches_sql(spark, tables, module, name):
    got = getattr(module, name)(spark, tables)
    expected = duck_for(tables).sql(getattr(module, f"{name.upper()}_SQL"))
    assert got.columns == expected.columns
    assert bag([tuple(r) for r in got.collect()]) == bag(expected.fetchall())


ITEM = visitors._ITEM_SQL
EXACT = {
    "unique_visitor_report": f"""
        SELECT coalesce(f.source, 'unknown') AS k, count(l.line), count(DISTINCT {ITEM.replace('line', 'l.line')})
        FROM visit_lines l FULL JOIN visit_files f USING (file_path)
        GROUP BY ROLLUP (coalesce(f.source, 'unknown'))""",
    "unique_visitors_by_day": f"""
        SELECT f.log_date AS k, count(l.line), count(DISTINCT {ITEM.replace('line', 'l.line')})
        FROM visit_files f LEFT JOIN visit_lines l USING (file_path) GROUP BY ROLLUP (f.log_date)""",
    "weekly_unique_visitors": f"""
        SELECT d.log_date AS k, count(l.line), count(DISTINCT {ITEM.replace('line', 'l.line')})
        FROM (SELECT DISTINCT log_date FROM visit_files) d
        LEFT JOIN visit_files f ON f.log_date BETWEEN d.log_date - 6 AND d.log_date
        LEFT JOIN visit_lines l ON l.file_path = f.file_path GROUP BY d.log_date""",
    "unique_visitor_job": f"""
        SELECT file_path AS k, count(l.line), count(DISTINCT {ITEM.replace('line', 'l.line')})
        FROM visit_lines l FULL JOIN (SELECT file_path FROM visit_files) f USING (file_path)
        GROUP BY ROLLUP (file_path)""",
    "visitor_sketch_store": f"""
        SELECT f.file_path AS k, count(l.line), count(DISTINCT {ITEM.replace('line', 'l.line')})
        FROM visit_files f LEFT JOIN visit_lines l USING (file_path) GROUP BY f.file_path""",
    "distinct_sketch": f"""
        SELECT file_path AS k, count(*), count(DISTINCT {ITEM}) FROM visit_lines GROUP BY file_path""",
    "streaming_unique_visitors": f"SELECT NULL AS k, count(*), count(DISTINCT {ITEM}) FROM visit_lines",
}


@pytest.mark.parametrize("name", sorted(EXACT))
def test_estimates_within_two_percent(spark, tables, name):
    module = streams if name.startswith("streaming") else visitors
    got = getattr(module, name)(spark, tables)
    if name == "distinct_sketch":
        from rivulet.operators.cardinality import estimate
        got = got.withColumn("distinct_estimate", estimate("sketch")).drop("sketch")
    exact = {r[0]: (r[1], r[2]) for r in duck_for(tables).sql(EXACT[name]).fetchall()}
    rows = got.collect()
    assert len(rows) == len(exact)
    for r in rows:
        key = r[0] if len(got.columns) > 2 else None
        n_rows, n_distinct = exact[key]
        assert r["n_rows"] == n_rows
        assert abs(r["distinct_estimate"] - n_distinct) <= 0.02 * n_distinct


def test_visitor_merge_and_error_report(spark, tables):
    con = duck_for(tables)
    files, distinct = con.sql(
        f"SELECT count(DISTINCT file_path), count(DISTINCT {ITEM}) FROM visit_lines").fetchall()[0]
    merged = visitors.sketch_merge(spark, tables).first()
    assert merged.n_files == files and abs(merged.distinct_estimate - distinct) <= 0.02 * distinct
    report = visitors.visitor_estimate_error(spark, tables).collect()
    assert len(report) == files + 1 and all(r.within_2pct for r in report)
    per_file = visitors.distinct_estimate(spark, tables).count()
    assert per_file == files


def test_feed_distinct_values_within_two_percent(spark, tables):
    exact = {r[0]: (r[1], r[2]) for r in duck_for(tables).sql(
        "SELECT source_id, count(DISTINCT seq), count(DISTINCT value) FROM number_feed "
        "GROUP BY ROLLUP (source_id)").fetchall()}
    for r in feed.feed_distinct_values(spark, tables).collect():
        n_rows, n_distinct = exact[r.source_id]
        assert r.n_rows == n_rows
        assert abs(r.distinct_estimate - n_distinct) <= 0.02 * n_distinct


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_shuffle(spark, data_root):
    plan = _plan(feed.reservoir_sample(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_online_classification_plan(spark, data_root):
    df = feed.online_range_assign(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan and "Sort " not in plan.split("BroadcastExchange")[0]
    pruned = df._jdf.queryExecution().executedPlan().toString()
    assert "emitted_at" not in pruned and "arrived_at" not in pruned


def test_fixed_bounds_need_no_join(spark, data_root):
    plan = _plan(feed.range_assign(spark, f"{data_root}/sf0.001"))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_as_of_window_is_split_by_bucket(spark, data_root):
    from rivulet.operators.keyed import kv_as_of_lookup
    tables = f"{data_root}/sf0.001"
    answers = kv_as_of_lookup(keyed.writes(spark, tables), keyed.reads(spark, tables))
    plan = _plan(answers)
    windows = [line for line in plan.splitlines() if "Window [" in line and "last(" in line]
    assert windows and all("_bucket" in line for line in windows)
    assert "SinglePartition" not in plan


def test_visitor_report_never_gathers_lines(spark, data_root):
    plan = _plan(visitors.unique_visitor_report(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in plan
    assert "partial_hll_sketch_agg" in plan


def test_day_filters_reach_the_files(spark, data_root):
    rows = feed.feed(spark, f"{data_root}/sf0.001").select("seq", "emitted_at")
    start = last_day_start(rows, "emitted_at")
    plan = rows.where(F.col("emitted_at") >= start)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(emitted_at" in plan


def test_shared_visitors_are_close_to_exact(spark, tables):
    sets = {}
    for source, item in duck_for(tables).sql(
            f"SELECT DISTINCT f.source, {ITEM} FROM visit_lines l JOIN visit_files f USING (file_path) "
            "WHERE f.source IS NOT NULL").fetchall():
        sets.setdefault(source, set()).add(item)
    for r in visitors.visitor_overlap_by_source(spark, tables).collect():
        a, b = sets.get(r.source_a, set()), sets.get(r.source_b, set())
        assert r.source_a < r.source_b
        assert abs(r.estimate_union - len(a | b)) <= 0.02 * len(a | b)
        assert abs(r.estimate_shared - len(a & b)) <= 0.02 * (len(a) + len(b) + len(a | b))


def test_resumed_classification_with_larger_numbers_on_earlier_days(spark, scratch):
    day = 86_400_000_000
    # Every third record is of the last day, so most of the others come after it by number.
    rows = [(n, 0, None if n % 11 == 0 else n * 7919 % 10000, (2 if n % 3 == 0 else n % 2) * day + n) for n in range(300)]
    times = [F.timestamp_micros("t").alias(c) for c in ("emitted_at", "arrived_at")]
    table = spark.createDataFrame(rows + rows[:9], "seq long, source_id int, value int, t long")
    table.select("seq", "source_id", "value", *times).repartition(3).write.parquet(f"{scratch}/number_feed.parquet")
    all_days = {r.seq: r.range_idx for r in feed.online_range_assign(spark, scratch).collect()}
    resumed = {r.seq: r.range_idx for r in feed.online_range_assign_resume(spark, scratch).collect()}
    assert resumed == {n: all_days[n] for n in range(0, 300, 3)}


def test_exported_ranges_read_in_turn_are_the_feed_in_order(spark, scratch):
    # Half of all records hold one value; two split points are equal.
    rows = [(n, 500 if n % 2 else n * 7919 % 10000 - 1) for n in range(2000)]
    bounds = spark.createDataFrame([([200, 500, 500, 9000], 4)], "bounds array<int>, n_bounds int")
    ranges.export_sorted_ranges(spark.createDataFrame(rows, "seq long, value int").repartition(7), bounds,
                                f"{scratch}/out", work_dir=f"{scratch}/work")
    read = []
    for index in range(5):
        for file in sorted(glob.glob(f"{scratch}/out/range_idx={index}/*.parquet".replace("file:", ""))):
            read += [(index, r["position"], r["value"], r["seq"]) for r in pq.ParquetFile(file).read().to_pylist()]
    expected = sorted((v, n) for n, v in rows)
    assert [(v, n) for _, _, v, n in read] == expected and [p for _, p, _, _ in read] == list(range(1, 2001))
    assert [i for i, *_ in read] == [sum(b <= v for b in (200, 500, 500, 9000)) for v, _ in expected]


def test_visit_lines_are_parsed_or_quarantined(spark, scratch):
    lines = ["\ufeff 10.0.0.1\r", "2001:DB8::1 ", "2001:db8:0:0:0:0:0:1", "", "unknown", "10.0.0.1 10.0.0.2", "010.0.0.1"]
    (spark.createDataFrame([("f", n, line) for n, line in enumerate(lines)], "file_path string, line_no long, line string")
     .write.parquet(f"{scratch}/visit_lines.parquet"))
    rows = visitors.visit_line_ingest_job(spark, scratch).collect()
    assert {r.line_no: r.visitor for r in rows if r.valid} == {
        0: "10.0.0.1", 1: "2001:db8:0:0:0:0:0:1", 2: "2001:db8:0:0:0:0:0:1"}
    assert sorted(r.line_no for r in rows if not r.valid) == [3, 4, 5, 6]


def test_parsed_visit_lines_are_written_without_a_sort(spark, scratch):
    rows = [("f", n, "10.0.0.1" if n % 3 else "-") for n in range(1000)]
    spark.createDataFrame(rows, "file_path string, line_no long, line string").write.parquet(f"{scratch}/visit_lines.parquet")
    limit = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    bus, runs = spark.sparkContext._jsc.sc().listenerBus(), spark._jsparkSession.sharedState().statusStore()
    bus.waitUntilEmpty()
    before = runs.executionsCount()
    assert visitors.visit_line_ingest_job(spark, scratch).where("valid").count() == 666
    bus.waitUntilEmpty()
    runs = runs.executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(before, runs.size())]
    assert any("InsertIntoHadoopFsRelationCommand" in plan for plan in plans)
    assert not any("Sort" in plan for plan in plans)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == limit


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_visitors_of_a_file_are_counted_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(records, "ROWS_PER_TASK", 100)
    rows = [(f"f{n % 2}", n // 2, "10.0.0.1" if n % 5 == 0 else f"10.0.{n // 200}.{n % 200}") for n in range(6000)]
    spark.createDataFrame(rows, "file_path string, line_no long, line string").write.parquet(f"{scratch}/visit_lines.parquet")
    pairs = visitors._distinct_pairs(spark, scratch)
    counts = collections.Counter((path, line) for path, _, line in rows)
    assert {(r.file_path, r.item): r.c for r in pairs.collect()} == counts and pairs.count() == len(counts)
    assert largest_task(pairs) <= 200
    found = {r.file_path: (r.n_rows, r.n_distinct) for r in visitors.exact_unique_visitors(spark, scratch).collect()}
    assert found == {**{f: (3000, sum(path == f for path, _ in counts)) for f in ("f0", "f1")},
                     None: (6000, len({line for _, line in counts}))}


@pytest.fixture
def odd_visits(spark, scratch):
    """Visitors by log day, of tables with a frequent visitor, a missing line, and files that are
    listed twice, without a day or not at all."""
    rows = [(f"f{n % 8}", n // 8, "10.0.0.1\r" if n % 5 == 0 else f"10.1.{n % 11}.{n % 200}") for n in range(6000)]
    rows += [("f0", 9000, None), ("f0", 9001, ""), ("f4", 9000, "")]
    days = {f"f{n}": datetime.date(2026, 11, 3 - n // 2) for n in range(6)} | {"f6": None, "empty": datetime.date(2026, 11, 9)}
    (spark.createDataFrame(rows, "file_path string, line_no long, line string")
     .write.parquet(f"{scratch}/visit_lines.parquet"))
    (spark.createDataFrame([*days.items(), ("f5", days["f5"])], "file_path string, log_date date")
     .write.parquet(f"{scratch}/visit_files.parquet"))
    seen = {day: set() for day in days.values()}
    for path, _, line in rows:
        if days.get(path):
            seen[days[path]].add(line and line.removesuffix("\r"))
    return seen


def moves_of_visitors(df):
    """Shuffles of visitors, without that of the frequent ones, which are counted by file before it."""
    moves = re.findall(r"Exchange hashpartitioning\((.*item#.*)", _plan(df))
    return [m for m in moves if not ("file_path#" in m and "ENSURE_REQUIREMENTS" in m)]


def test_new_visitors_move_once(spark, scratch, odd_visits):
    found = visitors.new_visitor_job(spark, scratch)
    assert len(moves_of_visitors(found)) == 1
    expected = {}
    for day, seen in odd_visits.items():
        earlier = set().union(*(s for d, s in odd_visits.items() if d and day and d < day))
        expected[day] = (len(seen), len(seen - earlier), len(seen & earlier))
    rows = found.collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected and len(rows) == len(expected)


def test_kept_visitors_move_once(spark, scratch, odd_visits):
    found = visitors.visitor_retention_job(spark, scratch)
    assert len(moves_of_visitors(found)) == 1
    days = sorted(filter(None, odd_visits))
    new = {day: odd_visits[day].difference(*(odd_visits[d] for d in days if d < day)) for day in days}
    assert bag(tuple(r) for r in found.collect()) == bag(
        (a, b, len(new[a] & odd_visits[b])) for a in days for b in days if a <= b)


def test_lines_of_a_frequent_visitor_do_not_meet_in_one_task(spark, scratch, odd_visits, monkeypatch):
    monkeypatch.setattr(records, "ROWS_PER_TASK", 100)
    sizes, deal_out = [], visitors.deal_out
    monkeypatch.setattr(visitors, "deal_out",
                        lambda *args: sizes.append(largest_task(deal_out(*args))) or deal_out(*args))
    pairs = visitors._distinct_pairs(spark, scratch, visitors.files(spark, scratch).select("file_path", "log_date"))
    # A fifth of the 6000 lines hold one address; f5 is listed twice and f7 is not listed.
    assert pairs.where("item = '10.0.0.1'").agg(F.sum("c")).first()[0] == 1200
    assert len(sizes) == 1 and sizes[0] <= 400


def address(line):
    """The address of a cleaned log line and how many bits it has, or None."""
    try:
        found = ipaddress.ip_address(line) if "%" not in line else None
    except ValueError:
        return None
    return found and (int(found), found.max_prefixlen)


def cleaned(line):
    return line.removeprefix("\ufeff").strip(" \t\r")


def test_traffic_accounts_for_every_line(spark, tables):
    days = dict(duck_for(tables).sql("SELECT file_path, log_date FROM visit_files").fetchall())
    contents = collections.defaultdict(list)
    for path, number, line in duck_for(tables).sql("SELECT file_path, line_no, line FROM visit_lines ORDER BY ALL").fetchall():
        contents[path].append((number, cleaned(line)))
    expected = {day: [0, set(), 0, 0] for day in days.values()}
    seen = set()
    for path, body in contents.items():
        if path not in days:
            continue
        day = expected[days[path]]
        if (days[path], tuple(body)) in seen:
            day[3] += len(body)
            continue
        seen.add((days[path], tuple(body)))
        found = [address(line) for _, line in body]
        day[0] += sum(a is not None for a in found)
        day[1] |= set(found) - {None}
        day[2] += found.count(None)
    got = visitors.visit_traffic_job(spark, tables).collect()
    assert {tuple(r) for r in got} == {(d, a, len(v), i, r) for d, (a, v, i, r) in expected.items()}
    assert len(got) == len(expected)


def test_traffic_is_counted_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(records, "ROWS_PER_TASK", 100)
    sizes, fingerprints = [], visitors.content_fingerprints
    monkeypatch.setattr(visitors, "content_fingerprints",
                        lambda rows, by: sizes.append(largest_task(rows)) or fingerprints(rows, by))
    body = ["10.0.0.1" if n % 5 == 0 else "-" if n % 5 == 1 else f"10.0.{n // 200}.{n % 200}" for n in range(2000)]
    # The second file is the first one sent again; the third lacks its last line.
    rows = [(f, n, line) for f, end in (("f0", 2000), ("f1", 2000), ("f2", 1999)) for n, line in enumerate(body[:end])]
    spark.createDataFrame(rows, "file_path string, line_no long, line string").write.parquet(f"{scratch}/visit_lines.parquet")
    day = datetime.date(2026, 11, 1)
    at = datetime.datetime(2026, 11, 2)
    (spark.createDataFrame([(f"f{n}", "edge", day, at) for n in range(3)],
                           "file_path string, source string, log_date date, delivered_at timestamp")
     .write.parquet(f"{scratch}/visit_files.parquet"))
    got = visitors.visit_traffic_job(spark, scratch).collect()
    assert [tuple(r) for r in got] == [(day, 3199, len(set(body) - {"-"}), 800, 2000)]
    assert len(sizes) == 1 and sizes[0] <= 200


def test_heavy_networks_equal_a_plain_count(spark, tables):
    lines = [cleaned(line) for line, in duck_for(tables).sql("SELECT line FROM visit_lines").fetchall()]
    visits = collections.Counter(a for a in map(address, lines) if a)
    left, expected = dict(visits), set()
    for lengths in ({32: 32, 128: 128}, {32: 24, 128: 64}, {32: 16, 128: 48}, {32: 8, 128: 32}):
        own, every = collections.Counter(), collections.Counter()
        for (number, bits), n in visits.items():
            network = (number >> bits - lengths[bits], bits)
            own[network] += left[number, bits]
            every[network] += n
        heavy = {network for network, n in own.items() if 100 * n >= sum(visits.values())}
        for number, bits in visits:
            if (number >> bits - lengths[bits], bits) in heavy:
                left[number, bits] = 0
        for number, bits in heavy:
            low = number << bits - lengths[bits]
            name = (str(ipaddress.IPv4Address(low)) if bits == 32
                    else ":".join(f"{low >> s & 0xFFFF:x}" for s in range(112, -1, -16)))
            expected.add((f"{name}/{lengths[bits]}", own[number, bits], every[number, bits]))
    got = visitors.heavy_network_report(spark, tables).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
