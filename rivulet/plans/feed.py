"""Jobs over the random integer feed: samples, ranges, transforms, iteration.

Every function takes a session and the folder holding the landed tables
and returns a DataFrame.  Rows of ``number_feed`` sharing ``seq`` are
landed copies of one record; jobs that speak of records collapse them.
The ``*_SQL`` constants state the same results in plain SQL over the
tables (DuckDB dialect) and serve as reference answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.dates import last_day_start, utc_date
from rivulet.functions.hashing import priority
from rivulet.operators import iteration, ranges, sampling, timeline, transforms
from rivulet.operators.cardinality import feed_distinct_values as _feed_distinct_values
from rivulet.operators.records import distinct_records
from rivulet.session import materialize, new_work_dir
from rivulet.sources.csv import csv_round_trip
from rivulet.sources.tables import read_table

# Sample size of the range classifier: 9 split points give 10 ranges.
SAMPLE_SIZE = 9

# Reference priority of a record, as SQL: the first 15 hex digits of
# md5('42:' || seq) read as an integer.
_PRIORITY_SQL = "('0x' || substr(md5('42:' || seq::VARCHAR), 1, 15))::BIGINT"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed, copies included."""
    return read_table(spark, tables_dir, "number_feed")


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record (``seq``) of the feed."""
    return distinct_records(feed(spark, tables_dir), "seq")


# --- samples -------------------------------------------------------------

def reservoir_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 9 feed records of largest hash priority (null values not sampled)."""
    raw = feed(spark, tables_dir).select("seq", "value")
    return sampling.reservoir_sample(raw, SAMPLE_SIZE).select("seq", "value", "priority")


RESERVOIR_SAMPLE_SQL = f"""
SELECT seq, value, {_PRIORITY_SQL} AS priority
FROM (SELECT DISTINCT seq, value FROM number_feed WHERE value IS NOT NULL)
ORDER BY priority DESC, seq LIMIT 9
"""


def reservoir_sample_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 9-record sample per emitting source."""
    raw = feed(spark, tables_dir).select("source_id", "seq", "value")
    return sampling.reservoir_sample(raw, SAMPLE_SIZE, by=["source_id"]).select(
        "source_id", "seq", "value", "priority")


RESERVOIR_SAMPLE_BY_SOURCE_SQL = f"""
SELECT source_id, seq, value, priority FROM (
  SELECT source_id, seq, value, {_PRIORITY_SQL} AS priority,
         row_number() OVER (PARTITION BY source_id ORDER BY {_PRIORITY_SQL} DESC, seq) AS rn
  FROM (SELECT DISTINCT source_id, seq, value FROM number_feed WHERE value IS NOT NULL))
WHERE rn <= 9
"""


def daily_reservoir_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative 9-record sample as of the end of every emission day.

    Each day's sample is built from the previous day's saved sample and
    that day's records only, and saved.  A day's records can contribute
    nothing beyond their own top 9, so one pass first reduces every day to
    its top 9 (a partial window limit per day); the day-by-day merge then
    handles at most 18 rows per day.
    """
    work = new_work_dir(spark, "daily-reservoir")
    raw = (feed(spark, tables_dir).where(F.col("value").isNotNull())
           .select(utc_date("emitted_at").alias("day"), "seq", "value")
           .withColumn("priority", priority("seq")))
    day_tops = sampling.top_k(raw, SAMPLE_SIZE, by=["day"])
    day_tops.write.mode("overwrite").partitionBy("day").parquet(f"{work}/day_tops")
    tops = spark.read.schema("seq BIGINT, value INT, priority BIGINT, day DATE").parquet(
        f"{work}/day_tops")
    days = [r["day"] for r in tops.select("day").distinct().orderBy("day").collect()]
    saved = f"{work}/samples"
    sample_schema = "seq BIGINT, value INT, priority BIGINT"
    previous = None
    for day in days:
        merged = tops.where(F.col("day") == F.lit(day)).select("seq", "value", "priority")
        if previous is not None:
            merged = merged.unionByName(previous)
        path = f"{saved}/day={day.isoformat()}"
        # Both inputs hold distinct records and a record belongs to one day,
        # so an ordered limit over these few rows is the merged sample.
        (merged.orderBy(F.desc("priority"), F.asc("seq")).limit(SAMPLE_SIZE)
         .write.mode("overwrite").parquet(path))
        previous = spark.read.schema(sample_schema).parquet(path)
    if not days:
        return raw.select("day", "seq", "value", "priority").limit(0)
    return spark.read.schema(f"{sample_schema}, day DATE").parquet(saved).select(
        "day", "seq", "value", "priority")


DAILY_RESERVOIR_MERGE_SQL = f"""
WITH r AS (
  SELECT DISTINCT seq, value, CAST(emitted_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM number_feed WHERE value IS NOT NULL),
days AS (SELECT DISTINCT day FROM r),
ranked AS (
  SELECT d.day, r.seq, r.value, {_PRIORITY_SQL} AS priority,
         row_number() OVER (PARTITION BY d.day ORDER BY {_PRIORITY_SQL} DESC, r.seq) AS rn
  FROM days d JOIN r ON r.day <= d.day)
SELECT day, seq, value, priority FROM ranked WHERE rn <= 9
"""


# --- fixed split points ----------------------------------------------------

def range_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ascending split points from the 9-record feed sample (one row)."""
    return ranges.range_boundaries(reservoir_sample(spark, tables_dir))


RANGE_BOUNDARIES_SQL = f"""
SELECT coalesce(list_sort(list(value)), []::INTEGER[]) AS bounds, count(*)::INTEGER AS n_bounds
FROM ({RESERVOIR_SAMPLE_SQL})
"""


def range_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range index of every feed record among the final split points."""
    bounds = range_boundaries(spark, tables_dir)
    records = feed_records(spark, tables_dir).select("seq", "value")
    return ranges.range_assign(records, bounds, empty_first=True)


RANGE_ASSIGN_SQL = f"""
WITH b AS ({RANGE_BOUNDARIES_SQL})
SELECT seq, value,
       (CASE WHEN len(b.bounds) = 0 THEN -1 WHEN value IS NULL THEN NULL
             ELSE len(list_filter(b.bounds, lambda x: x <= value)) END)::INTEGER AS range_idx
FROM (SELECT DISTINCT seq, value FROM number_feed), b
"""


def range_sorted_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each range's records, sorted, in an output of its own; in turn they give the feed by value."""
    work = new_work_dir(spark, "range-export")
    records = feed_records(spark, tables_dir).select("seq", "value").where(F.col("value").isNotNull())
    exported = ranges.export_sorted_ranges(records, range_boundaries(spark, tables_dir), f"{work}/ranges",
                                           work_dir=f"{work}/order")
    return exported.select("seq", "value", "range_idx", "position")


RANGE_SORTED_EXPORT_JOB_SQL = f"""
SELECT seq, value, range_idx, row_number() OVER (ORDER BY value, seq) AS position
FROM ({RANGE_ASSIGN_SQL}) WHERE value IS NOT NULL
"""


def range_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per range of the final split points, empty ranges included."""
    bounds = range_boundaries(spark, tables_dir)
    records = feed_records(spark, tables_dir).select("seq", "value")
    assigned = ranges.range_assign(records, bounds, empty_first=True)
    return ranges.range_counts(assigned, bounds)


RANGE_COUNTS_SQL = f"""
WITH b AS ({RANGE_BOUNDARIES_SQL}),
a AS ({RANGE_ASSIGN_SQL}),
idx AS (SELECT unnest(CASE WHEN n_bounds = 0 THEN [-1] ELSE range(0, n_bounds + 1) END)::INTEGER
               AS range_idx FROM b)
SELECT idx.range_idx, count(a.seq)::BIGINT AS n_rows
FROM idx LEFT JOIN a ON a.range_idx = idx.range_idx AND a.value IS NOT NULL
GROUP BY idx.range_idx
"""


# --- online classification ---------------------------------------------------

def _online(spark: SparkSession, tables_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    rows = feed(spark, tables_dir).select(*by, "seq", "value").withColumn(
        "priority", priority("seq"))
    return ranges.online_range_assign(rows, SAMPLE_SIZE, ("seq",), by=by)


def online_range_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record classified against the sample of all records before it."""
    return _online(spark, tables_dir).select("seq", "value", "range_idx")


_ONLINE_WINDOW_SQL = f"""
SELECT seq, value,
       arg_max(value, {_PRIORITY_SQL}, 9) FILTER (WHERE value IS NOT NULL) OVER (
         ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sample
FROM (SELECT DISTINCT seq, value FROM number_feed)
"""

ONLINE_RANGE_ASSIGN_SQL = f"""
SELECT seq, value,
       (CASE WHEN value IS NULL THEN NULL WHEN coalesce(len(sample), 0) = 0 THEN -1
             ELSE len(list_filter(sample, lambda b: b <= value)) END)::INTEGER AS range_idx
FROM ({_ONLINE_WINDOW_SQL})
"""


def online_range_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per range index as assigned online (-1 and null included)."""
    assigned = online_range_assign(spark, tables_dir)
    return assigned.groupBy("range_idx").agg(F.count(F.lit(1)).alias("n_rows"))


ONLINE_RANGE_COUNTS_SQL = f"""
SELECT range_idx, count(*)::BIGINT AS n_rows FROM ({ONLINE_RANGE_ASSIGN_SQL}) GROUP BY range_idx
"""


def range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of online classification, written to a table and read back.

    Per record: the sample size and split points it saw, its value and its
    range index.
    """
    report = ranges.bounds_report(_online(spark, tables_dir)).select(
        "seq", "value", "sample_size", "bounds_text", "range_idx")
    path = f"{new_work_dir(spark, 'range-report')}/audit"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


RANGE_REPORT_SQL = f"""
SELECT seq, value, coalesce(len(sample), 0)::INTEGER AS sample_size,
       coalesce(array_to_string(list_sort(sample), ' '), '') AS bounds_text,
       (CASE WHEN value IS NULL THEN NULL WHEN coalesce(len(sample), 0) = 0 THEN -1
             ELSE len(list_filter(sample, lambda b: b <= value)) END)::INTEGER AS range_idx
FROM ({_ONLINE_WINDOW_SQL})
"""


def online_range_assign_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online classification with one running sample per source."""
    return _online(spark, tables_dir, ("source_id",)).select(
        "source_id", "seq", "value", "range_idx")


ONLINE_RANGE_ASSIGN_BY_SOURCE_SQL = f"""
SELECT source_id, seq, value,
       (CASE WHEN value IS NULL THEN NULL WHEN coalesce(len(sample), 0) = 0 THEN -1
             ELSE len(list_filter(sample, lambda b: b <= value)) END)::INTEGER AS range_idx
FROM (SELECT source_id, seq, value,
             arg_max(value, {_PRIORITY_SQL}, 9) FILTER (WHERE value IS NOT NULL) OVER (
               PARTITION BY source_id ORDER BY seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sample
      FROM (SELECT DISTINCT source_id, seq, value FROM number_feed))
"""


def online_range_assign_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the last emission day, resuming from what is saved of the history.

    Of all earlier days only the records that entered their running sample are
    saved, a few hundred at most.  They tell the sample at every place of the
    order, so the new day's records are classified without reading the history
    again, also where they have smaller numbers than some of it.
    """
    work = new_work_dir(spark, "online-resume")
    rows = feed(spark, tables_dir).select("seq", "value", "emitted_at").withColumn(
        "priority", priority("seq"))
    last_day = last_day_start(rows, "emitted_at")
    valued = F.col("value").isNotNull()
    saved = materialize(timeline.sample_entrants(
        rows.where(valued & (F.col("emitted_at") < last_day)), SAMPLE_SIZE, ["seq"], f"{work}/history"),
        f"{work}/history_sample")
    new = rows.where(F.col("emitted_at") >= last_day).select("seq", "value", "priority").dropDuplicates(["seq"])
    versions = materialize(timeline.sample_versions(timeline.sample_entrants(
        new.where(valued), SAMPLE_SIZE, ["seq"], f"{work}/new", saved), SAMPLE_SIZE, ["seq"]), f"{work}/versions")
    return timeline.assign_by_version(new, versions, ["seq"]).select("seq", "value", "range_idx")


ONLINE_RANGE_ASSIGN_RESUME_SQL = f"""
WITH w AS ({_ONLINE_WINDOW_SQL}),
days AS (SELECT DISTINCT seq, CAST(emitted_at AT TIME ZONE 'UTC' AS DATE) AS day FROM number_feed)
SELECT w.seq, w.value,
       (CASE WHEN w.value IS NULL THEN NULL WHEN coalesce(len(w.sample), 0) = 0 THEN -1
             ELSE len(list_filter(w.sample, lambda b: b <= w.value)) END)::INTEGER AS range_idx
FROM w JOIN days USING (seq)
WHERE days.day = (SELECT max(day) FROM days)
"""


# --- distinct values -----------------------------------------------------------

def feed_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and estimated distinct values per source, plus a merged total."""
    return _feed_distinct_values(feed(spark, tables_dir))


# --- delivery quality ------------------------------------------------------------

# Arrival this long after emission counts as late.
LATE_AFTER_SECONDS = 60


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery and value quality per source and emission day.

    Per ``source_id`` and UTC day of ``emitted_at``: landed rows, distinct
    records, records that arrived more than a minute after emission, and
    records whose value is null, the sentinel -1, or otherwise outside
    0..9999, with the largest arrival lag in seconds.  Landed rows are
    counted map-side; the record measures follow the one shuffle that
    drops copies.
    """
    rows = feed(spark, tables_dir).withColumn("day", utc_date("emitted_at"))
    keys = ["source_id", "day"]
    landed = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    lag = (F.unix_micros("arrived_at") - F.unix_micros("emitted_at")) / 1e6
    value = F.col("value")
    records = distinct_records(rows.select(*keys, "seq", "value", "emitted_at", "arrived_at"),
                               "seq").withColumn("lag", lag)
    measures = records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, True)).alias("n_late"),
        F.count(F.when(value.isNull(), True)).alias("n_null"),
        F.count(F.when(value == transforms.SENTINEL, True)).alias("n_sentinel"),
        F.count(F.when((value != transforms.SENTINEL) & ~value.between(0, 9999), True))
        .alias("n_out_of_range"),
        F.max("lag").alias("max_lag_seconds"))
    return landed.join(measures, keys).select(
        "source_id", "day", "n_rows", "n_records", "n_late", "n_null", "n_sentinel",
        "n_out_of_range", "max_lag_seconds")


FEED_QUALITY_REPORT_SQL = """
WITH r AS (SELECT *, CAST(emitted_at AT TIME ZONE 'UTC' AS DATE) AS day FROM number_feed),
landed AS (SELECT source_id, day, count(*) AS n_rows FROM r GROUP BY ALL),
d AS (SELECT DISTINCT source_id, day, seq, value,
             (epoch_us(arrived_at) - epoch_us(emitted_at)) / 1e6 AS lag FROM r)
SELECT d.source_id, d.day, l.n_rows::BIGINT AS n_rows, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE lag > 60)::BIGINT AS n_late,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE value = -1)::BIGINT AS n_sentinel,
       count(*) FILTER (WHERE value <> -1 AND value NOT BETWEEN 0 AND 9999)::BIGINT
         AS n_out_of_range,
       max(lag)::DOUBLE AS max_lag_seconds
FROM d JOIN landed l USING (source_id, day)
GROUP BY d.source_id, d.day, l.n_rows
"""


# --- row transforms ------------------------------------------------------------

def sentinel_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows without the sentinel -1 (null values kept)."""
    return transforms.sentinel_filter(feed(spark, tables_dir))


SENTINEL_FILTER_SQL = """
SELECT seq, source_id, value, emitted_at AT TIME ZONE 'UTC' AS emitted_at,
       arrived_at AT TIME ZONE 'UTC' AS arrived_at
FROM number_feed
WHERE value IS DISTINCT FROM -1
"""


def sentinel_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One -1 token per feed row."""
    return transforms.sentinel_project(feed(spark, tables_dir).select("seq", "value"))


SENTINEL_PROJECT_SQL = "SELECT seq, CAST(-1 AS INTEGER) AS value FROM number_feed"


def map_add_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed value plus 2, as BIGINT."""
    return transforms.map_add_constant(feed(spark, tables_dir).select("seq", "value"), 2)


MAP_ADD_CONSTANT_SQL = "SELECT seq, value::BIGINT + 2 AS value FROM number_feed"


def co_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source 0 rows pass through; every other row becomes a -1 token."""
    rows = feed(spark, tables_dir).select("source_id", "seq", "value")
    left = rows.where(F.col("source_id") == 0).select("seq", "value")
    right = rows.where(F.col("source_id") != 0).select("seq", "value")
    return transforms.co_flat_map(left, right, lambda d: d, transforms.sentinel_project)


CO_FLAT_MAP_SQL = """
SELECT 'left' AS side, seq, value FROM number_feed WHERE source_id = 0
UNION ALL
SELECT 'right' AS side, seq, CAST(-1 AS INTEGER) AS value FROM number_feed WHERE source_id <> 0
"""


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows written as headerless CSV, then read back with their schema."""
    rows = feed(spark, tables_dir).select("seq", "source_id", "value")
    path = f"{new_work_dir(spark, 'csv-sink')}/out/feed_csv"
    return csv_round_trip(rows, path, "seq BIGINT, source_id INT, value INT")


CSV_SINK_SQL = "SELECT seq, source_id, value FROM number_feed"


# --- iteration -----------------------------------------------------------------

def _valued_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(
        feed(spark, tables_dir).where(F.col("value").isNotNull()).select("seq", "value"), "seq")


_VALUED_RECORDS_SQL = "SELECT DISTINCT seq, value FROM number_feed WHERE value IS NOT NULL"


def superstep_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bulk round, the tenth: value + 10."""
    return iteration.superstep_map(_valued_records(spark, tables_dir), 10)


SUPERSTEP_MAP_SQL = f"SELECT seq, value::BIGINT + 10 AS value FROM ({_VALUED_RECORDS_SQL})"


def bulk_iterate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,000 bulk rounds of the round-number step; only the final state."""
    return iteration.bulk_iterate(_valued_records(spark, tables_dir), 1000,
                                  iteration.add_round)


BULK_ITERATE_SQL = f"SELECT seq, value::BIGINT + 500500 AS value FROM ({_VALUED_RECORDS_SQL})"


def bulk_iteration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten bulk rounds; the final round is written to a table and read back."""
    final = iteration.bulk_iterate(_valued_records(spark, tables_dir), 10,
                                   iteration.add_round)
    path = f"{new_work_dir(spark, 'bulk-iteration')}/final"
    final.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BULK_ITERATION_JOB_SQL = f"SELECT seq, value::BIGINT + 55 AS value FROM ({_VALUED_RECORDS_SQL})"


def superstep_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every round of the ten-round bulk iteration for every record."""
    return iteration.superstep_trace(_valued_records(spark, tables_dir), 10,
                                     iteration.add_round).select("seq", "round_no", "value")


SUPERSTEP_TRACE_SQL = f"""
SELECT seq, i::INTEGER AS round_no, value::BIGINT + i * (i + 1) // 2 AS value
FROM ({_VALUED_RECORDS_SQL}), range(1, 11) AS t(i)
"""


def feedback_iterate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three feedback passes of ``+2`` per record."""
    return iteration.feedback_iterate(_valued_records(spark, tables_dir), 3)


FEEDBACK_ITERATE_SQL = f"""
SELECT seq, k::INTEGER AS pass_no, value::BIGINT + 2 * k AS value
FROM ({_VALUED_RECORDS_SQL}), range(1, 4) AS t(k)
"""


def feedback_iterate_until(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feedback passes of ``+2`` while the output stays below 10000, at most 10."""
    return iteration.feedback_iterate(_valued_records(spark, tables_dir), 10,
                                      keep=lambda v: v < 10000)


FEEDBACK_ITERATE_UNTIL_SQL = f"""
SELECT seq, k::INTEGER AS pass_no, value::BIGINT + 2 * k AS value
FROM ({_VALUED_RECORDS_SQL}), range(1, 11) AS t(k)
WHERE k = 1 OR value::BIGINT + 2 * (k - 1) < 10000
"""


# --- lost records ----------------------------------------------------------------

# Record numbers are compared with their neighbours inside runs of this many.
SEQ_BUCKET = 1 << 16


def feed_seq_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of record numbers of the relayed feed that never landed, by source.

    Numbers are ordered inside buckets, so no task orders a whole source; one
    row per bucket then gives the gaps between buckets.
    """
    landed = read_table(spark, tables_dir, "relay_feed").select("source_id", "seq").distinct()
    numbered = landed.withColumn("bucket", F.floor(F.col("seq") / SEQ_BUCKET))
    inside = Window.partitionBy("source_id", "bucket").orderBy("seq")
    between = Window.partitionBy("source_id").orderBy("bucket")
    steps = numbered.select("source_id", "seq", F.lead("seq").over(inside).alias("next"))
    edges = numbered.groupBy("source_id", "bucket").agg(F.min("seq").alias("low"), F.max("seq").alias("seq"))
    jumps = edges.select("source_id", "seq", F.lead("low").over(between).alias("next"))
    return steps.union(jumps).where("next > seq + 1").select(
        "source_id", (F.col("seq") + 1).alias("first_seq"), (F.col("next") - 1).alias("last_seq"),
        (F.col("next") - F.col("seq") - 1).alias("n_missing"))


FEED_SEQ_GAPS_SQL = """
SELECT source_id, seq + 1 AS first_seq, next - 1 AS last_seq, next - seq - 1 AS n_missing
FROM (SELECT source_id, seq, lead(seq) OVER (PARTITION BY source_id ORDER BY seq) AS next
      FROM (SELECT DISTINCT source_id, seq FROM relay_feed))
WHERE next > seq + 1
"""


# --- spread of the emitted values -----------------------------------------------------

# The source emits integers from 0 up to this number, which is left out.
VALUE_COUNT = 10_000


def feed_uniformity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and UTC day, how far the values are from an even spread over 0..9999.

    The deviation at x compares the share of values up to x with (x + 1) / 10000.
    Between two values that occur it is largest at one of the ends, so only those
    are tried.  Values are counted first: no task orders more than 10,000 rows of a
    source and day.  Deviations are compared as whole numbers.
    """
    keys = ["source_id", "day"]
    counts = (feed_records(spark, tables_dir).where(F.col("value").between(0, VALUE_COUNT - 1))
              .groupBy("source_id", utc_date("emitted_at").alias("day"), "value").agg(F.count("*").alias("n")))
    group = Window.partitionBy(*keys)
    upto = F.sum("n").over(group.orderBy("value"))
    ranked = counts.withColumn("upto", upto).withColumn("all", F.sum("n").over(group))

    def deviation(x: F.Column, below: F.Column) -> F.Column:
        return F.struct(F.abs(below * VALUE_COUNT - (x + 1) * F.col("all")).alias("size"), (-x).alias("minus_x"))

    here = deviation(F.col("value"), F.col("upto"))
    before = F.when(F.col("value") > 0, deviation(F.col("value") - 1, F.col("upto") - F.col("n")))
    worst = ranked.groupBy(*keys).agg(F.sum("n").alias("n_values"), F.max(F.greatest(here, before)).alias("worst"))
    return worst.select(*keys, "n_values",
                        (F.col("worst.size") / (F.col("n_values") * VALUE_COUNT)).alias("max_deviation"),
                        (-F.col("worst.minus_x")).cast("int").alias("at_value"))


FEED_UNIFORMITY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT seq, source_id, value, CAST(emitted_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM number_feed WHERE value BETWEEN 0 AND 9999),
g AS (SELECT source_id, day, count(*) AS n_values FROM r GROUP BY ALL),
c AS (SELECT source_id, day, value, count(*) AS n FROM r GROUP BY ALL),
d AS (SELECT g.source_id, g.day, n_values, x,
             abs(10000 * sum(coalesce(n, 0)) OVER (PARTITION BY g.source_id, g.day ORDER BY x) - (x + 1) * n_values) AS size
      FROM g CROSS JOIN range(10000) t(x)
      LEFT JOIN c ON c.source_id = g.source_id AND c.day = g.day AND c.value = x)
SELECT source_id, day, n_values, size::DOUBLE / (10000 * n_values) AS max_deviation, x::INTEGER AS at_value
FROM d QUALIFY row_number() OVER (PARTITION BY source_id, day ORDER BY size DESC, x) = 1
"""
