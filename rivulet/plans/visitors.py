"""Jobs over visitor log lines: distinct visitor estimates and exact counts.

The item of a line is the line with one trailing carriage return removed;
case, spaces, byte-order marks and blank lines all matter.  Estimates come
from HLL sketches built per file with a map-side partial aggregate; every
total (per source, day, week or overall) merges per-file or per-day
sketches, so lines are scanned once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.addresses import canonical_address, strip_line
from rivulet.functions.dates import utc_date
from rivulet.functions.items import strip_one_cr
from rivulet.operators import cardinality
from rivulet.operators.records import (block_of, content_fingerprints, copies_of_earlier, deal_out,
                                       frequent_values)
from rivulet.session import materialize, new_work_dir, unsorted_partitions
from rivulet.sources.tables import read_table

# Label of lines whose file is unlisted or has no known source.
UNKNOWN_SOURCE = "unknown"
# Days in the trailing window of the weekly estimate.
WEEK_DAYS = 7

# Reference item of a line, as SQL.
_ITEM_SQL = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw visitor log lines."""
    return read_table(spark, tables_dir, "visit_lines")


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of delivered log files."""
    return read_table(spark, tables_dir, "visit_files")


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, item`` for every line."""
    return lines(spark, tables_dir).select("file_path", strip_one_cr("line").alias("item"))


def file_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, n_rows, sketch``: one row per file that has lines."""
    return cardinality.distinct_sketch(items(spark, tables_dir), "item", by=["file_path"])


def _with_estimate(df: DataFrame) -> DataFrame:
    return df.withColumn("distinct_estimate", cardinality.estimate("sketch")).drop("sketch")


# --- per file ------------------------------------------------------------------

def distinct_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mergeable sketch and a line count per log file."""
    return file_sketches(spark, tables_dir)


def distinct_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per log file, read from its sketch."""
    return cardinality.distinct_estimate(file_sketches(spark, tables_dir)).select(
        "file_path", "distinct_estimate")


def sketch_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors over all files by merging the per-file sketches."""
    merged = cardinality.sketch_merge(file_sketches(spark, tables_dir))
    return merged.select(F.col("n_sketches").cast("bigint").alias("n_files"),
                         cardinality.estimate("sketch").alias("distinct_estimate"))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every file, blanks and repeats included."""
    return cardinality.row_count(lines(spark, tables_dir))


ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM visit_lines"


def _distinct_pairs(spark: SparkSession, tables_dir: str, listed: DataFrame | None = None) -> DataFrame:
    """``file_path, item, c``: each distinct item of a file with its line count.

    In files longer than one task groups, items are first counted by stretches
    of the file, so that a frequent one is not left to a single task.

    Given ``listed`` (``file_path, log_date``), each distinct item of a log day
    instead: ``log_date, item, c``.  All days of an item are then in one task.
    """
    pair = ["file_path", "item"]
    rows = lines(spark, tables_dir).select(
        "file_path", strip_one_cr("line").alias("item"), block_of("line_no").alias("block"))
    if listed is not None:
        return _distinct_by_day(rows.select(*pair), listed)
    n_rows, last_block = rows.agg(F.count(F.lit(1)), F.max("block")).first()
    counts = rows.select(*pair, "block", F.lit(1).alias("c"))
    if last_block:
        counts = deal_out(counts, n_rows, [*pair, "block"]).groupBy(*pair, "block").agg(F.sum("c").alias("c"))
    return deal_out(counts.select(*pair, "c"), n_rows, pair).groupBy(*pair).agg(F.sum("c").alias("c"))


def _distinct_by_day(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """``log_date, item, c`` from ``file_path, item``, moving each line only once.

    Lines go to the task of their item.  The few frequent items are counted by file
    where they are read, so that their lines don't all meet in one task.
    """
    n_rows, frequent = frequent_values(rows, "item")
    counts = rows.withColumn("c", F.lit(1).cast("bigint"))
    if frequent is not None:
        counts = counts.where(~frequent).unionByName(
            rows.where(frequent).groupBy("file_path", "item").agg(F.count(F.lit(1)).alias("c")))
    dated = counts.join(listed, "file_path").select("log_date", "item", "c")
    return deal_out(dated, n_rows, ["item"]).groupBy("log_date", "item").agg(F.sum("c").alias("c"))


def exact_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct items per file and overall (file_path null).

    Lines collapse to distinct ``(file, item)`` pairs with their counts
    first; per-file counts and the overall distinct count both read those
    pairs, so the hot item has one row per file by then.
    """
    pairs = _distinct_pairs(spark, tables_dir)
    per_file = pairs.groupBy("file_path").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
    overall = pairs.groupBy("item").agg(F.sum("c").alias("c")).agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
    return per_file.unionByName(overall.select(
        F.lit(None).cast("string").alias("file_path"), "n_rows", "n_distinct"))


EXACT_UNIQUE_VISITORS_SQL = f"""
SELECT file_path, count(*)::BIGINT AS n_rows, count(DISTINCT item)::BIGINT AS n_distinct
FROM (SELECT file_path, {_ITEM_SQL} AS item FROM visit_lines)
GROUP BY ROLLUP (file_path)
"""


def visitor_estimate_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates next to exact counts, flagging any off by over 2%."""
    exact = exact_unique_visitors(spark, tables_dir).select("file_path", "n_distinct")
    # A sketch ignores repeats, so sketching the distinct pairs the exact
    # count already built gives the same sketches without reading lines again.
    per_file = cardinality.distinct_sketch(_distinct_pairs(spark, tables_dir), "item",
                                           by=["file_path"])
    merged = per_file.agg(F.hll_union_agg("sketch", False).alias("sketch")).select(
        F.lit(None).cast("string").alias("file_path"), "sketch")
    estimates = per_file.select("file_path", "sketch").unionByName(merged).select(
        "file_path", cardinality.estimate("sketch").alias("distinct_estimate"))
    joined = exact.join(estimates, exact["file_path"].eqNullSafe(estimates["file_path"]))
    return joined.select(
        exact["file_path"], "n_distinct", "distinct_estimate",
        (F.abs(F.col("distinct_estimate") - F.col("n_distinct"))
         <= 0.02 * F.col("n_distinct")).alias("within_2pct"))


# --- per source, day and week ------------------------------------------------------

def unique_visitor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and estimated distinct visitors per edge source, plus a total.

    Lines of unlisted files, or of files with no source, count as
    ``unknown``; a source whose files are all empty shows 0.  Per-file
    aggregates meet the file list (both one row per file), so lines are
    never joined.
    """
    listed = files(spark, tables_dir).select("file_path", "source")
    per_file = file_sketches(spark, tables_dir)
    by_file = per_file.join(listed, "file_path", "full_outer").select(
        F.coalesce("source", F.lit(UNKNOWN_SOURCE)).alias("source"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "sketch")
    return _with_estimate(cardinality.rollup_sketches(by_file, "source"))


def unique_visitors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and estimated distinct visitors per log day, plus a total.

    Only listed files count; a listed day whose files are all empty shows 0.
    """
    listed = files(spark, tables_dir).select("file_path", "log_date")
    by_file = listed.join(file_sketches(spark, tables_dir), "file_path", "left").select(
        "log_date", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "sketch")
    return _with_estimate(cardinality.rollup_sketches(by_file, "log_date"))


def daily_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``log_date, n_rows, sketch``: one row per listed day."""
    listed = files(spark, tables_dir).select("file_path", "log_date")
    by_file = listed.join(file_sketches(spark, tables_dir), "file_path", "left")
    return cardinality.merge_sketches(by_file, ["log_date"])


def weekly_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed day, distinct visitors over it and the six days before.

    Each day's sketch is sent to the seven windows that contain it and the
    sketches of a window are merged; lines are not read again.
    """
    daily = daily_sketches(spark, tables_dir)
    spread = daily.select(
        F.explode(F.sequence("log_date", F.date_add("log_date", WEEK_DAYS - 1))).alias("log_date"),
        "n_rows", "sketch")
    windows = cardinality.merge_sketches(spread, ["log_date"])
    days = daily.select("log_date")
    return _with_estimate(days.join(windows, "log_date", "left")).select(
        "log_date", "n_rows", "distinct_estimate")


WEEKLY_UNIQUE_VISITORS_ROWS_SQL = """
SELECT d.log_date, count(l.line)::BIGINT AS n_rows
FROM (SELECT DISTINCT log_date FROM visit_files) d
LEFT JOIN visit_files f ON f.log_date BETWEEN d.log_date - 6 AND d.log_date
LEFT JOIN visit_lines l ON l.file_path = f.file_path
GROUP BY d.log_date
"""


# --- stored sketches -------------------------------------------------------------

def unique_visitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file estimates from a stored sketch table, plus a merged total.

    Sketches are written once per file; the report and the overall
    estimate read the stored sketches, never the lines again.  Listed files
    without lines show 0.  Merging sketches of unequal precision fails.
    """
    store = f"{new_work_dir(spark, 'visitor-sketches')}/file_sketches"
    file_sketches(spark, tables_dir).write.mode("overwrite").parquet(store)
    stored = spark.read.parquet(store)
    listed = files(spark, tables_dir).select("file_path")
    per_file = listed.join(stored, "file_path", "full_outer").select(
        "file_path", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "sketch")
    overall = stored.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                         F.hll_union_agg("sketch", False).alias("sketch")).select(
        F.lit(None).cast("string").alias("file_path"), "n_rows", "sketch")
    return _with_estimate(per_file.unionByName(overall))


# Layout of the per-file sketch store, partitioned by delivery day.
SKETCH_STORE_SCHEMA = ("file_path STRING, log_date DATE, n_rows BIGINT, sketch BINARY, "
                       "delivery_date DATE")


def append_delivery_days(spark: SparkSession, tables_dir: str, store: str,
                         days: list | None = None) -> None:
    """Store per-file sketches of the files delivered on ``days`` (all if None).

    The store is partitioned by UTC delivery date and each day's partition
    is replaced, so rerunning a day never adds copies and a late file joins
    the day it arrived.  Unlisted files are not stored.
    """
    listed = files(spark, tables_dir).select(
        "file_path", "log_date", utc_date("delivered_at").alias("delivery_date"))
    lines_in = items(spark, tables_dir)
    if days is not None:
        # A rerun of a few days keeps only their files' lines before the
        # shuffle; a full run aggregates first and joins file-level rows.
        listed = listed.where(F.col("delivery_date").isin(days))
        lines_in = lines_in.join(listed.select("file_path"), "file_path", "left_semi")
    per_file = cardinality.distinct_sketch(lines_in, "item", by=["file_path"])
    rows = listed.join(per_file, "file_path", "left").select(
        "file_path", "log_date", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "sketch", "delivery_date")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery_date").parquet(store))


def visitor_sketch_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the per-file sketch store day by day and read it back.

    All delivery days are appended, then the last day is run again to show
    that a rerun replaces its rows instead of adding copies.
    """
    store = f"{new_work_dir(spark, 'sketch-store')}/store"
    append_delivery_days(spark, tables_dir, store)
    last = files(spark, tables_dir).agg(F.max(utc_date("delivered_at"))).first()[0]
    if last is not None:
        append_delivery_days(spark, tables_dir, store, [last])
    stored = spark.read.schema(SKETCH_STORE_SCHEMA).parquet(store)
    return stored.select("file_path", "log_date", "n_rows",
                         cardinality.estimate("sketch").alias("distinct_estimate"))


# --- delivery checks -------------------------------------------------------------

def resent_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files whose lines copy an earlier file line for line.

    A re-delivered file inflates line counts (not distinct visitors).  The
    original of a group of identical files is the one delivered first
    (unlisted files last, then by path); every other file of the group is
    reported with its original and line count.
    """
    prints = content_fingerprints(lines(spark, tables_dir))
    listed = files(spark, tables_dir).select("file_path", "delivered_at")
    dated = prints.join(listed, "file_path", "left")
    copies = copies_of_earlier(dated, [F.col("delivered_at").asc_nulls_last(),
                                       F.col("file_path")])
    return copies.select("file_path", "original_path", F.col("n_rows").cast("bigint"))


RESENT_FILE_REPORT_SQL = """
WITH c AS (
  SELECT l.file_path, count(*) AS n_rows, list(l.line ORDER BY l.line_no) AS body
  FROM visit_lines l GROUP BY l.file_path),
o AS (
  SELECT c.file_path, c.n_rows,
         first(c.file_path) OVER (PARTITION BY c.body
           ORDER BY f.delivered_at ASC NULLS LAST, c.file_path) AS original_path
  FROM c LEFT JOIN visit_files f USING (file_path))
SELECT file_path, original_path, n_rows::BIGINT AS n_rows FROM o WHERE file_path <> original_path
"""


# --- new and shared visitors -------------------------------------------------------

def _visitors_by_first_day(spark: SparkSession, tables_dir: str, listed: DataFrame) -> DataFrame:
    """``first_date, log_date, n``: visitors of each log day by the first day that has them."""
    first = F.min("log_date").over(Window.partitionBy("item"))
    return (_distinct_pairs(spark, tables_dir, listed).select("log_date", first.alias("first_date"))
            .groupBy("first_date", "log_date").agg(F.count("*").alias("n")))


def new_visitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors of every log day, split into new and returning ones.

    A visitor is new on the first log day that has it.
    """
    listed = files(spark, tables_dir).select("file_path", "log_date")
    is_new = F.col("first_date") == F.col("log_date")
    by_day = _visitors_by_first_day(spark, tables_dir, listed).groupBy("log_date").agg(
        F.sum("n").alias("n_visitors"), F.sum(F.when(is_new, F.col("n"))).alias("n_new"))
    visitors, new = F.coalesce("n_visitors", F.lit(0)), F.coalesce("n_new", F.lit(0))
    return (listed.select("log_date").distinct().join(by_day, "log_date", "left")
            .select("log_date", visitors.alias("n_visitors"), new.alias("n_new"),
                    (visitors - new).alias("n_returning")))


NEW_VISITOR_JOB_SQL = f"""
WITH seen AS (
  SELECT DISTINCT f.log_date, {_ITEM_SQL} AS item
  FROM visit_lines l JOIN visit_files f USING (file_path)),
firsts AS (SELECT item, min(log_date) AS first_day FROM seen GROUP BY item)
SELECT d.log_date, count(s.item) AS n_visitors,
       count(s.item) FILTER (WHERE first_day = d.log_date) AS n_new,
       count(s.item) FILTER (WHERE first_day < d.log_date) AS n_returning
FROM (SELECT DISTINCT log_date FROM visit_files) d
LEFT JOIN seen s ON s.log_date = d.log_date LEFT JOIN firsts ON firsts.item = s.item
GROUP BY d.log_date
"""


def visitor_overlap_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated visitors that each two edge sources share, from merged sketches.

    Lines are read once, into one sketch per source; pairs merge sketches.
    """
    listed = files(spark, tables_dir).where("source is not null").select("file_path", "source")
    by_file = listed.join(file_sketches(spark, tables_dir), "file_path", "left")
    path = new_work_dir(spark, "source-sketches")
    one = materialize(cardinality.merge_sketches(by_file, ["source"]).select("source", "sketch"), path)
    a = one.select(F.col("source").alias("source_a"), F.col("sketch").alias("a"))
    b = one.select(F.col("source").alias("source_b"), F.col("sketch").alias("b"))
    sizes = a.join(b, F.col("source_a") < F.col("source_b")).select(
        "source_a", "source_b", cardinality.estimate("a").alias("estimate_a"),
        cardinality.estimate("b").alias("estimate_b"),
        cardinality.estimate(F.hll_union("a", "b")).alias("estimate_union"))
    return sizes.withColumn("estimate_shared", F.expr("estimate_a + estimate_b - estimate_union"))


def visit_line_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visitor address of every log line in one spelling, so that a visitor counts once.

    Lines are parsed in one pass that writes two tables: ``valid=true`` has the
    visitors, ``valid=false`` is the quarantine and has the other lines unchanged,
    both with file and line number.
    """
    path = f"{new_work_dir(spark, 'visit-ingest')}/lines"
    parsed = (read_table(spark, tables_dir, "visit_lines")
              .withColumn("visitor", canonical_address(strip_line("line")))
              .withColumn("valid", F.col("visitor").isNotNull())
              .withColumn("line", F.when(~F.col("valid"), F.col("line"))))
    with unsorted_partitions(spark, 2):
        parsed.write.mode("overwrite").partitionBy("valid").parquet(path)
    return spark.read.schema(parsed.schema).parquet(path).select("file_path", "line_no", "visitor", "valid")


# --- trusted traffic, retention and networks ------------------------------------------

def visitor_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen on each log day, how many came on it and on every later one.

    Days on which none of them came are listed with 0.
    """
    listed = files(spark, tables_dir).select("file_path", "log_date")
    counts = _visitors_by_first_day(spark, tables_dir, listed)
    pairs = (listed.agg(F.collect_set("log_date").alias("days"))
             .select("days", F.explode("days").alias("first_date"))
             .select("first_date", F.explode(F.filter("days", lambda d: d >= F.col("first_date"))).alias("log_date")))
    return pairs.join(counts, ["first_date", "log_date"], "left").select(
        "first_date", "log_date", F.coalesce("n", F.lit(0)).alias("n_visitors"))


VISITOR_RETENTION_JOB_SQL = f"""
WITH seen AS (
  SELECT DISTINCT f.log_date, {_ITEM_SQL} AS item
  FROM visit_lines l JOIN visit_files f USING (file_path)),
firsts AS (SELECT item, min(log_date) AS first_date FROM seen GROUP BY item),
days AS (SELECT DISTINCT log_date FROM visit_files)
SELECT a.log_date AS first_date, b.log_date, count(s.item) AS n_visitors
FROM days a JOIN days b ON a.log_date <= b.log_date
LEFT JOIN (SELECT * FROM seen JOIN firsts USING (item)) s
  ON s.first_date = a.log_date AND s.log_date = b.log_date
GROUP BY a.log_date, b.log_date
"""


def visit_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and distinct visitors of every log day, with every dropped line accounted for.

    Of the files of a day with the same cleaned lines one counts; the lines of the
    others are ``n_resent``.  Lines without an address are ``n_invalid``.  Lines are
    parsed once, into counts and fingerprints by file and visitor (and by stretch of
    a very long file), which add up to those of the file.  A resent file
    has no visitors of its own, so distinct visitors need not know which file counts.
    """
    listed = files(spark, tables_dir).select("file_path", "log_date")
    cleaned = lines(spark, tables_dir).withColumn("line", strip_line("line"))
    part = ["file_path", "visitor", "block"]
    parsed = cleaned.withColumn("visitor", canonical_address("line")).withColumn("block", block_of("line_no"))
    by_visitor = materialize(
        content_fingerprints(deal_out(parsed, cleaned.count(), part), part).join(listed, "file_path"),
        f"{new_work_dir(spark, 'visit-traffic')}/visitors")
    visitors = (by_visitor.where("visitor is not null").select("log_date", "visitor").distinct()
                .groupBy("log_date").agg(F.count("*").alias("n_visitors")))
    valid = F.col("visitor").isNotNull()
    by_file = by_visitor.groupBy("log_date", "file_path").agg(
        F.sum("n_rows").alias("n_rows"), F.sum(F.when(valid, F.col("n_rows")).otherwise(0)).alias("n_valid"),
        F.bit_xor("fp1").alias("fp1"), F.bit_xor("fp2").alias("fp2"))
    by_day = (by_file.groupBy("log_date", "n_rows", "n_valid", "fp1", "fp2").agg(F.count("*").alias("n_files"))
              .groupBy("log_date").agg(
                  F.sum("n_valid").alias("n_visits"), F.sum(F.expr("n_rows - n_valid")).alias("n_invalid"),
                  F.sum(F.expr("n_rows * (n_files - 1)")).alias("n_resent")))
    return (listed.select("log_date").distinct().join(by_day, "log_date", "left").join(visitors, "log_date", "left")
            .select("log_date", *[F.coalesce(n, F.lit(0)).alias(n)
                                  for n in ("n_visits", "n_visitors", "n_invalid", "n_resent")]))


# Parts of an address that name its network, from single addresses to large blocks.
IPV4_PARTS = (4, 3, 2, 1)
IPV6_PARTS = (8, 4, 3, 2)
# A network is heavy from this share of all visits on: one in a hundred.
HEAVY_ONE_IN = 100


def heavy_network_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks that send at least 1% of all visits, counting no visit for two of them.

    Visits are counted by address, then rolled up from each prefix length to the
    next shorter one, leaving behind those of networks already found heavy.
    """
    addresses = (lines(spark, tables_dir).select(canonical_address(strip_line("line")).alias("prefix"))
                 .where("prefix is not null").groupBy("prefix").agg(F.count("*").alias("n_visits")))
    level = materialize(addresses.withColumn("n_own", F.col("n_visits")),
                        f"{new_work_dir(spark, 'heavy-networks')}/addresses")
    total = level.agg(F.sum("n_visits")).first()[0] or 0
    is_heavy = F.col("n_own") * HEAVY_ONE_IN >= total
    ipv6 = F.col("prefix").contains(":")
    found = []
    for four, six in zip(IPV4_PARTS, IPV6_PARTS):
        if found:
            shorter = F.when(ipv6, F.substring_index("prefix", ":", six)).otherwise(
                F.substring_index("prefix", ".", four))
            level = level.groupBy(shorter.alias("prefix")).agg(
                F.sum("n_visits").alias("n_visits"), F.sum(F.when(is_heavy, 0).otherwise(F.col("n_own"))).alias("n_own"))
        rest = F.when(ipv6, F.lit(":0" * (8 - six) + f"/{16 * six}")).otherwise(F.lit(".0" * (4 - four) + f"/{8 * four}"))
        found.append(level.where(is_heavy).select(F.concat("prefix", rest).alias("network"), "n_own", "n_visits"))
    return reduce(DataFrame.union, found)
