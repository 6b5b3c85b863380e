"""Gaps in numbered records, and how many sources had one at the same time.

Landed records are kept as runs of consecutive numbers.  Runs of two sets of
records merge into the runs of both, so records may arrive in any order, and
what is stored grows with the number of gaps, not of records.  Numbers are cut into
buckets, and so is time, so no task orders a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Record numbers in a bucket.
NUMBERS_PER_BUCKET = 1 << 20
# Microseconds in a bucket of time: an hour.
MICROS_PER_BUCKET = 3_600_000_000

RUNS_SCHEMA = ("source_id INT, bucket BIGINT, first_seq BIGINT, last_seq BIGINT, "
               "first_at TIMESTAMP, last_at TIMESTAMP")


def record_runs(records: DataFrame, numbers_per_bucket: int = NUMBERS_PER_BUCKET) -> DataFrame:
    """Each record (``source_id, seq, emitted_at``) as a run of its own."""
    return records.select("source_id", F.floor(F.col("seq") / numbers_per_bucket).alias("bucket"),
                          F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"),
                          F.col("emitted_at").alias("first_at"), F.col("emitted_at").alias("last_at")).distinct()


def merge_runs(runs: DataFrame) -> DataFrame:
    """Join runs of a bucket that overlap or follow each other directly."""
    order = Window.partitionBy("source_id", "bucket").orderBy("first_seq", "last_seq")
    reached = F.max("last_seq").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("starts", F.when(F.col("first_seq") <= reached + 1, 0).otherwise(1))
    return (starts.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("source_id", "bucket", "run")
            .agg(F.min("first_seq").alias("new_first"), F.max("last_seq").alias("new_last"),
                 F.min_by("first_at", "first_seq").alias("first_at"), F.max_by("last_at", "last_seq").alias("last_at"))
            .select("source_id", "bucket", F.col("new_first").alias("first_seq"), F.col("new_last").alias("last_seq"),
                    "first_at", "last_at"))


def gap_times(runs: DataFrame) -> DataFrame:
    """``source_id, from_at, to_at`` of every gap between merged runs: the times of the records around it."""
    inside = Window.partitionBy("source_id", "bucket").orderBy("first_seq")
    between = Window.partitionBy("source_id").orderBy("bucket")
    after = F.struct("first_seq", "first_at")
    steps = runs.select("source_id", "last_seq", "last_at", F.lead(after).over(inside).alias("next"))
    edges = runs.groupBy("source_id", "bucket").agg(
        F.min(after).alias("low"), F.max(F.struct("last_seq", "last_at")).alias("high"))
    jumps = edges.select("source_id", "high.last_seq", "high.last_at", F.lead("low").over(between).alias("next"))
    return steps.union(jumps).where("next.first_seq > last_seq + 1").select(
        "source_id", F.least("last_at", "next.first_at").alias("from_at"),
        F.greatest("last_at", "next.first_at").alias("to_at"))


def _open_at(changes: DataFrame, by: Sequence[str], bucket: int) -> DataFrame:
    """``by..., at, change, n_open, next_at``: how many intervals are open from each change to the next.

    ``changes`` has the time ``at`` in microseconds and by how many intervals the
    number changes; times without a net change are left out.
    """
    by = list(by)
    moments = (changes.groupBy(*by, "at").agg(F.sum("change").alias("change")).where("change != 0")
               .withColumn("hour", F.floor(F.col("at") / bucket)))
    inside = Window.partitionBy(*by, "hour").orderBy("at")
    hours = Window.partitionBy(*by).orderBy("hour")
    carried = moments.groupBy(*by, "hour").agg(F.sum("change").alias("total"), F.min("at").alias("first")).select(
        *[F.col(c).alias(f"_{c}") for c in by], F.col("hour").alias("_hour"),
        (F.sum("total").over(hours) - F.col("total")).alias("before"), F.lead("first").over(hours).alias("later"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*by, "hour"]]
    return (moments.select("*", F.sum("change").over(inside).alias("upto"), F.lead("at").over(inside).alias("next"))
            .join(carried, same)
            .select(*by, "at", "change", (F.col("before") + F.col("upto")).alias("n_open"),
                    F.coalesce("next", "later").alias("next_at")))


def simultaneous(intervals: DataFrame, source: str = "source_id", bucket: int = MICROS_PER_BUCKET) -> DataFrame:
    """Longest periods in which the same number of sources, above 0, has an interval open.

    ``intervals`` has ``from_at`` (included) and ``to_at`` (excluded); a source
    whose intervals overlap counts once.  Returns ``from_at, to_at, n_sources``.
    """
    def ends(rows: DataFrame) -> DataFrame:
        return rows.select(source, F.explode(F.array(
            F.struct(F.unix_micros("from_at").alias("at"), F.lit(1).alias("change")),
            F.struct(F.unix_micros("to_at").alias("at"), F.lit(-1).alias("change")))).alias("end")).select(source, "end.*")

    # A source begins where its first interval opens and ends where its last one closes.
    per_source = _open_at(ends(intervals), [source], bucket)
    begins, stops = F.col("n_open") == F.col("change"), F.col("n_open") == 0
    sources = per_source.where(begins | stops).select("at", F.when(stops, -1).otherwise(1).alias("change"))
    return _open_at(sources, [], bucket).where("n_open > 0").select(
        F.timestamp_micros("at").alias("from_at"), F.timestamp_micros("next_at").alias("to_at"),
        F.col("n_open").alias("n_sources"))
