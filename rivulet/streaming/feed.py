"""Streams over the integer feed: dedup, sampling, classification, ingest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.hashing import priority
from rivulet.functions.ranges import range_index
from rivulet.operators import iteration, ranges, sampling, timeline, transforms
from rivulet.operators.validation import STATUS_OK, feed_status
from rivulet.session import materialize
from rivulet.streaming.batches import (batch_dir, committed_batches, latest_before, read_batches,
                                       write_batch)


def drop_copies(stream: DataFrame, id_col: str = "seq") -> DataFrame:
    """Keep the first arrival of each record; later copies are dropped.

    A copy is recognized by its id alone, however late it lands, and no
    record is too late to be kept.  So the ids read so far stay in Spark's
    checkpointed state store, which keeps them on disk with the settings of
    :func:`rivulet.session.build_session`.
    """
    return stream.dropDuplicates([id_col])


def file_sink(df: DataFrame, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append the rows of a stream to a Parquet table, each exactly once."""
    return (df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**trigger).start(out))


def co_flat_map_stream(left: DataFrame, right: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Left rows pass through, right rows become -1; one merged output stream."""
    merged = transforms.co_flat_map(left, right, lambda d: d, transforms.sentinel_project)
    return file_sink(merged, out, checkpoint, trigger or {"availableNow": True})


def feedback_stream(stream: DataFrame, max_passes: int, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Every feedback pass (``+2`` each) of every distinct non-null record."""
    records = drop_copies(stream).where(F.col("value").isNotNull()).select("seq", "value")
    passes = iteration.feedback_iterate(records, max_passes)
    return file_sink(passes, out, checkpoint, trigger or {"availableNow": True})


def range_assign_stream(stream: DataFrame, bounds: Sequence[int], out: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Classify distinct records against split points fixed before the start.

    The split points are at most k values and are inlined into the
    projection as a literal array.
    """
    split_points = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<int>")
    records = drop_copies(stream).select("seq", "value")
    assigned = records.withColumn("range_idx", range_index("value", split_points, True))
    return file_sink(assigned, out, checkpoint, trigger or {"availableNow": True})


def ingest_feed(stream: DataFrame, clean_root: str, quarantine_root: str,
                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Distinct records split by status: 'ok' to clean, others to quarantine."""
    checked = drop_copies(stream).withColumn("status", feed_status("value"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both tables come from one computation of the batch.
        batch.persist()
        try:
            ok = F.col("status") == STATUS_OK
            write_batch(batch.where(ok), clean_root, batch_id)
            write_batch(batch.where(~ok), quarantine_root, batch_id)
        finally:
            batch.unpersist()

    return (checked.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_reservoir(stream: DataFrame, state_root: str, checkpoint: str, k: int = 9,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the k-record sample of everything read so far, saved per batch.

    Batch ``b`` merges the sample saved by the latest earlier batch with its
    own records and saves the result, empty batches included.  Copies of a
    record count once even across batches, and replaying a batch rewrites
    the same sample.
    """
    offered = stream.where(F.col("value").isNotNull()).select(
        "seq", "value", priority("seq").alias("priority"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch
        previous = latest_before(spark, state_root, batch_id)
        if previous is not None:
            rows = rows.unionByName(spark.read.parquet(previous))
        write_batch(sampling.top_k(rows, k), state_root, batch_id)

    return (offered.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def classify_batch(batch: DataFrame, batch_id: int, root: str, k: int,
                   order_cols: Sequence[str], offer: Column, empty_first: bool) -> None:
    """Classify one batch online and correct what its late records change.

    ``root/entrants`` keeps the records that ever entered the sample, from which
    the sample at any place in the order follows.  Classified rows go to
    ``root/out``.  A record that enters among earlier ones changes what the
    rows after it saw; those whose split points differ are written again, to
    ``root/corrections``.  ``root/sample`` gets the current sample.  A batch
    writes only under its own id, so running it again changes nothing.
    """
    spark = batch.sparkSession
    # Two folders take turns, so scratch tables don't pile up.
    work = f"{root}/work/{batch_id % 2}"
    rows = materialize(batch.select(*order_cols, "value", priority("seq").alias("priority")), f"{work}/input")
    previous = latest_before(spark, f"{root}/entrants", batch_id)
    known = spark.read.parquet(previous) if previous is not None else None
    write_batch(timeline.sample_entrants(rows.where(offer), k, order_cols, work, known), f"{root}/entrants", batch_id)
    entrants = spark.read.schema(rows.schema).parquet(batch_dir(f"{root}/entrants", batch_id))
    # The text of the split points is made once per version, not for every record.
    versions = materialize(ranges.bounds_report(timeline.sample_versions(entrants, k, order_cols)), f"{work}/versions")

    def assigned(records: DataFrame) -> DataFrame:
        return timeline.assign_by_version(records, versions, order_cols, empty_first).fillna(
            {"sample_size": 0, "bounds_text": ""})

    write_batch(assigned(rows.drop("priority")), f"{root}/out", batch_id)
    if known is not None:
        changed = entrants.join(known, order_cols[-1], "left_anti").agg(F.min(order_cols[0])).first()[0]
        if changed is not None:
            written = classified_rows(spark, root, batch_id).where(F.col(order_cols[0]) >= F.lit(changed))
            again = assigned(written.select(*order_cols, "value", F.col("bounds").alias("seen")))
            write_batch(again.where("bounds != seen").drop("seen").withColumn("revision", F.lit(batch_id)),
                        f"{root}/corrections", batch_id)
    write_batch(sampling.top_k(entrants, k), f"{root}/sample", batch_id)


def classified_rows(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """What :func:`classify_batch` wrote under ``root``, each row as last corrected.

    ``before`` leaves out this batch and later ones.
    """
    rows = read_batches(spark, f"{root}/out", before)
    if not committed_batches(spark, f"{root}/corrections", before):
        return rows
    new = ["bounds", "range_idx", "sample_size", "bounds_text"]
    last = read_batches(spark, f"{root}/corrections", before).groupBy("seq").agg(
        F.max_by(F.struct(*new), "revision").alias("last"))
    return rows.join(last, "seq", "left").select(*[
        F.when(F.col("last").isNotNull(), F.col(f"last.{c}")).otherwise(F.col(c)).alias(c) if c in new
        else F.col(c) for c in rows.columns])


def range_classifier_stream(stream: DataFrame, root: str, checkpoint: str, k: int = 9,
                            trigger: dict | None = None) -> StreamingQuery:
    """Online range classification of the feed in arrival order.

    Records are taken by arrival time, then seq; only the first arrival of a
    record counts.  Values that are null or the sentinel -1 never enter the
    sample.  The rows, read with :func:`classified_rows`, don't depend on which
    batch a record lands in.
    """
    records = drop_copies(stream).select("seq", "value", "arrived_at")
    offer = F.col("value").isNotNull() & (F.col("value") != transforms.SENTINEL)

    def step(batch: DataFrame, batch_id: int) -> None:
        classify_batch(batch, batch_id, root, k, ("arrived_at", "seq"), offer, True)

    return (records.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
