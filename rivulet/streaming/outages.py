"""Watching a relayed feed for lost records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators.gaps import RUNS_SCHEMA, gap_times, merge_runs, record_runs, simultaneous


def outage_stream(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``root/periods`` current: when how many sources were losing records at once.

    Each batch merges its records into the stored runs of landed numbers, so a late
    record closes or splits the gap it was missing from, and earlier periods are
    corrected.  Two run tables take turns: a batch reads the one that the batch
    before it wrote, also when it is replayed after a stop.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Runs of the batch are joined first, so that few rows meet the stored ones.
        runs = merge_runs(record_runs(batch))
        if batch_id:
            runs = merge_runs(runs.unionByName(
                spark.read.schema(RUNS_SCHEMA).parquet(f"{root}/runs/{(batch_id - 1) % 2}")))
        runs.write.mode("overwrite").parquet(f"{root}/runs/{batch_id % 2}")
        stored = spark.read.schema(RUNS_SCHEMA).parquet(f"{root}/runs/{batch_id % 2}")
        simultaneous(gap_times(stored)).write.mode("overwrite").parquet(f"{root}/periods")

    return (records.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
