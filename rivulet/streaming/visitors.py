"""Running distinct-visitor estimate over a stream of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.items import sketch_item, strip_one_cr
from rivulet.operators.cardinality import DEFAULT_LG_K, estimate
from rivulet.streaming.batches import latest, write_batch


def running_visitors(lines: DataFrame, state_root: str, checkpoint: str,
                     lg_k: int = DEFAULT_LG_K, trigger: dict | None = None) -> StreamingQuery:
    """Keep one sketch and a line count over all lines read so far.

    The running aggregate lives in Spark's state store, so a restart
    resumes it and no line is counted twice; after every batch the count
    and sketch are saved under the batch id.
    """
    running = lines.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_agg(sketch_item(strip_one_cr("line")), lg_k).alias("sketch"))

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, state_root, batch_id)

    return (running.writeStream.outputMode("complete").foreachBatch(save)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def running_estimate(spark: SparkSession, state_root: str) -> DataFrame:
    """``n_rows, distinct_estimate`` as saved by the last finished batch."""
    path = latest(spark, state_root)
    if path is None:
        return spark.createDataFrame([(0, 0.0)], "n_rows BIGINT, distinct_estimate DOUBLE")
    return spark.read.parquet(path).select(
        F.col("n_rows").cast("bigint"), estimate("sketch").alias("distinct_estimate"))
