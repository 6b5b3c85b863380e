"""The random integer source as a stream that ends after a given number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import transforms
from rivulet.session import list_children
from rivulet.sources.generators import random_int
from rivulet.streaming.feed import classify_batch

# Rows that one task of a batch makes, and tasks of a batch.
ROWS_PER_FILE = 1 << 20
FILES_PER_BATCH = 64


def random_int_stream(spark: SparkSession, folder: str, n: int, rows_per_file: int = ROWS_PER_FILE,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream ``seq, value`` of ``n`` rows: seq counts 0, 1, 2, ... and value is
    uniform in 0..9999, a hash of seq.

    ``folder`` gets one small file for each run of numbers, and the stream reads
    these files.  So a query with an ``availableNow`` trigger ends by itself after
    the last row, one that was stopped goes on from its checkpoint without a gap
    or repeat, and batches have the same size for any ``n``.  Called again with a
    larger ``n``, the stream gets the further numbers only.
    """
    runs = spark.read.schema("first long, rows long")
    done = runs.parquet(folder).agg(F.max(F.col("first") + F.col("rows"))).first()[0] if list_children(
        spark, folder) else 0
    missing = n - (done or 0)
    if missing > 0 or not list_children(spark, folder):
        files = max(1, -(-missing // rows_per_file))
        (spark.range(done or 0, n, rows_per_file, files).select(
            F.col("id").alias("first"), F.least(F.lit(rows_per_file), F.lit(n) - F.col("id")).cast("long").alias("rows"))
         .write.mode("append").parquet(folder))
    read = (spark.readStream.schema("first long, rows long").option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
    return read.select(F.explode(F.sequence("first", F.col("first") + F.col("rows") - 1)).alias("seq")).select(
        "seq", random_int("seq").alias("value"))


def classify_stream(stream: DataFrame, root: str, checkpoint: str, k: int = 9,
                    trigger: dict | None = None) -> StreamingQuery:
    """Classify generated rows online in seq order."""
    offer = F.col("value").isNotNull() & (F.col("value") != transforms.SENTINEL)

    def step(batch: DataFrame, batch_id: int) -> None:
        classify_batch(batch, batch_id, root, k, ("seq",), offer, True)

    return (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
