"""Streams of SET and GET commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import keyed
from rivulet.session import list_children, materialize, path_exists
from rivulet.streaming.batches import write_batch

# Tables of one level that are merged into one of the next level.
FAN_IN = 8
# Most-read keys of a batch that are answered from a broadcast table.
HOT_KEYS = 1000


def _change_table(root: str, level: int, turn: int) -> str:
    return f"{root}/level={level}/table={turn % FAN_IN}"


def kv_upsert_stream(writes: DataFrame, changes_root: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Maintain the last-write key table while SET commands stream in.

    Spark's state store keeps, per key, the write with the largest
    ``write_seq`` seen so far (checkpointed, so a restart resumes it), and
    every batch writes the current rows of the keys it touched.  A write
    arriving after one with a larger ``write_seq`` changes nothing; a
    replayed batch rewrites the same rows.

    Each level has ``FAN_IN`` tables that are written in turn.  When the last
    of them is full, all are merged into one table of the next level, so their
    places are free again: the number of stored tables grows only with the
    logarithm of the number of batches.
    """
    table = keyed.kv_upsert(writes)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_change_table(changes_root, 0, batch_id))
        level, turn = 0, batch_id + 1
        while turn % FAN_IN == 0:
            full = batch.sparkSession.read.schema(batch.schema).parquet(
                *[_change_table(changes_root, level, i) for i in range(FAN_IN)])
            level, turn = level + 1, turn // FAN_IN
            keyed.kv_upsert(full).write.mode("overwrite").parquet(_change_table(changes_root, level, turn - 1))

    return (table.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stored_changes(spark: SparkSession, changes_root: str) -> list[str]:
    """The finished tables of all levels."""
    tables = [f"{changes_root}/{level}/{table}" for level in list_children(spark, changes_root)
              for table in list_children(spark, f"{changes_root}/{level}")]
    return [table for table in tables if path_exists(spark, f"{table}/_SUCCESS")]


def current_key_table(spark: SparkSession, changes_root: str) -> DataFrame:
    """The key table as of the last finished batch: one row per key.

    A merged table may still be there next to the ones it was made from; the
    last write of a key wins wherever it is stored.
    """
    return keyed.kv_upsert(spark.read.parquet(*stored_changes(spark, changes_root))).select(
        "key", "value", "write_seq")


def bucketed_key_table(table: DataFrame, path: str, name: str,
                       buckets: int | None = None) -> DataFrame:
    """Store a key table bucketed and sorted by key, as table ``name`` at ``path``.

    A stream-static join against a table too large to broadcast would
    shuffle the whole table again for every micro-batch.  Read bucket by
    bucket, the table needs no shuffle; only each batch's reads are
    hash-partitioned to the same number of buckets.  The bucket count
    defaults to the session's shuffle partitions.
    """
    spark = table.sparkSession
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (table.write.mode("overwrite").bucketBy(count, "key").sortBy("key")
     .option("path", path).saveAsTable(name))
    return spark.table(name)


def kv_lookup_stream(reads: DataFrame, table: DataFrame, root: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Answer streaming GETs against a key table fixed before the start.

    The most-read keys of each batch are looked up once and their values sent to
    all tasks, so reads of a hot key stay where they are.  Only the reads of other
    keys, each a small part of the batch, are shuffled to the key table.  Answers
    go to ``root/out`` by batch.
    """
    def answer(batch: DataFrame, batch_id: int) -> None:
        asked = batch.select("read_seq", "key")
        often = (asked.where(F.col("key").isNotNull()).groupBy("key").agg(F.count("*").alias("n"))
                 .orderBy(F.desc("n"), "key").limit(HOT_KEYS).select("key"))
        # Two folders take turns, so scratch tables don't pile up.
        hot = F.broadcast(materialize(keyed.kv_lookup(often, table), f"{root}/hot/{batch_id % 2}"))
        others = asked.join(hot, "key", "left_anti")
        answers = (asked.join(hot, "key")
                   .unionByName(keyed.kv_lookup(others.where(F.col("key").isNotNull()), table))
                   .unionByName(others.where(F.col("key").isNull()).withColumn("value", F.lit(None).cast("string"))))
        write_batch(answers.select("read_seq", "key", "value"), f"{root}/out", batch_id)

    return (reads.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
