"""Jobs over SET and GET commands: the last-write key table and lookups.

Commands share one numbering and take effect in that order.  Rows of
``kv_writes`` sharing ``write_seq`` are copies of one write; writes with a
null value are ignored; keys compare byte for byte.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.dates import last_day_start
from rivulet.operators import keyed
from rivulet.session import materialize, new_work_dir
from rivulet.sources.tables import read_table


def writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SET commands as logged, copies included."""
    return read_table(spark, tables_dir, "kv_writes")


def reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GET commands."""
    return read_table(spark, tables_dir, "kv_reads")


def key_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per key: the value and ``write_seq`` of its last write."""
    return keyed.kv_upsert(writes(spark, tables_dir)).select("key", "value", "write_seq")


def kv_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the key table incrementally and return it.

    Writes logged before the last UTC day build the stored table; the last
    day's writes are then merged into it, which gives the same table as
    one pass over all writes.
    """
    work = new_work_dir(spark, "kv-upsert")
    all_writes = writes(spark, tables_dir).select(
        "key", "value", "write_seq", "written_at")
    last_day = last_day_start(all_writes, "written_at")
    earlier = all_writes.where(F.col("written_at") < last_day)
    latest = all_writes.where(F.col("written_at") >= last_day)
    keyed.kv_upsert(earlier).write.mode("overwrite").parquet(f"{work}/table_v1")
    stored = spark.read.parquet(f"{work}/table_v1")
    keyed.kv_merge(stored, latest).write.mode("overwrite").parquet(f"{work}/table_v2")
    return spark.read.parquet(f"{work}/table_v2").select("key", "value", "write_seq")


KV_UPSERT_SQL = """
SELECT key, arg_max(value, write_seq) AS value, max(write_seq) AS write_seq
FROM kv_writes WHERE value IS NOT NULL GROUP BY key
"""


def kv_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every GET answered from the final key table (null when absent)."""
    answered = keyed.kv_lookup(reads(spark, tables_dir).select("read_seq", "key"),
                               key_table(spark, tables_dir))
    return answered.select("read_seq", "key", "value")


KV_LOOKUP_SQL = f"""
SELECT r.read_seq, r.key, u.value
FROM kv_reads r LEFT JOIN ({KV_UPSERT_SQL}) u ON r.key = u.key
"""


def kv_set_get_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every GET answered with the value current at its command number.

    The final key table (one row per key with its last value and
    ``write_seq``) is written as well.
    """
    work = new_work_dir(spark, "kv-set-get")
    key_table(spark, tables_dir).write.mode("overwrite").parquet(f"{work}/key_table")
    answers = keyed.kv_as_of_lookup(writes(spark, tables_dir), reads(spark, tables_dir))
    answers.write.mode("overwrite").parquet(f"{work}/answers")
    return spark.read.parquet(f"{work}/answers").select("read_seq", "key", "value", "found")


KV_SET_GET_JOB_SQL = """
SELECT r.read_seq, r.key, w.value, (w.write_seq IS NOT NULL) AS found
FROM kv_reads r
ASOF LEFT JOIN (SELECT DISTINCT write_seq, key, value FROM kv_writes WHERE value IS NOT NULL) w
  ON r.key = w.key AND r.read_seq > w.write_seq
"""


def kv_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value every key held from which command to which, written as a table.

    It answers what a setting was at any time, and how often it changed.
    """
    return materialize(keyed.kv_history(writes(spark, tables_dir)),
                       f"{new_work_dir(spark, 'kv-history')}/history")


KV_HISTORY_JOB_SQL = """
WITH w AS (SELECT DISTINCT write_seq, key, value FROM kv_writes WHERE value IS NOT NULL),
b AS (SELECT * FROM w
      QUALIFY lag(value) OVER (PARTITION BY key ORDER BY write_seq) IS DISTINCT FROM value)
SELECT key, value, write_seq AS from_seq,
       lead(write_seq) OVER (PARTITION BY key ORDER BY write_seq) AS to_seq
FROM b
"""


def _spelling(key: str) -> F.Column:
    """The key without spaces at both ends, with A-Z in lower case."""
    return F.translate(F.trim(key), ascii_uppercase, ascii_lowercase)


def kv_miss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each GET without a value found none.

    ``reason`` is ``null_key``, ``misspelled`` (an earlier write has the key in another
    spelling, given as ``similar_key``), ``too_early`` (the key is written later) or
    ``never_written``.  A key's first write tells which GETs miss; only those
    look for other spellings.
    """
    sets = writes(spark, tables_dir).where("value is not null")
    first = sets.groupBy("key").agg(F.min("write_seq").alias("first_seq"))
    missed = materialize(reads(spark, tables_dir).select("read_seq", "key").join(first, "key", "left")
                         .where("first_seq is null or first_seq >= read_seq"),
                         f"{new_work_dir(spark, 'kv-misses')}/missed")
    similar = keyed.kv_as_of_lookup(
        sets.select("write_seq", _spelling("key").alias("spelling"), F.col("key").alias("similar_key")),
        missed.where("key is not null").select("read_seq", _spelling("key").alias("spelling")),
        key="spelling", value="similar_key").where("found").select("read_seq", "similar_key")
    reason = (F.when(F.col("key").isNull(), "null_key").when(F.col("similar_key").isNotNull(), "misspelled")
              .when(F.col("first_seq").isNotNull(), "too_early").otherwise("never_written"))
    return missed.join(similar, "read_seq", "left").select("read_seq", "key", reason.alias("reason"), "similar_key")


KV_MISS_JOB_SQL = f"""
WITH w AS (SELECT DISTINCT write_seq, key, translate(trim(key), '{ascii_uppercase}', '{ascii_lowercase}') AS spelling
           FROM kv_writes WHERE value IS NOT NULL),
firsts AS (SELECT key, min(write_seq) AS first_seq FROM w GROUP BY key),
missed AS (SELECT read_seq, r.key, first_seq, translate(trim(r.key), '{ascii_uppercase}', '{ascii_lowercase}') AS spelling
           FROM kv_reads r LEFT JOIN firsts f ON r.key = f.key WHERE first_seq IS NULL OR first_seq >= read_seq)
SELECT m.read_seq, m.key,
       CASE WHEN m.key IS NULL THEN 'null_key' WHEN w.key IS NOT NULL THEN 'misspelled'
            WHEN first_seq IS NOT NULL THEN 'too_early' ELSE 'never_written' END AS reason,
       w.key AS similar_key
FROM missed m ASOF LEFT JOIN w ON m.spelling = w.spelling AND m.read_seq > w.write_seq
"""
