"""Deterministic synthetic data, generated in parallel.

Every field is a hash of the row id, so any row can be generated on any
executor and the output is identical for every partitioning, rerun or
restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.hashing import DEFAULT_SALT, stable_hash

# Upper bound (exclusive) of the random integer source.
RANDOM_INT_BOUND = 10000
# Rows per generated partition.
ROWS_PER_PARTITION = 1_000_000


def random_int(id_col: Column | str, bound: int = RANDOM_INT_BOUND,
               salt: str = DEFAULT_SALT) -> Column:
    """Uniform integer in ``0..bound-1`` for a row id: ``H('value', id) mod bound``."""
    return (stable_hash("value", id_col, salt) % bound).cast("int")


def synthetic_columns(id_col: str = "id", salt: str = DEFAULT_SALT) -> list[Column]:
    """The four generated fields: 0..19, a letter a..y, 0..4 and 0..4.

    The letter draws from 25 of the 26 letters, so ``z`` never appears.
    """
    return [
        (stable_hash("c1", id_col, salt) % 20).cast("int").alias("c1"),
        F.char((F.lit(97) + stable_hash("c2", id_col, salt) % 25).cast("int")).alias("c2"),
        (stable_hash("c3", id_col, salt) % 5).cast("int").alias("c3"),
        (stable_hash("c4", id_col, salt) % 5).cast("int").alias("c4"),
    ]


def _partitions(spark: SparkSession, n: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION), 1)


def synthetic_table(spark: SparkSession, n: int, salt: str = DEFAULT_SALT) -> DataFrame:
    """``id, c1, c2, c3, c4`` for ids ``0..n-1``."""
    ids = spark.range(0, n, 1, _partitions(spark, n))
    return ids.select(F.col("id"), *synthetic_columns("id", salt))


def random_int_rows(spark: SparkSession, n: int, bound: int = RANDOM_INT_BOUND,
                    salt: str = DEFAULT_SALT) -> DataFrame:
    """Batch form of the random integer stream: ``seq, value`` for ``0..n-1``."""
    ids = spark.range(0, n, 1, _partitions(spark, n))
    return ids.select(F.col("id").alias("seq"), random_int("id", bound, salt).alias("value"))
