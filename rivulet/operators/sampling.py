"""Reproducible fixed-size samples: the k rows of largest hash priority.

Keeping the ``k`` largest of independent random priorities is a uniform
sample of ``min(k, n)`` rows without replacement.  Because the priority is
a hash of a unique row id, the sample is the same for any partitioning or
split into batches, and samples merge: the sample of a union is the sample
of the union of the samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.hashing import DEFAULT_SALT, priority


# Groups each split's rows are dealt into before the first limit, so that
# copies of one record are spread over this many tasks.
COPY_SALTS = 64


def top_k(df: DataFrame, k: int, priority_col: str = "priority",
          id_col: str = "seq", by: Sequence[str] = (), salts: int = COPY_SALTS) -> DataFrame:
    """The ``k`` rows of largest ``priority_col`` (ties: smaller ``id_col``).

    Rows sharing ``id_col`` (within ``by``) are copies and count once.
    Each split deals its rows round-robin into ``salts`` groups and keeps,
    per group, the rows of the ``k`` best distinct ids (a ``dense_rank``
    filter, planned as a partial ``WindowGroupLimit`` before any shuffle).
    Copies are then collapsed with a map-side partial aggregate, and the
    final top ``k`` is taken from the few survivors.  A record's copies,
    however many, never gather in one task, and the result is exact: a
    record in the overall top ``k`` is in the top ``k`` of every group that
    holds one of its copies.
    """
    if k <= 0:
        return df.limit(0)
    order = [F.desc(priority_col), F.asc(id_col)]
    salted = df.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    per_salt = Window.partitionBy(*by, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_rank", F.dense_rank().over(per_salt))
                 .where(F.col("_rank") <= k).drop("_rank", "_salt")
                 .dropDuplicates([*by, id_col]))
    overall = Window.partitionBy(*by).orderBy(*order)
    return (survivors.withColumn("_rank", F.row_number().over(overall))
            .where(F.col("_rank") <= k).drop("_rank"))


def with_priority(df: DataFrame, id_col: str = "seq", salt: str = DEFAULT_SALT,
                  name: str = "priority") -> DataFrame:
    """Add the sampling priority ``H('<salt>:' + id)`` of each row."""
    return df.withColumn(name, priority(id_col, salt))


def reservoir_sample(records: DataFrame, k: int = 9, id_col: str = "seq",
                     value_col: str = "value", salt: str = DEFAULT_SALT,
                     by: Sequence[str] = ()) -> DataFrame:
    """Uniform sample of ``min(k, n)`` records per group, without replacement.

    Records with a null value are not sampled; any other value (negative or
    out of range included) is.  Records are sampled, not values, so a value
    may appear twice.  Returns ``by..., id, value, priority``.
    """
    offered = records.where(F.col(value_col).isNotNull()).select(
        *by, id_col, value_col, priority(id_col, salt).alias("priority"))
    return top_k(offered, k, "priority", id_col, by)
