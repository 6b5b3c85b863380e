"""Row-by-row transforms of the feed and the two-input flat map."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Token that the sampler emits for every record it consumes.
SENTINEL = -1


def map_add_constant(df: DataFrame, constant: int = 2, value_col: str = "value") -> DataFrame:
    """``value + constant`` in 64-bit arithmetic; a null value stays null."""
    return df.withColumn(value_col, F.col(value_col).cast("bigint") + F.lit(constant))


def sentinel_filter(df: DataFrame, value_col: str = "value",
                    sentinel: int = SENTINEL) -> DataFrame:
    """Drop rows whose value is the sentinel; null is not the sentinel."""
    return df.where(~F.col(value_col).eqNullSafe(F.lit(sentinel)))


def sentinel_project(df: DataFrame, value_col: str = "value",
                     sentinel: int = SENTINEL) -> DataFrame:
    """Replace every value (null included) with the sentinel token."""
    return df.withColumn(value_col, F.lit(sentinel).cast("int"))


def co_flat_map(left: DataFrame, right: DataFrame,
                left_fn: Callable[[DataFrame], DataFrame],
                right_fn: Callable[[DataFrame], DataFrame],
                side_col: str = "side") -> DataFrame:
    """Apply one function to each input and merge the outputs as one bag.

    Each function maps a DataFrame to a DataFrame of the same columns and
    may emit zero or more rows per input row (use ``explode``).  The output
    tags each row with the input it came from; nothing orders the sides.
    Works on batch and streaming DataFrames alike.
    """
    tagged_left = left_fn(left).withColumn(side_col, F.lit("left"))
    tagged_right = right_fn(right).withColumn(side_col, F.lit("right"))
    out = tagged_left.unionByName(tagged_right)
    return out.select(side_col, *[c for c in out.columns if c != side_col])
