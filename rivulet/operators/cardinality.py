"""Mergeable distinct counts with HLL sketches.

A sketch summarizes the distinct items of a group in a few kilobytes, is
built with a map-side partial aggregate (so a hot group never gathers its
rows in one task), and merges with other sketches of the same precision:
totals over files, sources, days or weeks come from merging stored
sketches, never from rescanning lines.  Merging sketches of different
precision raises an error instead of returning a silent approximation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.items import sketch_item

# Sketch precision: 2^16 registers, about 0.4% standard error, so estimates
# stay within 2% of the exact count with a wide margin.
DEFAULT_LG_K = 16


def distinct_sketch(df: DataFrame, item: Column | str, by: Sequence[str] = (),
                    lg_k: int = DEFAULT_LG_K, encode: bool = True) -> DataFrame:
    """Per group: ``n_rows`` (all rows) and ``sketch`` of the distinct items.

    With ``encode`` the item is prefixed so that empty strings count (see
    :func:`rivulet.functions.items.sketch_item`); integer items are hashed
    as they are with ``encode=False``.  Null items are not counted.
    """
    value = sketch_item(item) if encode else (F.col(item) if isinstance(item, str) else item)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                               F.hll_sketch_agg(value, lg_k).alias("sketch"))


def estimate(sketch: Column | str) -> Column:
    """Estimated distinct count of a sketch as DOUBLE; 0 for no sketch."""
    s = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.coalesce(F.hll_sketch_estimate(s).cast("double"), F.lit(0.0))


def distinct_estimate(sketches: DataFrame, sketch_col: str = "sketch",
                      out_col: str = "distinct_estimate") -> DataFrame:
    """Add the estimate read from each row's sketch."""
    return sketches.withColumn(out_col, estimate(sketch_col))


def sketch_merge(sketches: DataFrame, by: Sequence[str] = (),
                 sketch_col: str = "sketch") -> DataFrame:
    """Union sketches per group: ``n_sketches`` merged and the merged ``sketch``.

    Fails with ``HLL_UNION_DIFFERENT_LG_K`` if precisions differ.
    """
    return sketches.groupBy(*by).agg(
        F.count(sketch_col).alias("n_sketches"),
        F.hll_union_agg(F.col(sketch_col), False).alias(sketch_col))


_EMPTY_SKETCHES: dict[int, bytes] = {}


def empty_sketch(spark, lg_k: int = DEFAULT_LG_K) -> Column:
    """An empty sketch of precision ``lg_k`` as a literal.

    Its few bytes depend only on ``lg_k``; they are built once per process
    with Spark's own sketch function and then inlined into plans.
    """
    if lg_k not in _EMPTY_SKETCHES:
        row = spark.range(1).agg(
            F.hll_sketch_agg(F.lit(None).cast("string"), lg_k).alias("e")).first()
        _EMPTY_SKETCHES[lg_k] = bytes(row["e"])
    return F.lit(bytearray(_EMPTY_SKETCHES[lg_k]))


def merge_sketches(df: DataFrame, keys: Sequence[str], n_col: str = "n_rows",
                   sketch_col: str = "sketch", rollup: bool = False,
                   lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per group (and overall, with ``rollup``): summed counts, merged sketch.

    Rows without a sketch (an empty file, a day with no lines) take an
    empty sketch of the same precision, so their group keeps its count and
    estimates 0.  Without it, Spark's union aggregate would give a group
    that sees only nulls a default precision that then refuses to merge.
    One aggregation does counts and unions, with map-side partial steps.
    The overall row is there even if ``df`` has no rows.
    """
    filled = df.withColumn(sketch_col, F.coalesce(F.col(sketch_col),
                                                  empty_sketch(df.sparkSession, lg_k)))
    totals = [F.coalesce(F.sum(n_col), F.lit(0)).cast("bigint").alias(n_col),
              F.hll_union_agg(F.col(sketch_col), False).alias(sketch_col)]
    if not rollup:
        return filled.groupBy(*keys).agg(*totals)
    # One added row keeps the total alive on empty input; its own group goes.
    nothing = df.sparkSession.range(1).select(
        *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
        F.lit(0).alias(n_col), empty_sketch(df.sparkSession, lg_k).alias(sketch_col),
        F.lit(True).alias("_added"))
    rows = filled.select(*keys, n_col, sketch_col, F.lit(False).alias("_added")).unionByName(nothing)
    return (rows.rollup("_added", *keys).agg(*totals, F.grouping_id().alias("_level"))
            .where(f"_level in (0, {2 ** (len(keys) + 1) - 1}) and coalesce(not _added, true)")
            .drop("_added", "_level"))


def rollup_sketches(sketches: DataFrame, key: str, n_col: str = "n_rows",
                    sketch_col: str = "sketch") -> DataFrame:
    """Per key and overall (key null): summed row counts and merged sketches."""
    return merge_sketches(sketches, [key], n_col, sketch_col, rollup=True)


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, every row counted."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def feed_distinct_values(rows: DataFrame, source_col: str = "source_id",
                         id_col: str = "seq", value_col: str = "value",
                         lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per source and overall: distinct records and estimated distinct values.

    ``n_rows`` counts distinct ``id_col`` (copies count once, null values
    included); the estimate counts distinct non-null integers.  The total
    row (source null) merges the per-source sketches.
    """
    # Kept apart on purpose: in one aggregation with a distinct count,
    # Spark would group by (source, id) first and build a sketch per record.
    records = rows.select(source_col, id_col).distinct().groupBy(source_col).agg(
        F.count(F.lit(1)).alias("n_rows"))
    sketches = rows.groupBy(source_col).agg(
        F.hll_sketch_agg(F.col(value_col), lg_k).alias("sketch"))
    per_source = records.join(sketches, records[source_col].eqNullSafe(sketches[source_col])
                              ).select(records[source_col], "n_rows", "sketch")
    merged = rollup_sketches(per_source, source_col)
    return merged.select(source_col, "n_rows", estimate("sketch").alias("distinct_estimate"))
