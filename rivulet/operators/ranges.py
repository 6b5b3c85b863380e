"""Classifying values into ranges split by a sample.

The sorted values of a k-record sample are split points that cut the value
line into k + 1 ranges.  :func:`range_assign` uses one fixed set of split
points; :func:`online_range_assign` classifies each record against the
sample of the records before it, as a stream classifier that first
classifies and then learns would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.ranges import range_index
from rivulet.operators.sampling import top_k
from rivulet.session import materialize, new_work_dir

# Most rows of sample versions (or group statistics) that are shipped to
# every executor; beyond this the join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 1_000_000


def range_boundaries(sample: DataFrame, value_col: str = "value") -> DataFrame:
    """One row: ``bounds`` (sampled values ascending, duplicates kept) and
    ``n_bounds``.  An empty sample gives an empty list and 0."""
    bounds = sample.agg(F.sort_array(F.collect_list(value_col)).alias("bounds"))
    return bounds.select("bounds", F.size("bounds").cast("int").alias("n_bounds"))


def range_assign(records: DataFrame, bounds: DataFrame, value_col: str = "value",
                 empty_first: bool = True, out_col: str = "range_idx") -> DataFrame:
    """Add the range index of every record among fixed split points.

    ``bounds`` is the one-row output of :func:`range_boundaries`.  It is
    read as a scalar subquery, evaluated once and inlined into the
    projection, so the records are neither joined nor shuffled.
    """
    split_points = bounds.select("bounds").scalar()
    return (records.withColumn("_bounds", split_points)
            .withColumn(out_col, range_index(value_col, "_bounds", empty_first))
            .drop("_bounds"))


def export_sorted_ranges(records: DataFrame, bounds: DataFrame, path: str, value_col: str = "value",
                         id_col: str = "seq", work_dir: str | None = None) -> DataFrame:
    """Write the records of each range, in order, to a folder of its own.

    ``records`` are distinct and have a value.  The folder of range ``i`` is
    ``path/range_idx=i``; its files, taken by name, hold the range's records by
    value, then id.  ``position`` counts all records from 1 on without a gap, so
    the folders read in turn give the whole table in order.  Records are cut into
    even parts along this order, whatever the ranges or repeated values look like.
    """
    work = work_dir or new_work_dir(records.sparkSession, "sorted-ranges")
    placed, _, _ = number_records(records.select(id_col, value_col), [], [value_col, id_col], work)
    ranged = range_assign(placed, bounds, value_col).withColumn("position", F.col("_pos") + 1).drop("_pos")
    (ranged.repartitionByRange("position").sortWithinPartitions("range_idx", "position")
     .write.mode("overwrite").partitionBy("range_idx").parquet(path))
    return records.sparkSession.read.schema(ranged.schema).parquet(path)


def range_counts(assigned: DataFrame, bounds: DataFrame, value_col: str = "value",
                 idx_col: str = "range_idx") -> DataFrame:
    """Records per range, listing every range ``0..n_bounds`` even if empty.

    With no split points the only range is -1.  Records with a null value
    or index are left out.
    """
    ranges = bounds.select(F.explode(
        F.when(F.col("n_bounds") == 0, F.array(F.lit(-1)))
        .otherwise(F.sequence(F.lit(0), F.col("n_bounds")))).alias("_idx")).select(
        F.col("_idx").cast("int").alias(idx_col))
    counts = (assigned.where(F.col(value_col).isNotNull() & F.col(idx_col).isNotNull())
              .groupBy(idx_col).agg(F.count(F.lit(1)).alias("n_rows")))
    return (ranges.join(counts, idx_col, "left")
            .select(idx_col, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def bounds_report(df: DataFrame, bounds_col: str = "bounds") -> DataFrame:
    """Add ``sample_size`` and ``bounds_text`` (split points joined by spaces)."""
    return (df.withColumn("sample_size", F.size(bounds_col).cast("int"))
            .withColumn("bounds_text", F.array_join(
                F.transform(bounds_col, lambda b: b.cast("string")), " ")))


def chunk_of(pos: Column) -> Column:
    """Chunk of the record at a place from 0 on: each chunk holds twice the
    records of the one before it."""
    return (F.floor(F.log2(pos + 1)) + 1).cast("int")


def number_records(records: DataFrame, by: Sequence[str], order_cols: Sequence[str],
              work_dir: str) -> tuple[DataFrame, int, bool]:
    """Add ``_pos``, the place of each record in its group, from 0 on.

    The records are written once in order, cut into even ranges whatever the
    order key looks like.  How many records of a group each range holds then
    gives all places.  Also returns the last chunk of the largest group, and
    whether the table of ranges is small enough to broadcast.
    """
    ordered = materialize(
        records.repartitionByRange(*by, *order_cols).sortWithinPartitions(*by, *order_cols)
        .withColumn("_row", F.monotonically_increasing_id()), f"{work_dir}/ordered")
    # The upper bits of such an id are the number of the range, the lower 33 count its records.
    ordered = ordered.withColumn("_part", F.shiftright("_row", 33))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = materialize(
        ordered.groupBy(*by, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))), f"{work_dir}/ranges")
    n_ranges, last_chunk = ranges.agg(
        F.count("*"), F.max(chunk_of(F.col("_before") + F.col("_n") - 1))).first()
    small = n_ranges <= BROADCAST_ROW_LIMIT // 64
    placed = (_join_groups(ordered, ranges, [*by, "_part"], broadcast_right=small)
              .withColumn("_pos", F.col("_row") - F.col("_first") + F.col("_before"))
              .drop("_row", "_part", "_first", "_n", "_before"))
    return placed, last_chunk or 1, small


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 broadcast_right: bool = False) -> DataFrame:
    """Inner join on ``keys`` where null equals null (a null group is a group)."""
    other = right.select(*[F.col(c).alias(f"_rk_{c}") for c in keys],
                         *[c for c in right.columns if c not in keys])
    if broadcast_right:
        other = F.broadcast(other)
    cond = [left[c].eqNullSafe(other[f"_rk_{c}"]) for c in keys]
    return left.join(other, cond).drop(*[f"_rk_{c}" for c in keys])


def entry_key(priority_col: str, id_col: str) -> Column:
    """Sorts sample entries ascending from best: priority descending, then the
    smaller id, the same rule as the top-k."""
    return F.struct((-F.col(priority_col)).alias("np"), F.col(id_col).alias("id"))


def sample_candidates(offered: DataFrame, k: int, by: Sequence[str], id_col: str, value_col: str,
                priority_col: str, small: bool) -> DataFrame:
    """The few records that may enter the running sample.

    ``offered`` has the place (``_pos``) and chunk (``_chunk``) of each record.
    A candidate beats the top ``k`` of all earlier chunks (``_prev``, if full).
    """
    rank_key = entry_key(priority_col, id_col)
    entry = F.struct(rank_key.alias("key"), F.col(value_col).alias("v"))
    # Top k of every chunk, then for every chunk the top k of all earlier ones.
    chunk_top = top_k(offered, k, priority_col, id_col, by=[*by, "_chunk"])
    earlier = Window.partitionBy(*by).orderBy("_chunk").rangeBetween(
        Window.unboundedPreceding, -1)
    thresholds = (chunk_top.groupBy(*by, "_chunk").agg(F.collect_list(entry).alias("_top"))
                  .withColumn("_prev", F.slice(F.sort_array(F.flatten(
                      F.collect_list("_top").over(earlier))), 1, k))
                  .withColumn("_thr", F.when(F.size("_prev") >= k,
                                             F.element_at("_prev", k)["key"]))
                  .select(*by, "_chunk", "_prev", "_thr"))

    # Rows that may enter the sample: above their chunk's threshold.
    # At most 64 chunks per group: broadcast only when the group count is small.
    return (_join_groups(offered, thresholds, [*by, "_chunk"], broadcast_right=small)
            .where(F.col("_thr").isNull() | (rank_key < F.col("_thr")))
            .dropDuplicates([*by, id_col]))


def online_range_assign(rows: DataFrame, k: int = 9,
                        order_cols: Sequence[str] = ("seq",),
                        value_col: str = "value", priority_col: str = "priority",
                        by: Sequence[str] = (), offer: Column | None = None,
                        prior: DataFrame | None = None, empty_first: bool = False,
                        work_dir: str | None = None) -> DataFrame:
    """Classify each record against the sample of the records before it.

    Records are ordered by ``order_cols`` (the last one identifies a record;
    rows sharing it are copies and yield one output row).  A record's sample
    is the ``k`` earlier records of its ``by`` group, among those ``offer``
    accepts (default: non-null value), with the largest priority (ties: the
    earlier record).  ``prior`` holds saved sample rows that precede every
    record, so a job can resume without rescanning history.

    Returns ``by..., order_cols..., value, bounds, range_idx`` where
    ``bounds`` are the sample values the record saw, ascending.

    How it avoids a serial pass: the sample changes only when a record
    beats the k-th best priority before it, about ``k * ln(n / k)`` times.
    Records are cut into chunks of doubling size along the order; each
    chunk's top k is found where the data lies (a partial window limit),
    and the top k of all earlier chunks is a threshold that only the few
    rows that may enter the sample pass.  Running samples over those
    candidates give sample versions, each valid until the next candidate;
    records then find their version through an equi-join on group and
    chunk, with the versions broadcast when their count allows.  Only
    candidates and versions move between executors besides the shuffles
    that drop copies and put the records in order.
    """
    spark = rows.sparkSession
    order_cols, by = list(order_cols), list(by)
    id_col = order_cols[-1]
    work = work_dir or new_work_dir(spark, "online-ranges")
    offer_col = F.col(value_col).isNotNull() if offer is None else offer

    records = rows.select(*by, *order_cols, value_col, priority_col,
                          offer_col.alias("_offer")).dropDuplicates([*by, id_col])
    placed, last_chunk, small = number_records(records, by, order_cols, work)
    chunked = placed.withColumn("_chunk", chunk_of(F.col("_pos")))

    entry = F.struct(entry_key(priority_col, id_col).alias("key"), F.col(value_col).alias("v"))
    offered = chunked.where("_offer").select(*by, id_col, value_col, priority_col,
                                            "_pos", "_chunk")
    if prior is not None:
        latest_first = Window.partitionBy(*by).orderBy(*[F.desc(c) for c in order_cols])
        offered = offered.unionByName(prior.select(
            *by, id_col, value_col, priority_col,
            (-F.row_number().over(latest_first)).cast("bigint").alias("_pos"),
            F.lit(0).alias("_chunk")))
    candidates = sample_candidates(offered, k, by, id_col, value_col, priority_col, small)
    within = Window.partitionBy(*by, "_chunk").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    following = Window.partitionBy(*by).orderBy("_pos")
    versions = (candidates
                .withColumn("_sample", F.slice(F.sort_array(F.concat(
                    "_prev", F.collect_list(entry).over(within))), 1, k))
                .select(*by, F.col("_pos").alias("_lo"),
                        F.lead("_pos").over(following).alias("_hi"),
                        F.col("_chunk").alias("_c0"),
                        F.lead("_chunk").over(following).alias("_c1"),
                        F.sort_array(F.transform("_sample", lambda e: e["v"])).alias("_bounds")))
    # A version covers the chunks from its own to the next version's.
    versions = versions.select(
        *by, "_lo", "_hi", "_bounds",
        F.explode(F.sequence("_c0", F.coalesce("_c1", F.lit(last_chunk)))).alias("_chunk"))
    versions = materialize(versions, f"{work}/versions")
    if versions.count() <= BROADCAST_ROW_LIMIT:
        versions = F.broadcast(versions)

    r, v = chunked.alias("r"), versions.alias("v")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"v.{c}")) for c in by]
    cond += [F.col("r._chunk") == F.col("v._chunk"), F.col("v._lo") < F.col("r._pos"),
             F.col("v._hi").isNull() | (F.col("r._pos") <= F.col("v._hi"))]
    out = r.join(v, cond, "left").select(
        *[F.col(f"r.{c}") for c in by], *[F.col(f"r.{c}") for c in order_cols],
        F.col(f"r.{value_col}"),
        F.coalesce(F.col("v._bounds"), F.array().cast(
            T.ArrayType(rows.schema[value_col].dataType))).alias("bounds"))
    return out.withColumn("range_idx", range_index(value_col, "bounds", empty_first))
