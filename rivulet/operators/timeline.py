"""Which sample was current at each place of an order, whatever arrives when.

The running sample of the ``k`` records with the largest priority changes only
when a record enters it, about ``k * ln(n / k)`` times in ``n`` records.  The
records that entered, the *entrants*, are therefore a small table from which
every version of the sample can be built.  The entrants of two sets of records
taken together are entrants of one of the sets, so the table can be kept up to
date with any further records, early or late, without reading the others again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.ranges import range_index
from rivulet.operators.ranges import chunk_of, entry_key, number_records, sample_candidates
from rivulet.session import materialize

# Versions that share a join key; records are compared with this many at most.
VERSIONS_PER_KEY = 32
# About one record in 8 has at least this priority, a 60-bit hash.
TOP_PRIORITY = 7 << 57


def sample_entrants(records: DataFrame, k: int, order_cols: Sequence[str], work_dir: str,
                    known: DataFrame | None = None) -> DataFrame:
    """The records that enter the running sample: ``order_cols..., value, priority``.

    The last of ``order_cols`` identifies a record.  ``known`` holds the entrants
    of earlier calls.  They may lie anywhere in the order, and all but the few
    new records that could enter among them are left out before any shuffle.
    Without them, the records of top priority tell which others could enter.
    """
    order_cols = list(order_cols)
    rows = records.select(*order_cols, "value", "priority")
    if known is not None:
        seen = _with_version(rows, sample_versions(known, k, order_cols), order_cols)
        beats = F.col("threshold").isNull() | (entry_key("priority", order_cols[-1]) < F.col("threshold"))
        rows = seen.where(beats).select(rows.columns).unionByName(known.select(rows.columns))
    else:
        rows = _possible_entrants(rows, k, order_cols)
    placed, _, small = number_records(materialize(rows, f"{work_dir}/possible"), [], order_cols, work_dir)
    candidates = sample_candidates(placed.withColumn("_chunk", chunk_of(F.col("_pos"))), k, [], order_cols[-1],
                             "value", "priority", small)
    key = entry_key("priority", order_cols[-1])
    upto = Window.partitionBy("_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sample = F.slice(F.sort_array(F.concat(
        F.transform("_prev", lambda e: e["key"]), F.collect_list(key).over(upto))), 1, k)
    return candidates.withColumn("_sample", sample).where(
        F.array_contains("_sample", key)).select(rows.columns)


def _possible_entrants(records: DataFrame, k: int, order_cols: Sequence[str]) -> DataFrame:
    """``records`` without most of those that can't enter the sample.

    From the ``k``-th record of top priority on, only such records can enter.
    """
    top, place = F.col("priority") >= TOP_PRIORITY, F.struct(*order_cols)
    full_at = (records.where(top).select(place.alias("place")).distinct().orderBy("place").limit(k)
               .agg(F.when(F.count("*") == k, F.max("place"))).scalar())
    # With fewer than k such records there is no such place, and every record is kept.
    return records.where(top | F.coalesce(place <= full_at, F.lit(True)))


def sample_versions(entrants: DataFrame, k: int, order_cols: Sequence[str]) -> DataFrame:
    """One row per version of the sample: ``bounds``, its values in ascending order, are
    what the records after ``lo`` up to ``hi`` (null: all others) see.  ``threshold`` is
    what a record has to beat to enter, null while the sample is not full."""
    entry = F.struct(entry_key("priority", order_cols[-1]).alias("key"), F.col("value").alias("v"))
    place = F.struct(*order_cols)
    in_order = Window.orderBy(*order_cols)
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sample = F.slice(F.sort_array(F.collect_list(entry).over(upto)), 1, k)
    return entrants.select(
        place.alias("lo"), F.lead(place).over(in_order).alias("hi"), sample.alias("sample"),
        F.floor((F.row_number().over(in_order) - 1) / VERSIONS_PER_KEY).alias("stretch")).select(
        "lo", "hi", "stretch", F.sort_array(F.transform("sample", lambda e: e["v"])).alias("bounds"),
        F.when(F.size("sample") >= k, F.element_at("sample", -1)["key"]).alias("threshold"))


def _with_version(records: DataFrame, versions: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``bounds`` and ``threshold`` of the version that each record sees, null before the first."""
    starts = versions.groupBy("stretch").agg(F.min("lo").alias("lo")).agg(
        F.sort_array(F.collect_list("lo")).alias("starts")).scalar()
    placed = records.withColumn("_at", F.struct(*order_cols)).withColumn("_starts", starts).withColumn(
        "_stretch", F.size(F.filter("_starts", lambda start: start < F.col("_at"))) - 1)
    # The number of versions grows with the logarithm of the records only.
    return placed.join(F.broadcast(versions), (F.col("_stretch") == F.col("stretch")) & (F.col("lo") < F.col("_at"))
                       & (F.col("hi").isNull() | (F.col("_at") <= F.col("hi"))), "left").drop(
        "_at", "_starts", "_stretch", "lo", "hi", "stretch")


def assign_by_version(records: DataFrame, versions: DataFrame, order_cols: Sequence[str],
                      empty_first: bool = False) -> DataFrame:
    """``records`` with the ``bounds`` that each saw and the ``range_idx`` of its value among them."""
    nothing = F.array().cast(versions.schema["bounds"].dataType)
    return (_with_version(records, versions, order_cols).drop("threshold")
            .withColumn("bounds", F.coalesce("bounds", nothing))
            .withColumn("range_idx", range_index("value", "bounds", empty_first)))
