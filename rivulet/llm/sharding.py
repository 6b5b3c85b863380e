"""Cutting a table into shards of nearly equal size that keep groups whole.

Groups (rows with the same key) are atoms.  They are put in the order of a
hash, in up to ``ATOMS`` buckets of whole groups, and this order is cut into
contiguous shards so that the largest shard is as small as possible: a binary
search finds the smallest capacity with which a greedy walk needs no more than
the given number of shards.  Within that capacity, each cut then goes as near as
possible to where shards of equal size would end, so no shard gets only what is
left over.  The driver sees one size and count per bucket and
nothing that grows with the table.

Defined results: a null key is the group of the empty string; an empty table
gives an empty table; with fewer groups than shards some shards stay empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import free_name, stored

ATOMS = 1 << 17


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """Least capacity that holds the ordered atoms in so many contiguous shards."""
    ends = np.cumsum(sizes)
    low, high = int(max(sizes.max(), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if len(cuts(ends, middle, shards)) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Atom after the last one of each shard, filling each up to the capacity.

    Stops once more than ``shards`` are needed.
    """
    found: list[int] = []
    used = 0
    while (not found or found[-1] < len(ends)) and len(found) <= shards:
        found.append(int(np.searchsorted(ends, used + capacity, "right")))
        used = int(ends[found[-1] - 1])
    return found


def even_cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Atom after the last one of each shard, all within the capacity and as even as it allows."""
    before = np.concatenate([[0], ends])
    # From the last shard back: where each has to end at the earliest, or the rest won't fit.
    earliest = [len(ends)]
    while len(earliest) < shards:
        earliest.append(int(np.searchsorted(before, before[earliest[-1]] - capacity, "left")))
    found = [0]
    for number, least in enumerate(reversed(earliest), 1):
        goal = ends[-1] * number / shards
        at = int(np.searchsorted(before, goal, "left"))
        if at and goal - before[at - 1] < before[at] - goal:
            at -= 1
        most = int(np.searchsorted(before, before[found[-1]] + capacity, "right")) - 1
        found.append(min(max(at, least, found[-1]), most))
    return found[1:]


def assign_shards(rows: DataFrame, shards: int, size: str, group: str) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) added last.

    Both names get underscores if taken.
    ``size`` names a column of positive sizes and ``group`` one of 64-bit group
    hashes.  ``rows`` should be narrow: it is stored once.
    """
    bits = ATOMS.bit_length() - 1
    shard_name, slot_name = free_name(rows.columns, "shard"), free_name(rows.columns, "slot")
    atom, part, start, rank = (free_name(rows.columns, n) for n in ("_atom", "_part", "_start", "_rank"))
    placed = stored(rows.withColumn(atom, F.shiftrightunsigned(group, 64 - bits).cast("int"))
                    .withColumn(part, F.spark_partition_id()))
    sums = placed.groupBy(F.col(atom).alias("atom")).agg(F.sum(size).alias("size")).orderBy("atom").toPandas()
    if not len(sums):
        return rows.withColumns({shard_name: F.lit(0), slot_name: F.lit(0).cast("bigint")})
    sizes = sums["size"].to_numpy(np.int64)
    stops = even_cuts(np.cumsum(sizes), smallest_capacity(sizes, shards), shards)
    firsts = [int(sums["atom"][s]) for s in stops[:-1] if s < len(sums)]
    shard = sum((F.when(F.col(atom) >= a, 1).otherwise(0) for a in firsts), F.lit(0))
    placed = placed.withColumn(shard_name, shard.cast("int"))
    # A slot is the rank inside the row's part of the table, after all earlier parts.
    before = Window.partitionBy(shard_name).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(shard_name, part).agg(F.count("*").alias(start))
              .select(shard_name, part, F.coalesce(F.sum(start).over(before), F.lit(0)).alias(start)))
    inside = Window.partitionBy(shard_name, part).orderBy(atom, group)
    return (placed.withColumn(rank, F.row_number().over(inside) - 1)
            .join(starts, [shard_name, part])
            .select(*rows.columns, shard_name, (F.col(start) + F.col(rank)).alias(slot_name)))
