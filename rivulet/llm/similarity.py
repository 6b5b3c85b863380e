"""Joining near-duplicate texts in the metric space of Jaccard distances.

A text is the set of its word shingles.  Two texts link if the Jaccard
similarity of their sets is at least ``percent`` / 100, that is, if their
distance is within a radius.  Jaccard distance is a metric, which
:func:`link_region` uses to join a region: its most central member becomes the
pivot, every member's distance to the pivot is computed, and the members fall
into rings one radius wide.  By the triangle inequality a member links only
within its ring and the adjacent part of the next, so boundary members are
replicated there and each ring is joined in turn in the same way.

Unrelated texts are all at distance 1 from each other, so no pivot tells them
apart.  Regions therefore come from a sketch: the ``SKETCH`` smallest shingle
hashes of each set.  Two linked sets have at least ``COMMON`` sketch entries
in common (the chance of fewer is below 1e-11 a pair at similarity 0.8, and
nil for sets of up to 0.8 * (SKETCH - 1) shingles).  So a set needs that many entries found
elsewhere to have any link, and its rarest such entries are enough to meet
every partner.  Of all sets that hold an entry, the one with the most widely
shared sketch is the entry's pivot, and the sets that meet a pivot are its
region.  Each region is joined exactly, over whole sets.

Links are returned as a spanning set: enough to connect whatever is
connected, never all pairs of a group.  Equal sets are joined once.

Defined results: a text without words (or null) has no shingles and is alone;
a text of fewer words than a shingle has its whole sequence as one shingle;
repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import words as W
from rivulet.llm.components import connect
from rivulet.llm.storage import free_name, stored

WIDTH = 5
PERCENT = 80
SKETCH = 64
COMMON = 26
#: Shingles of a region that one task holds; a larger region is joined block by block.
REGION_SHINGLES = 2_000_000


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    w = W.find_words(column)
    hashes, rows = W.shingles(w, width)
    short = (w.counts > 0) & (w.counts < width)
    full = np.where(short, 0, np.maximum(w.counts - width + 1, 0))
    ends = np.cumsum(full)
    sets = [np.unique(hashes[e - n:e]) for e, n in zip(ends.tolist(), full.tolist())]
    for i in range(int(ends[-1]) if len(ends) else 0, len(hashes)):
        sets[rows[i]] = hashes[i:i + 1]
    return sets


def _set_id(values: np.ndarray) -> int:
    """A 64-bit fingerprint of a set."""
    total = W.mix(values + np.uint64(len(values))).sum(dtype=np.uint64)
    return int(W.mix(np.array([total]))[0].astype(np.int64))


def sketch(documents: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Set size, fingerprint and sketch of every document, without its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.blocks(batches, text):
            sets = shingle_sets(batch.column(text), width)
            yield pa.RecordBatch.from_arrays([
                batch.column(key),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) for s in sets], pa.int64()),
                pa.array([s[:SKETCH].astype(np.int64) for s in sets], pa.list_(pa.int64())),
            ], ["doc", "size", "set", "entries"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"doc {kind}, size long, set long, entries array<long>")


def regions(sets: DataFrame) -> DataFrame:
    """Which sets (``set``) to join around which pivot (``pivot``).

    ``sets`` has one row per distinct set with its size and sketch entries.
    """
    entries = sets.select("set", "size", F.size("entries").alias("kept"), F.explode("entries").alias("entry"))
    shared = entries.groupBy("entry").agg(F.count("*").alias("sets")).where("sets > 1")
    # Fewer shingles than this: all partners' sketches hold their whole sets.
    whole = SKETCH * PERCENT // 100
    need = F.when(F.col("size") < whole, F.ceil(F.col("size") * PERCENT / 100)).otherwise(COMMON)
    likely = (entries.join(shared, "entry").groupBy("set")
              .agg(F.first("size").alias("size"),
                   F.array_sort(F.collect_list(F.struct("sets", "entry"))).alias("found"))
              .withColumn("surplus", (F.size("found") - need + 1).cast("int"))
              .where("surplus > 0")
              .select("set", "size",
                      F.aggregate("found", F.lit(0.0), lambda s, e: s + F.log2(e["sets"])).alias("weight"),
                      F.explode(F.slice("found", F.lit(1), F.col("surplus"))["entry"]).alias("entry")))
    likely = stored(likely)
    pivots = (likely.groupBy("entry")
              .agg(F.max(F.struct("weight", "set"))["set"].alias("pivot"), F.count("*").alias("sets"))
              .where("sets > 1").select("entry", "pivot"))
    return likely.join(pivots, "entry").select("pivot", "set", "size").distinct()


def link_region(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``sets``, found exactly.

    Returns index pairs, at most one fewer than there are sets.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    distinct, number, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    central = np.bincount(owner, uses[number], minlength=len(sets)) / sizes
    shared = uses[number] > 1
    number, owner = number[shared], owner[shared]
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    marks = np.zeros(len(distinct), bool)
    group = np.arange(len(sets))
    radius = 1 - percent / 100
    links: list[tuple[int, int]] = []

    # A part is joined by finding all links of its homes, to each other and to guests.
    parts = [(np.arange(len(sets)), np.empty(0, np.int64))]
    while parts:
        homes, guests = parts.pop()
        members = np.concatenate([homes, guests])
        if not len(homes) or (group[members] == group[members[0]]).all():
            continue
        pivot = homes[np.argmax(central[homes])]
        mine = number[bounds[pivot]:bounds[pivot + 1]]
        marks[mine] = True
        common = _marked_counts(marks, number, bounds, members)
        marks[mine] = False
        union = sizes[pivot] + sizes[members] - common
        for other in members[100 * common >= percent * union]:
            if group[other] != group[pivot]:
                links.append((int(pivot), int(other)))
                group[group == group[other]] = group[pivot]
        distance = 1 - common / union
        ring = np.floor(distance / radius).astype(int)
        at_home = np.arange(len(members)) < len(homes)
        rest = at_home & (members != pivot)
        for r in np.unique(ring[rest]):
            home = rest & (ring == r)
            low, high = distance[home].min() - radius - 1e-9, distance[home].max() + radius + 1e-9
            near = (distance >= low) & (distance <= high) & (members != pivot)
            parts.append((members[home], members[near & ((rest & (ring < r)) | ~at_home)]))
    return links


def _marked_counts(marks: np.ndarray, number: np.ndarray, bounds: np.ndarray,
                   members: np.ndarray) -> np.ndarray:
    """How many of each member's shingles are marked."""
    lengths = bounds[members + 1] - bounds[members]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1]) + np.repeat(bounds[members] - ends + lengths, lengths)
    total = np.zeros(len(at) + 1, np.int64)
    np.cumsum(marks[number[at]], out=total[1:])
    return total[ends] - total[ends - lengths]


def link(documents: DataFrame, sketched: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints of different sets."""
    sets = stored(sketched.where("size > 0").groupBy("set").agg(
        F.min("doc").alias("doc"), F.first("size").alias("size"), F.first("entries").alias("entries")))
    met = stored(regions(sets))
    wanted = met.select("set").distinct().join(sets.select("set", "doc"), "set")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.blocks(batches, text):
            found = shingle_sets(batch.column(text), width)
            yield pa.RecordBatch.from_arrays([
                pa.array([_set_id(s) for s in found], pa.int64()),
                pa.array([s.tobytes() for s in found], pa.binary())], ["set", "shingles"])

    whole = stored(documents.select(F.col(key).alias("doc"), text)
                   .join(wanted.select(F.col("doc").alias("wanted")), F.expr("doc <=> wanted"), "left_semi")
                   .select(text).mapInArrow(read, "set long, shingles binary"))
    # Block numbers split regions that are too large for one task; each pair
    # of blocks is then a task of its own.
    blocks = met.groupBy("pivot").agg(F.ceil(F.sum("size") / REGION_SHINGLES).cast("int").alias("blocks"))
    tasks = (met.join(blocks, "pivot")
             .withColumn("own", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("pivot", "set", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def join(region: pa.Table) -> pa.Table:
        ids, first = np.unique(region["set"].to_numpy(), return_index=True)
        sets = [np.frombuffer(region["shingles"][i].as_buffer(), np.uint64) for i in first.tolist()]
        pairs = np.array(link_region(sets), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return (tasks.join(whole, "set").groupBy("pivot", "i", "j")
            .applyInArrow(join, "a long, b long"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    width: int = WIDTH) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    The component is named by the smallest key that links lead to.
    """
    sketched = stored(sketch(documents, key, text, width))
    groups = connect(link(documents, sketched, key, text, width))
    placed = (sketched.where("size > 0").groupBy("set").agg(F.min("doc").alias("first"))
              .join(groups, F.col("set") == groups["node"], "left")
              .select("set", "first", F.coalesce("component", "set").alias("component")))
    named = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = placed.join(named, "component").select("set", "component_id")
    return (sketched.drop("entries").withColumn("set", F.when(F.col("size") > 0, F.col("set")))
            .join(by_set, "set", "left")
            .select(F.col("doc").alias(key), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "doc").alias("component_id")))


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with only the first member of every group of near duplicates.

    Rows are told apart by key and text, so texts that share a key are judged
    each on its own, and of repeated rows one stays.
    """
    row = free_name(documents.columns, "row")
    named = documents.withColumn(row, F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    groups = stored(near_duplicates(named.select(row, text), row, text))
    first = F.col(row) == F.col("component_id")
    repeated = stored(groups.where(first).groupBy(row).count().where("count > 1").select(row))
    dropped = groups.where(~first).select(row)
    if repeated.isEmpty():
        return named.join(dropped, row, "left_anti").select(documents.columns)
    once = named.join(repeated, row, "left_semi").dropDuplicates([row])
    return (named.join(dropped.union(repeated), row, "left_anti").select(documents.columns)
            .union(once.select(documents.columns)))
