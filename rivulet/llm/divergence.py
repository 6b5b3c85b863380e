"""How far the word use of each source of a corpus is from that of the others.

Every language keeps the terms that enough of its documents hold.  A group (a
source in a language) gives each of them a share in billionths, with one
occurrence added to every term; how much a share ``p`` differs from another one,
``q``, is ``(p - q)^2 / q``, rounded down.

Groups are compared through bitmaps of count levels.  Terms are numbered by
frequency and cut into blocks of 64, and a level, the terms that a group holds
equally often, is one bitmap in each block that it reaches.  The bits that two
levels of different groups share count the terms of one joint cell, and a cell
is worth its terms times one difference.  Terms that a group lacks have no
bitmap: their cells are what the other cells leave of each level and of the
vocabulary.  So work grows with the levels of a block, not with the occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm import words as W
from rivulet.llm.storage import stored

#: Bytes of ``[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]``.
_LETTERS = np.array([bytes([b]).isalpha() or b >= 0x80 for b in range(256)])
BLOCK_BYTES = 1 << 24
_GROUP = ["lang", "source"]


def _count_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of every term in each group of a block of texts."""
    lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    # A line end after each text keeps the terms of neighbours apart.
    data, offsets = W.text_bytes(pc.binary_join_element_wise(
        batch.column(2).cast(pa.large_string()), pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())))
    inside = W.marked(data, _LETTERS)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[::2], edges[1::2]
    ends = np.concatenate([[0], np.cumsum(end - start)])
    terms = pa.Array.from_buffers(pa.large_string(), len(start), [
        None, pa.py_buffer(ends), pa.py_buffer(W.LOWER[data[inside]])]).dictionary_encode()
    size = max(1, len(terms.dictionary))
    # One entry per document and term, then one per group and term.
    held, n = np.unique((np.searchsorted(offsets, start, "right") - 1) * size + terms.indices.to_numpy(),
                        return_counts=True)
    key = group[held // size] * size + held % size
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    of = key[first] // size
    return pa.RecordBatch.from_arrays([
        lang.dictionary.take(pa.array(of // len(source.dictionary))),
        source.dictionary.take(pa.array(of % len(source.dictionary))),
        terms.dictionary.take(pa.array(key[first] % size)).cast(pa.string()),
        pa.array(np.add.reduceat(n, first) if len(first) else n), pa.array(np.diff(first, append=len(key)))],
        ["lang", "source", "term", "n", "docs"])


def count_terms(documents: DataFrame, min_docs: int) -> DataFrame:
    """Terms that ``min_docs`` documents of their language hold: ``lang, term, n, id, groups``.

    ``groups`` lists the sources that hold the term and how often.  Ids rise as
    ``n`` falls.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.blocks(batches, "text", BLOCK_BYTES):
            yield _count_block(batch)

    counts = documents.select(*_GROUP, "text").mapInArrow(
        run, "lang string, source string, term string, n long, docs long")
    terms = (counts.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
             .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
                                          F.collect_list(F.struct("source", "n")).alias("groups"))
             .where(F.col("docs") >= min_docs).drop("docs"))
    return stored(terms.repartitionByRange("lang", F.desc("n"), "term").sortWithinPartitions("lang", F.desc("n"), "term")
                  .withColumn("id", F.monotonically_increasing_id()))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The share of a term in billionths, from 1 on."""
    whole = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")
    return F.call_function("div", whole, F.greatest(total + terms, F.lit(1)).cast("decimal(19,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _levels(held: DataFrame) -> DataFrame:
    """One bitmap for every block of terms, source and count: ``lang, block, source, n, bits``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("id") % 64).cast("int"))
    return held.groupBy("lang", F.shiftright("id", 6).alias("block"), "source", "n").agg(F.bit_or(bit).alias("bits"))


def _joint_cells(levels: DataFrame, groups: DataFrame) -> DataFrame:
    """How many terms one source holds ``n`` times and another one ``m`` times, zero included.

    One row per cell: ``lang, source, item, n, m, terms``, for all pairs of
    ``source`` and ``item`` in both orders.
    """
    def cells(df: DataFrame, *entries: tuple[object, object, object, object, Column]) -> DataFrame:
        names = ("source", "item", "n", "m", "terms")
        rows = [F.struct(*[(v if isinstance(v, Column) else F.lit(v).cast("long") if isinstance(v, int) else F.col(v))
                           .alias(name) for name, v in zip(names, entry)]) for entry in entries]
        return df.select("lang", F.explode(F.array(*rows)).alias("cell")).select("lang", "cell.*")

    a = levels.withColumnsRenamed({"source": "a", "n": "n_a", "bits": "bits_a"})
    b = levels.withColumnsRenamed({"source": "b", "n": "n_b", "bits": "bits_b"})
    terms = F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b"))).cast("long")
    shared = (a.join(b, ["lang", "block"]).where("a < b").withColumn("terms", terms).where("terms > 0")
              .groupBy("lang", "a", "b", "n_a", "n_b").agg(F.sum("terms").alias("terms")))
    sizes = levels.groupBy("lang", F.col("source").alias("a"), "n").agg(F.sum(F.bit_count("bits")).alias("terms"))
    pairs = (groups.select("lang", F.col("source").alias("a"), "vocabulary")
             .join(groups.select("lang", F.col("source").alias("b")), "lang").where("a != b"))
    level = sizes.join(pairs.select("lang", "a", "b"), ["lang", "a"])
    more, less = F.col("terms"), -F.col("terms")
    # What is shared is taken out of the cells of terms that one or both lack.
    found = cells(pairs, ("a", "b", 0, 0, F.col("vocabulary")))
    for part in (cells(level, ("a", "b", "n", 0, more), ("a", "b", 0, 0, less),
                       ("b", "a", 0, "n", more), ("b", "a", 0, 0, less)),
                 cells(shared, ("a", "b", "n_a", "n_b", more), ("a", "b", "n_a", 0, less),
                       ("a", "b", 0, "n_b", less), ("a", "b", 0, 0, more),
                       ("b", "a", "n_b", "n_a", more), ("b", "a", "n_b", 0, less),
                       ("b", "a", 0, "n_a", less), ("b", "a", 0, 0, more))):
        found = found.unionByName(part)
    return found.groupBy("lang", "source", "item", "n", "m").agg(F.sum("terms").alias("terms")).where("terms > 0")


def audit_sources(documents: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Differences between the sources of each language: ``lang, source, part, item, value, rank``.

    ``documents`` has ``lang``, ``source`` and ``text``; null counts as empty.
    Part ``pair`` compares a source with each other one of its language, summed
    over all terms (0 if no term is kept).  Part ``term`` has the ``top_terms``
    terms that stand out most in the source against the whole language.  Ranks
    start at 1 in each part, from the largest value on; ties go by ``item``.
    An empty table gives an empty one.
    """
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*_GROUP, "text")])
    terms = count_terms(documents, min_docs)
    held = terms.select("lang", "term", "id", F.col("n").alias("n_lang"), F.explode("groups").alias("g")).select(
        "lang", "term", "id", "n_lang", "g.*")
    groups = stored(
        documents.select(_GROUP).distinct()
        .join(held.groupBy(_GROUP).agg(F.sum("n").alias("total")), _GROUP, "left")
        .join(terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("n").alias("lang_total")), "lang", "left")
        .fillna(0, ["total", "vocabulary", "lang_total"]))

    cells = _joint_cells(_levels(held), groups)
    p = _share(F.col("n"), F.col("total"), F.col("vocabulary"))
    q = _share(F.col("m"), F.col("other_total"), F.col("vocabulary"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("other_total"))
    # Without terms there are no cells, but the pairs are still listed.
    pairs = (groups.select(*_GROUP).join(other.select("lang", "item"), "lang").where("source != item").join(
        cells.join(groups, _GROUP).join(other, ["lang", "item"])
        .groupBy(*_GROUP, "item").agg(F.sum(F.col("terms") * _difference(p, q)).alias("value")),
        [*_GROUP, "item"], "left").select(*_GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    q = _share(F.col("n_lang"), F.col("lang_total"), F.col("vocabulary"))
    standing_out = (held.join(groups, _GROUP).withColumn("p", p).withColumn("q", q).where("p > q")
                    .select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
                            _difference(F.col("p"), F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy(_GROUP).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(
        standing_out.withColumn("rank", rank).where(F.col("rank") <= top_terms))
