"""Finding benchmark texts in training documents with suffix arrays.

Each task cuts its documents into shards of a few megabytes and sorts the
suffixes of a shard's word sequence.  Every suffix of every benchmark item is
then looked up by binary search, which gives the longest verbatim matches and
where they are.  Only suffixes that begin with words found in that order in
some benchmark item enter the array; no other can match.

A match counts from ``window`` words on; an item of fewer words must occur
whole.  Words are runs of letters and digits, A-Z in lower case.

Defined results: null and empty texts hold no words and match nothing; an
empty benchmark leaves every document clean; repeated documents are reported
alike; repeated benchmark items count once.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import words as W
from rivulet.llm.storage import free_name

WINDOW = 10
SHARD_BYTES = 4 << 20
#: Benchmark text sent to the workers at once; a larger benchmark takes several passes.
PART_BYTES = 8 << 20
MATCH = "struct<item:string,doc_word:bigint,item_word:bigint,n_words:bigint>"
_CELL = 4  # bytes of a word's number in a suffix


class Items(NamedTuple):
    """A part of the benchmark, ready to be looked up."""

    ids: list          # name of each item with words
    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place, from 1
    texts: list        # word numbers of each item, as bytes
    lead: int          # words that a suffix must share with an item to be sorted
    leads: np.ndarray  # sorted hashes of all runs of ``lead`` words
    starts: dict       # by such a hash: (item, first word) of each place it occurs
    window: int


def index_items(ids: list, texts: list, window: int = WINDOW) -> Items:
    """Number the words of the items and note where each short run begins."""
    w = W.find_words(pa.array(texts, pa.string()), W.LETTERS_DIGITS)
    vocabulary = np.unique(w.hash)
    numbers = np.searchsorted(vocabulary, w.hash) + 1
    ends = np.cumsum(w.counts)
    used = np.flatnonzero(w.counts)
    lead = int(min([3, window, *w.counts[used]]))
    rows = [numbers[ends[i] - w.counts[i]:ends[i]] for i in used]
    starts: dict[int, list] = {}
    for item, row in enumerate(rows):
        need = min(window, len(row))
        for first, key in enumerate(_runs(row, lead)[:len(row) - need + 1].tolist()):
            starts.setdefault(key, []).append((item, first))
    return Items([ids[i] for i in used], vocabulary, [r.astype(">u4").tobytes() for r in rows],
                 lead, np.array(sorted(starts), np.uint64), starts, window)


def _runs(numbers: np.ndarray, width: int) -> np.ndarray:
    n = max(0, len(numbers) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = W.mix(total + numbers[k:k + n].astype(np.uint64))
    return total


def shard_matches(column: pa.Array, items: Items) -> tuple[np.ndarray, list[list[tuple]]]:
    """Word count and longest verbatim matches of each text of a shard.

    A match is (item name, first word in the text, first word in the item,
    words).  One that is part of a longer match at the same place is left out.
    """
    w = W.find_words(column, W.LETTERS_DIGITS)
    found: list[list[tuple]] = [[] for _ in w.counts]
    if not items.ids or not len(w.hash):
        return w.counts, found
    # Number the words; 0 stands for any word of no item, and ends each text.
    place = np.minimum(np.searchsorted(items.vocabulary, w.hash), len(items.vocabulary) - 1)
    numbers = np.zeros(len(w.hash) + len(w.counts), np.int64)
    numbers[np.arange(len(w.hash)) + w.text] = np.where(items.vocabulary[place] == w.hash, place + 1, 0)
    keys = _runs(numbers, items.lead)
    near = np.minimum(np.searchsorted(items.leads, keys), len(items.leads) - 1)
    begins = np.flatnonzero(items.leads[near] == keys)
    if not len(begins):
        return w.counts, found

    shard = numbers.astype(">u4").tobytes()
    # The first ``window`` words order the suffixes well enough to find any match.
    array = sorted((shard[_CELL * i:_CELL * (i + items.window)], i) for i in begins.tolist())
    suffixes = [s for s, _ in array]
    text_start = np.cumsum(w.counts + 1) - w.counts - 1
    for key in np.unique(keys[begins]).tolist():
        for item, first in items.starts[key]:
            text = items.texts[item]
            suffix = text[_CELL * first:]
            need = suffix[:_CELL * items.window]
            low = bisect_left(suffixes, need)
            high = bisect_right(suffixes, need + b"\xff" * _CELL, low)
            before = text[_CELL * (first - 1):_CELL * first] if first else None
            for _, at in array[low:high]:
                if before is not None and at and shard[_CELL * (at - 1):_CELL * at] == before:
                    continue  # part of a match that begins earlier
                row = int(np.searchsorted(text_start, at, "right")) - 1
                found[row].append((items.ids[item], at - int(text_start[row]), first,
                                   _shared(shard, _CELL * at, suffix) // _CELL))
    return w.counts, found


def _shared(a: bytes, start: int, b: bytes) -> int:
    """Bytes of the longest common prefix of ``a`` from ``start`` on and ``b``, in whole cells."""
    low, high = 0, min(len(a) - start, len(b)) // _CELL
    while low < high:
        middle = (low + high + 1) // 2
        if a[start + _CELL * low:start + _CELL * middle] == b[_CELL * low:_CELL * middle]:
            low = middle
        else:
            high = middle - 1
    return low * _CELL


def find_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                 item: str = "item_id", item_text: str = "text", window: int = WINDOW,
                 keep_text: bool = True) -> DataFrame:
    """``documents`` with two columns added last: ``n_words`` and ``matches``.

    ``matches`` is an array of structs (item, doc_word, item_word, n_words).
    Both names get underscores if taken.  Benchmark parts of at most about
    ``PART_BYTES`` are sent to the workers one after the other.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    counted, matches = free_name(documents.columns, "n_words"), free_name(documents.columns, "matches")
    result = documents
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        sent = spark.sparkContext.broadcast(index_items([r.id for r in rows], [r.text for r in rows], window))
        result = _match_part(result, sent, text, counted, matches, keep_text or part < parts - 1)
    return result


def _match_part(documents: DataFrame, sent, text: str, counted: str, matches: str,
                keep_text: bool) -> DataFrame:
    kept = [c for c in documents.columns if c not in (counted, matches) and (keep_text or c != text)]
    earlier = matches in documents.columns
    kind = pa.list_(pa.struct([("item", pa.string()), ("doc_word", pa.int64()),
                               ("item_word", pa.int64()), ("n_words", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.blocks(batches, text, SHARD_BYTES):
            n_words, found = shard_matches(batch.column(text), sent.value)
            if earlier:
                before = batch.column(matches).to_pylist()
                found = [[tuple(m.values()) for m in old] + new for old, new in zip(before, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(n_words, pa.int64()), pa.array(found, kind)],
                [*kept, counted, matches])

    schema = documents.select(kept).withColumns({
        counted: F.lit(None).cast("bigint"), matches: F.lit(None).cast(f"array<{MATCH}>")}).schema
    return documents.mapInArrow(run, schema)


def words_hit(matches: str) -> F.Column:
    """How many words of the document lie in at least one match."""
    return F.aggregate(
        F.array_sort(F.transform(matches, lambda m: F.struct(
            m["doc_word"].alias("a"), (m["doc_word"] + m["n_words"]).alias("b")))),
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("hit")),
        lambda s, m: F.struct(
            F.greatest(s["end"], m["b"]).alias("end"),
            (s["hit"] + F.greatest(F.lit(0), m["b"] - F.greatest(s["end"], m["a"]))).alias("hit")),
        lambda s: s["hit"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark text occurs, with their own columns."""
    matched = find_matches(documents, benchmark, **options)
    return matched.where(F.size(matched.columns[-1]) == 0).select(documents.columns)
