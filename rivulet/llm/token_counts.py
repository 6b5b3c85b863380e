"""Number of tokens of whole texts under a piece vocabulary, without making the tokens.

The vocabulary file and its library say how a text is normalized and which
pieces exist.  Counting needs no more than that: every character starts as a
symbol (one that the vocabulary lacks as a symbol for each of its bytes), the
lowest-ranked pair of neighbours is joined until no pair is left, and the
count is the number of first symbols minus the number of joins.  A heap gives
the next pair, a linked list the neighbours of what was joined.

No piece reaches from a word into the next one or over the end of a line, so
words are counted on their own.  A block's words are told apart by their text,
and each is merged once.

Defined results: a null or empty text has no tokens.  Nothing is added, cut or
padded, and the names of special tokens are ordinary text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rivulet.llm import words as W
from rivulet.llm.storage import free_name

#: Piece model of 32,000 pieces, in the folder of tokenizer files.
PIECES = "piece_bpe_32k.model"
#: How normalized text writes a space.
SPACE = "▁"
BLOCK_BYTES = 1 << 24
CACHED_WORDS = 1 << 20
_PROBE = "Counting  1,024 pieces\nin \U0001F600\U0001F600 日本 </s>"


class PieceCounter:
    """Counts the tokens that a byte-pair piece model splits texts into."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.ranks = {self.library.id_to_piece(i): -self.library.get_score(i) for i in range(size)
                      if not (self.library.is_control(i) or self.library.is_byte(i) or self.library.is_unknown(i))}
        self.known = {piece for piece in self.ranks if len(piece) == 1}
        self.by_word = not any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ranks)
        self.cache: dict[str, int] = {}

    def merge(self, word: str) -> int:
        """Join the pairs of a normalized word and return how many symbols are left."""
        rank_of, n = self.ranks.get, len(word)
        left = n if self.known.issuperset(word) else sum(
            1 if c in self.known else len(c.encode()) for c in word)
        heap = []
        for i in range(n - 1):
            rank = rank_of(word[i:i + 2])
            if rank is not None:
                heap.append((rank, i, i + 2))
        heapify(heap)
        after = list(range(1, n + 1))  # end of the symbol that starts here, 0 if none does
        before = list(range(-1, n))    # start of the symbol before
        while heap:
            _, start, stop = heappop(heap)
            middle = after[start]
            if not middle or middle == n or after[middle] != stop:
                continue  # one of the two has been joined to another symbol meanwhile
            after[start], after[middle], before[stop] = stop, 0, start
            left -= 1
            if stop < n:
                rank = rank_of(word[start:after[stop]])
                if rank is not None:
                    heappush(heap, (rank, start, after[stop]))
            if start:
                rank = rank_of(word[before[start]:stop])
                if rank is not None:
                    heappush(heap, (rank, before[start], stop))
        return left

    def _merged(self, words: list[str]) -> list[int]:
        """What :meth:`merge` returns for each word, from the cache if it is there."""
        cache = self.cache
        if len(cache) > CACHED_WORDS:
            cache.clear()
        for word in words:
            if word not in cache:
                cache[word] = self.merge(word)
        return [cache[word] for word in words]

    def count(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        texts = self.library.normalize(column.fill_null("").to_pylist())
        if not self.by_word:
            return np.array([self.merge(t) for t in texts], np.int64)
        lines = pc.split_pattern(pa.array(texts, pa.large_string()), "\n")
        bounds = lines.offsets.to_numpy()
        return np.add.reduceat(self._count_lines(lines.flatten()), bounds[:-1]) + np.diff(bounds) - 1

    def _count_lines(self, lines: pa.Array) -> np.ndarray:
        """Number of tokens of each normalized line."""
        parts = pc.split_pattern(lines, SPACE)
        bounds = parts.offsets.to_numpy()
        words = parts.flatten().dictionary_encode()
        kind = words.indices.to_numpy()
        names = words.dictionary.to_numpy(zero_copy_only=False)
        # A word is a part with the spaces before it; empty parts only hold
        # spaces for the next word, but for the last part of a line.
        ends = np.zeros(len(kind), bool)
        ends[bounds[1:] - 1] = True
        at = np.flatnonzero(ends | (pc.binary_length(words.dictionary).to_numpy() > 0)[kind])
        first = bounds[:-1][np.searchsorted(bounds, at, "right") - 1]
        spaces = at - np.maximum(np.concatenate([[0], at[:-1]]), first)
        one = spaces == 1
        used = np.flatnonzero(np.bincount(kind[at[one]], minlength=len(names)))
        tokens = np.zeros(len(names), np.int64)
        tokens[used] = self._merged([SPACE + word for word in names[used].tolist()])
        counts = np.zeros(len(kind), np.int64)
        counts[at] = np.where(one, tokens[kind[at]], 0)
        other = at[~one]
        counts[other] = self._merged([SPACE * n + word for n, word in
                                      zip(spaces[~one].tolist(), names[kind[other]].tolist())])
        return np.add.reduceat(counts, bounds[:-1])


_loaded: dict[int, PieceCounter] = {}


def _counter(model: bytes) -> PieceCounter:
    """The counter, made once in each Python worker so that its cache lasts."""
    key = hash(model)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceCounter(model)
    return _loaded[key]


def count_tokens(documents: DataFrame, model: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``documents`` with the column ``n_tokens`` (long) added last.

    ``model`` is the path of a byte-pair piece model on the driver, which sends
    it to the workers.  The new name gets underscores if taken.  Another kind of
    model raises a ``ValueError``.
    """
    with open(os.path.expanduser(model), "rb") as file:
        content = file.read()
    probe = PieceCounter(content)
    if probe.count(pa.array([_PROBE]))[0] != len(probe.library.encode(_PROBE)):
        raise ValueError(f"{model} does not join pairs of pieces by rank")
    sent = documents.sparkSession.sparkContext.broadcast(content)
    kept = [c for c in documents.columns if keep_text or c != text]
    name = free_name(documents.columns, "n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(sent.value)
        for batch in W.blocks(batches, text, BLOCK_BYTES):
            counts = pa.array(counter.count(batch.column(text)))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [counts], [*kept, name])

    return documents.mapInArrow(run, documents.select(*kept, F.lit(0).cast("long").alias(name)).schema)
