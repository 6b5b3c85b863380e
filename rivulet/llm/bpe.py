"""Byte-level BPE encoding and decoding of whole text columns.

Texts are first cut into pieces as by the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but without a regex: every code point gets a class, every class is a function
from the state before a character to the state after it, and an associative
scan over these functions gives the state, and so the piece boundaries, at all
characters of a block at once.  Pieces are then merged pair by pair, lowest
rank first, and the result is cached.  Equal pieces of a block of about a
megabyte are found by a 64-bit hash (two different ones share it in about one
of a billion blocks).  Token offsets are kept, and decoding
puts each token's bytes back at its offset.

Defined results: a null or empty text has no tokens and decodes to no bytes.
Special tokens do not exist: their strings are ordinary text.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import words as W
from rivulet.llm.storage import free_name

#: Rank file of the multilingual vocabulary, in the folder of tokenizer files.
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 1 << 19
#: Pieces up to this many bytes are merged together, longer ones with a heap.
SHORT_PIECE = 48

# Classes of characters.  The last white space before other text is SPACE (if
# U+0020, which then belongs to the next piece) or GAP; a quote is SUFFIX1 or
# SUFFIX2 if one or two letters of a contraction follow.
LETTER, NUMBER, OTHER, BLANK, SPACE, GAP, SUFFIX1, SUFFIX2, END = range(9)
# States after a character.
FRESH, PREFIX, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, TAKE1, TAKE2 = range(8)

#: By class: the state after it, from each state before it.
_NEXT = np.array([
    [IN_LETTERS] * 6 + [FRESH, TAKE1],
    [IN_NUMBERS] * 8,
    [IN_OTHERS] * 8,
    [IN_BLANKS] * 8,
    [PREFIX] * 8,
    [FRESH] * 8,
    [TAKE1, IN_OTHERS, TAKE1, TAKE1, IN_OTHERS, TAKE1, TAKE1, TAKE1],
    [TAKE2, IN_OTHERS, TAKE2, TAKE2, IN_OTHERS, TAKE2, TAKE2, TAKE2],
    [FRESH] * 8,
], np.uint8)
#: By class: the states before it in which the piece goes on.
_GOES_ON = {LETTER: [PREFIX, IN_LETTERS, TAKE1, TAKE2], NUMBER: [PREFIX, IN_NUMBERS],
            OTHER: [PREFIX, IN_OTHERS], SUFFIX1: [PREFIX, IN_OTHERS],
            SUFFIX2: [PREFIX, IN_OTHERS], BLANK: [IN_BLANKS]}
#: Code points of Unicode's White_Space property.
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
          0x202F, 0x205F, 0x3000]


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                        np.uint8, 0x110000)
    table[_WHITE] = BLANK
    return table


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that class functions compose to, and their composition table.

    Function i < 9 is that of class i.
    """
    known = [tuple(row) for row in _NEXT.tolist()]
    number = {f: i for i, f in reversed(list(enumerate(known)))}
    for f in known:  # grows while it is read
        for g in _NEXT.tolist():
            both = tuple(g[s] for s in f)
            if both not in number:
                number[both] = len(known)
                known.append(both)
    table = [[number[tuple(g[s] for s in f)] for g in known] for f in known]
    return np.array(known, np.uint8), np.array(table, np.uint8)


def _scan(f: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The composition of all functions up to each place."""
    if len(f) < 2:
        return f
    size = len(table)
    flat = table.ravel()
    half = len(f) // 2
    pairs = _scan(flat.take(f[0:2 * half:2].astype(np.intp) * size + f[1::2]), table)
    out = np.empty_like(f)
    out[0], out[1::2] = f[0], pairs
    later = f[2::2]
    out[2::2] = flat.take(pairs[:len(later)].astype(np.intp) * size + later)
    return out


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every piece of the UTF-8 texts that ``offsets`` delimit."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass")
                           .encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    text = np.searchsorted(offsets, at, "right") - 1
    place = np.arange(len(points)) + text  # one END after each text
    classes = np.full(len(points) + len(offsets) + 2, END, np.uint8)
    classes[place] = _classes()[points]
    line = np.zeros(len(classes), np.uint32)
    line[place] = points

    blank = classes == BLANK
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & (classes[1:] != END))
    classes[last] = np.where(line[last] == 0x20, SPACE, GAP)
    quote = np.flatnonzero(line[:-2] == ord("'"))
    one, two = line[quote + 1], line[quote + 2]
    classes[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SUFFIX1
    pair = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    classes[quote[pair]] = SUFFIX2

    functions, table = _functions()
    before = np.empty(len(classes), np.uint8)
    before[0] = FRESH
    before[1:] = functions[_scan(classes, table)[:-1], FRESH]
    cut = np.ones((9, 8), bool)
    for kind, states in _GOES_ON.items():
        cut[kind, states] = False
    return at[cut.ravel().take(classes[place].astype(np.intp) * 8 + before[place])]


def ragged(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs of ``values``, each given by its first place and size, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class BytePairs:
    """A vocabulary of byte strings by rank, given as lines of base64 and rank."""

    def __init__(self, lines: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, lines.splitlines()) if token}
        tokens = sorted(self.ranks, key=self.ranks.get)
        size = max(self.ranks.values()) + 1
        self.lengths = np.zeros(size, np.int64)
        self.lengths[[self.ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.first = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        joins = {(self.ranks[t[:i]] << 32) | self.ranks[t[i:]]: self.ranks[t]
                 for t in tokens for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.pairs = np.array(sorted(joins), np.int64)
        self.joined = np.array([joins[k] for k in self.pairs.tolist()], np.int64)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        #: What any two bytes join to.
        self.byte_pairs = self._rank(np.repeat(self.bytes, 256), np.tile(self.bytes, 256))
        self.pieces: dict[bytes, bytes] = {}

    def learn(self, pieces: list[bytes]) -> None:
        """Merge pieces and add them to the cache, as 32-bit ids."""
        short = [p for p in pieces if 0 < len(p) <= SHORT_PIECE]
        for piece in pieces:
            if len(piece) > SHORT_PIECE:
                ids = [self.ranks[p] for p in self._merge_long(piece)]
                self.pieces[piece] = np.array(ids, np.int32).tobytes()
        self._merge_short(short)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair joins to, or the vocabulary's size."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.joined[at], len(self.lengths))

    def _merge_short(self, pieces: list[bytes]) -> None:
        """Join the lowest-ranked pair of every piece at once until none is left."""
        none = len(self.lengths)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        tokens = self.bytes[data]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ranks = np.full(len(tokens), none)
        ranks[:-1] = self.byte_pairs[data[:-1].astype(np.intp) << 8 | data[1:]]
        while len(tokens):
            ranks[:-1][owner[:-1] != owner[1:]] = none
            ranks[-1] = none
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            counts = np.diff(first, append=len(owner))
            least = np.minimum.reduceat(ranks, first)
            done = np.repeat(least == none, counts)
            ids = tokens[done].astype(np.int32).tobytes()
            end = 0
            for piece, size in zip(owner[first[least == none]].tolist(), counts[least == none].tolist()):
                self.pieces[pieces[piece]] = ids[end:end + 4 * size]
                end += 4 * size
            at = np.flatnonzero((ranks == np.repeat(least, counts)) & ~done)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            tokens[at] = ranks[at]
            stays = ~done
            stays[at + 1] = False
            place = np.cumsum(stays) - 1
            tokens, owner, ranks = tokens[stays], owner[stays], ranks[stays]
            at = place[at]
            for near in (at[at + 1 < len(tokens)], at[at > 0] - 1):
                ranks[near] = self._rank(tokens[near], tokens[near + 1])

    def _merge_long(self, piece: bytes) -> list[bytes]:
        n = len(piece)
        end = list(range(1, n + 1))       # end of the part that starts here, 0 if none does
        back = list(range(-1, n - 1))     # start of the part before
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and end[i] < n:
                stop = end[end[i]]
                found = self.ranks.get(piece[i:stop])
                if found is not None:
                    heapq.heappush(heap, (found, i, stop))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has been merged meanwhile
            end[middle], end[i] = 0, stop
            if stop < n:
                back[stop] = i
            offer(i)
            offer(back[i])
        return [piece[i:e] for i, e in enumerate(end) if e]

    def encode_ids(self, column: pa.Array) -> pa.ListArray:
        """Token ids of each text."""
        data, offsets = W.text_bytes(column)
        starts = piece_starts(data, offsets) if len(data) else np.empty(0, np.int64)
        stops = np.append(starts[1:], len(data))[:len(starts)]
        _, first, kind = np.unique(W.span_hashes(W.hash_sums(data), starts, stops),
                                   return_index=True, return_inverse=True)
        text = data.tobytes()
        pieces = [text[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())]
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        self.learn([p for p in pieces if p not in self.pieces])
        merged = [self.pieces[p] for p in pieces]
        sizes = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        ids = ragged(np.frombuffer(b"".join(merged), np.int32), (np.cumsum(sizes) - sizes)[kind], sizes[kind])
        ends = np.concatenate([[0], np.cumsum(sizes[kind])])
        return pa.ListArray.from_arrays(ends[np.searchsorted(starts, offsets)].astype(np.int32), ids)

    def encode(self, column: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Token ids of each text, and the byte of the text where each token starts."""
        ids = self.encode_ids(column)
        bounds = ids.offsets.to_numpy()
        lengths = self.lengths[ids.values.to_numpy()]
        begins = np.cumsum(lengths) - lengths
        begins -= np.repeat(W.text_bytes(column)[1][:-1], np.diff(bounds))
        return ids, pa.ListArray.from_arrays(bounds, begins.astype(np.int32))

    def decode(self, ids: pa.ListArray, begins: pa.ListArray) -> pa.Array:
        """The bytes of each text, from what :meth:`encode` returned."""
        bounds = ids.offsets.to_numpy()
        tokens = ids.values.to_numpy()[bounds[0]:bounds[-1]]
        at = begins.values.to_numpy()[begins.offsets[0].as_py():begins.offsets[-1].as_py()].astype(np.int64)
        bounds = bounds - bounds[0]
        lengths = self.lengths[tokens]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        base = ends[bounds]
        at += np.repeat(base[:-1], np.diff(bounds))
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
        out = np.empty(ends[-1], np.uint8)
        out[np.repeat(at, lengths) + within] = self.data[np.repeat(self.first[tokens], lengths) + within]
        return pa.Array.from_buffers(pa.large_binary(), len(ids),
                                     [None, pa.py_buffer(base.astype(np.int64)), pa.py_buffer(out)])


_loaded: dict[int, BytePairs] = {}


def send_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The lines of a rank file on the driver, for :func:`load_vocabulary` in the workers."""
    with open(os.path.expanduser(path), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def load_vocabulary(lines: bytes) -> BytePairs:
    """The vocabulary, made once in each Python worker so that its cache lasts."""
    key = hash(lines)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(lines)
    return _loaded[key]


def encode_texts(documents: DataFrame, vocabulary: str, text: str = "text", keep_text: bool = True,
                 decode: bool = False) -> DataFrame:
    """``documents`` with the columns ``ids`` and ``offsets`` added last.

    ``vocabulary`` is the path of a rank file on the driver, which sends it to
    the workers.  ``decode=True`` adds ``decoded``, the bytes that the ids
    decode to.  The new names get underscores if taken.
    """
    sent = send_vocabulary(documents.sparkSession, vocabulary)
    kept = [c for c in documents.columns if keep_text or c != text]
    new = {"ids": "array<int>", "offsets": "array<int>"} | ({"decoded": "binary"} if decode else {})
    names = {free_name(documents.columns, n): kind for n, kind in new.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_vocabulary(sent.value)
        for batch in W.blocks(batches, text):
            columns = [*pairs.encode(batch.column(text))]
            if decode:
                columns.append(pairs.decode(*columns).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + columns, [*kept, *names])

    schema = documents.select(kept).withColumns(
        {n: F.lit(None).cast(kind) for n, kind in names.items()}).schema
    return documents.mapInArrow(run, schema)
