"""Words, word hashes and shingles of whole Arrow text columns, without loops.

Texts are handled as UTF-8 bytes.  All the word classes used here are
decided by single bytes (white space and ASCII punctuation separate words,
every byte of a non-ASCII character belongs to one), so byte masks find the
same words as the matching patterns would.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Text handled at a time; a longer text is a block of its own."""

_BYTE = np.arange(256)
#: Bytes of ``[^\x20\x09-\x0D]``.
NOT_SPACE = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
#: Bytes of ``[0-9A-Za-z]`` and of non-ASCII characters.
LETTERS_DIGITS = (((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x41) & (_BYTE <= 0x5A))
                  | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80))
#: Lower-case form of each byte (A-Z only).
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)

_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit value per input value that depends on all its bits."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


#: A random-looking 64-bit value for each byte, as written and in lower case.
_CODES = mix((_BYTE.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP))
_LOWER_CODES = _CODES[LOWER]


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            cls.up = _powers(_BASE, size)
            cls.down = _powers(_BASE_INVERSE, size)
        return cls.up[:n], cls.down[:n]


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def marked(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[data]`` for a table of 256 booleans."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), bool)


class Words(NamedTuple):
    """The words of a block of texts, in text order."""

    text: np.ndarray     # row of the text each word is in
    start: np.ndarray    # first byte of the word in ``data``
    end: np.ndarray      # byte after the word
    hash: np.ndarray     # 64-bit hash of the word's bytes
    counts: np.ndarray   # words of each text
    data: np.ndarray     # the bytes of all texts
    offsets: np.ndarray  # first byte of each text, and the end
    sums: np.ndarray     # running hash sums of the bytes, for span_hashes


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and each text's offset in it."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str,
           block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``block_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(batch.schema.get_field_index(column))
        ends = text_bytes(text)[1][1:]
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def find_words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE,
               lower: bool = True) -> Words:
    """Find every run of ``word_bytes`` in each text (null holds none)."""
    data, offsets = text_bytes(column)
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = marked(data, word_bytes)
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    touching = cuts[(cuts > 0) & (cuts < n)]
    touching = touching[inside[touching] & inside[touching + 1]]
    first[touching] = True
    last[touching] = True
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    sums = hash_sums(data, lower)
    counts = np.diff(np.searchsorted(start, offsets))
    return Words(np.repeat(np.arange(len(counts)), counts), start, end,
                 span_hashes(sums, start, end), counts, data, offsets, sums)


def count_words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> np.ndarray:
    """How many words each text has."""
    data, offsets = text_bytes(column)
    inside = marked(data, word_bytes)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    return per_text(first, offsets)


def hash_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which :func:`span_hashes` gets the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.take(_LOWER_CODES if lower else _CODES, data) * _Powers.upto(len(sums))[0][:-1],
              out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end, given :attr:`Words.sums`."""
    return mix((sums[end] - sums[start]) * _Powers.upto(len(sums))[1][start])


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked positions lie between consecutive offsets."""
    if 64 * len(offsets) < len(marks):
        return np.array([np.count_nonzero(marks[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64)
    total = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=total[1:])
    return np.diff(total[offsets])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text row of every run of ``width`` words inside one text.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    n = len(words.hash)
    rolled = _windows(words.hash, width)
    whole = words.text[:n - width + 1] == words.text[width - 1:] if n >= width else np.empty(0, bool)
    hashes, rows = rolled[whole], words.text[:len(whole)][whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        ends = np.cumsum(words.counts)
        extra = [_windows(words.hash[ends[t] - words.counts[t]:ends[t]], int(words.counts[t]))[0]
                 for t in short]
        hashes = np.concatenate([hashes, np.array(extra, np.uint64)])
        rows = np.concatenate([rows, short])
    return hashes, rows


def _windows(hashes: np.ndarray, width: int) -> np.ndarray:
    n = max(0, len(hashes) - width + 1)
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mix(total)
