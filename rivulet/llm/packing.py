"""Packing token ids into rows of equal length.

Texts are encoded, and those longer than a row are split into parts that keep
every token.  Parts are placed largest first, each in the row with the least
room that still holds it (best fit decreasing); a segment tree over the
possible amounts of room finds that row.  Each task packs about
``BATCH_TOKENS`` at a time, so memory is bounded and only the last rows of such
a batch have much room left.

Rows of ids and positions are binary, as training code maps them:
``np.frombuffer(row.ids, np.int32)``.

Every packed row names the part that each of its segments holds, so the texts
can be put together again.

Defined results: a text without tokens is a segment of length 0; repeated
rows are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rivulet.llm import words as W
from rivulet.llm.bpe import load_vocabulary, send_vocabulary

ROW_TOKENS = 2048
BATCH_TOKENS = 2 << 20


class Room:
    """Rows by the room they have left, as a segment tree of how many there are."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``size``, and its room."""
        node = size + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child: go on above it
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.tree[node]
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Indexes of the sizes that go in each row."""
    room, rows = Room(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = room.take(sizes[i])
        if found is None:
            found = len(rows), length
            rows.append([])
        rows[found[0]].append(i)
        room.add(found[1] - sizes[i], found[0])
    return rows


def pack(documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
         length: int = ROW_TOKENS, padding: int = 50256) -> DataFrame:
    """Packed rows: ``ids`` (``length`` of them), ``ends``, ``positions``, ``docs``, ``first_tokens``.

    ``ids`` and ``positions`` are little-endian 32-bit numbers.  ``ends`` has 0
    and the cumulative segment lengths; ``positions`` start again at 0 with
    every segment; ``docs`` and ``first_tokens`` tell which text each segment is
    from and at which of its tokens it starts.
    """
    sent = send_vocabulary(documents.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_vocabulary(sent.value)
        keys, ids, held = [], [], 0
        for batch in W.blocks(batches, text):
            keys.append(batch.column(key))
            ids.append(pairs.encode_ids(batch.column(text)))
            held += len(ids[-1].values)
            if held >= BATCH_TOKENS:
                yield _packed(pa.concat_arrays(keys), pa.concat_arrays(ids), length, padding)
                keys, ids, held = [], [], 0
        if keys:
            yield _packed(pa.concat_arrays(keys), pa.concat_arrays(ids), length, padding)

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        run, f"ids binary, ends array<int>, positions binary, docs array<{kind}>, first_tokens array<int>")


def _packed(keys: pa.Array, ids: pa.ListArray, length: int, padding: int) -> pa.RecordBatch:
    """The packed rows of a batch of encoded texts."""
    bounds, tokens = ids.offsets.to_numpy().tolist(), ids.values.to_numpy()
    parts = [(i, first, min(length, stop - first)) for i, (start, stop) in enumerate(zip(bounds, bounds[1:]))
             for first in range(start, max(stop, start + 1), length)]
    rows = best_fit([size for _, _, size in parts], length)
    matrix = np.full((len(rows), length), padding, "<i4")
    places = np.zeros((len(rows), length), "<i4")
    count = np.arange(length)
    ends, docs, firsts = [], [], []
    for row, members in enumerate(rows):
        end = 0
        ends.append([0])
        for i, first, size in (parts[m] for m in members):
            matrix[row, end:end + size] = tokens[first:first + size]
            places[row, end:end + size] = count[:size]
            end += size
            ends[-1].append(end)
        docs.append([parts[m][0] for m in members])
        firsts.append([parts[m][1] - bounds[parts[m][0]] for m in members])
    members = pa.array(docs, pa.list_(pa.int32()))
    return pa.RecordBatch.from_arrays([
        _binary(matrix), pa.array(ends, pa.list_(pa.int32())), _binary(places),
        pa.ListArray.from_arrays(members.offsets, keys.take(members.values)),
        pa.array(firsts, pa.list_(pa.int32()))], ["ids", "ends", "positions", "docs", "first_tokens"])


def _binary(matrix: np.ndarray) -> pa.Array:
    """The bytes of each row."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(matrix)])
