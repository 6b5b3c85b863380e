"""Scoring texts with a word bigram model by deleted interpolation.

The probability of a word is a mixture of its share after the word before it,
its share of all words, and a small uniform part.  The weights depend on how
often the word before was seen, in buckets of powers of two.  They are learned
by expectation maximisation on held-out counts: each training token in turn is
taken out of the counts that predict it, so the word before counts as seen once
less.  After a word that was never seen, only the other two parts are mixed.  The
probabilities of all known words and of one unknown word add up to 1 after any word.

For learning, tokens with about the same estimates (quarter powers of two) form a group
and count with its mean ones.

Counts cover all training tokens, and every word is a context of its own.  The
most frequent words, at most ``CONTEXTS`` of them, are sent to the workers with
their counts.  A text starts after an end token.
Tokens travel packed, a few megabytes at a time.  If a token or the word before
it is rare, it goes to the task of that rare word, which so meets all that follows
the word and can count it; other tokens are spread by word pair, so no word is
too frequent.  Nor is a pair: those that make up at least one in ``COMMON_PAIRS`` training
tokens are counted beforehand and sent to the workers, and their tokens stay where they are.  Where both words are rare, their counts are joined to the token.
Each task sends back sums for the texts of each block.

Words are compared in lower case (A-Z) by 64-bit hashes, and every text ends
with an end token.

Defined results: a null or empty text is only an end token; repeated rows are
scored, and learned from, as often as they occur; without training texts all
scores use zero counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm import words as W
from rivulet.llm.storage import shuffles_removed, stored

CONTEXTS = 1 << 17
COMMON_PAIRS = 1 << 14
BUCKETS = 24
TOKENS_PER_TASK = 1_000_000
END = np.uint64(0x5851F42D4C957F2D)
_TEXTS = 1 << 13  # most texts in a block
_TOKEN_BYTES = 7  # a packed token: whether it trains, its text, the numbers of the word before and of its own


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of all texts with their end tokens, the text of each, and counts."""
    w = W.find_words(column)
    counts = w.counts + 1
    tokens = np.full(counts.sum(), END)
    tokens[np.arange(len(w.hash)) + w.text] = w.hash
    return tokens, np.repeat(np.arange(len(counts)), counts), counts


def _parts(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in W.blocks(batches, text):
        for start in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(start, _TEXTS)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over the rows of ``texts`` with ``training`` set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "text"):
            tokens, text, _ = _tokens(part.column("text"))
            found, n = np.unique(tokens[np.asarray(part.column("training"))[text]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text", "training").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Model:
    """Frequent words and their counts by number, totals, and the mixture weights by context bucket."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, total: int, distinct: int) -> None:
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], np.concatenate([[0], counts[order]])
        self.total, self.distinct = total, distinct
        self.weights = np.full((BUCKETS, 3), [0.4, 0.5, 0.1] if total else [0.0, 0.0, 1.0])
        self.pairs = self.uses = np.zeros(0, np.int64)  # common pairs in order, and their counts
        self._close()

    def common(self, before: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Count of each pair of numbered words that is a common one, 0 for the others."""
        if not len(self.pairs):
            return np.zeros(len(number), np.int64)
        pair = before << 32 | number
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.uses[at], 0)

    def _close(self) -> None:
        """Make the weights of each bucket add up to 1, without the first for unseen contexts."""
        self.weights[0, 0] = 0
        self.weights /= self.weights.sum(1, keepdims=True)

    def number(self, words: np.ndarray) -> np.ndarray:
        """Place of each word among the frequent ones, from 1; 0 if it is rare."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at + 1, 0)

    def shares(self, seen: np.ndarray, before: np.ndarray, alone: np.ndarray, out: int) -> np.ndarray:
        """The three estimates for tokens, with ``out`` occurrences taken from the counts."""
        estimates = np.empty((len(seen), 3))
        estimates[:, 0] = np.maximum(seen - out, 0) / np.maximum(before - out, 1)
        estimates[:, 1] = np.maximum(alone - out, 0) / max(self.total - out, 1)
        estimates[:, 2] = 1 / (self.distinct + 1)
        return estimates

    def learn(self, groups: np.ndarray, rounds: int = 30) -> None:
        """Expectation maximisation; ``groups`` has the columns of :func:`_grouped`."""
        kinds, counts = groups[:, 0].astype(np.int64), groups[:, 1]
        for b in np.unique(kinds >> 16):
            mine = kinds >> 16 == b
            shares = np.column_stack([groups[mine, 2:] / counts[mine, None],
                                      np.full(mine.sum(), 1 / (self.distinct + 1))])
            n = counts[mine, None]
            for _ in range(rounds):
                part = shares * self.weights[b]
                part *= n / part.sum(1, keepdims=True)
                self.weights[b] = np.maximum(part.sum(0) / n.sum(), 1e-6)
        self._close()


def _count_common_pairs(texts: DataFrame, sent, least: int) -> DataFrame:
    """``pair`` (numbers of two words) and ``n`` of the pairs seen at least ``least`` times in training.

    Both words of such a pair are as frequent, so only pairs of such words are counted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        frequent = model.counts >= least
        for part in _parts(batches, "text"):
            tokens, text, _ = _tokens(part.column("text"))
            number = model.number(tokens)
            before = np.roll(number, 1)
            wanted = frequent[number] & frequent[before] & np.asarray(part.column("training"))[text]
            pairs, n = np.unique((before << 32 | number)[wanted], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return (texts.select("text", "training").mapInArrow(run, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least).orderBy("pair"))


def _pack(texts: DataFrame, key: str, sent, tasks: int, learning: bool) -> DataFrame:
    """Packed tokens by task, only those of training texts for ``learning``.

    The key is read only so that Spark cuts the rows into the same batches here
    as where the texts get their names back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        partition = TaskContext.get().partitionId()
        for count, part in enumerate(_parts(batches, "text")):
            tokens, text, _ = _tokens(part.column("text"))
            training = np.asarray(part.column("training"))
            number = model.number(tokens)
            # Every text ends with an end token, so the token before a text's first is one too.
            before = np.roll(number, 1)
            rare = np.where(before > 0, tokens, np.roll(tokens, 1))
            alone = (number == 0) | (before == 0)
            task = (W.mix(np.where(alone, rare, W.mix(tokens) + before.astype(np.uint64)))
                    % np.uint64(tasks)).astype(np.int64)
            wanted = np.flatnonzero((model.common(before, number) == 0) & (training[text] | (not learning)))
            order = wanted[np.argsort(task[wanted], kind="stable")]
            task = task[order]
            number, text = number[order], text[order]
            packed = number << 32 | before[order] << 14 | text << 1 | training[text]
            packed = packed.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES]
            first = np.flatnonzero(np.diff(task, prepend=-1))
            ends = [*first[1:], len(task)]
            # Only rare words travel as hashes; frequent ones are known by their number.
            words = rare[order][alone[order]]
            cuts = np.searchsorted(np.flatnonzero(alone[order]), [*first, len(task)])
            yield pa.RecordBatch.from_arrays([
                pa.array(task[first]), pa.array(np.full(len(first), partition << 32 | count)),
                pa.array([words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                pa.array([packed[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
            ], ["task", "block", "words", "rest"])

    return texts.select(key, "text", "training").mapInArrow(run, "task long, block long, words binary, rest binary")


def _estimates(group: pa.Table, model: Model) -> tuple:
    """Counts behind every token of a task: of its pair, of the word before, of the word.

    The last value tells which tokens have a frequent word in their pair; the
    others are here only to be counted.
    """
    packed = np.frombuffer(b"".join(group["rest"].to_pylist()), np.uint8).reshape(-1, _TOKEN_BYTES)
    wide = np.zeros((len(packed), 8), np.uint8)
    wide[:, :_TOKEN_BYTES] = packed
    rest = wide.view("<i8").ravel()
    training, before, number = (rest & 1).astype(bool), rest >> 14 & (1 << 18) - 1, rest >> 32
    rare = np.flatnonzero((number == 0) | (before == 0))
    words = np.zeros(len(rest), np.uint64)
    words[rare] = np.frombuffer(b"".join(group["words"].to_pylist()), np.uint64)

    def count(keys: np.ndarray, counted: np.ndarray) -> np.ndarray:
        _, kind = np.unique(keys, return_inverse=True)
        return np.bincount(kind, counted, minlength=1)[kind]

    seen = count(W.mix(words + (before << 32 | number).astype(np.uint64)), training)
    after, alone = model.counts[before].astype(float), model.counts[number].astype(float)
    # A word is followed by one token each time it occurs.
    uses = count(words[rare], (training & (before == 0))[rare])
    after[rare] = np.where(before[rare] == 0, uses, after[rare])
    alone[rare] = np.where(number[rare] == 0, uses, alone[rare])
    return rest, training, seen, after, alone, (number > 0) | (before > 0)


def _rare_pairs(texts: DataFrame, key: str, sent, counts: DataFrame) -> DataFrame:
    """Tokens that are rare and follow a rare word, with the counts behind them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        partition = TaskContext.get().partitionId()
        for count, part in enumerate(_parts(batches, "text")):
            tokens, text, _ = _tokens(part.column("text"))
            rare = model.number(tokens) == 0
            at = np.flatnonzero(rare & np.roll(rare, 1))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(at), partition << 32 | count)), pa.array(text[at].astype(np.int16)),
                pa.array(np.asarray(part.column("training"))[text[at]]),
                pa.array(tokens[at - 1].view(np.int64)), pa.array(tokens[at].view(np.int64)),
            ], ["block", "place", "training", "before", "word"])

    pairs = texts.select(key, "text", "training").mapInArrow(
        run, "block long, place smallint, training boolean, before long, word long")
    return (pairs.join(counts.select("word", F.col("n").alias("alone")), "word", "left")
            .join(counts.select(F.col("word").alias("before"), F.col("n").alias("after")), "before", "left")
            .select("block", "place", "training",
                    F.sum(F.col("training").cast("int")).over(Window.partitionBy("before", "word")).alias("seen"),
                    F.coalesce("after", F.lit(0)).alias("after"), F.coalesce("alone", F.lit(0)).alias("alone")))


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(before + 1).astype(int), BUCKETS - 1)


def _grouped(before: np.ndarray, shares: np.ndarray, times: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Tokens grouped by context bucket and about the same estimates: how many, and the sums of the first two.

    Each counts as often as ``times`` says, once if it is not given.
    """
    times = np.ones(len(shares)) if times is None else times
    parts = np.minimum(np.round(-4 * np.log2(np.maximum(shares[:, :2], 2.0 ** -63))), 252).astype(np.int64)
    kinds, group = np.unique(_bucket(before) << 16 | parts[:, 0] << 8 | parts[:, 1], return_inverse=True)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(group, values * times, minlength=len(kinds)).astype(float)

    return {"kind": kinds, "n": total(np.ones(len(shares))).astype(np.int64),
            "pair": total(shares[:, 0]), "alone": total(shares[:, 1])}


def score(texts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Score every row of ``texts`` (``key``, ``text``, boolean ``training``).

    ``texts`` is read several times and must give its rows in the same order
    each time, as a written table does and the output of a shuffle does not.

    Returns the key, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-half word model) and
    ``score``, both log10 probabilities.
    """
    context = texts.sparkSession.sparkContext
    counts = stored(count_words(texts))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # How many words there are of each count tells from which count on they are few enough.
    more = Window.orderBy(F.desc("n"))
    least = (counts.groupBy("n").agg(F.count("*").alias("words"))
             .select("n", F.sum("words").over(more).alias("words")).where(F.col("words") <= CONTEXTS)
             .agg(F.min("n")).first()[0])
    top = counts.where(F.col("n") >= F.lit(least)).toPandas()  # at most CONTEXTS rows
    model = Model(top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), total, distinct)
    common = _count_common_pairs(texts, context.broadcast(model), total // COMMON_PAIRS + 1).toPandas()  # at most COMMON_PAIRS rows
    model.pairs, model.uses = common["pair"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    sent = context.broadcast(model)
    tasks = int(2 * total // TOKENS_PER_TASK) + 1

    def kinds_of(counted: np.ndarray, seen: np.ndarray, before: np.ndarray, alone: np.ndarray) -> dict:
        shares = sent.value.shares(seen, before, alone, 1)[counted]
        return _grouped(before[counted] - 1, shares)

    def kinds_of_task(group: pa.Table) -> pa.Table:
        _, training, seen, before, alone, here = _estimates(group, sent.value)
        return pa.table(kinds_of(training & here, seen, before, alone))

    def columns_of(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [batch.column(c).to_numpy(zero_copy_only=False) for c in ("training", "seen", "after", "alone")]

    def kinds_of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(kinds_of(*columns_of(batch)))

    with shuffles_removed(texts.sparkSession):
        pairs = stored(_rare_pairs(texts, key, sent, counts))
        groups = "kind long, n long, pair double, alone double"
        spread = (_pack(texts, key, sent, tasks, True).groupBy("task").applyInArrow(kinds_of_task, groups)
                  .union(pairs.mapInArrow(kinds_of_pairs, groups)).groupBy("kind")
                  .agg(*[F.sum(c).alias(c) for c in ("n", "pair", "alone")]).toPandas())
    after, alone = model.counts[model.pairs >> 32], model.counts[model.pairs & (1 << 32) - 1]
    known = _grouped(after - 1, model.shares(model.uses, after, alone, 1), model.uses)
    model.learn(np.concatenate([spread.to_numpy(float), np.column_stack(list(known.values()))]))
    ready = context.broadcast(model)

    def logs(seen: np.ndarray, before: np.ndarray, alone: np.ndarray) -> tuple:
        model = ready.value
        mixed = (model.shares(seen, before, alone, 0) * model.weights[_bucket(before)]).sum(1)
        return (("base", np.log10(alone + 0.5), np.float64), ("score", np.log10(mixed), np.float32),
                ("known", alone > 0, np.int32))

    def add_up_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.arange(batch.num_rows + 1, dtype=np.int32)
            columns = {"place": batch.column("place")} | {
                name: pa.array(values.astype(kind)) for name, values, kind in logs(*columns_of(batch)[1:])}
            yield pa.RecordBatch.from_pydict({"block": batch.column("block")} | {
                n: pa.ListArray.from_arrays(ends, v) for n, v in columns.items()})

    def add_up(group: pa.Table) -> pa.Table:
        rest, _, seen, before, alone, here = _estimates(group, ready.value)
        # Tokens are in order of block and text, so those of one text lie together.
        sizes = pc.binary_length(group["rest"]).to_numpy() // _TOKEN_BYTES
        place = np.repeat(np.arange(len(sizes)) * _TEXTS, sizes) + (rest >> 1 & (_TEXTS - 1))
        first = np.flatnonzero(np.diff(place, prepend=-1))
        bounds = np.searchsorted(place[first], np.arange(len(sizes) + 1) * _TEXTS).astype(np.int32)
        columns = {"place": (place[first] % _TEXTS).astype(np.int16)}
        for name, values, kind in logs(seen, before, alone):
            columns[name] = np.add.reduceat(values * here, first, dtype=np.float64).astype(kind)
        return pa.table({"block": group["block"]}
                        | {n: pa.ListArray.from_arrays(bounds, v) for n, v in columns.items()})

    def by_text(group: pa.Table) -> pa.Table:
        flat = {c: pc.list_flatten(group[c]).to_numpy() for c in ("place", "base", "score", "known")}
        place = flat.pop("place")
        sums = {c: np.bincount(place, v) for c, v in flat.items()}
        n = len(sums["base"])
        return pa.table({"block": np.full(n, group["block"][0].as_py()), "place": np.arange(n)} | sums)

    def name_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ready.value
        partition = TaskContext.get().partitionId()
        for count, part in enumerate(_parts(batches, "text")):
            tokens, text, sizes = _tokens(part.column("text"))
            number = model.number(tokens)
            before = np.roll(number, 1)
            seen = model.common(before, number)
            here = np.flatnonzero(seen)
            sums = [np.bincount(text[here], values, minlength=len(sizes)).astype(float) for _, values, _ in
                    logs(seen[here], model.counts[before[here]], model.counts[number[here]])]
            yield pa.RecordBatch.from_arrays([
                part.column(key), part.column("training"), pa.array(sizes, pa.int64()),
                pa.array(np.full(len(sizes), partition << 32 | count)), pa.array(np.arange(len(sizes))),
                *map(pa.array, sums)],
                [key, "training", "n_tokens", "block", "place", "common_base", "common_score", "common_known"])

    lists = "block long, place array<smallint>, base array<double>, score array<float>, known array<int>"
    sums = (_pack(texts, key, ready, tasks, False).groupBy("task").applyInArrow(add_up, lists)
            .union(pairs.mapInArrow(add_up_pairs, lists))
            .groupBy("block")
            .applyInArrow(by_text, "block long, place long, base double, score double, known double"))
    kind = texts.schema[key].dataType.simpleString()
    named = texts.select(key, "text", "training").mapInArrow(
        name_texts, f"`{key}` {kind}, training boolean, n_tokens long, block long, place long, "
                    "common_base double, common_score double, common_known double")
    scale = float(np.log10(total + 0.5 * (distinct + 1)))

    def both(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0.0)) + F.col(f"common_{name}")

    # A text of common pairs alone has no other sums.
    return named.join(sums, ["block", "place"], "left").select(
        key, "training", "n_tokens", both("known").cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * scale).alias("base_score"), both("score").alias("score"))
