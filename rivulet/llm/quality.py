"""Quality rules whose share of wrongly rejected good documents is bounded.

Every document is measured (words, symbols, repeats, ...).  Half of the
labelled documents train a score: for each measure, the log of how much more
often its value occurs in bad documents than in good ones, summed.  The other
half, the holdout, sets a cutoff on that score for each stratum (such as a
language).  A cutoff qualifies if the exact binomial bound on the share of
good documents that it rejects is within ``max_false_rejection``, at a
confidence divided by the number of cutoffs and strata tried.  The strictest
one that qualifies is used.  A stratum with too few labelled documents to
prove any cutoff loses only documents that fail the fixed base rules.

Defined results: a null or empty text has no words and fails the base rules;
a document with a null stratum belongs to a stratum of its own; repeated rows
are judged alike; without labels only the base rules act.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import words as W
from rivulet.llm.storage import free_name, stored

REPEAT_WIDTH = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["repeat_share", "symbol_share", "dup_line_share", "upper_share", "mark_share",
          "word_length"]
MEASURES = ", ".join([f"{c} long" for c in COUNTS] + [f"{s} double" for s in SHARES])
#: Values of a share fall into this many bins, finer towards zero.
BINS = 24
#: Scores are cut at multiples of this step, from 0 up to SCORE_STEPS of them.
SCORE_STEP = 0.5
SCORE_STEPS = 40
BROADCAST_STRATA = 10_000

_BYTE = np.arange(256)
_SYMBOL = np.isin(_BYTE, list(b"#*$%&|<>"))
_UPPER = (_BYTE >= 0x41) & (_BYTE <= 0x5A)
_MARK = (_BYTE > 0x20) & (_BYTE < 0x7F) & ~W.LETTERS_DIGITS & ~np.isin(_BYTE, list(b".,"))
#: The first byte of each character that words are made of.
_WORD_CHAR = W.NOT_SPACE & ((_BYTE & 0xC0) != 0x80)


def measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts and shares of each text; see ``MEASURES`` for their names.

    ``n_repeat_words`` counts the words inside any run of five words found
    twice or more in the text; ``n_dup_lines`` the lines holding a word that
    equal an earlier line.
    """
    w = W.find_words(column, W.NOT_SPACE, lower=False)
    data, offsets, texts = w.data, w.offsets, len(w.counts)
    not_space = W.marked(data, W.NOT_SPACE)
    windows, rows = W.shingles(w, REPEAT_WIDTH)
    full = w.counts[rows] >= REPEAT_WIDTH
    windows, rows = windows[full], rows[full]
    twice = W.repeated(windows ^ W.mix(rows.astype(np.uint64)))
    first_word = np.cumsum(w.counts) - w.counts
    first_window = np.cumsum(np.bincount(rows, minlength=texts)) - np.bincount(rows, minlength=texts)
    at = np.flatnonzero(twice)
    at = at - first_window[rows[at]] + first_word[rows[at]]
    edges = np.zeros(len(w.hash) + REPEAT_WIDTH, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + REPEAT_WIDTH, -1)
    covered = np.cumsum(edges)[:len(w.hash)] > 0
    word_bounds = np.concatenate([[0], np.cumsum(w.counts)])

    n_words = w.counts.astype(np.int64)
    word_chars = W.per_text(W.marked(data, _WORD_CHAR), offsets)
    n_symbols = W.per_text(W.marked(data, _SYMBOL), offsets)
    n_repeat = W.per_text(covered, word_bounds)
    n_lines, n_dup = _lines(w, not_space)
    at_least_one = np.maximum(n_words, 1)
    chars = np.maximum(word_chars, 1)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
        "n_dup_lines": n_dup, "n_repeat_words": n_repeat,
        "repeat_share": n_repeat / at_least_one,
        "symbol_share": n_symbols / chars,
        "dup_line_share": n_dup / np.maximum(n_lines, 1),
        "upper_share": W.per_text(W.marked(data, _UPPER), offsets) / chars,
        "mark_share": W.per_text(W.marked(data, _MARK), offsets) / chars,
        "word_length": np.minimum(word_chars / at_least_one / 32, 1.0),
    }


def _lines(w: W.Words, not_space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them equal to an earlier one, by text."""
    texts = len(w.counts)
    starts = np.unique(np.concatenate([w.offsets[:-1], np.flatnonzero(w.data == 10) + 1]))
    starts = starts[starts < len(w.data)]
    if not len(starts):
        return np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    ends = np.append(starts[1:], len(w.data))
    bare_ends = ends - (w.data[ends - 1] == 10)
    used = W.per_text(not_space, np.append(starts, len(w.data))) > 0
    row = np.searchsorted(w.offsets, starts[used], "right") - 1
    keys = W.span_hashes(w.sums, starts[used], bare_ends[used]) ^ W.mix(row.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    total = np.bincount(row, minlength=texts)
    return total, total - np.bincount(row[first], minlength=texts)


def measure(documents: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``documents`` with a struct column ``measures`` added (renamed if taken).

    The new column is the last one.  ``keep_text=False`` drops the text, which
    then never leaves the Python workers.
    """
    name = free_name(documents.columns, "measures")
    kept = [c for c in documents.columns if keep_text or c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.blocks(batches, text):
            found = measure_texts(batch.column(text))
            struct = pa.StructArray.from_arrays([pa.array(v) for v in found.values()], list(found))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [struct], [*kept, name])

    schema = documents.select(kept).withColumn(name, F.lit(None).cast(f"struct<{_struct()}>")).schema
    return documents.mapInArrow(run, schema)


def _struct() -> str:
    return MEASURES.replace(" long", ":bigint").replace(" double", ":double")


def base_failed(measures: str) -> F.Column:
    """Too short, or over a fifth of the words in repeated passages."""
    m = F.col(measures)
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def learn(measured: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
          max_false_rejection: float = 0.01, confidence: float = 0.95) -> tuple[list, DataFrame]:
    """The score tables and the cutoff of each stratum.

    ``measured`` has ``key``, ``stratum`` and, last, the measures; ``labels``
    has ``key`` and ``quality`` (1 good, 0 bad).  The cutoffs are a table with
    one row per labelled stratum, so they are as few as the strata.
    """
    measures = measured.columns[-1]
    judged = labels.where(F.col("quality").isin(0, 1)).groupBy(key).agg(F.max("quality").alias("_good"))
    known = stored(measured.where(~base_failed(measures)).select(
        F.col(key), F.col(stratum).alias("_stratum"),
        F.array([_bin(F.col(measures)[s]) for s in SHARES]).alias("_bins"),
    ).join(judged, key).withColumn("_holdout", F.xxhash64(key, F.lit("holdout")) % 2 == 0))

    counts = (known.where(~F.col("_holdout"))
              .select("_good", F.posexplode("_bins").alias("share", "bin"))
              .groupBy("share", "bin").agg(F.sum("_good").alias("good"), F.count("*").alias("all"))
              .collect())  # at most one row for each of len(SHARES) * BINS bins
    table = np.full((len(SHARES), BINS, 2), 0.5)
    for row in counts:
        table[row.share, row.bin] += row.all - row.good, row.good
    rates = table / table.sum(1, keepdims=True)
    scores = np.log(rates[:, :, 0] / rates[:, :, 1]).round(4).tolist()

    holdout = (known.where(F.col("_holdout") & (F.col("_good") == 1))
               .groupBy("_stratum", _step(_score(F.col("_bins"), scores)).alias("step")).count())
    strata = holdout.select("_stratum").distinct().count()
    doubt = (1 - confidence) / max(1, strata * SCORE_STEPS)

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        by_step = np.bincount(rows["step"], weights=rows["count"], minlength=SCORE_STEPS + 1)
        total = int(by_step.sum())
        rejected = np.cumsum(by_step[::-1])[::-1]
        good = [s for s in range(1, SCORE_STEPS + 1)
                if proves(int(rejected[s]), total, max_false_rejection, doubt)]
        return pd.DataFrame({"_stratum": rows["_stratum"][:1], "_cut": [min(good, default=None)]})

    cutoffs = holdout.groupBy("_stratum").applyInPandas(
        cut, f"_stratum {known.schema['_stratum'].dataType.simpleString()}, _cut int")
    return scores, cutoffs


def proves(rejected: int, total: int, rate: float, doubt: float) -> bool:
    """Whether so few rejections among ``total`` rule out a true share above ``rate``.

    This holds if a share of exactly ``rate`` would give ``rejected`` or fewer
    with a probability of at most ``doubt`` (the exact binomial bound).
    """
    if total == 0 or rejected >= rate * total:
        return False
    log_term = (math.lgamma(total + 1) - math.lgamma(rejected + 1) - math.lgamma(total - rejected + 1)
                + rejected * math.log(rate) + (total - rejected) * math.log1p(-rate))
    term = sum_ = 1.0
    k = rejected
    while k > 0 and term > 1e-12 * sum_:
        term *= k / (total - k + 1) * (1 - rate) / rate
        sum_ += term
        k -= 1
    return log_term + math.log(sum_) <= math.log(doubt)


def judge(measured: DataFrame, scores: list, cutoffs: DataFrame, stratum: str = "lang",
          ) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept`` added last (underscored if taken).

    The cutoffs, one row for each stratum, are broadcast up to
    ``BROADCAST_STRATA`` of them; beyond that the join shuffles, and Spark
    splits strata that hold many rows.
    """
    measures = measured.columns[-1]
    bins = F.array([_bin(F.col(measures)[s]) for s in SHARES])
    stratum_name, cut_name = free_name(measured.columns, "_stratum"), free_name(measured.columns, "_cut")
    cut = stored(cutoffs.where("_cut is not null").select(
        F.col("_stratum").alias(stratum_name), F.col("_cut").alias(cut_name)))
    if cut.count() <= BROADCAST_STRATA:
        cut = F.broadcast(cut)
    passed = F.coalesce(_step(_score(bins, scores)) < F.col(cut_name), F.lit(True))
    return (measured.join(cut, F.col(stratum).eqNullSafe(F.col(stratum_name)), "left")
            .select(*measured.columns, base_failed(measures).alias(free_name(measured.columns, "base_failed")),
                    (~base_failed(measures) & passed).alias(free_name(measured.columns, "kept"))))


def keep_good(documents: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    scores, cutoffs = learn(stored(measure(documents.select(key, stratum, text), text, keep_text=False)),
                            labels, stratum, key)
    judged = judge(measure(documents, text), scores, cutoffs, stratum)
    return judged.where(F.col(judged.columns[-1])).select(documents.columns)


def _bin(share: F.Column) -> F.Column:
    return F.least(F.lit(BINS - 1), F.floor(F.sqrt(share) * BINS)).cast("int")


def _score(bins: F.Column, scores: list) -> F.Column:
    total = F.lit(0.0)
    for i, table in enumerate(scores):
        total = total + F.get(F.array([F.lit(v) for v in table]), bins[i])
    return total


def _step(score: F.Column) -> F.Column:
    return F.least(F.lit(SCORE_STEPS), F.greatest(F.lit(0), F.floor(score / SCORE_STEP))).cast("int")
