"""Finding licence notices in texts and naming their family.

Paragraphs are scored by a sparse logistic regression over word n-grams,
trained here on the notices in ``NOTICES``, whole and in parts, against
ordinary text that uses some of the same words.  A paragraph scoring below the
calibrated probability for its best family is ``unknown``.  A family is
confirmed only if enough of the paragraph's words are in that family's notice.

Paragraphs without any n-gram whose weight speaks for a licence can only be
ordinary, and are skipped before scoring.  Training is on
the driver and on fixed text; scoring uses Spark's own functions only.

Defined results: null and empty texts have no notices; a repeated notice
counts once for a document; repeated documents are reported alike.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.licence_texts import NOTICES, ORDINARY

#: Weights that speak for a licence by less than this are left out.
LEAST_LIFT = 0.2
#: Log odds by which a paragraph is ordinary before any word is read.
ORDINARY_LEAD = 0.5
CONFIRMED_SHARE = 0.5
_WORD = "[a-z0-9]+"


def _grams(text: str) -> set[str]:
    words = re.findall(_WORD, text.lower())
    return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


def train(rounds: int = 400, rate: float = 0.5, decay: float = 1e-3) -> tuple[dict, np.ndarray, np.ndarray]:
    """Weights by n-gram, the bias, and the least probability by class.

    Class 0 is ordinary text.  Half of the parts of each notice are held back;
    a class's least probability is half of the lowest that its own held-back
    parts get.
    """
    samples = [(0, o) for o in ORDINARY]
    for family, notices in enumerate(NOTICES.values(), 1):
        for notice in notices:
            words = notice.split()
            # Long notices are often broken into lines.
            samples += [(family, notice)] + [(family, " ".join(words[k:k + 12])) for k in range(0, len(words) - 12, 6)]
    grams = [_grams(text) for _, text in samples]
    vocabulary = {g: i for i, g in enumerate(sorted(set().union(*grams)))}
    x = np.zeros((len(samples), len(vocabulary)))
    for row, found in enumerate(grams):
        x[row, [vocabulary[g] for g in found]] = 1
    kind = np.array([k for k, _ in samples])
    used = x.any(1)
    whole = np.array([k == 0 or text in NOTICES[list(NOTICES)[k - 1]] for k, text in samples])
    fitted = used & (whole | (np.arange(len(samples)) % 2 == 0))
    # Ordinary text counts as much as all notices.
    importance = np.where(kind == 0, (kind > 0).sum() / (kind == 0).sum(), 1.0)[fitted, None] / 2
    target = np.eye(len(NOTICES) + 1)[kind]
    weights, bias = np.zeros((len(vocabulary), len(NOTICES) + 1)), np.zeros(len(NOTICES) + 1)

    def odds(rows: np.ndarray) -> np.ndarray:
        p = np.exp(x[rows] @ weights + bias)
        return p / p.sum(1, keepdims=True)

    for _ in range(rounds):
        error = importance * (odds(fitted) - target[fitted])
        weights -= rate * (x[fitted].T @ error / fitted.sum() * 10 + decay * weights)
        bias -= rate * error.mean(0)
    lift = (weights[:, 1:] - weights[:, :1]).max(1)
    # Neither do n-grams that several ordinary sentences hold.
    weak = (lift < LEAST_LIFT) | (x[kind == 0].sum(0) > 2)
    weights[(lift > 0) & weak] = 0
    bias[0] = bias.max() + ORDINARY_LEAD
    held = odds(used & ~fitted)
    held_kind = kind[used & ~fitted]
    right = held.argmax(1) == held_kind
    least = np.array([0.5 * held[right & (held_kind == k), k].min(initial=1.0) for k in range(len(NOTICES) + 1)])
    return {g: weights[i] for g, i in vocabulary.items() if weights[i].any()}, bias, least


def _any_of(grams: set[str]) -> str:
    """Pattern for lower-case text that holds any of the n-grams."""
    short = sorted(g for g in grams if not any(part in grams for part in _grams(g) - {g}))
    by_start = {}
    for gram in short:
        by_start.setdefault(gram[0], []).append(gram[1:].replace(" ", "[^a-z0-9]+"))
    return "(?<![a-z0-9])(?:" + "|".join(f"{a}(?:{'|'.join(b)})" for a, b in by_start.items()) + ")(?![a-z0-9])"


def _runs(words: str, n: int) -> F.Column:
    """All runs of ``n`` words, each joined by blanks."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))


def find_notices(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Distinct notices of each document that has any: ``key``, ``paragraph``, ``family``,
    ``probability`` and ``share`` (of its words found in the family's notices)."""
    spark = documents.sparkSession
    weights, bias, least = train()
    families = ["ordinary", *NOTICES]
    table = F.broadcast(spark.createDataFrame(
        [(g, w.tolist()) for g, w in weights.items()], "gram string, weights array<double>"))
    notices = [sorted(set(re.findall(_WORD, " ".join(n).lower()))) for n in NOTICES.values()]
    telling = _any_of({g for g, w in weights.items() if (w[1:] > w[0]).any()})
    paragraphs = (documents.where(F.lower(text).rlike(telling))
                  .select(F.col(key).alias("doc"), F.explode(F.split(text, "\n")).alias("paragraph"))
                  .where(F.lower("paragraph").rlike(telling)).distinct())
    # Equal paragraphs are scored once, however many documents hold them.
    distinct = paragraphs.select("paragraph").distinct().withColumn(
        "words", F.regexp_extract_all(F.lower("paragraph"), F.lit(f"({_WORD})"), F.lit(1)))
    grams = F.array_distinct(F.flatten(F.array(*[_runs("words", n) for n in (1, 2, 3)])))
    sums = [F.exp(F.sum(F.col("weights")[i]) + float(bias[i])).alias(f"p{i}") for i in range(len(families))]
    scored = (distinct.withColumn("gram", F.explode(grams)).join(table, "gram")
              .groupBy("paragraph").agg(F.first("words").alias("words"), *sums))
    total = sum((F.col(f"p{i}") for i in range(len(families))), F.lit(0.0))
    best = F.greatest(*[F.struct((F.col(f"p{i}") / total).alias("p"), F.lit(i).alias("i")) for i in range(len(families))])
    known = F.array(F.array().cast("array<string>"), *[F.array(*map(F.lit, n)) for n in notices])
    judged = (scored.withColumn("best", best).where("best.i > 0")
              .withColumn("share", F.size(F.array_intersect("words", F.get(known, F.col("best.i"))))
                          / F.size(F.array_distinct("words"))))
    sure = ((F.col("best.p") >= F.get(F.array(*[F.lit(float(v)) for v in least]), F.col("best.i")))
            & (F.col("share") >= CONFIRMED_SHARE))
    name = F.get(F.array(*map(F.lit, families)), F.col("best.i"))
    return (paragraphs.join(judged, "paragraph")
            .select(F.col("doc").alias(key), "paragraph", F.when(sure, name).otherwise("unknown").alias("family"),
                    F.col("best.p").alias("probability"), "share"))
