"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  A word's form is its most frequent near word, if that is
clearly more frequent than the word itself; following forms leads to its root.

Near words are found with an index of grams of variable length:

- Words get a mark at both ends.  The dictionary of grams is pruned by
  frequency: a gram has one character, and a longer one only where the shorter
  is frequent.  The frequent ones are a few dozen, whatever the vocabulary.
- A word is cut into grams from its start, and again from its end.  Where a gram
  ends depends on its own characters only, so words with the same beginning
  have the same first grams, and words with the same end the same last ones.
- One edit changes no gram that ends before it or starts after it.  For every
  word this bounds which grams an edit can affect: those between one of the first
  grams and the last gram that is out of reach.  Near words share all others.
- So a word is listed once for each set of grams that some edit leaves as they
  are.  Words that meet in a list are compared, and each pair is kept once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import free_name, stored

#: Letters of Latin words; only A to Z are lower-cased.
LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
START, END = "\x02", "\x03"
LONGEST = 3
#: A gram is frequent if it is more than one in so many of the grams of its length.
FREQUENT = 64


def find_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per word of each text, in place of the text: the other columns and ``word``.

    A null or empty text has no words.  The new name gets underscores if taken.
    """
    others = [c for c in documents.columns if c != text]
    found = documents.select(*[F.col(f"`{c}`") for c in others], F.explode(
        F.regexp_extract_all(F.col(f"`{text}`"), F.lit(LETTERS), F.lit(0))).alias(free_name(others, "word")))
    word = F.col(found.columns[-1])
    # lower() would change accented letters too, so words with some take the slower way.
    return found.withColumn(found.columns[-1], F.when(F.octet_length(word) == F.char_length(word), F.lower(word))
                            .otherwise(F.translate(word, _UPPER, _LOWER)))


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5, word: str = "word") -> DataFrame:
    """Distinct words (``word``) with their number of rows (``n``), leaving out short and rare ones."""
    return (words.where(F.char_length(word) >= min_length).groupBy(F.col(word).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """The frequent grams, fewer than ``FREQUENT`` of each length below ``LONGEST``."""
    marked = F.concat(F.lit(START), "word", F.lit(END))
    places = words.select(marked.alias("w")).select("w", F.explode(
        F.sequence(F.lit(1), F.char_length("w") - LONGEST + 2)).alias("p"))
    grams = places.select(F.explode(F.array(*[
        F.col("w").substr(F.col("p"), F.lit(size)) for size in range(1, LONGEST)])).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.char_length("gram")))
    return frozenset(r.gram for r in counts.withColumn("total", total)
                     .where(F.col("n") * FREQUENT > F.col("total")).select("gram").collect())


def cuts(word: str, frequent: frozenset[str]) -> list[int]:
    """Where the grams of a marked word end, cut from its start on; 0 comes first."""
    ends = [0]
    while ends[-1] < len(word):
        start = ends[-1]
        end = start + 1
        while end < len(word) and end - start < LONGEST and word[start:end] in frequent:
            end += 1
        ends.append(end)
    return ends


def lists(word: str, frequent: frozenset[str], backward: frozenset[str]) -> list[str]:
    """The lists of the index that hold ``word``: its first and last grams without those that one edit affects.

    ``backward`` holds the frequent grams in reverse.
    """
    word = START + word + END
    size = len(word)
    heads, tails = cuts(word, frequent), cuts(word[::-1], backward)
    found, j = [], len(tails) - 2
    for head, after in zip(heads, heads[1:]):
        # The edit lies before the next cut of either side.
        while j >= 0 and head + tails[j] > size:
            j -= 1
        k = j
        while k >= 0 and after + tails[k + 1] > size:
            found.append(f"{word[:head]} {word[size - tails[k]:]}")
            k -= 1
    return found


def _listed(words: DataFrame) -> DataFrame:
    """Words in the lists (``list``, a hash) of the index."""
    frequent = frequent_grams(words)
    backward = frozenset(gram[::-1] for gram in frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lists(word, frequent, backward) for word in batch.column(0).to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name for names in found for name in names], pa.string()),
                 *[column.take(rows) for column in batch.columns]], ["list", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "list string, word string, n long").withColumn(
        "list", F.xxhash64("list"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words one edit apart, in both orders: ``word, near, n`` (of the near one).

    ``words`` has distinct words (``word``) and how often each occurs (``n``).
    """
    listed = _listed(words)
    a, b = listed.alias("a"), listed.alias("b")
    pairs = (a.join(b, (F.col("a.list") == F.col("b.list")) & (F.col("a.word") < F.col("b.word")))
             .where(F.levenshtein("a.word", "b.word", 1) == 1)
             .select(F.struct("a.word", "a.n").alias("a"), F.struct("b.word", "b.n").alias("b")).distinct())
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(both.alias("p")).select("p.a.word", F.col("p.b.word").alias("near"), "p.b.n")


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word with its form and root: ``word, form, root, n, n_near, form_n``.

    ``words`` has distinct words (``word``) and how often each
    occurs (``n``).  ``n_near`` is the number of near words.  The form
    is the near word of largest ``n`` (ties: the first in code-point order) if
    that is at least ``ratio`` times the word's own, else null, as is ``form_n``.
    The root is the last word reached by following forms, or the word itself.
    An empty table gives an empty one.
    """
    words = stored(words.select("word", "n"))
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")))
    clear = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.less")).alias("form_n")))
    # Counts grow by the ratio with every step, which bounds the steps; each
    # round doubles how many have been taken.
    most = found.agg(F.max("n")).first()[0] or 1
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)) + 1))):
        links = stored(links.alias("a").join(links.alias("b"), F.col("a.root") == F.col("b.word"), "left").select(
            "a.word", F.coalesce("b.root", "a.root").alias("root")))
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
