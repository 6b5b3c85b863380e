"""Token counts, spelling variants and source divergence against plain loops."""

import collections
import os
import random
import re

import pytest

from rivulet.llm import divergence, spelling, token_counts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_counts.PIECES)


# --- token counts -----------------------------------------------------------------

def test_counts_equal_the_library(texts):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(1)
    parts = [" ", "  ", "▁", "a", "the", "\n", "\r", "\t", "é", "日", "\U0001F600", "1", "<s>", "</s>", "<0x0A>", "ing",
             ";", "　", "\xa0", "\x00", "=", "----", "Über"]
    odd = [None, "", " ", "\n", "a", " a", "a ", "▁", " \n ", " " * 3000, "a" * 3000, "=" * 3000, "word " * 20_000]
    odd += ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(3000)]
    rows = token_counts.count_tokens(texts(list(enumerate(odd)))
                                     .withColumnRenamed("ids", "n_tokens"), MODEL).collect()
    assert [r.doc_id for r in rows] == list(range(len(odd))) and rows[0].n_tokens == "mine"
    assert [r.n_tokens_ for r in rows] == [len(ids) for ids in library.encode([t or "" for t in odd])]


def test_no_texts_no_counts_and_other_files_are_refused(texts, tmp_path):
    assert token_counts.count_tokens(texts([]), MODEL).collect() == []
    (tmp_path / "none.model").write_bytes(b"not a model")
    with pytest.raises(Exception):
        token_counts.count_tokens(texts([]), str(tmp_path / "none.model"))


# --- spelling variants ------------------------------------------------------------

def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def grouped(counts, ratio=5):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= ratio * n else None
        rows[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return sorted((w, *r) for w, r in rows.items())


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "etaoinshrdlucmfwypvbgkqjxz"])
def test_variants_equal_all_pairs(spark, letters):
    rng = random.Random(letters)
    counts = {}
    while len(counts) < 600:
        word = "".join(rng.choices(letters, k=rng.randrange(4, 14)))
        for _ in range(rng.randrange(1, 5)):  # a chain of edits
            counts[word] = rng.choice((1, 5, 5, 30, 200, 2000, 50_000))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:]
    counts = {w: n for w, n in counts.items() if len(w) >= 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling.group_variants(words).collect())) == grouped(counts)


def test_words_are_runs_of_letters_in_lower_case(texts):
    rows = [(1, "The-Éa, ÀB×c Ωmega ab1cd"), (2, None), (3, ""), (4, "1 2")]
    found = spelling.find_words(texts(rows).withColumnRenamed("ids", "word")).collect()
    assert [r.word_ for r in found] == ["the", "Éa", "Àb×c", "mega", "ab", "cd"] and found[0].word == "mine"
    counts = spelling.count_words(spelling.find_words(texts([(i, "longer Longer word") for i in range(3)])), 6, 5)
    assert [tuple(r) for r in counts.collect()] == [("longer", 6)]


def test_no_words_no_variants(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


# --- source divergence ------------------------------------------------------------

def audited(documents, top):
    counts, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang, source, text in ([v or "" for v in row] for row in documents):
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    rows = []

    def shares(count, kept):
        total = sum(count[t] for t in kept)
        return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}

    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= 3]
        p = {s: shares(c, kept) for (of, s), c in counts.items() if of == lang}
        q = shares(sum((c for (of, _), c in counts.items() if of == lang), collections.Counter()), kept)
        for s in p:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in p if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, s, part, item, -v, i + 1) for i, (v, item) in enumerate(found)]
    return sorted(rows)


def test_divergence_equals_plain_sums(spark):
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("Ab", "cd", "éf", "日", "G") for b in "abcdefghijklmnopqrstuvwxyz"]
    documents = [(rng.choice(("en", "de", None)), rng.choice(("a", "b", "b", "b", "c")),
                  " 1".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(130)], k=rng.randrange(1, 200))))
                 for _ in range(150)]
    documents += [("en", None, None), ("en", "", "only"), ("en", "empty", ""), ("fr", "x", "rare"), ("fr", "y", "word"),
                  ("one", "x", "alone")] + [("en", "c", "same words " * 3000)] * 4
    rows = spark.createDataFrame(documents, "lang string, source string, text string").repartition(5)
    assert sorted(map(tuple, divergence.audit_sources(rows, top_terms=20).collect())) == audited(documents, 20)
    assert divergence.audit_sources(rows.limit(0)).collect() == []
