"""Corpus operations against brute force, exact round trips and held-out accuracy."""

import base64
import collections
import itertools
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.llm import (bpe, components, decontamination, html, licences, packing, quality, quotations,
                         scoring, sharding, similarity)

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.MULTILINGUAL)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts, among them null, empty, repeated, blank and very long ones.
WORDS = [f"w{i}" for i in range(400)]


def made_up(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (None, "no key"),
       (6, made_up(0, 30_000)), (7, "Ünï çödé 日本 😀 'll don't  x")]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# --- quality ----------------------------------------------------------------------

def test_measures_match_a_plain_count():
    cases = [t for _, t in ODD] + ["a b c d e f a b c d e\nx\nx\n\n\n x", "a b c d e a b c d e a", "#*|< &\n#*|< &"]
    got = quality.measure_texts(pa.array(cases, pa.string()))
    for row, text in enumerate(cases):
        w = words(text)
        runs = {}
        for i in range(len(w) - 4):
            runs.setdefault(tuple(w[i:i + 5]), []).append(i)
        covered = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        expected = [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(covered)]
        assert [int(got[c][row]) for c in quality.COUNTS] == expected


def test_binomial_bound_is_exact():
    for k, n, p in ((0, 300, 0.01), (3, 900, 0.01), (12, 2000, 0.01)):
        tail = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        assert quality.proves(k, n, p, tail * 1.0001) and not quality.proves(k, n, p, tail * 0.9999)
    assert not quality.proves(0, 0, 0.01, 0.5)


def test_rules_reject_bad_documents_and_few_good_ones(spark):
    good = [(i, made_up(i, 40), "en", 1) for i in range(3000)]
    bad = [(10_000 + i, " | ".join(made_up(i, 40).split()), "en", 0) for i in range(600)]
    rows = spark.createDataFrame([*good, *bad, (-1, None, None, 0), (-2, made_up(1, 40), None, 1)],
                                 "doc_id long, text string, lang string, quality int")
    kept = quality.keep_good(rows.drop("quality"), rows.select("doc_id", "quality"))
    assert kept.columns == ["doc_id", "text", "lang"]
    ids = {r.doc_id for r in kept.collect()}
    assert sum(i < 10_000 for i in ids) >= 0.99 * 3000 and -2 in ids and -1 not in ids
    assert sum(i >= 10_000 for i in ids) < 30


# --- decontamination --------------------------------------------------------------

def test_matches_equal_a_plain_search(spark, texts):
    items = [(str(i), made_up(900 + i, n)) for i, n in enumerate((30, 12, 10, 4, 1))] + [("none", ""), ("null", None)]
    documents = ODD + [(20, made_up(5, 50) + " " + items[0][1].upper() + " " + made_up(6, 9)),
                       (21, "x " + " ".join(items[1][1].split()[1:11]) + "! y"), (22, items[3][1])]
    window = {}
    for name, text in items:
        w = re.findall(r"[a-z0-9]+", text or "")
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            window.setdefault(tuple(w[i:i + 10]), set()).add(name)
    found = decontamination.find_matches(texts(documents), spark.createDataFrame(items, "item_id string, text string"))
    rows = found.select("text", decontamination.words_hit("matches").alias("hit"), "matches").collect()
    assert len(rows) == len(documents)
    for row in rows:
        w = re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", (row.text or "").lower())
        hits = [(i, len(k), names) for k, names in window.items() for i in range(len(w)) if tuple(w[i:i + len(k)]) == k]
        assert row.hit == len({i + j for i, n, _ in hits for j in range(n)})
        assert {m.item for m in row.matches} == set().union(*[names for *_, names in hits])


def test_empty_benchmark_leaves_all(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_contaminated(texts(ODD), none).count() == len(ODD)


# --- near duplicates --------------------------------------------------------------

def shingled(text):
    w = words((text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def test_groups_equal_all_pairs(texts):
    rng = random.Random(3)
    documents = [r for r in ODD if r[0] is not None]
    for family in range(12):
        base = made_up(100 + family, rng.choice((6, 20, 90, 400))).split()
        for copy in range(14):
            changed = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                changed[rng.randrange(len(changed))] = rng.choice(WORDS)
            documents.append((100 * (family + 1) + copy, " ".join(changed[rng.randrange(3):])))
    sets = [(i, shingled(t)) for i, t in documents]
    group = {i: i for i, _ in sets}
    for a, x in sets:
        for b, y in sets:
            if x and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    rows = similarity.near_duplicates(texts(documents)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == sorted(
        (i, len(s), group[i]) for i, s in sets)
    kept = similarity.keep_one_of_each(texts(documents))
    assert {r.doc_id for r in kept.collect()} == set(group.values()) and "ids" in kept.columns


def test_texts_that_share_a_key_are_judged_alone(texts):
    one, two, three = made_up(31, 40), made_up(32, 40), made_up(33, 40)
    rows = [(1, one), (5, one + " x"), (5, two), (5, two), (6, two), (None, three), (None, three), (8, three), (9, None)]
    kept = similarity.keep_one_of_each(texts(rows)).collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", one, two, three])
    assert {r.doc_id for r in kept} == {1, 5, None, 9}


def test_no_documents_no_groups(texts):
    assert similarity.near_duplicates(texts([])).collect() == []


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("(id * 7) % 301 as a", "((id + 1) * 7) % 301 as b")
    assert {r.component for r in components.connect(links).collect()} == {0}


# --- tokens -----------------------------------------------------------------------

def test_encoding_equals_the_library_and_decodes(texts):
    tiktoken = pytest.importorskip("tiktoken")
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = ["'", "s", "re", "ll", " ", "\n", "\t", "a", "B", "1", "!", "é", "日", " ", "​", "😀", "\x1c"]
    odd = [t for _, t in ODD] + ["a" * 3000, " " * 3000] + [
        "".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)]
    rows = bpe.encode_texts(texts(list(enumerate(odd))), RANKS, decode=True).collect()
    assert len(rows) == len(odd) and rows[0].ids == "mine"  # the column of that name stays
    for row in rows:
        assert row.ids_ == own.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_packed_rows_hold_every_token(texts):
    documents = [(i, t) for i, (_, t) in enumerate(ODD)] + [(100 + i, made_up(i, 5 * i)) for i in range(60)]
    whole = {r.doc_id: r.ids_ for r in bpe.encode_texts(texts(documents), RANKS).collect()}
    found = {i: [] for i in whole}
    rows = packing.pack(texts(documents), RANKS, length=128).collect()
    for row in rows:
        ids, positions = (np.frombuffer(b, np.int32).tolist() for b in (row.ids, row.positions))
        assert len(ids) == len(positions) == 128
        for doc, first, a, b in zip(row.docs, row.first_tokens, row.ends, row.ends[1:]):
            assert positions[a:b] == list(range(b - a))
            found[doc].append((first, ids[a:b]))
    assert {i: sum((ids for _, ids in sorted(parts)), []) for i, parts in found.items()} == whole
    assert len(rows) <= 1.05 * sum(map(len, whole.values())) / 128 + 2


def test_best_fit_takes_the_fullest_row_that_fits():
    assert packing.best_fit([7, 5, 3, 2], 10) == [[0, 2], [1, 3]]


# --- shards -----------------------------------------------------------------------

def test_capacity_is_the_smallest_possible():
    rng = random.Random(2)
    for _ in range(200):
        sizes = np.array([rng.randrange(1, 30) for _ in range(rng.randrange(1, 12))])
        shards = rng.randrange(1, 5)
        best = [0] + [10 ** 9] * len(sizes)  # least largest shard of each beginning
        for _ in range(shards):
            best = [0] + [min(best[i + 1], *[max(best[j], sizes[j:i + 1].sum()) for j in range(i + 1)])
                          for i in range(len(sizes))]
        assert sharding.smallest_capacity(sizes, shards) == best[-1]


def test_cuts_keep_the_capacity_and_leave_no_small_rest():
    rng = random.Random(3)
    for _ in range(500):
        sizes = np.array([rng.choice((1, 5, 30, 200)) for _ in range(rng.randrange(1, 60))])
        shards = rng.randrange(1, 9)
        capacity = sharding.smallest_capacity(sizes, shards)
        stops = sharding.even_cuts(np.cumsum(sizes), capacity, shards)
        parts = [sizes[a:b].sum() for a, b in zip([0, *stops], stops)]
        assert len(stops) == shards and stops == sorted(stops) and stops[-1] == len(sizes) and max(parts) <= capacity
    stops = sharding.even_cuts(np.arange(1, 1001) * 7, 7 * 300, 8)  # far more capacity than needed
    assert np.diff([0, *stops]).tolist() == [125] * 8


def test_shards_keep_groups_and_number_rows(spark):
    rows = spark.range(3000).selectExpr("id", "id % 7 + 1 as size", "xxhash64(id div 3) as group").repartition(5)
    placed = sharding.assign_shards(rows, 8, "size", "group").collect()
    assert len({(r.group, r.shard) for r in placed}) == 1000
    for shard in range(8):
        mine = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - 1500) < 60
    assert sharding.assign_shards(rows.limit(0), 8, "size", "group").count() == 0


# --- pages ------------------------------------------------------------------------

PAGE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        "<article><h1>Head &amp; line</h1><p>First <b>bold</b>\n text.<p>Second.</p></article>"
        "<div class=ad>Buy now</div><footer>&copy; Us</footer></body></html>")


def test_main_text_is_the_article(spark):
    pages = [PAGE.replace("First", f"Number {i}") for i in range(40)] + [None, "", "<nav>x</nav>", "<p"]
    rows = html.extract(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {
        i: f"Head & line Number {i} bold text. Second." if i < 40 else "" for i in range(44)} | {43: rows[43].text}


def test_a_head_left_open_ends_where_the_page_begins():
    start = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x>No</noscript>"
    for page in ("<body><p>Text", "<p>Text", "<div>Text</div>", "Text", "<img src=y>Text", "<noscript><body>Text"):
        assert [b.text for b in html.read_blocks(start + page)] == ["Text"]
    assert html.read_blocks(start + "<template><p>Text</p></template></head>") == []


@pytest.mark.parametrize("marked", [0, 10])
def test_articles_in_plain_divs_are_found(spark, marked):
    plain = [PAGE.replace("<article>", "<div class=story>").replace("</article>", "</div>").replace("First", f"Number {i}")
             for i in range(40)]
    bare = "<body><nav><a href=/>Home</a></nav><div>Only a few words in a div.</div><footer>Us</footer>"
    pages = [*plain, bare, *[PAGE] * marked]
    rows = html.extract(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()
    found = {r.page_id: r.text for r in rows}
    assert all(found[i] == f"Head & line Number {i} bold text. Second." for i in range(40))
    assert found[40] == "Only a few words in a div."


def test_any_markup_can_be_read():
    rng = random.Random(6)
    parts = ["<", ">", "!", "[", "]", "--", "/", "?", "&", "#", ";", "=", "'", '"', " ", "p", "a", "x1", "<p>", "</p>",
             "<![x[", "<![if IE]>", "<!DOCTYPE", "<!--", "-->", "<script>", "</script>", "<li>", "<br/>", "<textarea>"]
    for _ in range(5000):
        html.read_blocks("".join(rng.choice(parts) for _ in range(rng.randrange(20))))
    assert [b.text for b in html.read_blocks("a<![x[abc]>b<p>c")] == ["ab", "c"]


def test_time_to_read_markup_grows_with_its_length():
    # Made-up markup: many elements left open, and closing tags that match none.
    started = time.process_time()
    blocks = html.read_blocks("<div>" * 20_000 + "<b>" * 20_000 + "</p>" * 20_000 + "Text" + "</i>x" * 20_000)
    assert "".join(b.text for b in blocks) == "Text" + "x" * 20_000
    assert time.process_time() - started < 5


def test_minimum_cut_equals_trying_all_labels():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randrange(1, 8)
        odds = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def price(labels, odds=odds, edges=edges):
            return (sum(abs(o) for o, x in zip(odds, labels) if (o > 0) != x)
                    + sum(p for a, b, p in edges if labels[a] != labels[b]))

        best = min(price([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert price(html.minimum_cut(odds, edges)) == pytest.approx(best)


# --- language model ---------------------------------------------------------------

@pytest.mark.parametrize("frequent", [scoring.CONTEXTS, 10])
def test_scores_use_all_counts_and_beat_single_words(texts, monkeypatch, frequent):
    monkeypatch.setattr(scoring, "CONTEXTS", frequent)
    rng = random.Random(8)
    after = {w: rng.sample(WORDS, 3) for w in WORDS}

    def walk(n):
        line = [rng.choice(WORDS)]
        while len(line) < n:
            line.append(rng.choice(after[line[-1]]))
        return " ".join(line)

    documents = [(100 + i, walk(60)) for i in range(400)] + [r for r in ODD if r[0] != 5 and r[0]]
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in documents}
    rows = scoring.score(texts(documents).withColumn("training", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1)).collect()
    tokens = {i: words((t or "").lower()) + [None] for i, t in documents}
    count = {}
    for i, line in tokens.items():
        for w in line if not held[i] else ():
            count[w] = count.get(w, 0) + 1
    total = sum(count.values())
    for r in rows:
        base = sum(math.log10((count.get(w, 0) + 0.5) / (total + 0.5 * (len(count) + 1))) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_tokens == len(tokens[r.doc_id]) and r.train_tokens == total
    unseen = [r for r in rows if not r.training and r.doc_id >= 100]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)


def test_every_word_is_a_context_of_its_own(texts, monkeypatch):
    documents = [(i, made_up(i, 50)) for i in range(60)] + [(60, "never seen before w1"), (61, None)]
    scores = []
    for frequent, common in ((scoring.CONTEXTS, scoring.COMMON_PAIRS), (scoring.CONTEXTS, 1), (150, 1000), (10, 1), (0, 1000)):
        monkeypatch.setattr(scoring, "CONTEXTS", frequent)
        monkeypatch.setattr(scoring, "COMMON_PAIRS", common)
        monkeypatch.setattr(scoring, "TOKENS_PER_TASK", 1000)
        rows = scoring.score(texts(documents).withColumn("training", F.col("doc_id") < 45)).collect()
        scores.append([(r.n_known, r.base_score, r.score) for r in sorted(rows, key=lambda r: r.doc_id)])
    for other in scores[1:]:
        assert np.array(other) == pytest.approx(np.array(scores[0]), rel=1e-5)


def mixture(documents, held):
    """The model in plain loops, with exact estimates: a function of a word and the one before it."""
    lines = [[None, *words((t or "").lower()), None] for i, t in documents if not held(i)]
    pairs = [(a, b) for line in lines for a, b in zip(line, line[1:])]
    pair, word, before = collections.Counter(pairs), collections.Counter(b for _, b in pairs), collections.Counter(a for a, _ in pairs)
    kinds = len(word) + 1
    groups = collections.defaultdict(list)
    for a, b in pairs:
        left = before[a] - 1
        groups[int(math.log2(left + 1))].append(
            ((pair[a, b] - 1) / max(left, 1), (word[b] - 1) / (len(pairs) - 1), 1 / kinds))
    weights = {}
    for bucket, shares in groups.items():
        w = np.array([0.4, 0.5, 0.1])
        for _ in range(30):
            part = np.array(shares) * w
            w = (part / part.sum(1, keepdims=True)).mean(0)
        weights[bucket] = w / w.sum()

    def probability(b, a):
        w = weights[int(math.log2(before[a] + 1))]
        return w @ [pair[a, b] / max(before[a], 1), word[b] / len(pairs), 1 / kinds]

    return probability, [*word, "never seen"]


@pytest.mark.parametrize("common", [scoring.COMMON_PAIRS, 200])
def test_scores_equal_a_plain_model_whose_probabilities_add_up_to_one(texts, monkeypatch, common):
    monkeypatch.setattr(scoring, "COMMON_PAIRS", common)
    rng = random.Random(9)
    documents = [(i, " ".join(rng.choices(WORDS, [1 / (k + 1) for k in range(400)], k=80))) for i in range(300)]
    documents += [(300, "w1 new w2 new new w3"), (301, None), (302, "the " * 50)]
    probability, known = mixture(documents, lambda i: i >= 200)
    for a in (None, "w0", "w399", "never seen"):
        assert sum(probability(b, a) for b in known) == pytest.approx(1)
    rows = scoring.score(texts(documents).withColumn("training", F.col("doc_id") < 200)).collect()
    text = dict(documents)
    for r in rows:
        line = [None, *words((text[r.doc_id] or "").lower()), None]
        expected = sum(math.log10(probability(b, a)) for a, b in zip(line, line[1:]))
        assert r.score == pytest.approx(expected, rel=3e-3)


def test_model_gives_all_probability_away():
    model = scoring.Model(np.arange(5, dtype=np.uint64), np.array([4, 3, 2, 1, 1]), 11, 5)
    model.learn(np.column_stack(list(scoring._grouped(np.array([0, 1, 5]), np.full((3, 3), [0.5, 0.1, 0.2])).values())))
    for before, pairs in ((0, [0] * 6), (4, [2, 1, 1, 0, 0, 0])):
        shares = model.shares(np.array(pairs), np.full(6, before), np.array([4, 3, 2, 1, 1, 0]), 0)
        assert (shares @ model.weights[scoring._bucket(np.array([before]))[0]]).sum() == pytest.approx(1)


def test_mixture_weights_are_learned_from_every_training_token(texts, monkeypatch):
    learned = []
    monkeypatch.setattr(scoring.Model, "learn", lambda self, groups: learned.append(groups[:, 1].sum()))
    rows = texts([(i, made_up(i, 50)) for i in range(20)]).withColumn("training", F.col("doc_id") < 15)
    scoring.score(rows)
    assert learned == [15 * 51]


# --- all of them --------------------------------------------------------------------

NAMES = ["measures", "base_failed", "kept", "_stratum", "_cut", "n_words", "matches", "ids", "offsets", "decoded", "row",
         "doc", "set", "size_", "entries", "component_id", "shard", "slot", "_atom", "_part", "_start", "_rank", "count", "hash", "key", "training"]


def test_columns_with_names_that_operators_use_stay(spark):
    rows = spark.createDataFrame([(i, made_up(i, 30), "en") for i in range(12)] + [(12, None, None)],
                                 "doc_id long, text string, lang string")
    rows = rows.select("*", *[F.lit(n).alias(n) for n in NAMES])
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, made_up(3, 30))], "item_id long, text string")
    results = [quality.keep_good(rows, labels), similarity.keep_one_of_each(rows),
               decontamination.remove_contaminated(rows, items), bpe.encode_texts(rows, RANKS, decode=True),
               sharding.assign_shards(rows.selectExpr("*", "1L as size", "xxhash64(doc_id) as group"), 3, "size", "group")]
    for result, n in zip(results, (12, 13, 12, 13, 13)):
        found = result.collect()
        assert len(found) == n and all(r[name] == name for r in found for name in NAMES)


# --- licences and quotations ------------------------------------------------------

def test_notices_are_named_and_ordinary_text_is_not(texts):
    notices = {"Licensed under the Apache License, Version 2.0.": "apache", "Released under the MIT License.": "mit",
               "All rights reserved.": "proprietary", "Licensed under CC BY-NC 4.0.": "creative commons",
               "This work is licensed under the GNU General Public License, version 3.": "gpl"}
    others = ["He lost his driving license in town.", "No permission was given to enter the garden."]
    lines = [*notices, *others]
    rows = licences.find_notices(texts(ODD + [(50 + i, f"Some text.\n{x}\nMore.") for i, x in enumerate(lines)])).collect()
    assert {r.paragraph: r.family for r in rows if r.family != "unknown"} == notices


def test_notices_in_other_words_and_whole_paragraphs_are_named(texts):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this library and its "
             "documentation, to use, copy, modify, merge, publish and sell copies of the Software without restriction.")
    notices = {"You can share this code under GPLv3+": "gpl", "Text available under CC BY-SA 3.0": "creative commons",
               "The code is covered by the Apache-2.0 terms.": "apache", "Source is offered under the GNU GPL": "gpl",
               grant: "mit"}
    others = ["Wir gingen mit den Kindern in den Wald.", "The gnu ran to the river with all the others."]
    rows = licences.find_notices(texts(list(enumerate([*notices, *others])))).collect()
    assert {r.paragraph: r.family for r in rows} == notices


def test_quotes_reach_back_over_any_number_of_turns(spark):
    # Made-up messages for the test: every one quotes a line that only some say themselves.
    said = {0, 7, 1500, 1501, 4000}
    turns = spark.range(5000).selectExpr("'x' as c", "'y' as reply_to", "id as turn", "cast(null as string) as conv_id",
                                         f"if(id in {tuple(said)}, '> yes\nYes', '> yes') as text")
    rows = quotations.link_quotes(turns).collect()
    assert len(rows) == 5000 and rows[0].c == "x"
    assert all(r.reply_to == max((s for s in said if s < r.turn), default=None) for r in rows)


def test_replies_link_to_what_they_quote(spark):
    # Made-up messages for the test.
    turns = [(1, 0, "Where is it?\nI looked."), (1, 1, "> Where is it?\nAt home."), (1, 2, "Hello all"),
             (1, 3, "> > Where is it?\n> At  HOME.\nThanks!"), (1, 4, "> never said\nOdd."), (2, 0, "> At home.\nx"),
             (2, 1, None), (None, 2, "> x")]
    rows = quotations.link_quotes(spark.createDataFrame(turns, "conv_id long, turn long, text string")).collect()
    found = {(r.conv_id, r.turn): (r.text, r.quote_levels, r.reply_to) for r in rows}
    assert found[1, 1] == ("At home.", 1, 0) and found[1, 3] == ("Thanks!", 2, 1)
    assert found[1, 4] == ("Odd.", 1, None) and found[2, 0] == ("x", 1, None)
    assert found[2, 1] == (None, 0, None) and len(rows) == len(turns)


def test_nested_quotes_link_to_their_source(spark):
    # Made-up messages for the test.
    turns = [(0, "Where is it?\nI looked."), (1, "> Where is it?\nAt home."), (2, "> > Where is it?\n> > I looked.\n> At home.\nOk"),
             (3, "> > > I looked.\nSo?"), (4, "> never said\n> > At home.\n> > > I looked.\nHm")]
    rows = quotations.link_quotes(spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn long, text string"))
    found = {r.turn: (r.reply_to, [tuple(q) for q in r.quotes or []]) for r in rows.collect()}
    assert found == {0: (None, []), 1: (0, [(1, 0, 1)]), 2: (1, [(1, 1, 1), (2, 0, 2)]), 3: (0, [(3, 0, 1)]),
                     4: (1, [(2, 1, 1), (3, 0, 1)])}


def quoted_sources(turns):
    """Which message every line of every passage quotes, in plain loops: counts by turn, level and source."""
    own = {t: [x for x in text.split("\n") if x[0] != ">"] for t, text in turns}
    votes = collections.Counter()
    for t, text in turns:
        for level, passage in itertools.groupby(text.split("\n"), lambda x: x.count(">")):
            lines = [x.lstrip("> ") for x in passage]
            blocks = [(0, len(lines))] + [(i, n) for n in (8, 4, 2, 1) for i in range(0, len(lines) - n + 1, n)]
            for place in range(len(lines)) if level else ():
                for i, n in sorted((b for b in blocks if b[0] <= place < b[0] + b[1]), key=lambda b: -b[1]):
                    sources = [s for s in own if s < t and any(own[s][j:j + n] == lines[i:i + n] for j in range(len(own[s])))]
                    if sources:
                        votes[t, level, max(sources)] += 1
                        break
    return votes


def test_passages_link_as_a_whole(spark):
    # Made-up messages for the test.
    turns = [(1, "Yes\nPlan A is ready"), (2, "Yes"), (3, "> Yes\n> Plan A is ready\nGood"), (4, "ready\nYes")]
    rows = quotations.link_quotes(spark.createDataFrame([(1, *t) for t in turns], "conv_id long, turn long, text string"))
    assert {r.turn: r.reply_to for r in rows.collect()} == {1: None, 2: None, 3: 1, 4: None}


def test_quotes_equal_a_plain_search_in_random_conversations(spark):
    # Made-up messages of few different lines, which quote runs of earlier ones, some with a changed line.
    rng = random.Random(6)
    talks = {}
    for c in range(12):
        turns = talks[c] = []
        for t in range(12):
            lines = []
            for level in rng.sample([1, 2, 3], rng.randrange(3)) if t else ():
                source = [x.lstrip("> ") for x in rng.choice(turns)[1].split("\n")]
                start = rng.randrange(len(source))
                part = source[start:start + rng.randrange(1, 9)]
                if rng.random() < 0.3:
                    part[rng.randrange(len(part))] = "changed"
                lines += [">" * level + " " + x for x in part]
            turns.append((t, "\n".join(lines + [rng.choice("abcd") for _ in range(rng.randrange(1, 9))])))
    rows = quotations.link_quotes(spark.createDataFrame(
        [(c, *t) for c, turns in talks.items() for t in turns], "conv_id long, turn long, text string")).collect()
    found = {c: {(r.turn, q.level, q.source): q.lines for r in rows if r.conv_id == c for q in r.quotes or []} for c in talks}
    assert found == {c: dict(quoted_sources(turns)) for c, turns in talks.items()}
