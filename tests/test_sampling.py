"""Reservoir samples and online classification against brute-force models."""

import hashlib

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators import ranges, sampling


def model_priority(seq):
    return int(hashlib.md5(f"42:{seq}".encode()).hexdigest()[:15], 16)


def model_online(records, k, offer=lambda v: v is not None):
    """Per record (in order), the sorted values of the top-k earlier records."""
    out, seen = [], []
    for seq, value, prio in records:
        top = sorted(seen, key=lambda r: (-r[2], r[0]))[:k]
        out.append((seq, sorted(r[1] for r in top)))
        if offer(value):
            seen.append((seq, value, prio))
    return out


def model_index(value, bounds):
    if value is None:
        return None
    if not bounds:
        return -1
    return sum(1 for b in bounds if b <= value)


# Rows with supplied priorities; each row is classified before it is offered.
F5_ROWS = [(0, 50, 40), (1, 10, 90), (2, 80, 20), (3, 30, 10), (4, 60, 70), (5, 60, 40),
           (6, 5, 95)]


def test_online_golden_case(spark, scratch):
    df = spark.createDataFrame(F5_ROWS, "seq bigint, value int, priority bigint")
    got = ranges.online_range_assign(df, k=3, work_dir=scratch).orderBy("seq").collect()
    assert [r.range_idx for r in got] == [-1, 0, 2, 1, 2, 3, 0]
    assert [list(r.bounds) for r in got][3:] == [[10, 50, 80], [10, 50, 80], [10, 50, 60],
                                                 [10, 50, 60]]
    final = sampling.top_k(df, 3)
    assert sorted(r.value for r in final.collect()) == [5, 10, 60]


def test_sample_ignores_partitioning_and_copies(spark):
    rows = [(i, i % 17) for i in range(300)]
    df = spark.createDataFrame(rows + rows[:40], "seq bigint, value int")
    a = sampling.reservoir_sample(df.repartition(1), 9).collect()
    b = sampling.reservoir_sample(df.repartition(11), 9).collect()
    expected = sorted(rows, key=lambda r: -model_priority(r[0]))[:9]
    assert sorted(a) == sorted(b)
    assert sorted((r.seq, r.value) for r in a) == sorted(expected)


def test_sample_merges(spark):
    df = spark.createDataFrame([(i, i) for i in range(200)], "seq bigint, value int")
    left = sampling.reservoir_sample(df.where("seq < 120"), 9)
    right = sampling.reservoir_sample(df.where("seq >= 120"), 9)
    merged = sampling.top_k(left.unionByName(right), 9)
    assert sorted(merged.collect()) == sorted(sampling.reservoir_sample(df, 9).collect())


def test_sample_skips_nulls_and_keeps_negatives(spark):
    df = spark.createDataFrame([(1, None), (2, -1), (3, 5)], "seq bigint, value int")
    got = sampling.reservoir_sample(df, 9).collect()
    assert sorted((r.seq, r.value) for r in got) == [(2, -1), (3, 5)]


def test_sample_by_group(spark):
    rows = [(g, i, i * 3) for g in range(3) for i in range(g * 100, g * 100 + 40)]
    df = spark.createDataFrame(rows, "g int, seq bigint, value int")
    got = sampling.reservoir_sample(df, 4, by=["g"]).collect()
    for g in range(3):
        mine = [r for r in rows if r[0] == g]
        expected = sorted(mine, key=lambda r: -model_priority(r[1]))[:4]
        assert sorted(r.seq for r in got if r.g == g) == sorted(r[1] for r in expected)


def test_empty_sample_boundaries(spark):
    empty = spark.createDataFrame([], "seq bigint, value int")
    row = ranges.range_boundaries(sampling.reservoir_sample(empty, 9)).first()
    assert (list(row.bounds), row.n_bounds) == ([], 0)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(-5, 60)), min_size=0, max_size=120),
       st.integers(1, 5), st.integers(1, 40))
def test_online_matches_model(spark, values, k, gap):
    """Sparse and dense seq layouts, nulls and repeated values."""
    records = [(i * gap + (i % 3), v, model_priority(i * gap + (i % 3)))
               for i, v in enumerate(values)]
    df = spark.createDataFrame(records, "seq bigint, value int, priority bigint")
    from rivulet.session import new_work_dir
    got = {r.seq: (r.range_idx, list(r.bounds)) for r in
           ranges.online_range_assign(df, k=k, work_dir=new_work_dir(spark, "h")).collect()}
    expected = model_online(records, k)
    assert len(got) == len(records)
    for (seq, value, _), (_, bounds) in zip(records, expected):
        assert got[seq] == (model_index(value, bounds), bounds)


@pytest.mark.parametrize("order", [lambda i: i - 10**12 * (i == 0), lambda i: i // 900])
def test_online_order_key_with_outlier_or_ties(spark, scratch, order):
    """A record far before all others, or many with the same first key, change nothing."""
    records = [(order(i), i, i * 37 % 101, model_priority(i)) for i in range(1200)]
    df = spark.createDataFrame(records, "at bigint, seq bigint, value int, priority bigint")
    got = {r.seq: list(r.bounds) for r in
           ranges.online_range_assign(df, k=4, order_cols=("at", "seq"), work_dir=scratch).collect()}
    expected = model_online([r[1:] for r in records], 4)
    assert got == {r[1]: bounds for r, (_, bounds) in zip(records, expected)}


def test_online_by_group_with_copies_and_prior(spark, scratch):
    records = [(g, s, (s * 7) % 23, model_priority(s)) for g in range(2)
               for s in range(g, 200, 2)]
    df = spark.createDataFrame(records + records[:15], "g int, seq bigint, value int, priority bigint")
    got = ranges.online_range_assign(df, k=3, by=["g"], work_dir=scratch + "/a").collect()
    assert len(got) == len(records)
    for g in range(2):
        mine = [(s, v, p) for gg, s, v, p in records if gg == g]
        expected = dict((s, b) for s, b in model_online(mine, 3))
        for r in got:
            if r.g == g:
                assert list(r.bounds) == expected[r.seq]
    # Resuming from the saved sample of the first 120 seqs gives the same rows.
    history = df.where("seq < 120")
    prior = sampling.top_k(history, 3, by=["g"]).select("g", "seq", "value", "priority")
    resumed = ranges.online_range_assign(df.where("seq >= 120"), k=3, by=["g"], prior=prior,
                                         work_dir=scratch + "/b")
    whole = {(r.g, r.seq): r.range_idx for r in got}
    assert all(whole[(r.g, r.seq)] == r.range_idx for r in resumed.collect())


def test_online_arrival_order_with_offer_rule(spark, scratch):
    # Order by (arrived, seq); -1 and null are never sampled.
    rows = [(s, v, (s * 37) % 11, model_priority(s)) for s, v in
            enumerate([3, -1, None, 8, 1, -1, 9, 4, 4, 0, 7, None, 2])]
    df = spark.createDataFrame(rows, "seq bigint, value int, arrived int, priority bigint")
    offer = F.col("value").isNotNull() & (F.col("value") != -1)
    got = {r.seq: list(r.bounds) for r in ranges.online_range_assign(
        df, k=3, order_cols=("arrived", "seq"), offer=offer, work_dir=scratch).collect()}
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    expected = model_online([(s, v, p) for s, v, _, p in ordered], 3,
                            offer=lambda v: v is not None and v != -1)
    assert got == dict(expected)


def test_range_counts_lists_empty_ranges(spark):
    bounds = spark.createDataFrame([([10, 10, 30], 3)], "bounds array<int>, n_bounds int")
    recs = spark.createDataFrame([(1, 5), (2, 10), (3, 40), (4, None)], "seq bigint, value int")
    assigned = ranges.range_assign(recs, bounds)
    counts = dict((r.range_idx, r.n_rows) for r in ranges.range_counts(assigned, bounds).collect())
    assert counts == {0: 1, 1: 0, 2: 1, 3: 1}
    none = spark.createDataFrame([([], 0)], "bounds array<int>, n_bounds int")
    counts = dict((r.range_idx, r.n_rows) for r in
                  ranges.range_counts(ranges.range_assign(recs, none), none).collect())
    assert counts == {-1: 3}


def test_top_k_with_a_huge_copy_group(spark):
    # One record landed 3000 times and holds the best priority.
    rows = [(s, s % 10, s * 10) for s in range(1, 400)] + [(0, 5, 10**9)] * 3000
    df = spark.createDataFrame(rows, "seq bigint, value int, priority bigint").repartition(6)
    got = sampling.top_k(df, 5).collect()
    assert sorted(r.seq for r in got) == [0, 396, 397, 398, 399]


def test_online_keeps_null_groups(spark, scratch):
    rows = [(None if s % 3 == 0 else s % 2, s, s % 7, model_priority(s)) for s in range(60)]
    df = spark.createDataFrame(rows, "g int, seq bigint, value int, priority bigint")
    got = ranges.online_range_assign(df, k=2, by=["g"], work_dir=scratch).collect()
    assert len(got) == 60
    for g in (None, 0, 1):
        mine = [(s, v, p) for gg, s, v, p in rows if gg == g]
        expected = dict(model_online(mine, 2))
        assert all(list(r.bounds) == expected[r.seq] for r in got if r.g == g)


def test_inclusion_frequency_is_uniform(spark):
    """Over 400 salts, each of 40 records is sampled about k/n = 9/40 of the time."""
    from rivulet.functions.hashing import md5_prefix60
    trials = spark.range(400).select(F.col("id").alias("salt"), F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(39).cast("bigint"))).alias("seq"))
    ranked = trials.withColumn("priority", md5_prefix60(
        F.concat(F.col("salt").cast("string"), F.lit(":"), F.col("seq").cast("string"))))
    picked = sampling.top_k(ranked, 9, by=["salt"])
    per_salt = {r.salt: r.n for r in picked.groupBy("salt").agg(F.count("*").alias("n")).collect()}
    assert set(per_salt.values()) == {9}
    freq = [r.n / 400 for r in picked.groupBy("seq").agg(F.count("*").alias("n")).collect()]
    assert len(freq) == 40 and all(0.14 < f < 0.31 for f in freq)


def test_online_priority_ties_go_to_smaller_id(spark, scratch):
    # Equal priorities: the smaller seq wins, even when it arrives later.
    rows = [(10, 1, 5, 100), (11, 2, 7, 100), (3, 3, 9, 100), (4, 4, 1, 50), (12, 5, 2, 0)]
    df = spark.createDataFrame(rows, "seq bigint, arrived int, value int, priority bigint")
    got = {r.seq: list(r.bounds) for r in ranges.online_range_assign(
        df, k=2, order_cols=("arrived", "seq"), work_dir=scratch).collect()}
    assert got == {10: [], 11: [5], 3: [5, 7], 4: [5, 9], 12: [5, 9]}
