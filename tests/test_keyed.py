"""Key table, lookups and as-of lookups against a plain model."""

import random

import pytest

from rivulet.operators import keyed


def test_last_write_wins(spark):
    writes = spark.createDataFrame(
        [(1, "name", "a"), (3, "name", "c"), (2, "name", "b"), (4, "city", "x"),
         (5, "city", None), (6, "empty", ""), (6, "empty", "")],
        "write_seq bigint, key string, value string")
    table = {r.key: (r.value, r.write_seq) for r in keyed.kv_upsert(writes).collect()}
    assert table == {"name": ("c", 3), "city": ("x", 4), "empty": ("", 6)}
    reads = spark.createDataFrame([(10, "name"), (11, "city"), (12, "other"), (13, None),
                                   (14, "NAME"), (15, "name ")], "read_seq bigint, key string")
    got = {r.read_seq: r.value for r in keyed.kv_lookup(reads, keyed.kv_upsert(writes)).collect()}
    assert got == {10: "c", 11: "x", 12: None, 13: None, 14: None, 15: None}


def test_merge_equals_one_pass(spark):
    rows = [(i, f"k{i % 7}", f"v{i}") for i in range(100)]
    writes = spark.createDataFrame(rows, "write_seq bigint, key string, value string")
    once = keyed.kv_upsert(writes)
    first = keyed.kv_upsert(writes.where("write_seq % 3 = 0"))
    merged = keyed.kv_merge(first, writes.where("write_seq % 3 <> 0"))
    again = keyed.kv_merge(merged, writes)
    assert sorted(once.collect()) == sorted(merged.collect()) == sorted(again.collect())


def model_as_of(writes, reads):
    out = {}
    for rseq, key in reads:
        best = None
        for wseq, wkey, value in writes:
            if key is not None and wkey == key and value is not None and wseq < rseq:
                if best is None or wseq > best[0]:
                    best = (wseq, value)
        out[rseq] = (best[1] if best else None, best is not None)
    return out


def test_as_of_lookup_matches_model_across_buckets(spark):
    rng = random.Random(7)
    # Made-up commands for the test; "hot" takes a third of all writes.
    keys = ["hot", "a", "b", "B", "a ", ""]
    seqs = rng.sample(range(5000), 900)
    writes, reads = [], []
    for s in seqs[:600]:
        key = "hot" if rng.random() < 0.33 else rng.choice(keys)
        writes.append((s, key, rng.choice(["x", "y", "", None, "z"])))
    for s in seqs[600:]:
        reads.append((s, rng.choice(keys + [None, "missing"])))
    wdf = spark.createDataFrame(writes + writes[:20], "write_seq bigint, key string, value string")
    rdf = spark.createDataFrame(reads, "read_seq bigint, key string")
    got = {r.read_seq: (r.value, r.found) for r in
           keyed.kv_as_of_lookup(wdf, rdf, bucket_span=64).collect()}
    assert got == model_as_of(writes, reads)


def test_file_copies_by_fingerprint(spark):
    from rivulet.operators.records import content_fingerprints, copies_of_earlier
    # Made-up log files: b copies a, c has a's lines in another order,
    # d copies a but is delivered earlier, e is empty.
    lines = [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x"), ("b", 2, "y"),
             ("c", 1, "y"), ("c", 2, "x"), ("d", 1, "x"), ("d", 2, "y")]
    df = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    delivered = spark.createDataFrame([("a", 2), ("b", 3), ("c", 1), ("d", 1), ("e", 0)],
                                      "file_path string, t int")
    prints = content_fingerprints(df).join(delivered, "file_path", "right").fillna(
        0, ["n_rows"])
    got = {r.file_path: r.original_path for r in
           copies_of_earlier(prints, ["t", "file_path"]).collect()}
    assert got == {"a": "d", "b": "d"}


@pytest.mark.parametrize("span", [1, 7, 1 << 20])
def test_history_joins_periods_across_buckets(spark, span):
    rng = random.Random(2)
    # One key has half of all writes and keeps its values over many buckets.
    writes = [(s, "hot" if s % 2 else rng.choice(["a", "A", "a ", "b"]),
               rng.choice([None, "", " ", "x"]) if s % 2 == 0 else "xy"[s // 90 % 2]) for s in range(600)]
    writes += writes[40:60]
    expected, current = [], {}
    for s, key, value in sorted(set(writes), key=lambda w: w[0]):
        if value is not None and current.get(key, [None, None])[1] != value:
            if key in current:
                current[key][3] = s
            current[key] = [key, value, s, None]
            expected.append(current[key])
    got = keyed.kv_history(spark.createDataFrame(writes, "write_seq long, key string, value string"), bucket_span=span)
    assert got.columns == ["key", "value", "from_seq", "to_seq"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected), key=repr)
