"""Distinct-count sketches: accuracy, merging, blank lines and precision."""

import pytest
from pyspark.sql import functions as F
from rivulet.operators import cardinality


def test_estimates_within_two_percent(spark):
    df = spark.range(0, 200000).select((F.col("id") % 150000).cast("string").alias("item"),
                                       (F.col("id") % 3).alias("g"))
    sketches = cardinality.distinct_sketch(df, "item", by=["g"])
    for r in sketches.withColumn("e", cardinality.estimate("sketch")).collect():
        assert abs(r.e - 50000) <= 0.02 * 50000
    total = cardinality.rollup_sketches(sketches, "g").where("g IS NULL").select(
        "n_rows", cardinality.estimate("sketch").alias("e")).first()
    assert total.n_rows == 200000 and abs(total.e - 150000) <= 0.02 * 150000


def test_merge_of_unequal_precision_fails(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, item string")
    s16 = cardinality.distinct_sketch(df.where("k = 'a'"), "item", by=["k"], lg_k=16)
    s12 = cardinality.distinct_sketch(df.where("k = 'b'"), "item", by=["k"], lg_k=12)
    with pytest.raises(Exception, match="HLL_UNION_DIFFERENT_LG_K"):
        cardinality.sketch_merge(s16.unionByName(s12)).collect()


def test_groups_without_sketch_keep_their_count(spark):
    df = spark.createDataFrame([("s1", 0, None), ("s2", 3, None)], "k string, n_rows bigint, sketch binary")
    some = cardinality.distinct_sketch(spark.createDataFrame([("s2", "x")], "k string, item string"),
                                       "item", by=["k"])
    mixed = df.where("k = 's1'").unionByName(some)
    got = {r.k: (r.n_rows, r.e) for r in cardinality.rollup_sketches(mixed, "k").withColumn(
        "e", cardinality.estimate("sketch")).collect()}
    assert got == {"s1": (0, 0.0), "s2": (1, 1.0), None: (1, 1.0)}


def test_feed_distinct_values(spark):
    rows = [(s, s % 2, v) for s, v in enumerate([7, -7, -1, None, 7, 3, 3, 1000000])]
    df = spark.createDataFrame(rows + rows[:2], "seq bigint, source_id int, value int")
    got = {r.source_id: (r.n_rows, r.distinct_estimate) for r in
           cardinality.feed_distinct_values(df).collect()}
    assert got == {0: (4, 3.0), 1: (4, 3.0), None: (8, 5.0)}
