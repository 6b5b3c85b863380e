"""Bulk and feedback iteration."""

from pyspark.sql import functions as F

from rivulet.operators import iteration, transforms


def test_bulk_ten_rounds_of_one(spark):
    df = spark.createDataFrame([(0, 1)], "seq bigint, value int")
    out = iteration.bulk_iterate(df, 10, iteration.add_round)
    assert [r.value for r in out.collect()] == [56]


def test_bulk_round_values(spark):
    df = spark.createDataFrame([(0, 1)], "seq bigint, value int")
    trace = iteration.superstep_trace(df, 10, iteration.add_round).orderBy("round_no")
    assert [r.value for r in trace.collect()] == [2, 4, 7, 11, 16, 22, 29, 37, 46, 56]


def test_bulk_zero_rounds_empty_and_overflow(spark):
    df = spark.createDataFrame([(0, 2147483647), (1, -3)], "seq bigint, value int")
    assert sorted(r.value for r in iteration.bulk_iterate(df, 0, iteration.add_round).collect()) \
        == [-3, 2147483647]
    assert sorted(r.value for r in iteration.bulk_iterate(df, 10, iteration.add_round).collect()) \
        == [52, 2147483702]
    empty = spark.createDataFrame([], "seq bigint, value int")
    assert iteration.bulk_iterate(empty, 10, iteration.add_round).count() == 0


def test_bulk_many_rounds_cuts_lineage(spark, scratch):
    df = spark.createDataFrame([(i, i) for i in range(50)], "seq bigint, value int")
    out = iteration.bulk_iterate(df, 1000, iteration.add_round, fuse=100, work_dir=scratch)
    assert sorted(r.value for r in out.collect()) == [i + 500500 for i in range(50)]
    assert len(out._jdf.queryExecution().analyzed().toString()) < 20000


def test_superstep_map(spark):
    df = spark.createDataFrame([(0, 1), (1, None)], "seq bigint, value int")
    got = iteration.superstep_map(df, 10).collect()
    assert sorted((r.seq, r.value) for r in got if r.value is not None) == [(0, 11)]


def test_feedback_passes(spark):
    df = spark.createDataFrame([(0, 0), (1, 7), (2, 9999)], "seq bigint, value int")
    got = iteration.feedback_iterate(df, 3).collect()
    by_seed = {}
    for r in got:
        by_seed.setdefault(r.seq, []).append((r.pass_no, r.value))
    assert sorted(by_seed[0]) == [(1, 2), (2, 4), (3, 6)]
    assert sorted(by_seed[1]) == [(1, 9), (2, 11), (3, 13)]
    assert sorted(by_seed[2]) == [(1, 10001), (2, 10003), (3, 10005)]
    assert iteration.feedback_iterate(df, 0).count() == 0


def test_feedback_until(spark):
    df = spark.createDataFrame([(0, 9990), (1, 10000), (2, 0), (3, 9997)],
                               "seq bigint, value int")
    got = iteration.feedback_iterate(df, 10, keep=lambda v: v < 10000).collect()
    per = {}
    for r in got:
        per.setdefault(r.seq, []).append(r.value)
    assert sorted(per[0]) == [9992, 9994, 9996, 9998, 10000]
    assert per[1] == [10002]
    assert sorted(per[2]) == [2 * k for k in range(1, 11)]
    assert sorted(per[3]) == [9999, 10001]


def test_transforms(spark):
    df = spark.createDataFrame([(0, 5), (1, -1), (2, 0), (3, -2), (4, None), (5, 2147483647)],
                               "seq bigint, value int")
    kept = [r.value for r in transforms.sentinel_filter(df).orderBy("seq").collect()]
    assert kept == [5, 0, -2, None, 2147483647]
    tokens = [r.value for r in transforms.sentinel_project(df).collect()]
    assert tokens == [-1] * 6
    added = [r.value for r in transforms.map_add_constant(df).orderBy("seq").collect()]
    assert added == [7, 1, 2, 0, None, 2147483649]


def test_co_flat_map_bag(spark):
    left = spark.createDataFrame([(0, 5), (1, 5), (2, 7)], "seq bigint, value int")
    right = spark.createDataFrame([(3, 1), (4, 2)], "seq bigint, value int")
    out = transforms.co_flat_map(left, right, lambda d: d, transforms.sentinel_project)
    assert out.columns == ["side", "seq", "value"]
    assert sorted(r.value for r in out.collect()) == [-1, -1, 5, 5, 7]
    doubled = transforms.co_flat_map(
        left, right, lambda d: d.withColumn("value", F.explode(F.array("value", "value"))),
        lambda d: d.limit(0))
    assert doubled.count() == 6
