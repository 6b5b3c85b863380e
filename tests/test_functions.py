"""Column expressions: hashes, items and range indexes."""

import ipaddress
import random

from pyspark.sql import functions as F

from rivulet.functions.addresses import canonical_address
from rivulet.functions.hashing import priority, stable_hash
from rivulet.functions.ranges import range_index
from rivulet.sources.generators import random_int, synthetic_table


def test_random_int_first_values(spark):
    rows = spark.range(5).select(random_int("id").alias("v")).orderBy(F.monotonically_increasing_id())
    assert [r.v for r in rows.collect()] == [4080, 1934, 5264, 8732, 5319]


def test_synthetic_rows(spark):
    rows = synthetic_table(spark, 3).orderBy("id").collect()
    assert [(r.c1, r.c2, r.c3, r.c4) for r in rows] == [(18, "s", 0, 4), (1, "m", 2, 2),
                                                       (15, "g", 2, 1)]


def test_synthetic_domain_and_distinct_rows(spark):
    df = synthetic_table(spark, 10000)
    stats = df.agg(F.min("c1"), F.max("c1"), F.min("c2"), F.max("c2"), F.max("c3"),
                   F.max("c4")).first()
    assert tuple(stats) == (0, 19, "a", "y", 4, 4)
    assert df.select("c1", "c2", "c3", "c4").distinct().count() == 6858


def test_synthetic_independent_of_partitioning(spark):
    one = synthetic_table(spark, 500).repartition(1)
    many = synthetic_table(spark, 500).repartition(7)
    assert sorted(one.collect()) == sorted(many.collect())


def test_priority_is_md5_prefix(spark):
    row = spark.range(1).select(priority(F.lit(0)).alias("p"),
                                stable_hash("value", F.lit(0)).alias("h")).first()
    import hashlib
    assert row.p == int(hashlib.md5(b"42:0").hexdigest()[:15], 16)
    assert row.h == int(hashlib.md5(b"42:value:0").hexdigest()[:15], 16)


def test_range_index_cases(spark):
    cases = [
        ([], 5, -1),
        ([10], 9, 0), ([10], 10, 1), ([10], 11, 1),
        ([10, 20, 30], 9, 0), ([10, 20, 30], 10, 1), ([10, 20, 30], 19, 1),
        ([10, 20, 30], 20, 2), ([10, 20, 30], 29, 2), ([10, 20, 30], 30, 3),
        ([10, 20, 30], 31, 3),
        ([10, 10, 30], 9, 0), ([10, 10, 30], 10, 2), ([10, 10, 30], 29, 2),
        ([10, 10, 30], 30, 3),
        ([10, 20], None, None),
    ]
    df = spark.createDataFrame(cases, "bounds array<int>, value int, expected int")
    rows = df.select(range_index("value", "bounds").alias("got"), "expected").collect()
    assert all(r.got == r.expected for r in rows)


def test_range_index_empty_and_null(spark):
    df = spark.createDataFrame([([], None)], "bounds array<int>, value int")
    row = df.select(range_index("value", "bounds", empty_first=True).alias("a"),
                    range_index("value", "bounds", empty_first=False).alias("b")).first()
    assert (row.a, row.b) == (-1, None)


def test_addresses_have_one_spelling(spark):
    rng = random.Random(3)

    def written():
        groups = [rng.choice(["0", "0", "0000", "1", "0db8", "FFFF", "a", "12345", "g", ""]) if rng.random() < 0.1 else
                  rng.choice(["0", "00", "1", "db8", "FfFf"]) for _ in range(rng.choice((1, 3, 6, 7, 8, 8, 9)))]
        if rng.random() < 0.3:
            groups[-1] = rng.choice(["1.2.3.4", "255.0.10.1", "1.2.3", "01.2.3.4", "256.1.1.1", "1.2.3.4.5"])
        text = ":".join(groups)
        if rng.random() < 0.6:
            at = rng.randrange(len(groups) + 1)
            text = ":".join(groups[:at]) + "::" + ":".join(groups[at:])
        return text

    texts = ["::", "::1", "1::", ":", ":::", "1:::2", "1::2::3", "", " ", "1.2.3.4", "1.2.3.4\n", "::1\n", "\uff11.2.3.4", "fe80::1%0",
             "[::1]", "::/0", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8::", None, "::\u212a", "1.2.3.4::"]
    texts += [written() for _ in range(3000)]

    def expected(text):
        try:
            address = ipaddress.ip_address(text or "")
        except ValueError:
            return None
        if address.version == 4:
            return text
        return None if "%" in text else ":".join(
            f"{int(address) >> 16 * i & 0xFFFF:x}" for i in range(7, -1, -1))

    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", canonical_address("t").alias("a")).collect()
    assert [(r.t, r.a) for r in rows] == [(t, expected(t)) for t in texts]
    assert sum(r.a is not None for r in rows) > 500
