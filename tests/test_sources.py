"""CSV round trips, record-line validation and feed status."""

import gzip
import os
import random
import re

from pyspark.sql import functions as F
from rivulet.sources.csv import csv_round_trip, read_csv, write_csv
from rivulet.sources.generators import random_int_rows


def test_csv_round_trip_with_nulls_and_overwrite(spark, scratch):
    df = spark.createDataFrame([(1, 0, 5), (2, 3, None), (2, 3, None), (3, 1, -1)],
                               "seq bigint, source_id int, value int")
    path = f"{scratch}/deep/missing/parents/out"
    back = csv_round_trip(df, path, "seq BIGINT, source_id INT, value INT")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    write_csv(df.limit(1), path)
    assert read_csv(spark, path, "seq BIGINT, source_id INT, value INT").count() == 1
    local = path.replace("file:", "")
    text = "".join(open(os.path.join(local, f)).read() for f in os.listdir(local)
                   if f.endswith(".csv"))
    assert "seq" not in text


def test_random_int_rows(spark):
    rows = random_int_rows(spark, 5).orderBy("seq").collect()
    assert [(r.seq, r.value) for r in rows] == [(0, 4080), (1, 1934), (2, 5264), (3, 8732),
                                               (4, 5319)]
    big = random_int_rows(spark, 20000)
    stats = big.agg(F.min("value"), F.max("value"), F.count_distinct("seq")).first()
    assert stats[0] >= 0 and stats[1] <= 9999 and stats[2] == 20000
