"""Gaps of numbered records, however they arrive, against plain loops."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators import gaps
from rivulet.sources.tables import NUMBER_FEED_SCHEMA
from rivulet.streaming.batches import await_completion
from rivulet.streaming.outages import outage_stream


def periods(records):
    """When how many sources were losing records, second by second."""
    losing = {}
    for source in {s for s, _ in records}:
        numbers = sorted(n for s, n in records if s == source)
        for a, b in zip(numbers, numbers[1:]):
            if b > a + 1:
                start, end = sorted((moment(source, a), moment(source, b)))
                for second in range(start, end):
                    losing.setdefault(second, set()).add(source)
    found = []
    for second in sorted(losing):
        n = len(losing[second])
        if found and found[-1][1] == second and found[-1][2] == n:
            found[-1][1] += 1
        else:
            found.append([second, second + 1, n])
    return sorted(map(tuple, found))


def moment(source, number):
    # Clocks jump back now and then, so gaps of one source overlap in time.
    return 100 + number * 3 + source - (20 if number % 17 == 3 else 0)


def frame(spark, records):
    rows = [(n, s, None, moment(s, n)) for s, n in records]
    return spark.createDataFrame(rows, "seq long, source_id int, value int, t long").select(
        "seq", "source_id", "value", F.timestamp_seconds("t").alias("emitted_at"), F.timestamp_seconds("t").alias("arrived_at"))


def seconds(df):
    return sorted(tuple(r) for r in df.select(F.unix_seconds("from_at"), F.unix_seconds("to_at"), "n_sources").collect())


@pytest.mark.parametrize("numbers,micros", [(7, 11_000_000), (1 << 20, 3_600_000_000)])
def test_periods_equal_a_plain_count_across_buckets(spark, numbers, micros):
    rng = random.Random(3)
    records = [(s, n) for s in range(4) for n in range(150) if rng.random() < 0.8]
    runs = gaps.merge_runs(gaps.record_runs(frame(spark, records + records[:40]), numbers))
    assert seconds(gaps.simultaneous(gaps.gap_times(runs), bucket=micros)) == periods(records)


def test_late_records_correct_earlier_periods(spark, scratch):
    rng = random.Random(4)
    records = [(s, n) for s in range(3) for n in range(80) if rng.random() < 0.85]
    late = rng.sample(records, 60)
    first = [r for r in records if r not in late]

    def run():
        stream = (spark.readStream.schema(NUMBER_FEED_SCHEMA).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", True).parquet(f"{scratch}/landing"))
        await_completion(outage_stream(stream, f"{scratch}/out", f"{scratch}/checkpoint"))
        return seconds(spark.read.parquet(f"{scratch}/out/periods"))

    frame(spark, first).coalesce(1).write.parquet(f"{scratch}/landing/0")
    assert run() == periods(first)
    for i in range(3):  # copies land as well
        frame(spark, late[i * 20:(i + 1) * 20] + first[:5]).coalesce(1).write.parquet(f"{scratch}/landing/{i + 1}")
    assert run() == periods(records)
