"""Streams: many batches, restarts and replays give the batch results."""

import hashlib
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from rivulet.operators import keyed, ranges, sampling, timeline
from rivulet.sources.tables import NUMBER_FEED_SCHEMA
from rivulet.streaming import feed as feed_streams
from rivulet.streaming import generator
from rivulet.streaming import keyed as keyed_streams
from rivulet.streaming import visitors as visitor_streams
from rivulet.streaming.batches import await_completion, committed_batches, latest, read_batches


def _feed_rows(n, copies=()):
    rows = []
    for s in range(n):
        value = None if s % 31 == 5 else (-1 if s % 29 == 3 else (s * 7919) % 10000)
        arrived = 1_000_000 + s * 10 - (500 if s % 13 == 0 else 0)
        rows.append((s, s % 4, value, arrived))
    rows += [rows[i] for i in copies]
    return rows


def _land(spark, rows, folder, slices):
    """Write rows as ``slices`` files, in arrival order, one write per file."""
    df = spark.createDataFrame(rows, "seq bigint, source_id int, value int, t bigint").select(
        "seq", "source_id", "value", F.timestamp_micros("t").alias("emitted_at"),
        F.timestamp_micros("t").alias("arrived_at"))
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    step = -(-len(ordered) // slices)
    for i in range(slices):
        part = [r[0] for r in ordered[i * step:(i + 1) * step]]
        (df.where(F.col("seq").isin(part)).coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}/slice-{i:03d}"))
    return df


def _stream(spark, folder):
    return (spark.readStream.schema(NUMBER_FEED_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", True).parquet(folder))


def test_stream_reservoir_batches_and_restart(spark, scratch):
    rows = _feed_rows(400, copies=[3, 50, 51])
    landing = f"{scratch}/landing"
    df = _land(spark, rows, landing, 5)
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    q = feed_streams.stream_reservoir(_stream(spark, landing), state, ckpt, 9,
                                      trigger={"availableNow": True})
    await_completion(q)
    more = _feed_rows(600)[400:]
    _land(spark, more, f"{landing}/later", 2)
    q = feed_streams.stream_reservoir(_stream(spark, landing), state, ckpt, 9)
    await_completion(q)
    got = spark.read.parquet(latest(spark, state)).collect()
    everything = df.unionByName(spark.read.parquet(f"{landing}/later/*"))
    expected = sampling.reservoir_sample(everything, 9).collect()
    assert sorted((r.seq, r.value, r.priority) for r in got) == \
        sorted((r.seq, r.value, r.priority) for r in expected)


def _seen(rows, k=9):
    """Split points that each record sees, one record after the other."""
    sample, seen = [], {}
    for s, _, value, arrived in sorted(set(rows), key=lambda r: (r[3], r[0])):
        bounds = sorted(v for _, _, v in sample)
        index = -1 if not bounds else None if value is None else sum(b <= value for b in bounds)
        seen[s] = (index, len(bounds), " ".join(map(str, bounds)))
        if value is not None and value != -1:
            draw = int(hashlib.md5(f"42:{s}".encode()).hexdigest()[:15], 16)
            sample = sorted([*sample, (-draw, s, value)])[:k]
    return seen


@pytest.mark.parametrize("landing_order", ["arrival", "shuffled", "reversed"])
def test_classified_rows_do_not_depend_on_batches(spark, scratch, landing_order):
    rows = _feed_rows(600)
    ordered = sorted(rows, key=lambda r: (r[3], r[0]))
    if landing_order == "shuffled":
        random.Random(5).shuffle(ordered)
    elif landing_order == "reversed":
        ordered.reverse()
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    for part, size in enumerate((0, 150, 300, 450)):
        _land(spark, ordered[size:size + 150] + ordered[:2], f"{landing}/{part}", 1)
        if part in (1, 3):  # stops after two batches and goes on
            await_completion(feed_streams.range_classifier_stream(_stream(spark, landing), root, f"{scratch}/ckpt"))
    got = feed_streams.classified_rows(spark, root).collect()
    assert {r.seq: (r.range_idx, r.sample_size, r.bounds_text) for r in got} == _seen(rows) and len(got) == 600
    if landing_order == "arrival":
        assert not committed_batches(spark, f"{root}/corrections") or not read_batches(
            spark, f"{root}/corrections").count()
    _forget_last_commit(f"{scratch}/ckpt")
    await_completion(feed_streams.range_classifier_stream(_stream(spark, landing), root, f"{scratch}/ckpt"))
    assert sorted(feed_streams.classified_rows(spark, root).collect()) == sorted(got)
    sample = spark.read.parquet(latest(spark, f"{root}/sample"))
    offered = spark.createDataFrame(rows, "seq long, s int, value int, t long").where("value != -1")
    assert {r.seq for r in sample.collect()} == {r.seq for r in sampling.reservoir_sample(offered, 9).collect()}


@pytest.mark.parametrize("scale", [1, 16])  # at 16, no record has a top priority
def test_sample_entrants_come_from_few_records(spark, scratch, monkeypatch, scale):
    ordered, number_records = [], timeline.number_records
    monkeypatch.setattr(timeline, "number_records",
                        lambda rows, *args: ordered.append(rows.count()) or number_records(rows, *args))
    draws = [int(hashlib.md5(f"42:{n}".encode()).hexdigest()[:15], 16) // scale for n in range(8000)]
    # Half of the records share one place in time, some have none.
    rows = [(None if n % 100 == 0 else 500 if n % 2 else n * 7919 % 8000, n, n % 10, p) for n, p in enumerate(draws)]
    records = spark.createDataFrame(rows, "at long, seq long, value int, priority long")
    found = timeline.sample_entrants(records, 9, ["at", "seq"], scratch).collect()
    sample, entered = [], set()
    for _, seq, _, draw in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        sample = sorted([*sample, (-draw, seq)])[:9]
        entered |= {seq} if (-draw, seq) in sample else set()
    assert {r.seq for r in found} == entered and len(found) == len(entered)
    assert len(ordered) == 1 and (scale > 1 or ordered[0] < 2000)


def test_split_point_texts_are_made_once_per_version(spark, scratch, monkeypatch):
    sizes, bounds_report = [], ranges.bounds_report
    monkeypatch.setattr(ranges, "bounds_report", lambda rows: sizes.append(rows.count()) or bounds_report(rows))
    rows = _feed_rows(2000)
    for batch_id, part in enumerate((rows[600:], rows[:600])):  # the second batch is late
        batch = spark.createDataFrame(part, "seq long, source_id int, value int, arrived_at long")
        feed_streams.classify_batch(batch, batch_id, scratch, 9, ("arrived_at", "seq"), F.col("value") != -1, True)
    got = feed_streams.classified_rows(spark, scratch).collect()
    assert {r.seq: (r.range_idx, r.sample_size, r.bounds_text) for r in got} == _seen(rows) and len(got) == 2000
    assert len(sizes) == 2 and max(sizes) < 200


def test_kv_upsert_stream_out_of_order_and_replay(spark, scratch):
    writes = [(s, f"k{s % 5}", None if s % 17 == 0 else f"v{s}") for s in range(200)]
    landing = f"{scratch}/landing"
    df = spark.createDataFrame(writes, "write_seq bigint, key string, value string").withColumn(
        "written_at", F.current_timestamp())
    # Later writes land first; copies land in a later file again.
    for i, cond in enumerate(["write_seq >= 150", "write_seq < 150", "write_seq % 10 = 0"]):
        df.where(cond).coalesce(1).write.parquet(f"{landing}/part-{i}")
    stream = (spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(landing))
    q = keyed_streams.kv_upsert_stream(stream, f"{scratch}/changes", f"{scratch}/ckpt")
    await_completion(q)
    got = keyed_streams.current_key_table(spark, f"{scratch}/changes").collect()
    assert sorted(got) == sorted(keyed.kv_upsert(df).select("key", "value", "write_seq").collect())


def test_number_of_stored_changes_stays_level(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_streams, "FAN_IN", 2)
    writes = spark.createDataFrame([(s, f"k{s % 7}", f"v{s}") for s in range(90)], "write_seq long, key string, value string")
    for i in range(9):
        writes.where(F.col("write_seq") % 9 == i).coalesce(1).write.parquet(f"{scratch}/w/p{i}")
    stream = (spark.readStream.schema(writes.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(f"{scratch}/w"))
    for _ in range(2):
        await_completion(keyed_streams.kv_upsert_stream(stream, f"{scratch}/changes", f"{scratch}/ckpt"))
        got = keyed_streams.current_key_table(spark, f"{scratch}/changes").collect()
        assert sorted(got) == sorted(keyed.kv_upsert(writes).select("key", "value", "write_seq").collect())
        _forget_last_commit(f"{scratch}/ckpt")
    assert len(keyed_streams.stored_changes(spark, f"{scratch}/changes")) == 2 + 2 + 2 + 1


def test_reads_of_a_hot_key_stay_where_they_are(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_streams, "HOT_KEYS", 2)
    reads = [(n, "hot" if n % 2 else None if n % 10 == 0 else f"k{n % 30}") for n in range(600)]
    df = spark.createDataFrame(reads, "read_seq long, key string")
    for i in range(2):
        df.where(F.col("read_seq") % 2 == i).repartition(4).write.parquet(f"{scratch}/r/p{i}")
    stream = spark.readStream.schema(df.schema).option("recursiveFileLookup", True).parquet(f"{scratch}/r")
    values = {"hot": "h", **{f"k{n}": f"v{n}" for n in range(15)}}
    table = spark.createDataFrame(list(values.items()), "key string, value string")
    await_completion(keyed_streams.kv_lookup_stream(stream, table, scratch, f"{scratch}/ckpt"))
    rows = read_batches(spark, f"{scratch}/out").collect()
    assert sorted((r.read_seq, r.key, r.value) for r in rows) == [(n, k, values.get(k)) for n, k in reads]


def test_generated_stream_ends_stops_and_resumes(spark, scratch):
    out, ckpt, numbers = f"{scratch}/out", f"{scratch}/ckpt", f"{scratch}/numbers"
    for n in (250, 250, 600):
        stream = generator.random_int_stream(spark, numbers, n, rows_per_file=40, files_per_batch=2)
        await_completion(feed_streams.file_sink(stream, out, ckpt, {"availableNow": True}))
        assert sorted(r.seq for r in spark.read.parquet(out).collect()) == list(range(n))
    # Asked to stop while it waits or works, it goes on later.
    stream = generator.random_int_stream(spark, numbers, 2000, rows_per_file=40, files_per_batch=2)
    query = feed_streams.file_sink(stream, out, ckpt, {"processingTime": "0 seconds"})
    while not query.recentProgress:
        time.sleep(0.05)
    query.stop()
    assert query.exception() is None
    await_completion(feed_streams.file_sink(stream, out, ckpt, {"availableNow": True}))
    rows = {r.seq: r.value for r in spark.read.parquet(out).collect()}
    assert sorted(rows) == list(range(2000)) and spark.read.parquet(out).count() == 2000
    assert [rows[n] for n in range(5)] == [4080, 1934, 5264, 8732, 5319]


def test_running_visitors(spark, scratch):
    landing = f"{scratch}/landing"
    lines = [("f1", i, f"10.0.0.{i % 50}" + ("\r" if i % 2 else "")) for i in range(300)]
    df = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    for i in range(3):
        df.where(F.col("line_no") % 3 == i).coalesce(1).write.parquet(f"{landing}/p{i}")
    stream = (spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(landing))
    for _ in range(2):
        await_completion(visitor_streams.running_visitors(stream, f"{scratch}/state",
                                                          f"{scratch}/ckpt"))
    row = visitor_streams.running_estimate(spark, f"{scratch}/state").first()
    assert (row.n_rows, row.distinct_estimate) == (300, 50.0)
    assert os.path.basename(latest(spark, f"{scratch}/state")).startswith("batch_id=")


def test_ingest_drops_copies_across_batches(spark, scratch):
    rows = _feed_rows(300, copies=[7, 8, 150, 299])
    landing = f"{scratch}/landing"
    df = _land(spark, rows[:300], landing, 3)
    copies = spark.createDataFrame([rows[i] for i in (7, 8, 150)],
                                   "seq bigint, source_id int, value int, t bigint")
    (copies.select("seq", "source_id", "value", F.timestamp_micros("t").alias("emitted_at"),
                   F.timestamp_micros("t").alias("arrived_at"))
     .coalesce(1).write.parquet(f"{landing}/copies"))
    for _ in range(2):
        q = feed_streams.ingest_feed(_stream(spark, landing), f"{scratch}/clean",
                                     f"{scratch}/quarantine", f"{scratch}/ckpt")
        await_completion(q)
    clean = read_batches(spark, f"{scratch}/clean").collect()
    bad = read_batches(spark, f"{scratch}/quarantine").collect()
    seqs = sorted(r.seq for r in clean + bad)
    assert seqs == list(range(300))
    expected_bad = {s for s, _, v, _ in rows[:300] if v is None or not 0 <= v <= 9999}
    assert {r.seq for r in bad} == expected_bad
    assert {r.status for r in bad} <= {"null_value", "out_of_range"}
    assert df.count() == 300


def test_table_stream_reads_file_or_folder(spark, scratch):
    from rivulet.sources.tables import read_table_stream
    rows = _feed_rows(50)
    df = spark.createDataFrame(rows, "seq bigint, source_id int, value int, t bigint").select(
        "seq", "source_id", "value", F.timestamp_micros("t").alias("emitted_at"),
        F.timestamp_micros("t").alias("arrived_at"))
    df.repartition(3).write.parquet(f"{scratch}/folder/number_feed.parquet")
    q = (read_table_stream(spark, f"{scratch}/folder", "number_feed", 1).writeStream
         .format("parquet").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start(f"{scratch}/out"))
    await_completion(q)
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(50))


def test_copy_landing_later_is_dropped(spark, scratch):
    landing = f"{scratch}/landing"
    first = [(1, 0, 10, 1_000_000), (2, 0, 20, 1_000_100)]
    again = [(1, 0, 10, 1_000_000 + 3_600_000_000), (3, 0, 30, 1_000_000 + 3_600_000_100)]
    for i, rows in enumerate([first, again]):
        (spark.createDataFrame(rows, "seq bigint, source_id int, value int, t bigint")
         .select("seq", "source_id", "value", F.timestamp_micros("t").alias("emitted_at"),
                 F.timestamp_micros("t").alias("arrived_at"))
         .coalesce(1).write.parquet(f"{landing}/part-{i}"))
    q = feed_streams.ingest_feed(_stream(spark, landing), f"{scratch}/clean",
                                 f"{scratch}/quarantine", f"{scratch}/ckpt")
    await_completion(q)
    assert sorted(r.seq for r in read_batches(spark, f"{scratch}/clean").collect()) == [1, 2, 3]


def _forget_last_commit(checkpoint):
    """Make a restart run the last batch again, as after a crash before commit."""
    commits = os.path.join(checkpoint.replace("file:", ""), "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_replayed_batches_change_nothing(spark, scratch):
    rows = _feed_rows(300, copies=[1, 2, 3])
    landing = f"{scratch}/landing"
    df = _land(spark, rows, landing, 3)
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    await_completion(feed_streams.stream_reservoir(_stream(spark, landing), state, ckpt, 9))
    before = sorted(spark.read.parquet(latest(spark, state)).collect())
    replayed = _forget_last_commit(ckpt)
    await_completion(feed_streams.stream_reservoir(_stream(spark, landing), state, ckpt, 9))
    assert sorted(spark.read.parquet(latest(spark, state)).collect()) == before
    assert latest(spark, state).endswith(f"batch_id={replayed}")
    assert before == sorted(sampling.reservoir_sample(df, 9).collect())

    writes = spark.createDataFrame([(s, f"k{s % 4}", f"v{s}") for s in range(60)],
                                   "write_seq bigint, key string, value string")
    for i in range(3):
        writes.where(F.col("write_seq") % 3 == i).coalesce(1).write.parquet(f"{scratch}/w/p{i}")
    stream = (spark.readStream.schema(writes.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(f"{scratch}/w"))
    changes, kv_ckpt = f"{scratch}/changes", f"{scratch}/kvck"
    await_completion(keyed_streams.kv_upsert_stream(stream, changes, kv_ckpt))
    _forget_last_commit(kv_ckpt)
    await_completion(keyed_streams.kv_upsert_stream(stream, changes, kv_ckpt))
    got = keyed_streams.current_key_table(spark, changes).collect()
    assert sorted(got) == sorted(keyed.kv_upsert(writes).select("key", "value", "write_seq").collect())


def test_no_record_is_too_late_and_no_copy_is_forgotten(spark, scratch):
    day = 86_400_000_000
    landing = f"{scratch}/landing"
    # Files land newest first, and the last one repeats the first after 20 days.
    for i, age in enumerate([0, 20, 10, 5]):
        rows = [(100 * age + n, 0, n, (60 - age) * day + n) for n in range(50)]
        _land(spark, rows, f"{landing}/{i}", 1)
    again = [(n, 0, n, 80 * day + n) for n in range(50)]
    _land(spark, again, f"{landing}/4", 1)
    await_completion(feed_streams.ingest_feed(
        _stream(spark, landing), f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/ckpt"))
    got = [r.seq for r in read_batches(spark, f"{scratch}/clean").collect()]
    assert sorted(got) == sorted(100 * age + n for age in (0, 5, 10, 20) for n in range(50))
