"""Streaming jobs, each run to completion over the landed tables.

Each function reads a table folder as a file stream (every landed Parquet
file of the table is a micro-batch source), runs the stream with an
``availableNow`` trigger, and returns what the stream stored.  Checkpoints, state and
output live in a fresh folder under the session's work folder, so the same
function restarted against that folder would resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.keyed import kv_upsert as upsert_writes
from rivulet.plans import feed as feed_plans
from rivulet.plans import keyed as keyed_plans
from rivulet.session import new_work_dir
from rivulet.sources.tables import read_table, read_table_stream
from rivulet.streaming import feed as feed_streams
from rivulet.streaming import generator, keyed, outages, visitors
from rivulet.streaming.batches import await_completion, latest, read_batches

def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table_stream(spark, tables_dir, name)


def stream_reservoir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 9-record feed sample kept current while the feed streams in."""
    root = new_work_dir(spark, "stream-reservoir")
    query = feed_streams.stream_reservoir(
        _stream(spark, tables_dir, "number_feed"), f"{root}/sample", f"{root}/checkpoint",
        feed_plans.SAMPLE_SIZE)
    await_completion(query)
    return spark.read.parquet(latest(spark, f"{root}/sample")).select("seq", "value", "priority")


def range_assign_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed records classified against split points learned beforehand."""
    root = new_work_dir(spark, "range-assign-stream")
    bounds = feed_plans.range_boundaries(spark, tables_dir).first()["bounds"]
    query = feed_streams.range_assign_stream(
        _stream(spark, tables_dir, "number_feed"), bounds, f"{root}/out", f"{root}/checkpoint")
    await_completion(query)
    return spark.read.parquet(f"{root}/out").select("seq", "value", "range_idx")


def co_flat_map_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two feed streams (source 0, other sources) merged by the co-flat-map."""
    root = new_work_dir(spark, "co-flat-map-stream")
    rows = _stream(spark, tables_dir, "number_feed").select("source_id", "seq", "value")
    left = rows.where(F.col("source_id") == 0).select("seq", "value")
    right = rows.where(F.col("source_id") != 0).select("seq", "value")
    query = feed_streams.co_flat_map_stream(left, right, f"{root}/out", f"{root}/checkpoint")
    await_completion(query)
    return spark.read.parquet(f"{root}/out").select("side", "seq", "value")


def feedback_iteration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three ``+2`` feedback passes of every streamed feed record."""
    root = new_work_dir(spark, "feedback-stream")
    query = feed_streams.feedback_stream(_stream(spark, tables_dir, "number_feed"), 3,
                                         f"{root}/out", f"{root}/checkpoint")
    await_completion(query)
    return spark.read.parquet(f"{root}/out").select("seq", "pass_no", "value")


def number_feed_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed records with their status, from the clean and
    quarantine tables the stream wrote."""
    root = new_work_dir(spark, "feed-ingest")
    query = feed_streams.ingest_feed(_stream(spark, tables_dir, "number_feed"),
                                     f"{root}/clean", f"{root}/quarantine",
                                     f"{root}/checkpoint")
    await_completion(query)
    cols = ["seq", "source_id", "value", "emitted_at", "arrived_at", "status"]
    return read_batches(spark, f"{root}/clean").select(*cols).unionByName(
        read_batches(spark, f"{root}/quarantine").select(*cols))


def range_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming range classifier: each record against the 9-record
    sample of the records that arrived before it.  The final sample is
    written next to the classified rows."""
    root = new_work_dir(spark, "range-classifier")
    query = feed_streams.range_classifier_stream(
        _stream(spark, tables_dir, "number_feed"), root, f"{root}/checkpoint",
        feed_plans.SAMPLE_SIZE)
    await_completion(query)
    final = latest(spark, f"{root}/sample")
    if final is not None:
        spark.read.parquet(final).write.mode("overwrite").parquet(f"{root}/final_sample")
    return feed_streams.classified_rows(spark, root).select(
        "seq", "value", "arrived_at", "sample_size", "bounds_text", "range_idx")


RANGE_CLASSIFIER_JOB_SQL = """
WITH r AS (SELECT DISTINCT seq, value, arrived_at FROM number_feed),
w AS (
  SELECT seq, value, arrived_at,
         arg_max(value, ('0x' || substr(md5('42:' || seq::VARCHAR), 1, 15))::BIGINT, 9)
           FILTER (WHERE value IS NOT NULL AND value <> -1)
           OVER (ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS sample
  FROM r)
SELECT seq, value, arrived_at AT TIME ZONE 'UTC' AS arrived_at,
       coalesce(len(sample), 0)::INTEGER AS sample_size,
       coalesce(array_to_string(list_sort(sample), ' '), '') AS bounds_text,
       (CASE WHEN coalesce(len(sample), 0) = 0 THEN -1 WHEN value IS NULL THEN NULL
             ELSE len(list_filter(sample, lambda b: b <= value)) END)::INTEGER AS range_idx
FROM w
"""


def kv_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key table maintained from streamed SET commands."""
    root = new_work_dir(spark, "kv-upsert-stream")
    query = keyed.kv_upsert_stream(_stream(spark, tables_dir, "kv_writes"),
                                   f"{root}/changes", f"{root}/checkpoint")
    await_completion(query)
    return keyed.current_key_table(spark, f"{root}/changes")


def kv_lookup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed GETs answered against the key table built beforehand.

    The key table is stored bucketed by key, so micro-batches never
    re-shuffle it.
    """
    root = new_work_dir(spark, "kv-lookup-stream")
    name = "kv_keys_" + root.rsplit("-", 1)[-1]
    table = keyed.bucketed_key_table(upsert_writes(read_table(spark, tables_dir, "kv_writes")),
                                     f"{root}/key_table", name)
    try:
        await_completion(keyed.kv_lookup_stream(_stream(spark, tables_dir, "kv_reads"), table,
                                                root, f"{root}/checkpoint"))
    finally:
        spark.sql(f"DROP TABLE {name}")  # the entry in the catalog; its files stay
    return read_batches(spark, f"{root}/out").select("read_seq", "key", "value")


def streaming_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running line count and distinct-visitor estimate over streamed lines."""
    root = new_work_dir(spark, "stream-visitors")
    query = visitors.running_visitors(_stream(spark, tables_dir, "visit_lines"),
                                      f"{root}/state", f"{root}/checkpoint")
    await_completion(query)
    return visitors.running_estimate(spark, f"{root}/state")


def _feed_length(spark: SparkSession, tables_dir: str) -> int:
    """Number of distinct records of the landed feed."""
    return read_table(spark, tables_dir, "number_feed").select("seq").distinct().count()


def random_int_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generated integer stream, with as many rows as the feed has records."""
    root = new_work_dir(spark, "random-int-stream")
    stream = generator.random_int_stream(spark, f"{root}/numbers", _feed_length(spark, tables_dir))
    await_completion(feed_streams.file_sink(stream, f"{root}/out", f"{root}/checkpoint", {"availableNow": True}))
    return spark.read.parquet(f"{root}/out").select("seq", "value")


RANDOM_INT_STREAM_SQL = """
SELECT i::BIGINT AS seq,
       (('0x' || substr(md5('42:value:' || i::VARCHAR), 1, 15))::BIGINT % 10000)::INTEGER AS value
FROM range(0, (SELECT count(DISTINCT seq) FROM number_feed)) AS t(i)
"""


def random_stream_range_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online range classification of the generated stream, end to end."""
    root = new_work_dir(spark, "random-classify")
    stream = generator.random_int_stream(spark, f"{root}/numbers", _feed_length(spark, tables_dir))
    await_completion(generator.classify_stream(stream, root, f"{root}/checkpoint", feed_plans.SAMPLE_SIZE))
    return feed_streams.classified_rows(spark, root).select("seq", "value", "range_idx")


RANDOM_STREAM_RANGE_CLASSIFY_SQL = f"""
WITH g AS ({RANDOM_INT_STREAM_SQL}),
w AS (
  SELECT seq, value,
         arg_max(value, ('0x' || substr(md5('42:' || seq::VARCHAR), 1, 15))::BIGINT, 9)
           FILTER (WHERE value <> -1)
           OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sample
  FROM g)
SELECT seq, value,
       (CASE WHEN coalesce(len(sample), 0) = 0 THEN -1
             ELSE len(list_filter(sample, lambda b: b <= value)) END)::INTEGER AS range_idx
FROM w
"""


def relay_outage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When how many sources of the relayed feed were losing records at once.

    Many sources at once point to the relay, one alone to the source.
    """
    root = new_work_dir(spark, "relay-outages")
    await_completion(outages.outage_stream(_stream(spark, tables_dir, "relay_feed"), root, f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/periods")


RELAY_OUTAGE_JOB_SQL = """
WITH r AS (
  SELECT source_id, seq, emitted_at, lead(seq) OVER w AS next_seq, lead(emitted_at) OVER w AS next_at
  FROM (SELECT DISTINCT source_id, seq, emitted_at FROM relay_feed) WINDOW w AS (PARTITION BY source_id ORDER BY seq)),
g AS (SELECT source_id, least(emitted_at, next_at) AS a, greatest(emitted_at, next_at) AS b
      FROM r WHERE next_seq > seq + 1 AND emitted_at <> next_at),
t AS (SELECT moment, lead(moment) OVER (ORDER BY moment) AS until FROM (SELECT a AS moment FROM g UNION SELECT b FROM g)),
n AS (SELECT moment, until, count(DISTINCT source_id) AS n FROM t LEFT JOIN g ON a <= moment AND b > moment GROUP BY ALL),
c AS (SELECT * FROM n QUALIFY lag(n) OVER (ORDER BY moment) IS DISTINCT FROM n)
SELECT moment AT TIME ZONE 'UTC' AS from_at, until AT TIME ZONE 'UTC' AS to_at, n AS n_sources
FROM (SELECT moment, lead(moment) OVER (ORDER BY moment) AS until, n FROM c) WHERE n > 0
"""

STREAM_RESERVOIR_SQL = feed_plans.RESERVOIR_SAMPLE_SQL
RANGE_ASSIGN_STREAM_SQL = feed_plans.RANGE_ASSIGN_SQL
CO_FLAT_MAP_STREAM_SQL = feed_plans.CO_FLAT_MAP_SQL
FEEDBACK_ITERATION_JOB_SQL = feed_plans.FEEDBACK_ITERATE_SQL

NUMBER_FEED_INGEST_JOB_SQL = """
SELECT seq, source_id, value, emitted_at AT TIME ZONE 'UTC' AS emitted_at,
       arrived_at AT TIME ZONE 'UTC' AS arrived_at,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN value BETWEEN 0 AND 9999 THEN 'ok' ELSE 'out_of_range' END AS status
FROM (SELECT DISTINCT * FROM number_feed)
"""
KV_UPSERT_STREAM_SQL = keyed_plans.KV_UPSERT_SQL
KV_LOOKUP_STREAM_SQL = keyed_plans.KV_LOOKUP_SQL
