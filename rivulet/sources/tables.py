"""Fixed schemas of the landed tables and readers for them.

Schemas are given, never inferred, so batch and stream reads agree and a
file with a drifted schema fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import is_directory

# One row per delivered visitor log file.
VISIT_FILES_SCHEMA = ("file_path STRING, source STRING, log_date DATE, "
                      "delivered_at TIMESTAMP")
# One row per raw line of a visitor log file.
VISIT_LINES_SCHEMA = "file_path STRING, line_no BIGINT, line STRING"
# One row per record of the random integer feed, in landing order.
NUMBER_FEED_SCHEMA = ("seq BIGINT, source_id INT, value INT, "
                      "emitted_at TIMESTAMP, arrived_at TIMESTAMP")
# One row per SET command.
KV_WRITES_SCHEMA = "write_seq BIGINT, key STRING, value STRING, written_at TIMESTAMP"
# One row per GET command.
KV_READS_SCHEMA = "read_seq BIGINT, key STRING, read_at TIMESTAMP"
# One row per line of the generated comma-separated files.
RECORD_LINES_SCHEMA = "file_path STRING, line_no BIGINT, line STRING"

SCHEMAS = {
    "visit_files": VISIT_FILES_SCHEMA,
    "visit_lines": VISIT_LINES_SCHEMA,
    "number_feed": NUMBER_FEED_SCHEMA,
    "kv_writes": KV_WRITES_SCHEMA,
    "kv_reads": KV_READS_SCHEMA,
    "record_lines": RECORD_LINES_SCHEMA,
    # The same record, landed through a relay that loses some.
    "relay_feed": NUMBER_FEED_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``tables_dir`` as a stream of Parquet files.

    A table stored as a folder (``<name>.parquet/part-*``) streams its part
    files; a table stored as one file is picked out of ``tables_dir`` by
    name.  Files become micro-batches in the order they landed.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
