"""Headerless comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """Write comma-joined lines with no header, replacing ``path``.

    Missing parent folders are created; a null is written as an empty field.
    The result is a folder of part files, one per task.
    """
    df.write.mode("overwrite").option("header", False).csv(path)


def read_csv(df_reader_session, path: str, schema: str) -> DataFrame:
    """Read headerless CSV with a fixed schema; an empty field reads as null."""
    return (df_reader_session.read.schema(schema).option("header", False)
            .option("mode", "FAILFAST").csv(path))


def csv_round_trip(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write ``df`` as CSV at ``path`` and return it read back with ``schema``."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, schema)
