"""Landed copies: of one record (same key) and of whole files (same lines)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task groups, so that its memory does not grow with the table.
ROWS_PER_TASK = 500_000
# Values are counted in this many groups to find the frequent ones.
VALUE_GROUPS = 4096
# A group with more than this many times an even share of the rows has a frequent value.
FREQUENT_TIMES = 16


def deal_out(df: DataFrame, n_rows: int, by: Sequence[str]) -> DataFrame:
    """``df``, of about ``n_rows`` rows, dealt out by ``by`` to as many tasks as it needs.

    For groups that are almost as many as the rows.  Grouped where they were read,
    each task would keep nearly all its rows in memory; grouped by ``by`` after
    this, it keeps about ``ROWS_PER_TASK``, and the rows move only once.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
    return df.repartition(tasks, *by)


def block_of(pos_col: str = "line_no") -> Column:
    """Number of the stretch of a long file that a line is in.

    Grouping by it too keeps a line that fills a long file out of a single task.
    """
    return F.floor(F.col(pos_col) / ROWS_PER_TASK)


def frequent_values(df: DataFrame, col: str) -> tuple[int, Column | None]:
    """How many rows ``df`` has, and which hold a value of ``col`` too frequent to deal out by it.

    Rows are counted by a fixed number of groups of values, cut by hash, so the counts
    stay few at any size.  Other values in the group of a frequent one are taken as
    frequent too; they are at most one in ``FREQUENT_TIMES``.  None if no value is frequent.
    """
    group = F.pmod(F.xxhash64(col), F.lit(VALUE_GROUPS))
    counts = dict(df.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n")).collect())
    n_rows = sum(counts.values())
    large = [g for g, n in counts.items() if n * VALUE_GROUPS > n_rows * FREQUENT_TIMES]
    return n_rows, group.isin(large) if large else None


def distinct_records(df: DataFrame, key: Sequence[str] | str = "seq") -> DataFrame:
    """One row per key; rows sharing a key are exact copies of one record.

    This is a hash aggregation on the key with a map-side partial step, so
    copies inside one input split are dropped before the shuffle.
    """
    cols = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(cols)


def content_fingerprints(lines: DataFrame, file_col: Sequence[str] | str = "file_path",
                         pos_col: str = "line_no", text_col: str = "line") -> DataFrame:
    """Per file: ``n_rows`` and a 128-bit fingerprint of its lines in order.

    Each line is hashed with its position by two independent 64-bit hashes,
    combined per file with XOR.  XOR is a partial aggregate, so a file's
    lines are never gathered in one place, and two files get the same
    fingerprint exactly when they hold the same lines at the same positions
    (up to a 2^-128 chance).  Given several columns, the parts of a file can be
    combined with XOR again.
    """
    return lines.groupBy(*([file_col] if isinstance(file_col, str) else file_col)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bit_xor(F.xxhash64(pos_col, text_col)).alias("fp1"),
        F.bit_xor(F.xxhash64(text_col, pos_col)).alias("fp2"))


def copies_of_earlier(fingerprints: DataFrame, order_cols: Sequence[str],
                      file_col: str = "file_path") -> DataFrame:
    """Files whose content equals an earlier file's: ``file, original_path``.

    Files with the same non-empty content are ordered by ``order_cols``;
    the first is the original and every later one a copy of it.
    """
    same = Window.partitionBy("n_rows", "fp1", "fp2").orderBy(*order_cols)
    ranked = (fingerprints.where(F.col("n_rows") > 0)
              .withColumn("original_path", F.first(file_col).over(same)))
    return ranked.where(F.col(file_col) != F.col("original_path"))
