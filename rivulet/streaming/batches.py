"""Per-batch folders and running streams to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import list_children, path_exists

_PREFIX = "batch_id="


def batch_dir(root: str, batch_id: int) -> str:
    """Folder of batch ``batch_id`` under ``root``."""
    return f"{root}/{_PREFIX}{batch_id}"


def _batches(spark: SparkSession, root: str, before: int | None) -> list[int]:
    """Batch ids under ``root``, finished or not, descending; those below ``before`` if given."""
    ids = [int(name[len(_PREFIX):]) for name in list_children(spark, root) if name.startswith(_PREFIX)]
    return sorted((b for b in ids if before is None or b < before), reverse=True)


def _finished(spark: SparkSession, root: str, batch_id: int) -> bool:
    return path_exists(spark, f"{batch_dir(root, batch_id)}/_SUCCESS")


def committed_batches(spark: SparkSession, root: str, before: int | None = None) -> list[int]:
    """Batch ids under ``root`` whose write finished, ascending; those below ``before`` if given.

    Batches run one after the other, so only the last one can be unfinished.
    """
    ids = _batches(spark, root, before)
    while ids and not _finished(spark, root, ids[0]):
        ids.pop(0)
    return ids[::-1]


def latest_before(spark: SparkSession, root: str, batch_id: int | None) -> str | None:
    """Folder of the latest finished batch before ``batch_id``, if any."""
    done = committed_batches(spark, root, batch_id)
    return batch_dir(root, done[-1]) if done else None


def latest(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest finished batch, if any."""
    return latest_before(spark, root, None)


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """All finished batches under ``root`` (those below ``before`` if given), without the batch id column."""
    paths = [batch_dir(root, b) for b in committed_batches(spark, root, before)]
    if not paths:
        raise FileNotFoundError(f"no finished batch under {root}")
    return spark.read.parquet(*paths)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or, on replay, rewrite) the folder of one batch."""
    df.write.mode("overwrite").parquet(batch_dir(root, batch_id))


def await_completion(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
