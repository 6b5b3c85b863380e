"""Cutting lineage through the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import work_root


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Later jobs, and tasks rerun after an executor is lost, start from the
    stored rows.  Spark removes them when nothing refers to them any more,
    if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    context = df.sparkSession.sparkContext
    root = work_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside leave no shuffle files, so the next ones have their disk space."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column of ``taken`` has it."""
    names = {t.lower() for t in taken}
    while name.lower() in names:
        name += "_"
    return name
