"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import stored


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node that has a link (``a``, ``b``).

    A component is named by its smallest node.  Each round hangs all
    neighbours of a node on their smallest one, first the larger neighbours
    and then the smaller, until every component is a star.  Rounds grow with
    the logarithm of the components' size.  A node's smallest neighbour is
    aggregated before the shuffle, and the join that follows is one that Spark
    splits when a node has very many links.
    """
    edges = _larger_first(links, "a", "b")
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = stored(_larger_first(both.where("v > u").join(least, "u"), "v", "m"))
        least = edges.groupBy("high").agg(F.min("low").alias("m"))
        hung = edges.join(least, "high")
        edges = stored(_larger_first(hung.select("low", "m").union(hung.select("high", "m")), "low", "m"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = edges.toDF("node", "component")
    return nodes.union(edges.select("low", "low").distinct())


def _larger_first(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (edges.where(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
