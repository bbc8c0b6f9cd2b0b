"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Hang the larger (or smaller) neighbours of each node on its smallest neighbour."""
    both = edges if small else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = both.join(least, "a")
    if small:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    else:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: (node, component), without the smallest nodes themselves.

    ``edges`` has two id columns, ``a`` and ``b``. Alternating star steps halve
    the depth of the trees each time and keep the number of edges linear; each
    step joins on single nodes, so nothing gathers a whole component.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        edges = _star(_star(edges, small=False), small=True).checkpoint()
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).head())
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
