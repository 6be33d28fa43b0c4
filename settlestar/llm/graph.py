"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlestar.plans.storage import pin


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For each node, link its ``other`` nodes to the smallest among it and them."""
    smallest = pin(edges.groupBy("node").agg(F.min("other").alias("_low")))
    return edges.join(smallest, "node").withColumn("_low", F.least("_low", "node"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other") % 1_000_000_007)).first())


def components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest node it can reach) for every
    node that has an edge to another one.

    ``edges`` has two integer columns. Alternates two steps until nothing changes:
    link the larger neighbours of each node to its smallest neighbour, then link
    its smaller neighbours and itself to that one. A node's neighbours are never
    gathered into one row, and the smallest ones are stored before the join so
    that Spark can split the rows of a node with very many edges.
    """
    a, b = edges.columns[:2]
    now = pin(
        edges.select(F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("other"))
        .where("node > other")
        .distinct()
    )
    before, state = None, _state(now)
    while state != before:
        both = now.union(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("_low").alias("other"))
        low = _to_smallest(pin(large.where("node > other").distinct()))
        small = low.select(F.explode(F.array("node", "other")).alias("node"), F.col("_low").alias("other"))
        now = pin(small.where("node > other").distinct())
        before, state = state, _state(now)
    linked = now.groupBy("node").agg(F.min("other").alias("component"))
    return linked.union(now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
