"""Connected components of an undirected graph held in DataFrames."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from .common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b``: long) with one node of their component.

    Returns ``node`` and ``root``; nodes of the same component share ``root``.
    Every round merges each node into the neighbour that comes first in an order
    drawn anew for the round, then replaces the edges by those between merged
    nodes.  A constant share of the nodes goes in each round, also on long
    chains, so the number of rounds grows with the logarithm of the graph.
    Groups are only reduced by minimum and joined; none is gathered in a task.
    Null ends and loops are ignored.
    """
    e = edges.where(F.col("a") != F.col("b")).select("a", "b")
    e = stored(e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels, turn = None, 0
    while not e.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("o"), c.alias("n"))
        into = stored(e.groupBy("a").agg(F.min(order(F.col("b"))).alias("m"))
                      .select("a", F.least(order(F.col("a")), F.col("m"))["n"].alias("to")), "merge")
        if labels is None:
            labels = into.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            labels = stored(labels.join(into, labels.root == into.a, "left")
                            .select("node", F.coalesce("to", "root").alias("root")), "labels")
        other = into.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        e = stored(e.join(into, "a").join(other, "b").where(F.col("to") != F.col("to_b"))
                   .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(), "edges")
        turn += 1
    if labels is None:
        return e.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
