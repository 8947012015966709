"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.text import written


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or not larger) neighbours to the smallest node it knows."""
    sides = edges if not larger else edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = sides.groupBy("u").agg(F.min("v").alias("least")).select(F.col("u").alias("at"), F.least("at", "least").alias("least"))
    if larger:
        moved = sides.join(least, F.col("u") == F.col("at")).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = sides.join(least, F.col("u") == F.col("at")).select(F.col("v").alias("u"), F.col("least").alias("v"))
        moved = moved.union(least.select(F.col("at").alias("u"), F.col("least").alias("v")))
    return moved.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that isn't its own root.

    ``edges`` has two columns of ids.  Each round links the neighbours of a
    node to the smallest one among them, in turn for larger and smaller
    neighbours, until the graph is a set of stars; the number of rounds grows
    with the logarithm of the longest path.  Edges never leave the executors,
    and a node with very many edges is reduced before the shuffle.
    """
    u, v = edges.columns
    links = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where("u > v").distinct()
    links = written(links, "links")  # each round reads its links several times
    state = None
    while True:
        links = written(_towards_smallest(_towards_smallest(links, True), False), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = seen
