"""Connected components of a graph given as edges, by repeated grouped minima.

Each round links every node's larger neighbours to the smallest neighbour and then the smaller ones
likewise. Trees flatten into stars within a logarithmic number of rounds, and no step gathers the
neighbours of a node in one place: minima combine before the shuffle and joins split frequent nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked(pairs: DataFrame) -> DataFrame:
    return pairs.where("node > root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge to another; root is the smallest node it reaches.

    edges has the columns a and b of one sortable type. Edges with a null end and loops are ignored. The root
    of a component has a row for itself too.
    """
    pairs = _linked(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                    .where(F.col("a").isNotNull() & F.col("b").isNotNull())).checkpoint()
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.least("node", "least").alias("root")
        )
        larger = _linked(larger)
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        pairs = _linked(
            smaller.select("node", F.col("least").alias("root")).union(smaller.select(F.col("root").alias("node"), F.col("least").alias("root")))
        ).checkpoint()
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            break
        state = now
    return pairs.union(pairs.select(F.col("root").alias("node"), "root").distinct())
