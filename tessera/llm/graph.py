"""Connected components of a large undirected graph, as DataFrame jobs.

Each round rewires edges towards smaller nodes: every node links its larger
neighbours to its smallest one, then its smaller neighbours. The graph turns
into stars around the smallest node of each component within a number of rounds
that grows with the logarithm of its size. A node's neighbours are never
gathered: their minimum is an aggregate, joined back to the edges, which Spark
can split where one node has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node that can reach a smaller one.

    ``edges`` has long columns a and b; loops, repeated edges and edges with a
    null end are allowed and change nothing. A component is named by its
    smallest node, which has no row of its own.
    """
    checkpoint_root(edges.sparkSession)
    # u is always the larger end.
    links = (
        edges.filter("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _digest(links)) != before:
        before = now
        links = _link_smaller(_link_larger(links)).checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct()
