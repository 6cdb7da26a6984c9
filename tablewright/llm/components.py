"""Connected components of a graph whose edges are rows (distributed union-find)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablewright.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    ``edges`` has columns ``a`` and ``b`` of one comparable type; their order,
    repeated edges and edges from a node to itself do not matter. Nodes without
    an edge do not appear.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour it has. That keeps components whole, never adds
    edges, and leaves one star per component after about log(nodes) rounds. A
    node's neighbours are only ever aggregated, so very large stars are fine.
    """
    edges = saved(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges"
    )
    before = None
    while True:
        # A fingerprint of the edges tells when a round has changed nothing.
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("edge")
        ).select(F.col("edge.a").alias("a"), F.col("edge.low").alias("b")).where("a > b")
        edges = saved(smaller.distinct(), "edges")
