"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to the smallest one it knows, then its smaller neighbours.
    Every step keeps at most as many edges as before, so a node with very
    many neighbours costs no more than its edges.  The edges are written to
    the shared checkpoint folder after each round.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a != b").distinct()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        edges = small.select("x.a", F.col("x.m").alias("b")).where("a != b").distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            break
        state = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())
