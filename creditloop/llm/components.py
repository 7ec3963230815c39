"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloop.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id that each vertex reaches.

    ``edges`` has two id columns, ``a`` and ``b``; direction, repeats and loops
    don't matter, and edges with a null end are ignored.  Returns ``id`` and
    ``component`` for every vertex that has an edge to another.  An empty table
    gives an empty result.

    Each round gives the vertices new random ranks, maps every vertex to the lowest ranked
    next to it, and that one's in turn, and rewrites the edges between those.  Whatever the
    order of the ids, a chain loses more than half of its vertices a round, so the number of
    rounds grows with the logarithm of the longest chain.  Every step is a join or a
    pre-aggregated minimum, so no vertex, however many edges it has, is gathered into one
    task.
    """
    current = scratch.keep(_both_ways(edges.select("a", "b")), "edges-0")
    labels, turn = None, 0
    while not current.isEmpty():
        def ranked(vertex: str):
            return F.struct(F.xxhash64(vertex, F.lit(turn)).alias("rank"), F.col(vertex).alias("id"))

        nearest = scratch.keep(
            current.groupBy("a").agg(F.min(ranked("b")).alias("low")).select("a", F.least(ranked("a"), "low")["id"].alias("low")),
            f"nearest-{turn}",
        )
        beyond = nearest.select(F.col("a").alias("low"), F.col("low").alias("to"))
        lowest = scratch.keep(nearest.join(beyond, "low").select("a", F.col("to").alias("low")), f"lowest-{turn}")
        if labels is None:
            grown = lowest.select(F.col("a").alias("id"), F.col("low").alias("root"))
        else:
            grown = labels.join(lowest, labels["root"] == lowest["a"], "left").select("id", F.coalesce("low", "root").alias("root"))
        labels = scratch.keep(grown, f"labels-{turn}")
        right = lowest.select(F.col("a").alias("b"), F.col("low").alias("low_b"))
        moved = current.join(lowest, "a").join(right, "b").select(F.col("low").alias("a"), F.col("low_b").alias("b"))
        following = scratch.keep(_both_ways(moved), f"edges-{turn + 1}")
        scratch.drop(f"edges-{turn}", f"nearest-{turn}", f"lowest-{turn}", *([f"labels-{turn - 1}"] if turn else []))
        current, turn = following, turn + 1
    scratch.drop(f"edges-{turn}")
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    smallest = labels.groupBy("root").agg(F.min("id").alias("component"))
    return labels.join(smallest, "root").select("id", "component")


def _both_ways(edges: DataFrame) -> DataFrame:
    real = edges.where(F.col("a") != F.col("b"))
    return real.unionByName(real.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
