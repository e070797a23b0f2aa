"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesman.sinks.files import staged


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id reachable from it.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst``
    (direction ignored; endpoints that are not nodes are ignored).  Returns
    ``id`` and ``component``.

    Each round merges every vertex into the neighbour that comes first in an
    order and rewrites the edges between the merged vertices.  Every second
    order is pseudo-random, so a constant share of the vertices disappears and
    the number of rounds grows with the logarithm of the longest path.  The loop ends when no
    edge is left.  Every round is written to the shared folder, which keeps the
    lineage one round deep.
    """
    ids = nodes.select("id").filter(F.col("id").isNotNull()).distinct()
    left = (edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .distinct()
            .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    left = staged(left, "components")
    # Only vertices that have an edge take part in the rounds.
    place = None
    turn = 0
    while left.limit(1).count():
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # Every other round prefers neighbours with many edges, which folds a star at once.
        degrees = both.groupBy(F.col("src").alias("v")).agg(
            (F.count("*") if turn % 2 == 0 else F.lit(0)).cast("long").alias("edges"))
        ranked = degrees.select("v", F.struct(
            -F.col("edges"), F.xxhash64("v", F.lit(turn)), "v").alias("rank"))
        merged = staged(
            both.join(ranked.withColumnRenamed("v", "dst"), "dst").groupBy("src")
            .agg(F.min("rank").alias("best"))
            .join(ranked.select(F.col("v").alias("src"), F.col("rank").alias("own")), "src")
            .select(F.col("src").alias("v"), F.least("best", "own")["v"].alias("into")),
            "components")
        if place is None:
            place = merged.select(F.col("v").alias("id"), F.col("into").alias("at"))
        else:
            place = (place.join(merged.withColumnRenamed("v", "at"), "at", "left")
                     .select("id", F.coalesce("into", "at").alias("at")))
        place = staged(place, "components")
        left = staged(
            left.join(merged.select(F.col("v").alias("src"), F.col("into").alias("a")), "src")
            .join(merged.select(F.col("v").alias("dst"), F.col("into").alias("b")), "dst")
            .filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct(), "components")
        turn += 1
    if place is None:
        return ids.select("id", F.col("id").alias("component"))
    smallest = place.groupBy("at").agg(F.min("id").alias("component"))
    found = place.join(smallest, "at").select("id", "component")
    return (ids.join(found, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
