"""Connected components of an edge table, by repeated joins on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import checkpoint_dir


def stored(frame: DataFrame) -> DataFrame:
    """The frame computed once and kept in the session's checkpoint folder."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``: the smallest node reachable.

    Each pass hangs the larger neighbours of a node on its smallest neighbour,
    then the smaller ones; both keep the components and end in stars. An empty
    edge table gives an empty result; loops and repeated edges change nothing.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.unionAll(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionAll(lowest.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        edges = stored(small.select("e.a", F.col("e.low").alias("b")).where("a <> b").distinct())
        # Stars with a smallest centre: no node hangs on two others, and no centre hangs on another node.
        centres = edges.select(F.col("b").alias("a"), F.lit(1).alias("centre")).distinct()
        hanging = edges.select("a", F.lit(0).alias("centre"))
        if hanging.unionAll(centres).groupBy("a").count().where("count > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
