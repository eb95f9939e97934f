"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_folder


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its least node.

    Each round links the neighbours of every node to the least of them, first
    those above the node, then those below it.  A component shrinks to a star
    in few rounds, whatever its size, and a node with very many neighbours is
    only ever aggregated.  Rounds are written to the shared folder.
    """

    def saved(edges: DataFrame) -> DataFrame:
        folder = new_work_folder(spark, "components")
        edges.write.parquet(folder)
        return spark.read.parquet(folder)

    def fingerprint(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    state = fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        above = both.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b").where("a < b").distinct()
        least_below = above.groupBy("b").agg(F.min("a").alias("m"))
        below = above.join(least_below, "b").select(F.col("m").alias("x"), F.explode(F.array("a", "b")).alias("b"))
        edges = saved(below.where("x < b").select(F.col("x").alias("a"), "b").distinct())
        before, state = state, fingerprint(edges)
        if state == before:
            break
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
