"""Connected components of a table of links, by repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tasks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node``, ``component`` for links ``a``, ``b`` of longs: the smallest node that can be reached.

    Every node of a link gets one row; nulls and links of a node with itself
    only name the node. Each pass hangs all neighbours of a node onto the
    smallest one, first the larger neighbours and then the smaller ones, so
    long chains shorten by a factor each time and a node with very many links
    costs one aggregate row per task. The passes end when every node hangs
    directly on the smallest one.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    own = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct(), "links")
    while not _are_stars(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    stars = edges.select(F.col("v").alias("node"), F.col("m").alias("component"))
    return (
        stars.unionByName(edges.select(F.col("m").alias("node"), F.col("m").alias("component")))
        .unionByName(own).groupBy("node").agg(F.min("component").alias("component"))
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node, which itself hangs on none."""
    ends = edges.select(F.col("v").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        edges.select(F.col("m").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs + holds > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("m").alias("v"), F.col("v").alias("m")))
    least = both.groupBy("v").agg(F.min("m").alias("low")).select("v", F.least("v", "low").alias("low"))
    return both.join(least, "v").where("m > v AND m <> low").select(F.col("m").alias("v"), F.col("low").alias("m")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("v").agg(F.min("m").alias("low"))
    moved = edges.join(least, "v").where("m <> low").select(F.col("m").alias("v"), F.col("low").alias("m"))
    return moved.unionByName(least.select("v", F.col("low").alias("m"))).distinct()
