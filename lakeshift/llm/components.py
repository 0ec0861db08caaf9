"""Connected components of a graph that is never gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Nodes are pointed at their smallest neighbour again and again (the large-star and small-star
    steps) until every component is one star. Each step is a partial aggregation and a join, so a
    node with very many links is split over tasks. Every round ends in a checkpoint on shared storage,
    which cuts the lineage and outlives lost executors.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    while not _only_stars(edges):
        # Every edge leads from its larger node ``a`` to its smaller one, so ``centre`` lacks nodes without smaller neighbours.
        centre = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        large = edges.join(centre, F.col("b") == F.col("node"), "left").select("a", F.coalesce("m", "b").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = lowest.select("a", F.col("m").alias("b")).union(small).distinct().checkpoint()
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether each ``a`` has one ``b``, which is no ``a`` itself."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up"))))
    nodes = edges.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least"))
    return nodes.agg(F.count_if((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("least") == 0)))).first()[0] == 0
