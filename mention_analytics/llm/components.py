"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.config import shared_root


def _star(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Point neighbours of every node at the smallest node around it.

    The large step looks at all neighbours and moves the larger ones; the small step looks at the
    smaller neighbours only and moves those and the node itself.  Both keep connectivity.
    """
    if keep_larger:
        around = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = around.join(smallest, "a")
    if keep_larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``component`` (its smallest node).

    ``edges`` has two long columns; direction, repeats and self-links do not matter, links with a
    null end are ignored and an empty table gives an empty result.  Alternates large and small star
    steps, which take about log^2(n) passes at worst, and cuts lineage with a checkpoint each pass.
    """
    shared_root(edges.sparkSession)
    a, b = edges.columns[:2]
    links = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(f"`{a}` is not null and `{b}` is not null and a <> b").distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        links = _star(_star(links, True), False).checkpoint()
