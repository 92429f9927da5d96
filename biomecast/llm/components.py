"""Connected components of a large graph, given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biomecast.llm.common import stored


def _point_to_smallest(links: DataFrame, large: bool) -> DataFrame:
    """One star step over links (a, b) with a > b.

    Each node looks at the smallest node ``m`` among itself and its neighbours
    (small step: among its smaller neighbours only). The large step links
    every larger neighbour to ``m``, the small step every smaller one and the
    node itself. Minima are combined before the shuffle, so a node with very
    many neighbours is no bottleneck.
    """
    seen = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        seen = seen.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = seen.join(smallest, "u")
    out = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")) if large else (
        joined.select(F.col("v").alias("a"), F.col("m").alias("b"))
              .unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Direction, repeats and loops do not matter; links with a null end are
    ignored. Large and small star steps alternate until nothing changes, which
    takes a logarithmic number of rounds also for long chains. Each round is
    written to the shared folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = stored(_point_to_smallest(_point_to_smallest(links, large=True), large=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
