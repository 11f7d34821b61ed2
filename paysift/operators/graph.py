"""Connected components of an undirected graph given as an edge table.

Alternating large-star and small-star operations (Kiveris, Lattanzi,
Mirrokni, Rastogi, Vassilvitskii: "Connected Components in MapReduce and
Beyond", SoCC 2014) link every vertex to the least vertex of its
component in O(log^2 n) rounds.  Each round is a grouped minimum per
vertex and a join back to the edges; the edge table is checkpointed every
round so lineage stays short, and rounds continue until the edge set stops
changing (no round cap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            .where(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame) -> DataFrame:
    lower = e.where(F.col("v") <= F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    linked = lower.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return linked.unionByName(own)


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """One row per vertex on an edge: ``vertex``, ``component`` (the least
    vertex of its component) and ``component_size``.  Needs a checkpoint
    folder on the session."""
    base = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull())
    vertices = base.select(F.col("u").alias("vertex")).unionByName(base.select(F.col("v").alias("vertex"))) \
        .distinct().checkpoint()
    e = _both_ways(base).checkpoint()
    while True:
        step = _both_ways(_small_star(_both_ways(_large_star(e)))).checkpoint()
        if step.exceptAll(e).isEmpty() and e.exceptAll(step).isEmpty():
            break
        e = step
    least = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    labelled = (vertices.join(least, vertices["vertex"] == least["u"], "left")
                .select("vertex", F.coalesce("component", "vertex").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("vertex", "component", "component_size")
