"""Connected components of an edge list, run until done.

Min-label propagation needs as many rounds as the longest shortest path of
a component, so a long chain of links takes a long time, and any cap on the
rounds would return split components. This uses the alternating large-star
and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014), which need O(log^2 n) rounds. Each step is one
grouping and one join of the edge list; nothing is collected, and every
round is written to the work folder so the lineage stays short. At the end
every component is a star around its least node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import new_run_dir


def _persist(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the least of the node's
    neighbourhood (node included). ``e`` holds edges as (hi, lo), hi > lo."""
    sym = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = e.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = (e.join(least, "hi").where(F.col("lo") != F.col("m"))
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    own = least.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(own).distinct()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node of an edge; component = least node
    reachable from it. Self-links and edges with a NULL end are ignored for
    linking; a node seen only in a self-link is its own component."""
    spark = edges.sparkSession
    ends = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    nodes = ends.select(F.col(src).alias("node")).unionByName(ends.select(F.col(dst).alias("node"))).distinct()
    e = _persist(spark, ends.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo")).distinct(), "edges")
    size = e.count()
    while True:
        step = _persist(spark, _small_star(_large_star(e)), "edges")
        # Both lists are distinct edges: equal sizes and no new edge mean no change.
        step_size = step.count()
        changed = step_size != size or not step.exceptAll(e).isEmpty()
        e, size = step, step_size
        if not changed:
            break
    labels = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    linked = labels.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
    return nodes.join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
