"""Connected components of a large graph as a few rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelift.session import cut_lineage


def _least(edges: DataFrame) -> DataFrame:
    """edges with low: the smallest of u and its neighbours. The minimum is combined before the
    shuffle, so a node with very many neighbours costs one row per task."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(low, "u").withColumn("low", F.least("u", "low"))


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of edges (a, b); root is the smallest node of its component.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Both keep components intact and need about log(n)
    rounds. Each round is checkpointed, so a lost executor costs that round only. Self-loops,
    repeated and reversed edges do no harm; edges with a null end are ignored.
    """
    now = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        down = large.where("u <> v").distinct()
        small = _least(down)
        now = cut_lineage(
            small.select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(small.select("u", F.col("low").alias("v")))
            .where("u <> v")
            .distinct()
        )
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = now.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
