"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.shared import written


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _down(both: DataFrame) -> DataFrame:
    """Every link of a node, with the least node among it and its neighbours."""
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(least, "u").withColumn("m", F.least("m", "u"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (columns ``u``, ``v``,
    longs); the component is the smallest id that a node can reach.

    Alternates two star steps until nothing changes: neighbours above a node
    hang under the least node it sees, then the ones below do. The number of
    steps grows with the logarithm of the longest chain. Links with a null end
    and links from a node to itself count for nothing.
    """
    ordered = lambda df: df.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = written(ordered(links), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = ordered(_down(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        small = _down(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        edges = written(ordered(small), "links")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component"))
    ).distinct()
