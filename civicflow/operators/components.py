"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import cut_lineage


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of a
    link to another node. Links with a null end are ignored.

    Alternates two steps on the links (u, v), u > v, until they stay the same:
    each node hands its larger neighbours to its smallest one, then its smaller
    ones. Every step needs only minima per node, so no neighbourhood is ever
    gathered, and the number of steps grows with the logarithm of the longest
    chain. The links are checkpointed after each pair of steps.
    """
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    links = cut_lineage(links)
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (both.join(lowest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(lowest, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("link"))
                 .select("link.*").where("u != v").distinct())
        links = cut_lineage(small)
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
