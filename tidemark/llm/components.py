"""Connected groups of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import checkpoint

FEW_LINKS = 100_000  # that one task handles sooner than they could be dealt out to several


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``; nodes without links are left out.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its larger neighbours, then to
    its smaller ones. Each step shortens paths to the smallest node, so few rounds are needed, and no group is ever
    gathered in one place, unless there are no more than :data:`FEW_LINKS` in all. Then a round takes one task and no shuffle.
    """
    edges = checkpoint(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    few = edges.count() <= FEW_LINKS

    def gathered(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if few else df

    state = None
    while True:
        both = gathered(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        least = both.groupBy("u").agg(F.min("v").alias("least"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
        larger = gathered(larger.unionByName(least.where("least < u").select("u", F.col("least").alias("v")))).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = checkpoint(gathered(smaller.unionByName(least.select("u", F.col("least").alias("v")))).distinct())
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
    stars = gathered(edges.select(F.col("u").alias("node"), F.col("v").alias("component")))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
