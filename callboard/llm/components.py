"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.llm.rows import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Each round first hangs every node's larger neighbours on its smallest
    neighbour, then its smaller ones. Chains shrink by a constant factor a
    round, so even a long chain of near copies needs few rounds. Every round
    is settled in the shared folder. Links with a NULL end or two equal ends
    join nothing and are left out.
    """
    stars = settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    )
    seen = None
    while (state := _state(stars)) != seen:
        seen = state
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        nearest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("root"))
        larger = both.where("to > node").join(nearest, "node").select(F.col("to").alias("node"), F.col("root").alias("to"))
        lowest = larger.groupBy("node").agg(F.min("to").alias("root"))
        smaller = larger.join(lowest, "node").where("to <> root").select(F.col("to").alias("node"), F.col("root").alias("to"))
        stars = settle(smaller.unionByName(lowest.withColumnRenamed("root", "to")).distinct())
    return stars.select("node", F.col("to").alias("component")).unionByName(
        stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    )


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
