"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.session import checkpoint_root


def _star(links: DataFrame) -> DataFrame:
    """One round: hang every larger neighbour, then every smaller one, on the least node around."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    large = (both.join(least, "high").where("low > high")
             .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high")
    return (small.select("high", F.col("least").alias("low"))
            .union(small.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Columns ``node`` and ``root``: the least node of the component that holds each linked node.

    Nodes are integers.  Links to NULL and of a node to itself are ignored, so
    nodes without any other link have no row.  Every round is written to the
    checkpoint folder; the number of rounds grows with the logarithm of the
    longest chain.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
             .distinct().checkpoint())
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = _star(links).checkpoint()
    return (links.select(F.col("high").alias("node"), F.col("low").alias("root"))
            .union(links.select("low", "low").distinct()))
