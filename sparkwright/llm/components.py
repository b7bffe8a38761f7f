"""Connected components of a link table by alternating star contractions.

Every round is two group-by/join passes over the links and ends in a checkpoint, so no
component, however large, is held by one task or the driver. A chain of n links is
contracted in O(log n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every neighbour greater than ``u`` on the least member of u's neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang ``u`` and its smaller neighbours on the least of them; links already point down."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    hung = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return hung.unionByName(least.select("a", F.col("root").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the least node reachable.

    Direction, repeats and self-links of the input do not matter; rows with a null end are
    ignored. Roots themselves have no row, and an empty link table gives an empty result.
    """
    current = cut_lineage(links.where("a is not null and b is not null and a <> b")
                          .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state[0] == 0 or tuple(state) == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = tuple(state)
        current = cut_lineage(_small_star(_large_star(current)))
