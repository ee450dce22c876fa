"""Connected components of a large graph as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    return (
        both.where("b > a").join(least, F.col("a") == F.col("n"))
        .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
    moved = down.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``edges`` has two ``bigint`` columns ``a`` and ``b``; direction, repeats, self-links and rows with a
    NULL end do not matter. Returns ``node`` and ``component``, one row per node that has a link to
    another node; an empty graph gives no rows. Alternates the two star operations until the links
    stop changing, a number of rounds that grows with the logarithm of the longest path. Each round
    is written to the shared checkpoint folder. A node with very many links is combined before its
    shuffle and joined with a side that holds it once, so that Spark can split it.
    """
    state = cut_lineage(
        edges.select(F.greatest("a", "b").cast("bigint").alias("a"), F.least("a", "b").cast("bigint").alias("b"))
        .where("a <> b").distinct()
    )
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003))
    seen = state.agg(mark.alias("m")).first()["m"]
    while True:
        state = cut_lineage(_small_star(_large_star(state)))
        now = state.agg(mark.alias("m")).first()["m"]
        if now == seen:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = now
