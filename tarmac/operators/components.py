"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import cut_lineage


def _to_smallest_neighbour(links: DataFrame, larger_only: bool) -> DataFrame:
    """One pass over ``links`` (a, b with a > b): every node hands its
    smallest neighbour (or itself) to its other neighbours.

    With ``larger_only`` a node hands it to its larger neighbours, else to
    itself and its smaller ones. The smallest neighbour is a partial
    aggregate joined back, so a node with very many links is never gathered.
    """
    if larger_only:
        sides = links.union(links.select(F.col("b"), F.col("a"))).toDF("a", "b")
    else:
        sides = links
    least = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    met = sides.join(least, "a")
    if larger_only:
        passed = met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        passed = met.select(F.col("b").alias("a"), F.col("m").alias("b")).union(met.select("a", "m"))
    return passed.where(F.col("a") != F.col("b")).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, group``: every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats, nulls
    and links of a node to itself do not matter. Each round first hangs every
    node's larger neighbours, then its smaller ones, under its smallest
    neighbour; rounds grow with the logarithm of the longest chain and go on
    until the links no longer change, when each points straight to the smallest
    node of its group.
    """
    pairs = links.toDF("a", "b").where(F.col("a") != F.col("b"))
    now = cut_lineage(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        now = cut_lineage(_to_smallest_neighbour(_to_smallest_neighbour(now, True), False))
    return now.select(F.col("a").alias("node"), F.col("b").alias("group")).union(
        now.select(F.col("b"), F.col("b")).distinct())
