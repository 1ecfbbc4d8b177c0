"""Global and per-group ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order, k: int = 10) -> DataFrame:
    """The first k rows by a total order; planned as TakeOrderedAndProject,
    so each task keeps only k rows and nothing else is gathered."""
    return df.orderBy(*order).limit(k)


def sort_by(df: DataFrame, order) -> DataFrame:
    """A full sort by ``order`` (columns with their direction), a range
    shuffle sampled from the data, so no task receives all rows."""
    return df.orderBy(*order)


def top_k_per_group(df: DataFrame, keys, order, k: int = 10, rank_name: str = "rank") -> DataFrame:
    """The first k rows of each group, numbered 1..k; ties never share a rank.

    A ``row_number`` filter, which Spark plans with a WindowGroupLimit below
    the shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def ranked_list(ranked: DataFrame, key: str, item: str, rank: str = "rank",
                name: str | None = None) -> DataFrame:
    """Folds each group's ranked rows into one array in rank order (no scores)."""
    name = name or f"{item}s"
    pairs = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(item).alias("v"))))
    return ranked.groupBy(key).agg(F.transform(pairs, lambda x: x["v"]).alias(name))
