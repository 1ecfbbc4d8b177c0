"""Keyed aggregates. All of them are algebraic (partial then final), so Spark
combines rows map-side before the shuffle and a hot key costs one partial row
per task rather than a third of the data in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import ratio


def count_by(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key; with no key, rows in the whole input."""
    keys = list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys, value, name: str = "total") -> DataFrame:
    """Sum of a value per key; null when no row of the key has a value."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def mean_by(df: DataFrame, keys, value, name: str = "mean") -> DataFrame:
    """Arithmetic mean per key, kept as a sum and a count until the end."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def rate_by(df: DataFrame, keys, flag, name: str = "performance",
            total_name: str | None = None) -> DataFrame:
    """Flagged rows over all rows per key. No minimum sample: one row can score 1.0."""
    aggs = [ratio(F.sum(flag), F.count(F.lit(1))).alias(name)]
    if total_name:
        aggs.append(F.count(F.lit(1)).alias(total_name))
    return df.groupBy(*keys).agg(*aggs)


def best_by(df: DataFrame, keys, order, keep, name: str = "best") -> DataFrame:
    """The row with the least ``order`` tuple per key (ties broken by the later
    entries of ``order``), as the columns of ``keep``.

    Planned as ``min(struct(...))``, which merges partial minima, so a key with
    many rows never gathers them in one place.
    """
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in keep if c not in order]))
    agg = df.groupBy(*keys).agg(packed.alias(name))
    return agg.select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in keep])
