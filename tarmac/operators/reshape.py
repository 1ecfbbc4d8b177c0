"""Row-level operators: filters and reshaping that feed the aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import parse_whole


def known(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every given column is non-null (pushed to the scan)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def explode_endpoints(df: DataFrame, origin: str = "origin", dest: str = "dest",
                      name: str = "airport") -> DataFrame:
    """One row per endpoint of each flight: its origin, then its destination.

    Duplicates and nulls are kept, so a null endpoint counts for a null airport.
    """
    return df.select(F.explode(F.array(F.col(origin), F.col(dest))).alias(name))


def on_route(df: DataFrame, origin: str, dest: str) -> DataFrame:
    """Flights of one directed route, codes compared exactly."""
    return df.where((F.col("origin") == F.lit(origin)) & (F.col("dest") == F.lit(dest)))


def departs_before(df: DataFrame, cutoff: int = 1200, time_col: str = "dep_time") -> DataFrame:
    """Flights whose hhmm departure, read as a number, is strictly below cutoff."""
    return df.where(parse_whole(F.col(time_col)) < cutoff)


def departs_after(df: DataFrame, cutoff: int = 1200, time_col: str = "dep_time") -> DataFrame:
    """Flights whose hhmm departure, read as a number, is strictly above cutoff."""
    return df.where(parse_whole(F.col(time_col)) > cutoff)
