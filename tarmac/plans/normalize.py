"""Canonical tables: the few typed fields the analyses read from raw records.

Codes keep their raw text (no trimming or case folding), so a lower-case or
space-padded code stays its own value. Dates and numbers are parsed with the
never-failing readers of ``tarmac.functions``. Each canonical field depends
only on its own raw field, and the row count never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import parse_date, parse_number
from tarmac.sources.readers import read_table

FLIGHT_COLUMNS = ["origin", "dest", "carrier", "flight_date", "dep_time", "dep_delay", "arr_delay"]
CARRIER_TRAFFIC_COLUMNS = ["origin", "dest", "passengers"]


def normalize_flights(raw: DataFrame, extra=()) -> DataFrame:
    """Raw on-time records to the canonical flights table.

    ``extra`` names raw columns to carry along unchanged (such as ``tail_num``
    or ``cancelled``) for analyses that need them.
    """
    return raw.select(
        F.col("origin"),
        F.col("dest"),
        F.col("carrier"),
        parse_date(F.col("flight_date")).alias("flight_date"),
        F.col("dep_time"),
        parse_number(F.col("dep_delay")).alias("dep_delay"),
        parse_number(F.col("arr_delay")).alias("arr_delay"),
        *[F.col(c) for c in extra],
    )


def normalize_carrier_traffic(raw: DataFrame, extra=()) -> DataFrame:
    """Raw segment statistics to the canonical table: origin, dest, passengers.

    Passengers keep their fractions here; analyses that truncate say so.
    """
    return raw.select(
        F.col("origin"),
        F.col("dest"),
        parse_number(F.col("passengers")).alias("passengers"),
        *[F.col(c) for c in extra],
    )


def flights_table(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """Canonical flights from the stored ``ontime`` table in ``folder``."""
    return normalize_flights(read_table(spark, folder, "ontime"), extra)


def carrier_traffic_table(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """Canonical segment rows from the stored ``segment_traffic`` table."""
    return normalize_carrier_traffic(read_table(spark, folder, "segment_traffic"), extra)


def run_normalize_flights(spark: SparkSession, folder: str) -> DataFrame:
    return flights_table(spark, folder)


def run_normalize_carrier_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return carrier_traffic_table(spark, folder)
