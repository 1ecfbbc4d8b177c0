"""Repairs missing and misspelt codes in flight records from what other records say."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import valid_airport, valid_carrier
from tarmac.plans.normalize import normalize_flights
from tarmac.session import checkpoint_dir, stored
from tarmac.sources.readers import read_table

#: Each code field, the field that tells whose code it is, and the check of its codes.
CODES = {"carrier": ("airline_id", valid_carrier), "origin": ("origin_city_name", valid_airport),
         "dest": ("dest_city_name", valid_airport)}


def _tidy(code: str) -> Column:
    """A code without surrounding white space, its letters a-z as capitals."""
    bare = F.regexp_replace(code, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    return F.translate(bare, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _only_codes(raw: DataFrame, fields: list[str]) -> DataFrame:
    """``owner, code`` for each airline or city with exactly one valid code."""
    each = F.explode(F.array(*[F.struct(F.col(CODES[f][0]).alias("owner"), F.col(f).alias("code")) for f in fields]))
    valid = CODES[fields[0]][1]
    seen = raw.select(each.alias("x")).select("x.*").where(F.col("owner").isNotNull() & valid("code"))
    return stored(seen.groupBy("owner").agg(F.min("code").alias("code"), F.max("code").alias("last"))
                  .where(F.col("code") == F.col("last")).select("owner", "code"))


def write_repaired_flights(raw: DataFrame, path: str) -> None:
    """Writes all flights as a canonical table (Parquet) with repaired codes in place.

    A code that is not valid is tidied (white space, small letters). If that does not
    make it valid, it becomes the only valid code that any record gives for the same
    airline, or the same city; without one it stays as it was. ``delivered_carrier``,
    ``delivered_origin`` and ``delivered_dest`` keep the codes as delivered.

    The lists of airlines and cities are stored first. Spark then knows their size, and
    sends them to every task only while they are small, so flights need no shuffle.
    """
    airlines, cities = _only_codes(raw, ["carrier"]), _only_codes(raw, ["origin", "dest"])
    repaired = raw.withColumns({f"delivered_{field}": F.col(field) for field in CODES})
    for field, (owner, valid) in CODES.items():
        known = (airlines if field == "carrier" else cities).select(
            F.col("owner").alias("_owner"), F.col("code").alias("_code"))
        code = (F.when(valid(field), F.col(field)).when(valid(_tidy(field)), _tidy(field))
                .otherwise(F.coalesce("_code", field)))
        repaired = repaired.join(known, F.col(owner) == F.col("_owner"), "left").withColumn(field, code).drop("_owner", "_code")
    extra = ["source_file", "file_modified_at", *[f"delivered_{field}" for field in CODES]]
    normalize_flights(repaired, extra).write.mode("overwrite").parquet(path)


def code_repairs(flights: DataFrame) -> DataFrame:
    """One row per code that was delivered missing or misspelt in a table written by
    ``write_repaired_flights``; ``repaired`` is null where no repair was found."""
    each = F.explode(F.array(*[
        F.when(~valid(f"delivered_{field}"), F.struct(
            F.lit(field).alias("field"), F.col(f"delivered_{field}").alias("raw"),
            F.when(valid(field), F.col(field)).alias("repaired")))
        for field, (_, valid) in CODES.items()]))
    return flights.select("source_file", each.alias("x")).where(F.col("x").isNotNull()).select("source_file", "x.*")


def run_flight_code_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the repaired flights to a new table, and returns the repairs."""
    path = f"{checkpoint_dir(spark)}/repaired-flights-{uuid.uuid4().hex}"
    write_repaired_flights(read_table(spark, folder, "ontime"), path)
    return code_repairs(spark.read.parquet(path))
