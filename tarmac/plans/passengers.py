"""Passenger, freight and mail totals from segment statistics.

Every figure is parsed with ``parse_number`` (unreadable text adds nothing);
sums are algebraic aggregates, and the one join (passengers per flight) runs
between two inputs that are each first reduced to one row per route and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import is_one, month_number, parse_date, parse_number, parse_whole, ratio, whole_number
from tarmac.operators import sort_by
from tarmac.plans.normalize import flights_table
from tarmac.sources.readers import read_table


def airport_passenger_totals(segments: DataFrame, endpoints: str = "origin") -> DataFrame:
    """Passengers per airport (``airport, passengers``), unsorted, each row's
    figure truncated to a whole number before it is added (12.9 counts as 12).

    ``endpoints="origin"`` credits only the origin, so an airport seen only as
    a destination is absent; ``"both"`` credits origin and destination.
    """
    whole = whole_number(parse_number(F.col("passengers")))
    if endpoints == "origin":
        credited = segments.select(F.col("origin").alias("airport"), whole.alias("w"))
    elif endpoints == "both":
        credited = segments.select(F.explode(F.array(
            F.struct(F.col("origin").alias("airport"), whole.alias("w")),
            F.struct(F.col("dest").alias("airport"), whole.alias("w")),
        )).alias("e")).select("e.airport", "e.w")
    else:
        raise ValueError(f"endpoints must be 'origin' or 'both', not {endpoints!r}")
    return credited.groupBy("airport").agg(F.try_sum("w").cast("long").alias("passengers"))


def largest_first(totals: DataFrame) -> DataFrame:
    """Airport totals sorted largest first, ties by code, nulls last."""
    return sort_by(totals, [F.col("passengers").desc_nulls_last(), F.col("airport").asc_nulls_last()])


def airport_passengers(segments: DataFrame, endpoints: str = "origin") -> DataFrame:
    """Passengers per airport, largest first (see ``airport_passenger_totals``)."""
    return largest_first(airport_passenger_totals(segments, endpoints))


def airport_passengers_both_ends(segments: DataFrame) -> DataFrame:
    return airport_passengers(segments, endpoints="both")


def carrier_monthly_passengers(segments: DataFrame) -> DataFrame:
    """Passengers (fractions kept) and segment rows per carrier, year and month."""
    rows = segments.select(
        "carrier",
        parse_whole(F.col("year")).alias("year"),
        parse_whole(F.col("month")).alias("month"),
        parse_number(F.col("passengers")).alias("passengers"),
    ).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("carrier", "year", "month").agg(
        F.sum("passengers").alias("passengers"), F.count(F.lit(1)).alias("segments"))


def route_passengers(segments: DataFrame) -> DataFrame:
    """Passengers, freight and mail per directed route."""
    return segments.groupBy("origin", "dest").agg(
        *[F.sum(parse_number(F.col(c))).alias(c) for c in ("passengers", "freight", "mail")])


def freight_mail_by_carrier(segments: DataFrame) -> DataFrame:
    """Freight and mail per carrier and service class, with segment rows."""
    return segments.groupBy("carrier", "class").agg(
        F.sum(parse_number(F.col("freight"))).alias("freight"),
        F.sum(parse_number(F.col("mail"))).alias("mail"),
        F.count(F.lit(1)).alias("segments"),
    )


def carrier_market_share_by_airport(segments: DataFrame) -> DataFrame:
    """Each carrier's share of the passengers leaving each airport, ranked
    1, 2, ... within the airport (ties by carrier, null last).

    Airports whose total is zero give no rows. The airport total is a window
    over the per-(airport, carrier) aggregate, not over segment rows.
    """
    rows = segments.select("origin", "carrier", parse_number(F.col("passengers")).alias("p")).where(
        F.col("origin").isNotNull() & F.col("p").isNotNull())
    per = rows.groupBy(F.col("origin").alias("airport"), "carrier").agg(F.sum("p").alias("passengers"))
    by_airport = Window.partitionBy("airport")
    shared = per.withColumn("_total", F.sum("passengers").over(by_airport)).where(F.col("_total") != 0)
    shared = shared.withColumn("share", F.col("passengers") / F.col("_total"))
    order = Window.partitionBy("airport").orderBy(F.col("share").desc(), F.col("carrier").asc_nulls_last())
    return shared.select("airport", "carrier", "passengers", "share",
                         F.row_number().over(order).cast("int").alias("rank"))


def passengers_per_flight(segments: DataFrame, flights: DataFrame) -> DataFrame:
    """Average passengers per operated flight, per route and month.

    Segment passengers are summed per (origin, dest, month) and operated
    flights (cancelled not reading as 1) counted per (origin, dest, month of
    flight date); the two small aggregates are joined on that key.
    """
    seg = segments.select(
        "origin", "dest", parse_whole(F.col("month")).alias("month"),
        parse_number(F.col("passengers")).alias("p"),
    ).where(F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("month").isNotNull())
    seg = seg.groupBy("origin", "dest", "month").agg(F.sum("p").alias("passengers")).where(
        F.col("passengers").isNotNull())
    operated = ~F.coalesce(is_one(F.col("cancelled")), F.lit(False))
    fl = flights.where(
        F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("flight_date").isNotNull() & operated
    ).groupBy("origin", "dest", F.month("flight_date").alias("month")).agg(F.count(F.lit(1)).alias("flights"))
    return seg.join(fl, ["origin", "dest", "month"]).select(
        "origin", "dest", F.col("month").cast("int"), "passengers", "flights",
        (F.col("passengers") / F.col("flights")).alias("passengers_per_flight"))


def passenger_delay_minutes(raw_flights: DataFrame, raw_segments: DataFrame) -> DataFrame:
    """Per carrier and month: passengers carried, the minutes that late arrivals
    cost them, and the mean per passenger.

    A route's passengers of a month are spread evenly over its flights with a
    known arrival delay; early arrivals cost nothing. Both tables are summed per
    carrier, route and month before they meet.
    """
    keys = ["carrier", "origin", "dest", "month"]
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    carried = raw_segments.select(
        "carrier", "origin", "dest",
        (parse_whole(F.col("year")).cast("long") * 100 + parse_whole(F.col("month"))).try_cast("int").alias("month"),
        parse_number(F.col("passengers")).alias("p"),
    ).where(known & F.col("p").isNotNull()).groupBy(*keys).agg(F.sum("p").alias("p"))
    late = raw_flights.select(
        "carrier", "origin", "dest", month_number(parse_date(F.col("flight_date"))).alias("month"),
        parse_number(F.col("arr_delay")).alias("delay"),
    ).where(known & F.col("delay").isNotNull()).groupBy(*keys).agg(
        F.avg(F.greatest("delay", F.lit(0.0))).alias("mean_late"))
    total = carried.join(late, keys).groupBy("carrier", "month").agg(
        F.sum("p").alias("passengers"), F.sum(F.col("p") * F.col("mean_late")).alias("passenger_minutes"))
    return total.withColumn("minutes_per_passenger", ratio("passenger_minutes", "passengers"))


def run_airport_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return airport_passengers(read_table(spark, folder, "segment_traffic"))


def run_airport_passengers_both_ends(spark: SparkSession, folder: str) -> DataFrame:
    return airport_passengers_both_ends(read_table(spark, folder, "segment_traffic"))


def run_carrier_monthly_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return carrier_monthly_passengers(read_table(spark, folder, "segment_traffic"))


def run_route_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return route_passengers(read_table(spark, folder, "segment_traffic"))


def run_freight_mail_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return freight_mail_by_carrier(read_table(spark, folder, "segment_traffic"))


def run_carrier_market_share_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return carrier_market_share_by_airport(read_table(spark, folder, "segment_traffic"))


def run_passengers_per_flight(spark: SparkSession, folder: str) -> DataFrame:
    return passengers_per_flight(read_table(spark, folder, "segment_traffic"),
                                 flights_table(spark, folder, extra=["cancelled"]))



def run_passenger_delay_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return passenger_delay_minutes(read_table(spark, folder, "ontime"), read_table(spark, folder, "segment_traffic"))
