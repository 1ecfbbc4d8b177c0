"""Punctuality: shares of flights late or early, per carrier, airport and route.

Shares are kept as two counts (hits and rows) until the end, so every
aggregate merges partial results and stays algebraic; rankings run on the
small aggregated result, never on flight rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import delay_flag, is_one, month_number, parse_number, parse_whole, ratio
from tarmac.operators import known, rate_by, top_k, top_k_per_group
from tarmac.plans.normalize import flights_table, normalize_flights
from tarmac.plans.quality import record_key
from tarmac.sources.readers import read_table


def carrier_performance(flights: DataFrame, k: int = 10, metric: str = "not_early",
                        delay: str = "arr_delay") -> DataFrame:
    """Per carrier, the share of flights with a known delay that counts as a hit
    for ``metric``; the k highest shares, ties by carrier (null last).

    The default ``not_early`` counts a delay of zero or more, so the least
    punctual carriers rank first; ``on_time`` counts zero or less.
    """
    return rank_carriers(carrier_counts(flights, metric, delay), k)


def carrier_counts(flights: DataFrame, metric: str = "not_early", delay: str = "arr_delay") -> DataFrame:
    """Per carrier: ``hits`` (flights counting for the metric) and ``total``
    (flights with a known delay). Two sums, so it merges across batches."""
    rows = known(flights, delay).select("carrier", delay_flag(F.col(delay), metric).alias("hit"))
    return rows.groupBy("carrier").agg(F.sum("hit").alias("hits"), F.count(F.lit(1)).alias("total"))


def rank_carriers(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k carriers with the highest hits / total, ties by carrier (null last)."""
    rated = counts.select("carrier", ratio(F.col("hits"), F.col("total")).alias("performance"))
    return top_k(rated, [F.col("performance").desc(), F.col("carrier").asc_nulls_last()], k)


def carrier_on_time_rate(flights: DataFrame, k: int = 10) -> DataFrame:
    """Per carrier, the share of flights arriving on time or early; k highest."""
    return carrier_performance(flights, k=k, metric="on_time")


def airport_item_counts(flights: DataFrame, item: str, metric: str = "not_early") -> DataFrame:
    """Per (origin, item): ``hits`` (departures counting for the metric) and
    ``total`` (departures with a known delay); item is carrier or dest."""
    rows = known(flights, "dep_delay", "origin").select(
        "origin", item, delay_flag(F.col("dep_delay"), metric).alias("hit"))
    return rows.groupBy("origin", item).agg(F.sum("hit").alias("hits"), F.count(F.lit(1)).alias("total"))


def rank_airport_items(counts: DataFrame, item: str, k: int = 10) -> DataFrame:
    """Each origin's k items with the highest hits / total, numbered 1..k."""
    rated = counts.select(F.col("origin").alias("airport"), item,
                          ratio(F.col("hits"), F.col("total")).alias("performance"))
    ranked = top_k_per_group(
        rated,
        ["airport"],
        [F.col("performance").desc(), F.col(item).asc_nulls_last()],
        k,
    )
    return ranked.select("airport", F.col("rank").cast("int"), item, "performance")


def _top_by_airport(flights: DataFrame, item: str, k: int, metric: str) -> DataFrame:
    return rank_airport_items(airport_item_counts(flights, item, metric), item, k)


def top_carriers_by_airport(flights: DataFrame, k: int = 10, metric: str = "not_early") -> DataFrame:
    """For each origin airport, its k carriers with the highest share of
    departures not early, numbered 1..k (ties by carrier, null last).

    The ranking is a window over the per-(airport, carrier) aggregate, so
    every airport's list is complete however the flights were partitioned.
    """
    return _top_by_airport(flights, "carrier", k, metric)


def top_destinations_by_airport(flights: DataFrame, k: int = 10, metric: str = "not_early") -> DataFrame:
    """For each origin airport, its k destinations with the highest share of
    departures not early, numbered 1..k (ties by destination, null last)."""
    return _top_by_airport(flights, "dest", k, metric)


def fair_carrier_ranking_by_airport(flights: DataFrame, tie: float = 1e-9) -> DataFrame:
    """Each airport's carriers by their share of departures not early, with shares of
    few flights drawn towards the overall share, so that one lucky flight does not lead.

    ``score`` is the share that a beta prior expects after seeing the group's flights.
    The prior's mean is the overall share; its strength comes from how much more the
    groups' shares differ than chance alone explains (the moments of ``r``). Scores
    within ``tie`` of each other share a rank. Only three sums reach the driver.
    """
    groups = airport_item_counts(flights, "carrier").withColumn("share", ratio("hits", "total"))
    n, share = F.col("total"), F.col("share")
    every, size, hits, squares, spread = groups.agg(
        F.count(F.lit(1)), F.sum("total"), F.sum("hits"), F.sum(n * n.cast("double")), F.sum(n * share * share)).first()
    r = 0.0
    if every and 0 < hits < size:
        p = hits / size
        above_chance = (spread - size * p * p) / (p * (1 - p)) - (every - 1)
        room = size - squares / size - (every - 1)
        r = min(max(above_chance / room, 0.0), 1.0) if room else 0.0
    overall = hits / size if every else 0.0
    score = (r * F.col("hits") + (1 - r) * overall) / (r * n + 1 - r)
    higher = F.expr(f"count(1) over (partition by origin order by score desc range between unbounded preceding and {tie:.12f}D preceding)")
    return groups.withColumn("score", score).select(
        F.col("origin").alias("airport"), "carrier", n.alias("flights"), "share", "score", (higher + 1).cast("int").alias("rank"))


def carrier_route_performance(flights: DataFrame, metric: str = "not_early") -> DataFrame:
    """Per (carrier, origin, dest): flights with a known arrival delay and the
    share of them not arriving early."""
    rows = known(flights, "arr_delay")
    return rate_by(rows, ["carrier", "origin", "dest"], delay_flag(F.col("arr_delay"), metric),
                   total_name="flights").select("carrier", "origin", "dest", "flights", "performance")


def top_carriers_by_route(flights: DataFrame, k: int = 10, metric: str = "not_early") -> DataFrame:
    """For each directed route, its k carriers with the highest share of
    flights (known arrival delay) not arriving early, numbered 1..k; ties by
    carrier, null last. Routes with a null end are left out.

    The share is aggregated per (carrier, route) first, so the ranking window
    sees one row per carrier of a route, never the route's flights.
    """
    rated = carrier_route_performance(flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()),
                                      metric)
    ranked = top_k_per_group(rated, ["origin", "dest"],
                             [F.col("performance").desc(), F.col("carrier").asc_nulls_last()], k)
    return ranked.select("origin", "dest", F.col("rank").cast("int"), "carrier", "flights", "performance")


def weekday_arrival_performance(flights: DataFrame, metric: str = "on_time") -> DataFrame:
    """Days of the week ranked by arrival punctuality.

    Per ISO day of week of the flight date (1 is Monday): flights with a
    known arrival delay, the share of them on time or early (``metric``
    ``"on_time"``; ``"not_early"`` counts zero or more), and the rank, best
    first, ties by day. The ranking window sees seven rows.
    """
    rows = known(flights, "arr_delay", "flight_date").select(
        ((F.dayofweek("flight_date") + 5) % 7 + 1).alias("day_of_week"),
        delay_flag(F.col("arr_delay"), metric).alias("hit"))
    rated = rate_by(rows, ["day_of_week"], F.col("hit"), total_name="flights")
    order = Window.orderBy(F.col("performance").desc(), F.col("day_of_week"))
    return rated.select(F.col("day_of_week").cast("int"), "flights", "performance",
                        F.row_number().over(order).cast("int").alias("rank"))


def hourly_departure_punctuality(flights: DataFrame, late_minutes: float = 15) -> DataFrame:
    """Per origin and scheduled departure hour, the share of departures at least
    ``late_minutes`` late. ``crs_dep_time`` must read as 0..2400; 2400 is hour 0."""
    crs = parse_whole(F.col("crs_dep_time"))
    rows = known(flights, "origin", "dep_delay").where(crs.between(0, 2400))
    hourly = rows.select("origin", ((F.floor(crs / 100)) % 24).cast("int").alias("hour"),
                         (F.col("dep_delay") >= late_minutes).cast("int").alias("late"))
    return hourly.groupBy("origin", "hour").agg(
        F.count(F.lit(1)).alias("departures"),
        ratio(F.sum("late"), F.count(F.lit(1))).alias("late_share"),
    )


def monthly_carrier_delay_rank(flights: DataFrame) -> DataFrame:
    """Carriers ranked within each month by mean arrival delay, least first;
    equal means share a rank."""
    rows = known(flights, "carrier", "flight_date", "arr_delay")
    monthly = rows.groupBy(month_number("flight_date").alias("month"), "carrier").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("mean_delay"))
    w = Window.partitionBy("month").orderBy("mean_delay")
    return monthly.withColumn("rank", F.rank().over(w).cast("int"))


def route_on_time_trend(flights: DataFrame) -> DataFrame:
    """Monthly on-time share per route, and its change from the route's latest
    earlier month with flights (null for the first month)."""
    rows = known(flights, "origin", "dest", "flight_date", "arr_delay")
    monthly = rate_by(
        rows.withColumn("month", month_number("flight_date")),
        ["origin", "dest", "month"],
        delay_flag(F.col("arr_delay"), "on_time"),
        name="on_time_share",
        total_name="flights",
    )
    w = Window.partitionBy("origin", "dest").orderBy("month")
    return monthly.select(
        "origin", "dest", "month", "flights", "on_time_share",
        (F.col("on_time_share") - F.lag("on_time_share").over(w)).alias("change"),
    )


def cancellation_rate_by_carrier(raw_flights: DataFrame) -> DataFrame:
    """Per carrier: flights with a readable cancelled flag, those cancelled
    (flag = 1) and the cancelled share."""
    flag = parse_number(F.col("cancelled"))
    rows = raw_flights.select("carrier", flag.alias("flag")).where(F.col("flag").isNotNull())
    return rows.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum((F.col("flag") == 1).cast("long")).alias("cancelled"),
    ).withColumn("rate", ratio(F.col("cancelled"), F.col("flights")))


DELAY_CAUSES = [
    ("carrier_delay", "carrier_minutes"),
    ("weather_delay", "weather_minutes"),
    ("nas_delay", "nas_minutes"),
    ("security_delay", "security_minutes"),
    ("late_aircraft_delay", "late_aircraft_minutes"),
]


def delay_cause_totals(raw_flights: DataFrame) -> DataFrame:
    """Per carrier, minutes of arrival delay attributed to each cause, over
    rows with at least one readable cause (``late_flights``)."""
    parsed = raw_flights.select("carrier", *[parse_number(F.col(c)).alias(c) for c, _ in DELAY_CAUSES])
    any_cause = F.lit(False)
    for c, _ in DELAY_CAUSES:
        any_cause = any_cause | F.col(c).isNotNull()
    rows = parsed.where(any_cause)
    return rows.groupBy("carrier").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(out) for c, out in DELAY_CAUSES],
        F.count(F.lit(1)).alias("late_flights"),
    )


#: Raw fields that the monthly counts need.
COUNTED = ["flight_date", "carrier", "origin", "dest", "dep_time", "dep_delay", "arr_delay", "cancelled", "diverted"]
MONTHLY_COUNTS = ["flights", "cancelled", "diverted", "on_time"]


def monthly_counts(raw_flights: DataFrame) -> DataFrame:
    """Per month (yyyymm), carrier and origin airport: flights, and those cancelled,
    diverted and on time (known to have arrived less than 15 minutes late)."""
    rows = known(normalize_flights(raw_flights, extra=["cancelled", "diverted"]), "flight_date", "carrier", "origin")
    return rows.groupBy(month_number("flight_date").alias("month"), "carrier", F.col("origin").alias("airport")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(is_one(F.col("cancelled"))).alias("cancelled"),
        F.count_if(is_one(F.col("diverted"))).alias("diverted"), F.count_if(F.col("arr_delay") < 15).alias("on_time"))


def monthly_report(counts: DataFrame) -> DataFrame:
    """``monthly_counts``, of one or several loads, added up per month, carrier and
    airport, with totals: null stands for all carriers or all airports.

    A flight without a known arrival delay is not on time."""
    levels = [["month", "carrier", "airport"], ["month", "carrier"], ["month", "airport"], ["month"]]
    sums = counts.groupingSets([[F.col(c) for c in level] for level in levels], *[F.col(c) for c in levels[0]]).agg(
        *[F.sum(c).alias(c) for c in MONTHLY_COUNTS])
    return sums.withColumn("on_time_share", ratio(F.col("on_time"), F.col("flights")))


def run_monthly_punctuality_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "ontime")
    return monthly_report(monthly_counts(raw.select(record_key(raw).alias("record"), *COUNTED).dropDuplicates(["record"])))


def run_carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    return carrier_performance(flights_table(spark, folder))


def run_carrier_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    return carrier_on_time_rate(flights_table(spark, folder))


def run_top_carriers_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return top_carriers_by_airport(flights_table(spark, folder))


def run_top_destinations_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return top_destinations_by_airport(flights_table(spark, folder))


def run_carrier_route_performance(spark: SparkSession, folder: str) -> DataFrame:
    return carrier_route_performance(flights_table(spark, folder))


def run_top_carriers_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return top_carriers_by_route(flights_table(spark, folder))


def run_weekday_arrival_performance(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_arrival_performance(flights_table(spark, folder))


def run_hourly_departure_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_departure_punctuality(flights_table(spark, folder, extra=["crs_dep_time"]))


def run_monthly_carrier_delay_rank(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_carrier_delay_rank(flights_table(spark, folder))


def run_route_on_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    return route_on_time_trend(flights_table(spark, folder))


def run_cancellation_rate_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_rate_by_carrier(read_table(spark, folder, "ontime"))


def run_delay_cause_totals(spark: SparkSession, folder: str) -> DataFrame:
    return delay_cause_totals(read_table(spark, folder, "ontime"))


def run_fair_carrier_ranking_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return fair_carrier_ranking_by_airport(flights_table(spark, folder))
