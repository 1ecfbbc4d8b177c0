"""Operations: taxi times, diversions, aircraft use, delay chains, connections, disrupted days.

Flight records are counted by airport, route or aircraft-day before anything else meets them;
only delay chains and connections first leave out repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import month_number, parse_date, parse_number, parse_whole
from tarmac.plans.quality import dedup_flights
from tarmac.session import cut_lineage
from tarmac.sources.readers import read_table, spread


def taxi_times_by_airport(raw_flights: DataFrame) -> DataFrame:
    """Per airport and month of flight date: departures with a readable
    taxi-out time and their mean taxi-out minutes, arrivals with a readable
    taxi-in time and their mean taxi-in minutes."""
    date = parse_date(F.col("flight_date"))
    rows = raw_flights.select(
        month_number(date).alias("month"),
        F.explode(F.array(
            F.struct(F.col("origin").alias("airport"), parse_number(F.col("taxi_out")).alias("out_min"),
                     F.lit(None).cast("double").alias("in_min")),
            F.struct(F.col("dest").alias("airport"), F.lit(None).cast("double").alias("out_min"),
                     parse_number(F.col("taxi_in")).alias("in_min")),
        )).alias("e"),
    ).where(F.col("month").isNotNull() & F.col("e.airport").isNotNull()
            & (F.col("e.out_min").isNotNull() | F.col("e.in_min").isNotNull()))
    return rows.groupBy(F.col("e.airport").alias("airport"), "month").agg(
        F.count("e.out_min").alias("departures"), F.avg("e.out_min").alias("mean_taxi_out"),
        F.count("e.in_min").alias("arrivals"), F.avg("e.in_min").alias("mean_taxi_in"))


def diversion_rate_by_route(raw_flights: DataFrame) -> DataFrame:
    """Per directed route (both codes known): flights with a readable
    diverted flag, those diverted (flag = 1) and the diverted share."""
    flag = parse_number(F.col("diverted"))
    rows = raw_flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()).select(
        "origin", "dest", flag.alias("flag")).where(F.col("flag").isNotNull())
    return rows.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum((F.col("flag") == 1).cast("long")).alias("diverted"),
    ).withColumn("rate", F.col("diverted") / F.col("flights"))


def aircraft_daily_utilization(raw_flights: DataFrame) -> DataFrame:
    """Per aircraft and flight date: distinct legs flown (tail, date,
    departure time, origin, dest; cancelled flights excluded) and the sum of
    their readable air minutes; busiest aircraft-days first."""
    cancelled = F.coalesce(parse_number(F.col("cancelled")) == 1, F.lit(False))
    legs = raw_flights.select(
        "tail_num", parse_date(F.col("flight_date")).alias("flight_date"), "dep_time", "origin", "dest",
        parse_number(F.col("air_time")).alias("air"),
    ).where(F.col("tail_num").isNotNull() & F.col("flight_date").isNotNull()
            & parse_whole(F.col("dep_time")).isNotNull() & ~cancelled)
    per_leg = legs.groupBy("tail_num", "flight_date", "dep_time", "origin", "dest").agg(
        F.max("air").alias("air"))
    daily = per_leg.groupBy("tail_num", "flight_date").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("air").alias("air_minutes"))
    return daily.orderBy(F.col("legs").desc(), "tail_num", "flight_date")


def aircraft_delay_chains(raw_flights: DataFrame, late_from: float = 15.0) -> DataFrame:
    """Runs of two or more legs of one aircraft and date that all arrived
    ``late_from`` minutes late or more: where each began and how it carried on.

    Legs are ordered by scheduled departure (2400 is midnight, 0), origin,
    destination and delay. Windows hold one aircraft's legs of one day.
    """
    scheduled = parse_whole(F.col("crs_dep_time"))
    legs = dedup_flights(raw_flights, extra=["tail_num", "crs_dep_time"]).where(
        F.col("tail_num").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull()
        & F.col("flight_date").isNotNull() & F.col("arr_delay").isNotNull() & scheduled.between(0, 2400)
    ).withColumn("at", scheduled % 2400)
    day = Window.partitionBy("tail_num", "flight_date")
    in_order = day.orderBy("at", "origin", "dest", "arr_delay")
    # Late legs with as many punctual ones before them stand in one run.
    placed = legs.withColumn("place", F.row_number().over(in_order)).withColumn(
        "run", F.count_if(F.col("arr_delay") < late_from).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = placed.where(F.col("arr_delay") >= late_from).groupBy("tail_num", "flight_date", "run").agg(
        F.count(F.lit(1)).alias("legs"), F.min_by("origin", "place").alias("start_airport"),
        F.min_by("arr_delay", "place").alias("first_delay"), F.max_by("arr_delay", "place").alias("last_delay"))
    return runs.where(F.col("legs") >= 2).select(
        "tail_num", "flight_date", F.row_number().over(day.orderBy("run")).alias("chain"),
        "legs", "start_airport", "first_delay", "last_delay")


def _minute_of_day(text: str) -> F.Column:
    """An hhmm time as minutes after midnight (2400 is midnight), else null."""
    at = parse_whole(F.col(text))
    return F.when(at.between(0, 2400) & (at % 100 < 60), F.floor(at / 100) % 24 * 60 + at % 100)


def missed_connections_by_airport(raw_flights: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per airport: scheduled connections of ``shortest`` to ``longest`` minutes
    and those that delays left with less than ``shortest``.

    Flights are first counted by airport, scheduled minute and delay, so what meets
    in the join does not grow with the flights that share them. Each landing meets
    only the hours in which its connections leave.
    """
    day = F.unix_date("flight_date").cast("long") * 1440
    flights = dedup_flights(raw_flights, extra=["crs_dep_time", "crs_arr_time"]).withColumn(
        "off", _minute_of_day("crs_dep_time")).withColumn("on", _minute_of_day("crs_arr_time")).where(
        F.col("flight_date").isNotNull() & F.col("off").isNotNull() & F.col("on").isNotNull())
    lands = day + F.col("on") + F.when(F.col("on") < F.col("off"), 1440).otherwise(0)
    ends = flights.select(F.explode(F.array(
        F.struct(F.lit(True).alias("landing"), F.col("dest").alias("airport"), lands.alias("at"), F.col("arr_delay").alias("delay")),
        F.struct(F.lit(False).alias("landing"), F.col("origin").alias("airport"), (day + F.col("off")).alias("at"),
                 F.col("dep_delay").alias("delay")))).alias("x")).select("x.*")
    counted = cut_lineage(ends.where(F.col("airport").isNotNull() & F.col("delay").isNotNull()).groupBy(
        "landing", "airport", "at", "delay").agg(F.count(F.lit(1)).alias("n")))
    hour = lambda minute: F.floor(minute / 60)
    arriving = counted.where("landing").select(
        "airport", F.col("at").alias("on"), F.col("delay").alias("late_on"), F.col("n").alias("n_on"),
        F.explode(F.sequence(hour(F.col("at") + shortest), hour(F.col("at") + longest))).alias("hour"))
    leaving = counted.where(~F.col("landing")).select(
        "airport", F.col("at").alias("off"), F.col("delay").alias("late_off"), F.col("n").alias("n_off"),
        hour(F.col("at")).alias("hour"))
    gap, pairs = F.col("off") - F.col("on"), F.col("n_on") * F.col("n_off")
    return arriving.join(leaving, ["airport", "hour"]).where(gap.between(shortest, longest)).groupBy("airport").agg(
        F.sum(pairs).alias("connections"),
        F.sum(F.when(gap + F.col("late_off") - F.col("late_on") < shortest, pairs).otherwise(0)).alias("missed"),
    ).withColumn("missed_share", F.col("missed") / F.col("connections"))


def daily_disruptions(raw_flights: DataFrame, late_from: float = 15.0) -> DataFrame:
    """Per origin airport and flight date: departures, and those cancelled,
    diverted or ``late_from`` minutes late or more."""
    reads_one = lambda name: parse_number(F.col(name)) == 1
    bad = reads_one("cancelled") | reads_one("diverted") | (parse_number(F.col("dep_delay")) >= late_from)
    return raw_flights.select(F.col("origin").alias("airport"), parse_date(F.col("flight_date")).alias("flight_date"),
                              F.coalesce(bad, F.lit(False)).alias("bad")).where(
        F.col("airport").isNotNull() & F.col("flight_date").isNotNull()).groupBy("airport", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("bad").alias("disrupted"))


def disruption_alerts(daily: DataFrame, days: int = 28) -> DataFrame:
    """Days of ``daily_disruptions`` whose disrupted share lies more than three
    standard errors above that of the airport's ``days`` calendar dates before."""
    before = Window.partitionBy("airport").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    rows = daily.withColumn("all_before", F.sum("flights").over(before)).withColumn("bad_before", F.sum("disrupted").over(before))
    n, d, m, e = (F.col(c).cast("double") for c in ("flights", "disrupted", "all_before", "bad_before"))
    excess = d * m - n * e
    return rows.where((excess > 0) & ((n + m) * excess * excess > 9 * n * m * (d + e) * (n + m - d - e))).select(
        "airport", "flight_date", "flights", "disrupted", (d / n).alias("share"), (e / m).alias("usual_share"))


def run_missed_connections_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return missed_connections_by_airport(spread(read_table(spark, folder, "ontime")))


def run_airport_disruption_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return disruption_alerts(daily_disruptions(read_table(spark, folder, "ontime")))


def run_aircraft_delay_chains(spark: SparkSession, folder: str) -> DataFrame:
    return aircraft_delay_chains(spread(read_table(spark, folder, "ontime")))


def run_taxi_times_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return taxi_times_by_airport(read_table(spark, folder, "ontime"))


def run_diversion_rate_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return diversion_rate_by_route(read_table(spark, folder, "ontime"))


def run_aircraft_daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return aircraft_daily_utilization(read_table(spark, folder, "ontime"))
