"""Traffic counts: how many flights touch each airport, route and day.

Every count here is a partial-then-final hash aggregate whose state is bounded
by the number of airports, routes or airport-days, never by the number of
flights, so a hub holding a large share of all flights costs one partial row
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import count_by, explode_endpoints, top_k
from tarmac.plans.normalize import flights_table
from tarmac.sources.readers import read_table


def endpoint_counts(flights: DataFrame) -> DataFrame:
    """Departures plus arrivals per airport; a null endpoint counts for null."""
    return count_by(explode_endpoints(flights), ["airport"], name="flights")


def airport_traffic(flights: DataFrame, k: int = 10, order_by: str = "airport") -> DataFrame:
    """Departures plus arrivals per airport, keeping k airports.

    ``order_by="airport"`` keeps the k highest airport codes (by code point,
    null last); ``order_by="flights"`` keeps the k busiest, ties by code.
    Cancelled and diverted flights count.
    """
    return rank_airports(endpoint_counts(flights), k, order_by)


def rank_airports(counts: DataFrame, k: int = 10, order_by: str = "airport") -> DataFrame:
    """The k rows of per-airport counts to keep (see ``airport_traffic``)."""
    if order_by == "airport":
        order = [F.col("airport").desc_nulls_last()]
    elif order_by == "flights":
        order = [F.col("flights").desc(), F.col("airport").asc_nulls_last()]
    else:
        raise ValueError(f"order_by must be 'airport' or 'flights', not {order_by!r}")
    return top_k(counts, order, k)


def busiest_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k airports with the most departures plus arrivals."""
    return airport_traffic(flights, k=k, order_by="flights")


def airport_popularity_zipf(flights: DataFrame) -> DataFrame:
    """How closely airport popularity follows a power law (Zipf's law).

    Airports (non-null codes) are ranked by departures plus arrivals, busiest
    first; airports with equal counts share the mean of their ranks. A
    least-squares line is fitted to ln(flights) against ln(rank): one row with
    ``airports`` ranked, ``exponent`` (minus the slope), ``intercept`` and
    ``r_squared``. The fit is null for fewer than two distinct ranks.

    Airports with equal counts are equal points, so the fit runs over the
    histogram of counts (count value, airports having it) with weights. Its
    one global window runs over the distinct count values, at most one row
    per airport; the fit itself is a single distributed aggregate.
    """
    counts = endpoint_counts(flights).where(F.col("airport").isNotNull())
    hist = counts.groupBy("flights").agg(F.count(F.lit(1)).alias("k"))
    busier = Window.orderBy(F.col("flights").desc()).rowsBetween(Window.unboundedPreceding, -1)
    mean_rank = F.coalesce(F.sum("k").over(busier), F.lit(0)) + (F.col("k") + 1) / 2
    pts = hist.select("k", F.ln(mean_rank).alias("x"), F.ln("flights").alias("y"))
    k, x, y = F.col("k"), F.col("x"), F.col("y")
    s = pts.agg(F.sum(k).alias("n"), F.sum(k * x).alias("sx"), F.sum(k * y).alias("sy"),
                F.sum(k * x * x).alias("sxx"), F.sum(k * y * y).alias("syy"), F.sum(k * x * y).alias("sxy"))
    n = F.col("n")
    var_x = n * F.col("sxx") - F.col("sx") * F.col("sx")
    var_y = n * F.col("syy") - F.col("sy") * F.col("sy")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    slope = F.when(var_x > 0, cov / var_x)
    r2 = F.when(var_x > 0, F.when(var_y > 0, cov * cov / (var_x * var_y)).otherwise(F.lit(1.0)))
    return s.select(
        F.coalesce(n, F.lit(0)).cast("long").alias("airports"),
        (-slope).alias("exponent"),
        ((F.col("sy") - slope * F.col("sx")) / n).alias("intercept"),
        r2.alias("r_squared"),
    )


def route_traffic(flights: DataFrame) -> DataFrame:
    """Flight records per directed route; nulls are their own codes."""
    return count_by(flights, ["origin", "dest"], name="flights")


def daily_airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per airport and flight date.

    Each flight gives two tagged rows (departure at its origin, arrival at its
    destination), summed per (airport, date) in one aggregate.
    """
    dated = flights.where(F.col("flight_date").isNotNull())
    ends = dated.select(
        "flight_date",
        F.explode(F.array(
            F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )).alias("e"),
    ).where(F.col("e.airport").isNotNull())
    return ends.groupBy(F.col("e.airport").alias("airport"), "flight_date").agg(
        F.sum("e.dep").cast("long").alias("departures"),
        F.sum("e.arr").cast("long").alias("arrivals"),
    )


def approx_airport_heavy_hitters(raw_flights: DataFrame, share: float = 0.05) -> DataFrame:
    """Airports holding at least ``share`` of all departures plus arrivals.

    One pass over the flights: a partial aggregate per task whose state is one
    counter per airport seen (airport codes are a small, fixed set), merged
    after the shuffle; the total number of endpoints is the sum of those
    counters, a scalar subquery over the same small result. The reported
    counts are exact, which is within any tolerance asked of an approximate
    count.
    """
    ends = explode_endpoints(raw_flights).where(F.col("airport").isNotNull())
    counts = count_by(ends, ["airport"], name="flights")
    total = counts.agg(F.sum("flights")).scalar()
    return counts.where(F.col("flights") >= F.lit(share) * total)


def approx_distinct_tails_per_carrier(raw_flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per carrier: its rows with a tail number (exact) and an estimate of its
    distinct aircraft (HyperLogLog++, relative standard deviation ``rsd``)."""
    rows = raw_flights.where(F.col("carrier").isNotNull() & F.col("tail_num").isNotNull())
    return rows.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("tail_num", rsd).cast("long").alias("aircraft"),
    )


def run_airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return airport_traffic(flights_table(spark, folder))


def run_busiest_airports(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_airports(flights_table(spark, folder))


def run_airport_popularity_zipf(spark: SparkSession, folder: str) -> DataFrame:
    return airport_popularity_zipf(flights_table(spark, folder))


def run_route_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return route_traffic(flights_table(spark, folder))


def run_daily_airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return daily_airport_traffic(flights_table(spark, folder))


def run_approx_airport_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return approx_airport_heavy_hitters(read_table(spark, folder, "ontime"))


def run_approx_distinct_tails_per_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_tails_per_carrier(read_table(spark, folder, "ontime"))
