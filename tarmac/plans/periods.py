"""When a route's delays changed for good: its history as periods of steady delay.

Flights are first reduced to one row per route and flight date, so what a route
brings together for its split grows with the calendar and not with its flights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import known
from tarmac.plans.normalize import flights_table

PERIODS = ("origin string, dest string, period int, first_date date, last_date date, "
           "flights bigint, mean_delay double")


def period_starts(flights: np.ndarray, means: np.ndarray, price: float, least_dates: int) -> list[int]:
    """Where the periods of the cheapest split of a series of days begin.

    A split costs the squared distance of every flight from its period's mean, plus
    ``price`` for each period after the first. Every period of a split holds at least
    ``least_dates`` days. Equal costs go to fewer, then to earlier periods. Costs
    within a billionth of the whole count as equal, as sums of fractions are inexact.
    """
    days = len(flights)
    n, s, q = (np.concatenate(([0.0], np.cumsum(x))) for x in (flights, flights * means, flights * means**2))

    def spread(start, ends):
        held, total = n[ends] - n[start], s[ends] - s[start]
        return np.maximum(q[ends] - q[start] - total**2 / held, 0.0)

    whole = float(spread(0, np.array([days]))[0])
    equal = 1e-9 * (whole + price)
    # The best split of the days from each day on: its cost, its periods, its second start.
    cost, periods, after = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.full(days + 1, days)
    for start in [*range(days - least_dates, 0, -1), 0]:
        ends = np.append(np.arange(start + least_dates, days - least_dates + 1), days)
        rest = np.append(cost[ends[:-1]] + price, 0.0)
        costs, counts = spread(start, ends) + rest, np.append(periods[ends[:-1]], 0) + 1
        tied = np.flatnonzero(costs <= costs.min() + equal)
        best = tied[np.argmin(counts[tied])]
        cost[start], periods[start], after[start] = costs[best], counts[best], ends[best]
    starts = [0]
    while after[starts[-1]] < days:
        starts.append(int(after[starts[-1]]))
    return starts


def route_delay_periods(flights: DataFrame, least_dates: int = 7, strictness: float = 4.0) -> DataFrame:
    """Each directed route's flight dates, split into periods of steady arrival delay.

    A new period must lower the squared distances of delays from their period's mean by
    more than ``strictness`` times the route's variance times the logarithm of its
    flights, so chance alone seldom starts one. A route is one period, or several of at
    least ``least_dates`` flight dates each. Flights without a known route, date or
    arrival delay take no part.
    """
    days = known(flights, "origin", "dest", "flight_date", "arr_delay").groupBy("origin", "dest", "flight_date").agg(
        F.count(F.lit(1)).alias("n"), F.avg("arr_delay").alias("mean"), F.var_pop("arr_delay").alias("variance"))

    day = F.struct("flight_date", "n", "mean", "variance")
    routes = days.groupBy("origin", "dest").agg(F.array_sort(F.collect_list(day)).alias("days")).select(
        "origin", "dest", "days.flight_date", "days.n", "days.mean", "days.variance")

    def periods(dates, n, mean, variance):
        centre = np.average(mean, weights=n)
        off = mean - centre
        whole = np.average(variance + off**2, weights=n)
        starts = [0]
        # Delays that are all equal differ from their mean by rounding alone.
        if len(n) >= 2 * least_dates and np.isfinite(whole) and whole > 1e-18 * centre**2:
            starts = period_starts(n, off, strictness * whole * np.log(n.sum()), least_dates)
        for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(n)]), 1):
            yield i, dates[a], dates[b - 1], int(n[a:b].sum()), centre + np.average(off[a:b], weights=n[a:b])

    def split(batches):
        for batch in batches:
            found = [(origin, dest, *period) for origin, dest, *route in batch.itertuples(index=False)
                     for period in periods(*route)]
            yield pd.DataFrame(found, columns=["origin", "dest", "period", "first_date", "last_date", "flights", "mean_delay"])

    return routes.mapInPandas(split, PERIODS)


def run_route_delay_periods(spark: SparkSession, folder: str) -> DataFrame:
    return route_delay_periods(flights_table(spark, folder))
