"""Splits of made-up delay histories into steady periods."""

import datetime as dt
import math
import random
from fractions import Fraction
from itertools import combinations

from tarmac.plans.periods import route_delay_periods

SCHEMA = "origin string, dest string, flight_date date, arr_delay double"
DAY = dt.date(2024, 1, 1)


def plain_split(delays_by_date, least):
    """Tries every split of the dates, in exact numbers but for the price."""
    dates = sorted(delays_by_date)
    every = [x for d in dates for x in delays_by_date[d]]

    def distance(values):
        mean = Fraction(sum(values), len(values))
        return sum((x - mean) ** 2 for x in values)

    price = 4 * float(distance(every)) / len(every) * math.log(len(every))
    splits = []
    for more in range(len(dates) // least if len(dates) >= 2 * least else 1):
        for cuts in combinations(range(1, len(dates)), more):
            ends = [0, *cuts, len(dates)]
            if more and min(b - a for a, b in zip(ends, ends[1:])) < least:
                continue
            parts = [[x for d in dates[a:b] for x in delays_by_date[d]] for a, b in zip(ends, ends[1:])]
            splits.append((round(float(sum(map(distance, parts))) + price * more, 6), more, cuts, parts))
    _, _, cuts, parts = min(splits)
    return [(dates[a], len(p), sum(p) / len(p)) for a, p in zip([0, *cuts], parts)]


def test_equals_the_best_of_all_splits(spark):
    rng = random.Random(5)
    histories, rows = {}, []
    for route in range(60):
        level, dates = 0, {}
        for i in range(rng.randint(1, 14)):
            if rng.random() < 0.3:
                level = rng.choice([0, 30, 60])
            dates[DAY + dt.timedelta(i * rng.choice([1, 1, 3]) + 40 * (i > 5))] = [
                level + rng.choice([0, 0, 1]) for _ in range(rng.randint(1, 9))]
        histories[f"R{route}"] = dates
        rows += [(f"R{route}", "X", d, float(x)) for d, of in dates.items() for x in of]
    got = {}
    for r in route_delay_periods(spark.createDataFrame(rows, SCHEMA), least_dates=2).orderBy("origin", "period").collect():
        got.setdefault(r.origin, []).append((r.first_date, r.flights, round(r.mean_delay, 9)))
    want = {name: [(d, n, round(m, 9)) for d, n, m in plain_split(dates, 2)] for name, dates in histories.items()}
    assert got == want
    assert {len(p) for p in want.values()} > {1, 2}


def test_finds_planted_changes_and_none_in_steady_routes(spark):
    rng = random.Random(9)
    rows = []
    for i in range(120):
        day = DAY + dt.timedelta(i)
        for _ in range(5):
            noise = rng.gauss(0, 10)
            rows += [("NEW", "X", day, noise + (25 if 40 <= i < 80 else 0)), ("OLD", "X", day, noise),
                     ("FAR", "X", day, noise + 1e6 + (25 if 40 <= i < 80 else 0)), ("ONE", "X", day, 5.1)]
    rows += [(None, "X", DAY, 1.0), ("NEW", "X", None, 1.0), ("NEW", "X", DAY, None), ("DAY", None, DAY, 1.0), ("DAY", "X", DAY, 1.0)]
    got = {}
    for r in route_delay_periods(spark.createDataFrame(rows, SCHEMA)).orderBy("origin", "period").collect():
        got.setdefault(r.origin, []).append(((r.first_date - DAY).days, (r.last_date - DAY).days, r.flights))
    changed = [(0, 39, 200), (40, 79, 200), (80, 119, 200)]
    assert got == {"NEW": changed, "FAR": changed, "OLD": [(0, 119, 600)], "ONE": [(0, 119, 600)], "DAY": [(0, 0, 1)]}
    assert route_delay_periods(spark.createDataFrame([], SCHEMA)).count() == 0
