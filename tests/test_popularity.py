"""The airport popularity fit against a direct least-squares computation."""

import numpy as np
import pytest

from tarmac.plans.traffic import airport_popularity_zipf


def flights_from_counts(spark, counts):
    """Made-up flights: airport X appears ``counts[X]`` times as an origin,
    always flying to the null destination, which the fit leaves out."""
    rows = [(a, None) for a, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "origin string, dest string")


def direct_fit(counts):
    values = sorted(counts.values(), reverse=True)
    ranks = []
    for v in values:
        first = values.index(v) + 1
        ties = values.count(v)
        ranks.append(first + (ties - 1) / 2)
    x, y = np.log(ranks), np.log(values)
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    return len(values), -slope, intercept, r2


def test_exact_power_law_is_recovered(spark):
    counts = {f"A{i:02d}": round(1000 / i) for i in range(1, 21)}
    row = airport_popularity_zipf(flights_from_counts(spark, counts)).first()
    assert row.airports == 20
    assert row.exponent == pytest.approx(1.0, abs=0.01)
    assert row.r_squared == pytest.approx(1.0, abs=1e-3)


def test_ties_share_the_mean_rank(spark):
    counts = {"AAA": 50, "BBB": 20, "CCC": 20, "DDD": 20, "EEE": 5, "FFF": 1, "GGG": 1}
    row = airport_popularity_zipf(flights_from_counts(spark, counts)).first()
    n, exponent, intercept, r2 = direct_fit(counts)
    assert row.airports == n
    assert row.exponent == pytest.approx(exponent, rel=1e-9)
    assert row.intercept == pytest.approx(intercept, rel=1e-9)
    assert row.r_squared == pytest.approx(r2, rel=1e-9)


def test_a_single_airport_has_no_fit(spark):
    row = airport_popularity_zipf(flights_from_counts(spark, {"AAA": 3})).first()
    assert row.airports == 1
    assert row.exponent is None and row.r_squared is None
