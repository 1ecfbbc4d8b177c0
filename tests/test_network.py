"""Route-network analyses against brute-force answers on small graphs."""

import random
from collections import Counter

import numpy as np
import pytest

from tarmac.plans.network import (
    airport_core_levels,
    airport_pagerank,
    airport_reachability,
    connected_airport_groups,
)

# Made-up routes: a chain with a cycle, a dangling airport and a separate pair.
ROUTES = [("A", "B"), ("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "F"), ("a", "A")]


@pytest.fixture
def flights(spark):
    return spark.createDataFrame([(o, d, "0.00") for o, d in ROUTES] + [("X", None, "0.00")],
                                 "origin string, dest string, cancelled string")


def brute_pagerank(edges, d=0.85):
    nodes = sorted({a for a, b in edges} | {b for a, b in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        if a != b:
            w[ix[a], ix[b]] += 1
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r = (1 - d) / n + d * (p.T @ r + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(flights):
    got = {r.airport: r.rank for r in airport_pagerank(flights, tol=1e-13).collect()}
    want = brute_pagerank(ROUTES)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_reachability_counts_fewest_legs(spark, flights):
    got = {r.airport: r.legs for r in airport_reachability(flights, "A").collect()}
    assert got == {"A": 0, "B": 1, "C": 2, "D": 3}
    assert airport_reachability(flights, "Q").count() == 0
    cancelled = spark.createDataFrame([("A", "B", "1.00"), ("B", "C", "0.00")],
                                      "origin string, dest string, cancelled string")
    # Only cancelled flights leave A, so A is on no edge at all.
    assert airport_reachability(cancelled, "A").count() == 0
    assert {r.airport: r.legs for r in airport_reachability(cancelled, "B").collect()} == {"B": 0, "C": 1}


def test_connected_groups_use_smallest_code(flights):
    got = {r.airport: r.group_id for r in connected_airport_groups(flights).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "a": "A", "E": "E", "F": "E"}


def test_core_levels_equal_plain_peeling(spark):
    rng = random.Random(8)
    codes = [f"A{i:02}" for i in range(40)]
    flights = [(rng.choice(codes[:1 + int(40 * rng.random() ** 2)]), rng.choice(codes)) for _ in range(900)]
    flights += [("HUB", rng.choice(codes)) for _ in range(500)] + [(None, "A00"), ("A00", None), ("A01", "A01")]
    between = Counter()
    for a, b in flights:
        if a and b and a != b:
            between[a, b] += 1
            between[b, a] += 1
    links = Counter()
    for (a, _), n in between.items():
        links[a] += n
    core, left, k = {}, dict(links), 0
    while left:
        least = min(left, key=left.get)
        k = max(k, left.pop(least))
        core[least] = k
        for other in left:
            left[other] -= between[least, other]
    got = {r.airport: (r.links, r.core) for r in airport_core_levels(
        spark.createDataFrame(flights, "origin string, dest string")).collect()}
    assert got == {a: (links[a], core[a]) for a in links}
