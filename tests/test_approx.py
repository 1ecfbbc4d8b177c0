"""Approximate analyses against exact counts and ranks over the same tables."""

from collections import defaultdict
from tarmac.plans.lines import approx_distinct_lines
from tarmac.plans.traffic import approx_distinct_tails_per_carrier
from tarmac.sources.readers import read_table


def test_distinct_lines_within_five_percent_and_repeatable(spark, sf01, odd):
    for folder in (sf01, odd):
        lines = read_table(spark, folder, "feed_lines")
        values = [r.value for r in lines.select("value").collect()]
        row = approx_distinct_lines(lines).first()
        assert row.lines == len(values)
        exact = len(set(values))
        assert abs(row.distinct_lines - exact) <= 0.05 * exact
        assert approx_distinct_lines(lines).first() == row


def test_distinct_tails_within_five_percent(spark, sf01):
    raw = read_table(spark, sf01, "ontime")
    rows, tails = defaultdict(int), defaultdict(set)
    for r in raw.select("carrier", "tail_num").collect():
        if r.carrier is not None and r.tail_num is not None:
            rows[r.carrier] += 1
            tails[r.carrier].add(r.tail_num)
    got = {r.carrier: (r.rows, r.aircraft) for r in approx_distinct_tails_per_carrier(raw).collect()}
    assert set(got) == set(rows)
    for carrier, (n, aircraft) in got.items():
        assert n == rows[carrier]
        assert abs(aircraft - len(tails[carrier])) <= 0.05 * len(tails[carrier])
