"""The delay model on held-out flights, and the multi-leg trip search
against a brute-force enumeration of every path."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tarmac.plans.model import arrival_delay_model, held_out_auc
from tarmac.sources.readers import read_table


def test_model_learns_a_planted_signal(spark):
    # Made-up flights: carrier ZZ is always late, the others almost never.
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        carrier = rng.choice(["ZZ", "AA", "BB", "CC"])
        late = carrier == "ZZ" or rng.random() < 0.05
        day = dt.date(2020, 1, 1) + dt.timedelta(days=i % 60)
        rows.append((carrier, rng.choice(["AAA", "BBB"]), rng.choice(["CCC", "DDD"]), day.isoformat(),
                     f"{rng.randrange(5, 22):02d}00", "30.00" if late else "-4.00", "500.00"))
    raw = spark.createDataFrame(rows, "carrier string, origin string, dest string, flight_date string, "
                                      "crs_dep_time string, arr_delay string, distance string")
    raw = raw.withColumn("dep_time", F.col("crs_dep_time")).withColumn("dep_delay", F.lit(None).cast("string"))
    scored = arrival_delay_model(raw).cache()
    assert scored.count() > 0
    assert held_out_auc(scored) > 0.9


def test_model_is_calibrated_on_held_out_flights(spark, sf01):
    scored = arrival_delay_model(read_table(spark, sf01, "ontime"))
    mean_p, share = scored.agg(F.avg("late_probability"), F.avg("late")).first()
    assert abs(mean_p - share) < 0.05


def brute_force(legs, start, end, max_legs, lo, hi):
    by_origin = {}
    for leg in legs:
        by_origin.setdefault(leg.origin, []).append(leg)
    best = {}

    def walk(path):
        last = path[-1]
        if last.dest == end:
            total = sum(x.delay for x in path)
            key = (total, len(path), [(x.origin, x.carrier, x.dep_time) for x in path])
            day = path[0].flight_date
            if day not in best or key < best[day]:
                best[day] = key
            return
        if len(path) == max_legs or last.dest == start:
            return
        for nxt in by_origin.get(last.dest, []):
            if last.arr_min + lo <= nxt.dep_min <= last.arr_min + hi and nxt.origin != end:
                walk(path + [nxt])

    for leg in by_origin.get(start, []):
        walk([leg])
    return best
