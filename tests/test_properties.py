"""Results do not depend on how the input is partitioned or ordered."""

from pyspark.sql import functions as F

from tarmac.plans.normalize import flights_table
from tarmac.plans.punctuality import top_carriers_by_airport


def test_rankings_independent_of_partitioning(spark, odd):
    flights = flights_table(spark, odd)
    base = sorted(map(tuple, top_carriers_by_airport(flights).collect()))
    for n in (1, 7):
        shuffled = flights.repartition(n, F.rand(seed=n)).orderBy(F.rand(seed=n + 1))
        assert sorted(map(tuple, top_carriers_by_airport(shuffled).collect())) == base


def test_spread_only_widens_narrow_inputs(spark):
    from tarmac.sources.readers import spread

    narrow = spark.range(1000).coalesce(1)
    widened = spread(narrow, 4)
    assert widened.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in widened.collect()) == list(range(1000))
    wide = spark.range(1000).repartition(6)
    assert spread(wide, 4) is wide
