"""One bad value never stops a job or changes other rows."""

import os

from tarmac.functions import parse_date, row_to_item, valid_airport, whole_number
from tarmac.operators import best_by, departs_after, departs_before, mean_by, on_route, sum_by
from tarmac.plans.passengers import passenger_delay_minutes
from tarmac.plans.passengers import airport_passengers
from tarmac.sources.sinks import read_keyed, upsert_by_key, write_items


def test_huge_figures_count_as_unreadable(spark):
    rows = [("AAA", "1e30"), ("AAA", "1e30"), ("AAA", "12.9")]
    got = airport_passengers(spark.createDataFrame(rows, "origin string, passengers string")).collect()
    assert [tuple(r) for r in got] == [("AAA", 12)]


def test_trailing_newlines_are_not_part_of_a_code_or_date(spark):
    df = spark.createDataFrame([("ABC", "2020-02-15"), ("ABC\n", "2020-02-15\n")], "a string, d string")
    got = df.select(valid_airport("a").alias("ok"), parse_date("d").isNotNull().alias("dated")).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_null_key_is_stored_once(spark, scratch):
    table = os.path.join(scratch, "t")
    rows = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v int")
    upsert_by_key(rows, table, ["k"])
    upsert_by_key(rows, table, ["k"])
    assert read_keyed(spark, table).count() == 2


def test_building_blocks(spark):
    df = spark.createDataFrame(
        [("A", "B", "0900", 3.0), ("A", "B", "1300", 1.0), ("B", "A", "1200", 5.0)],
        "origin string, dest string, dep_time string, delay double")
    assert on_route(df, "A", "B").count() == 2
    assert departs_before(df, 1200).count() == departs_after(df, 1200).count() == 1
    assert {tuple(r) for r in sum_by(df, ["origin"], "delay").collect()} == {("A", 4.0), ("B", 5.0)}
    assert {tuple(r) for r in mean_by(df, ["origin"], "delay").collect()} == {("A", 2.0), ("B", 5.0)}
    assert {r.dep_time for r in best_by(df, ["origin"], ["delay"], ["dep_time"]).collect()} == {"1300", "1200"}
    assert df.limit(1).select(row_to_item(df, ["origin", "delay"]).alias("x")).first().x == {"origin": "A", "delay": "3.0"}


def test_items_reach_the_store_in_batches(spark, scratch):
    class FileClient:
        """Writes each batch to a file of its own, in place of a store."""

        def put_items(self, items):
            with open(os.path.join(scratch, items[0]["k"]), "w", encoding="utf-8") as f:
                f.write(repr(items))

    df = spark.range(5).selectExpr("cast(id as string) k", "id v").coalesce(1)
    write_items(df, FileClient, batch_size=2)
    assert sorted(os.listdir(scratch)) == ["0", "2", "4"]


def test_figures_count_as_long_as_a_long_holds_them(spark):
    df = spark.createDataFrame([(9.1e18,), (-(2.0**53),), (9.3e18,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(whole_number("x")).collect()] == [9_100_000_000_000_000_000, -(2**53), None, None]


def test_an_impossible_year_takes_no_part(spark):
    flights = spark.createDataFrame([("AA", "A", "B", "2020-01-05", "4.0")], "carrier string, origin string, dest string, flight_date string, arr_delay string")
    segments = spark.createDataFrame([("AA", "A", "B", "99999999", "1", "5"), ("AA", "A", "B", "2020", "1", "7.5")],
                                     "carrier string, origin string, dest string, year string, month string, passengers string")
    assert [tuple(r) for r in passenger_delay_minutes(flights, segments).collect()] == [("AA", 202001, 7.5, 30.0, 4.0)]
