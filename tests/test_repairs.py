"""Repairs of codes in flight records that are made up for the test."""

import os

from tarmac.plans.repairs import code_repairs, write_repaired_flights

SCHEMA = ("carrier string, airline_id string, origin string, origin_city_name string, dest string, dest_city_name string, "
          "flight_date string, dep_time string, dep_delay string, arr_delay string, source_file string, file_modified_at timestamp")


def test_codes_are_repaired_in_place(spark, scratch):
    rows = [("AA", "1", "AUS", "Austin", "BOS", "Boston"),
            (" aa\n", "9", "aus", "Boston", None, "Boston"),  # tidied codes come before those of the city
            (None, "1", "??", "Austin", "BOSS", None),
            ("A", None, "JFK", "New York", "LGA", "New York"),
            ("A?", "7", "", "New York", "", "Nowhere"),  # two codes, and none
            ("AA", "2", "AUS", "Austin", "BOS", "Boston")]
    raw = spark.createDataFrame([(*r, "2024-01-01", None, "x", "1", f"{i}.csv", None) for i, r in enumerate(rows)], SCHEMA)
    path = os.path.join(scratch, "flights")
    write_repaired_flights(raw, path)
    flights = spark.read.parquet(path)
    assert [tuple(r) for r in flights.orderBy("source_file").select("carrier", "origin", "dest").collect()] == [
        ("AA", "AUS", "BOS"), ("AA", "AUS", "BOS"), ("AA", "AUS", "BOSS"), ("A", "JFK", "LGA"), ("A?", "", ""), ("AA", "AUS", "BOS")]
    assert {tuple(r) for r in code_repairs(flights).collect()} == {
        ("1.csv", "carrier", " aa\n", "AA"), ("1.csv", "origin", "aus", "AUS"), ("1.csv", "dest", None, "BOS"),
        ("2.csv", "carrier", None, "AA"), ("2.csv", "origin", "??", "AUS"), ("2.csv", "dest", "BOSS", None),
        ("3.csv", "carrier", "A", None), ("4.csv", "carrier", "A?", None), ("4.csv", "origin", "", None), ("4.csv", "dest", "", None)}
    write_repaired_flights(raw.limit(0), os.path.join(scratch, "empty"))
    assert spark.read.parquet(os.path.join(scratch, "empty")).count() == 0
