"""Analyses over the hand-made delivered files, with results worked out by hand."""

import os

import pytest

from handmade import FLIGHTS, SEGMENTS, write_flights, write_segments
from tarmac.plans.normalize import normalize_flights
from tarmac.plans.passengers import airport_passengers
from tarmac.plans.punctuality import carrier_performance, top_carriers_by_airport, top_destinations_by_airport
from tarmac.plans.traffic import airport_traffic
from tarmac.sources.readers import read_flight_files, read_segment_files


@pytest.fixture
def flights(spark, scratch):
    write_flights(os.path.join(scratch, "flights", "2008", "part-1.csv"), FLIGHTS)
    return normalize_flights(read_flight_files(spark, os.path.join(scratch, "flights")))


def pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_airport_traffic_orders(flights):
    assert pairs(airport_traffic(flights), "airport", "flights") == [("CCC", 6), ("BBB", 9), ("AAA", 5)]
    assert pairs(airport_traffic(flights, order_by="flights"), "airport", "flights") == [
        ("BBB", 9), ("CCC", 6), ("AAA", 5)]


def test_carrier_performance_metrics(flights):
    assert pairs(carrier_performance(flights), "carrier", "performance") == [
        ("DL", 0.5), ("UA", 0.5), ("AA", 0.25)]
    assert pairs(carrier_performance(flights, metric="on_time"), "carrier", "performance") == [
        ("DL", 1.0), ("AA", 0.75), ("UA", 0.5)]


def test_per_airport_rankings(flights):
    carriers = top_carriers_by_airport(flights).orderBy("airport", "rank")
    assert pairs(carriers, "airport", "carrier") == [
        ("AAA", "DL"), ("AAA", "UA"), ("AAA", "AA"), ("BBB", "UA"), ("BBB", "AA"), ("BBB", "DL")]
    dests = top_destinations_by_airport(flights).orderBy("airport", "rank")
    assert pairs(dests, "airport", "dest") == [("AAA", "BBB"), ("AAA", "CCC"), ("BBB", "CCC")]


def test_airport_passengers_truncates_each_row(spark, scratch):
    write_segments(os.path.join(scratch, "seg", "a.csv"), SEGMENTS)
    seg = read_segment_files(spark, os.path.join(scratch, "seg"))
    assert pairs(airport_passengers(seg), "airport", "passengers") == [("AAA", 15), ("BBB", 7)]
    assert pairs(airport_passengers(seg, endpoints="both"), "airport", "passengers") == [
        ("AAA", 22), ("BBB", 17), ("CCC", 5)]
