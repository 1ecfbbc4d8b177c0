"""Raw-text readers: what they accept, what they turn into null."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import (
    is_one,
    parse_date,
    parse_number,
    parse_whole,
    trip_key,
    valid_airport,
    valid_carrier,
    whole_number,
)

NUMBERS = [
    ("-3.00", -3.0), (" 12.00", 12.0), ("12.00\t", 12.0), ("+5", 5.0), (".5", 0.5), ("5.", 5.0),
    ("1e3", 1000.0), ("-5.70", -5.7), ("NaN", None), ("Infinity", None), ("-inf", None), ("-", None),
    ("N/A", None), ("", None), ("  ", None), ("1.5d", None), ("0x1p3", None), ("12 3", None),
    ("1e999", None), (None, None),
]


def _one(spark, value, expr, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("text,expected", NUMBERS)
def test_parse_number(spark, text, expected):
    assert _one(spark, text, parse_number) == expected


@pytest.mark.parametrize("value,expected", [(-5.7, -5), (5.7, 5), (-0.2, 0), (12.9, 12), (None, None)])
def test_whole_number_truncates_toward_zero(spark, value, expected):
    assert _one(spark, value, whole_number, "x double") == expected


@pytest.mark.parametrize("text,expected", [
    ("0800", 800), ("930", 930), ("2400", 2400), (" 930", 930), ("12.5", None), ("", None), ("ab", None),
])
def test_parse_whole(spark, text, expected):
    assert _one(spark, text, parse_whole) == expected


@pytest.mark.parametrize("text,expected", [
    ("2020-02-29", dt.date(2020, 2, 29)), ("2020-02-30", None), ("02/16/2020", None),
    ("2020-13-01", None), (" 2020-01-05", None), ("2020-1-5", None), (None, None),
])
def test_parse_date(spark, text, expected):
    assert _one(spark, text, parse_date) == expected


def test_codes_and_flags(spark):
    df = spark.createDataFrame([("A1B", "X3", "1.00"), ("a1b", "X", "0.00"), (" A1B", None, None)],
                               "a string, c string, f string")
    rows = df.select(valid_airport("a"), valid_carrier("c"), is_one("f")).collect()
    assert [tuple(r) for r in rows] == [(True, True, True), (False, False, False), (False, False, None)]


def test_trip_key_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None)], "a string, b string")
    assert [r.k for r in df.select(trip_key("a", "b").alias("k")).collect()] == ["A,B", None]
