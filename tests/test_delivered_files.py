"""Delivered files are read whole and once, whatever their name, compression or age."""

import datetime as dt
import gzip
import os
import time

from handmade import rows_by_number, write_flights
from tarmac.sources.readers import read_flight_files
from tarmac.sources.sinks import print_result

T0 = time.time() - 3600


def counts(spark, path):
    return {r.airport: r.flights for r in spark.read.option("header", True).csv(path).collect()}


def test_doubled_quotes_do_not_shift_fields(spark, scratch):
    path = write_flights(os.path.join(scratch, "q", "a.csv"), rows_by_number(1), mtime=T0)
    want = read_flight_files(spark, os.path.join(scratch, "q")).first()
    with open(path, encoding="utf-8") as f:
        header, row = f.read().splitlines()[:2]
    fields = row.split(",")
    place = header.split(",").index("origin_city_name")
    fields[place] = '"Air ""Fast"", Town"'
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + ",".join(fields) + "\n")
    got = read_flight_files(spark, os.path.join(scratch, "q")).first()
    assert got.origin_city_name == 'Air "Fast", Town'
    assert (got.origin, got.dest, got.arr_delay) == (want.origin, want.dest, want.arr_delay)


def test_print_shows_every_row(spark, capsys):
    print_result(spark.range(30))
    assert capsys.readouterr().out.split() == ["id", *map(str, range(30))]
