"""Small hand-made delivered files that pin the edge cases of the analyses.

The flights are made up for the tests: three airports, three carriers, noon
and midnight departures, a truncated fractional delay and a leap day.
"""

import csv
import os

from tarmac.sources.schemas import FLIGHT_FIELDS, SEGMENT_FIELDS

# Row number, carrier, origin, dest, flight date, departure time, departure
# delay, arrival delay (blank is null).
FLIGHTS = [
    (1, "AA", "AAA", "BBB", "2008-02-28", "0800", "-3.00", "-5.00"),
    (2, "UA", "AAA", "BBB", "2008-02-28", "1159", "0.00", "-5.70"),
    (3, "DL", "AAA", "BBB", "2008-02-28", "1200", "9.00", "-40.00"),
    (4, "DL", "AAA", "BBB", "2008-02-28", "", "", ""),
    (5, "UA", "BBB", "CCC", "2008-03-01", "1201", "4.00", "10.00"),
    (6, "DL", "BBB", "CCC", "2008-03-01", "2400", "-2.00", "0.00"),
    (7, "AA", "BBB", "CCC", "2008-03-01", "1200", "1.00", "-50.00"),
    (8, "AA", "BBB", "CCC", "2008-02-29", "1500", "-1.00", "-60.00"),
    (9, "UA", "BBB", "CCC", "2008-03-01", "1800", "8.00", ""),
    (10, "AA", "AAA", "CCC", "2008-02-28", "0005", "-6.00", "20.00"),
]

# Origin, destination, passengers.
SEGMENTS = [("AAA", "BBB", "10.90"), ("AAA", "CCC", "5.90"), ("BBB", "AAA", "7.00")]


def flight_record(row) -> list[str]:
    _, carrier, origin, dest, date, dep_time, dep_delay, arr_delay = row
    values = dict(carrier=carrier, origin=origin, dest=dest, flight_date=date,
                  dep_time=dep_time, dep_delay=dep_delay, arr_delay=arr_delay)
    return [values.get(f, "") for f in FLIGHT_FIELDS]


def write_csv(path, header, records, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(header)
        w.writerows(records)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def write_flights(path, rows, mtime=None):
    return write_csv(path, FLIGHT_FIELDS, [flight_record(r) for r in rows], mtime)


def write_segments(path, rows, mtime=None):
    records = []
    for origin, dest, passengers in rows:
        values = dict(origin=origin, dest=dest, passengers=passengers)
        records.append([values.get(f, "") for f in SEGMENT_FIELDS])
    return write_csv(path, SEGMENT_FIELDS, records, mtime)


def rows_by_number(*numbers):
    return [r for r in FLIGHTS if r[0] in numbers]
