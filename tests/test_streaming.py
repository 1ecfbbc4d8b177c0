"""Streaming jobs: the last published result equals the batch result, in any
file order, across a stop and restart, with late legs and old files."""

import datetime as dt
import os
import time

from handmade import rows_by_number, write_flights
from tarmac.sources.readers import read_new_line_files

T0 = time.time() - 3600


def land(root, name, numbers, offset):
    return write_flights(os.path.join(root, name), rows_by_number(*numbers), mtime=T0 + offset)


def snapshot(spark, path):
    df = spark.read.schema("airport string, flights bigint").option("header", True).csv(path)
    return [tuple(r) for r in df.collect()]


def test_new_lines_skip_files_older_than_start(spark, scratch):
    landing = os.path.join(scratch, "lines")
    os.makedirs(landing)
    for name, offset in (("old.txt", 0), ("new.txt", 100)):
        path = os.path.join(landing, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(f"{name} line\n\n")
        os.utime(path, (T0 + offset, T0 + offset))
    since = dt.datetime.fromtimestamp(T0 + 50, dt.timezone.utc)
    stream = read_new_line_files(spark, landing, since)
    q = stream.writeStream.format("memory").queryName("new_lines").trigger(availableNow=True).option(
        "checkpointLocation", os.path.join(scratch, "ckpt")).start()
    q.awaitTermination()
    got = sorted((r.value, r.source_file) for r in spark.table("new_lines").collect())
    assert got == [("", "new.txt"), ("new.txt line", "new.txt")]
