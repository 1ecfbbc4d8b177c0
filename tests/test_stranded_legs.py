"""First legs without an onward flight are reported once, after their deadline."""

import datetime as dt
import os

from handmade import write_flights
from tarmac.streaming.stranded import read_stranded, stranded_first_legs_job


def test_legs_are_reported_once_after_their_deadline(spark, scratch):
    landing, out, waiting, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "waiting", "ckpt"))
    requests = spark.createDataFrame([("AAA", "BBB", "CCC"), ("AAA", "BBB", "DDD")],
                                     "start_airport string, via_airport string, end_airport string")
    day = lambda *date: dt.datetime(*date, tzinfo=dt.timezone.utc).timestamp()
    first = (1, "AA", "AAA", "BBB", "2008-02-28", "0800", "0", "1")
    onward = (2, "UA", "BBB", "CCC", "2008-03-01", "1300", "0", "1")

    def land(name, rows, at):
        write_flights(os.path.join(landing, name), rows, mtime=at)
        stranded_first_legs_job(spark, landing, requests, out, waiting, ckpt, trigger="available_now",
                                max_files_per_trigger=1).awaitTermination()
        return sorted(tuple(r) for r in read_stranded(spark, out).collect())

    assert land("a.csv", [first, first, ("", "", "AAA", "BBB", "bad", "x", "", "")], day(2008, 3, 1)) == []
    assert land("b.csv", [onward], day(2008, 3, 5)) == []
    # 30 days after 1 March 2008 is 31 March. A file that lands then is still in time.
    assert land("c.csv", [], day(2008, 3, 31)) == []
    late = (3, "UA", "BBB", "DDD", "2008-03-01", "1300", "0", "1")
    alone = [("AAA,BBB,DDD,2008-02-28", "AA", "0800")] * 2
    assert land("d.csv", [late], day(2008, 3, 31) + 1) == alone
    assert land("e.csv", [late, first], day(2008, 5, 1)) == alone
