"""Loading delivered files and exporting results, with stops in the middle.

The store is a folder of JSON files, in place of an outside one."""

import json
import os
import time
import uuid
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from handmade import FLIGHTS, rows_by_number, write_flights
from tarmac.streaming.exports import keyed_store_export_job
from tarmac.streaming.loads import delivery_load_job, read_ledger

T0 = time.time() - 3600


def store_client():
    """Defined in a function, so that it travels to the tasks whole."""

    class Store:
        """Fails on a table named in the file ``fail``, after taking half of the items."""

        def __init__(self, root, table):
            self.root, self.table = root, table

        def put_items(self, items):
            fail = os.path.join(self.root, "fail")
            broken = os.path.exists(fail) and open(fail, encoding="utf-8").read() == self.table
            for item in items[:len(items) // 2] if broken else items:
                with open(os.path.join(self.root, f"{self.table} {time.time_ns():020d} {uuid.uuid4().hex}"), "w", encoding="utf-8") as f:
                    json.dump(item, f)
            if broken:
                raise ConnectionError("the store is away")

        def read_items(self, part, parts):
            found = {}
            for name in sorted(os.listdir(self.root)):
                if name.startswith(self.table + " "):
                    with open(os.path.join(self.root, name), encoding="utf-8") as f:
                        item = json.load(f)
                    found[item.get("trip", item.get("airport"))] = item
            return list(found.values()) if part == 0 else []

    return Store


Store = store_client()


def contents(root, table):
    return {item.get("trip", item.get("airport")): item for item in Store(root, table).read_items(0, 1)}


def test_export_survives_a_broken_store_and_replays(spark, scratch):
    landing, state, ckpt, root = (os.path.join(scratch, d) for d in ("landing", "state", "ckpt", "store"))
    os.makedirs(root)
    stored = {"trip": "AAA,BBB,CCC,2008-02-28", "total_delay": "-5", "carrier1": "XX"}
    Store(root, "3_2").put_items([stored, {"trip": "ZZZ,BBB,CCC,2008-02-28", "total_delay": "?"}])
    Store(root, "2_4").put_items([{"trip": "AAA,BBB", "average_delay": "99"}, {"trip": "ZZZ,AAA", "average_delay": "7"}])
    requests = spark.createDataFrame([("AAA", "BBB", "CCC")] * 2, "start_airport string, via_airport string, end_airport string")

    def run():
        for query in keyed_store_export_job(spark, landing, requests, partial(Store, root), state, ckpt,
                                            trigger="available_now", max_files_per_trigger=1):
            query.awaitTermination()

    write_flights(os.path.join(landing, "1.csv"), rows_by_number(1, 2, 3, 4, 6), mtime=T0)
    with open(os.path.join(root, "fail"), "w", encoding="utf-8") as f:
        f.write("2_4")
    with pytest.raises(StreamingQueryException):
        run()
    os.remove(os.path.join(root, "fail"))
    run()
    assert contents(root, "2_4")["AAA,BBB"]["average_delay"] == "2.0"
    # Flights 2 and 6 give -5 in all, no less than the stored trip.
    assert contents(root, "3_2")[stored["trip"]] == stored
    write_flights(os.path.join(landing, "2.csv"), rows_by_number(7, 8, 10) + [(11, "DL", "AAA", "BBB", "2008-02-28", "0700", "1", "-6")], mtime=T0 + 1)
    run()
    sent = len(os.listdir(root))
    assert contents(root, "3_2")[stored["trip"]] == {
        "trip": stored["trip"], "total_delay": "-6", "carrier1": "DL", "dep_time1": "0700", "carrier2": "DL", "dep_time2": "2400"}
    assert contents(root, "3_2")["ZZZ,BBB,CCC,2008-02-28"]["total_delay"] == "?"
    assert {k: v["top_10_carriers"] for k, v in contents(root, "2_1").items()} == {"AAA": "List(DL, UA, AA)", "BBB": "List(AA, DL)"}
    assert {k: float(v["average_delay"]) for k, v in contents(root, "2_4").items()} == {
        "AAA,BBB": 1.75, "AAA,CCC": -6.0, "BBB,CCC": pytest.approx(-2 / 3), "ZZZ,AAA": 7.0}
    # The same flights again change no share, mean or trip, so nothing is sent.
    write_flights(os.path.join(landing, "3.csv"), [r for r in FLIGHTS if r[0] == 99], mtime=T0 + 2)
    run()
    assert len(os.listdir(root)) == sent
