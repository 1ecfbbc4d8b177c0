"""Keeps an outside key-value store up to date with what flight files say.

The caller supplies ``open_table(name)``, which gives a client for one table of the
store, with ``put_items(items)``, replacing items by their key, and
``read_items(part, parts)``. Tasks send the items; the driver sees none.

Only items that changed are sent. What was sent is kept in keyed tables of the job's
own, written after the store has taken the items: a trigger that stops in between is
replayed and sends the same items again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import delay_flag, parse_whole
from tarmac.operators import known, ranked_list
from tarmac.plans.delays import route_means
from tarmac.plans.normalize import normalize_flights
from tarmac.plans.punctuality import rank_airport_items
from tarmac.plans.trips import (
    TRIP_COLUMNS,
    best_legs,
    requested_legs,
    requested_routes,
    trip_legs,
    trips_on_routes,
)
from tarmac.session import stored
from tarmac.sources.readers import read_flight_files
from tarmac.sources.sinks import read_items, read_keyed, seed_keyed, upsert_by_key, write_items
from tarmac.streaming.jobs import SMALL_STATE, on_batch

#: The store's table for each kind of item.
TABLES = {"carriers": "2_1", "destinations": "2_2", "route_delays": "2_4", "trips": "3_2"}


def listed(values: str) -> F.Column:
    """An array as the store keeps it: ``List(X3, Q1)``, a null element as ``null``."""
    return F.concat(F.lit("List("), F.array_join(values, ", ", "null"), F.lit(")"))


def send_changes(items: DataFrame, key: str, client_factory: Callable[[], object], sent: str) -> None:
    """Sends the rows of ``items`` that the keyed table ``sent`` lacks or holds with
    other values, then notes them there. Every field is sent as text."""
    items = items.select(*[F.col(c).cast("string").alias(c) for c in items.columns])
    # Null fields are left out, as they are in the store.
    items = items.withColumn("_item", F.to_json(F.struct(*items.columns)))
    before = read_keyed(items.sparkSession, sent, f"{key} string, _item string")
    same = before.select(F.col(key).alias("_key"), F.col("_item").alias("_before"))
    changed = stored(items.join(same, (F.col(key) == F.col("_key")) & (F.col("_item") == F.col("_before")), "left_anti"))
    if changed.isEmpty():
        return
    write_items(changed.drop("_item"), client_factory)
    upsert_by_key(changed.select(key, "_item"), sent, [key])


def keyed_store_export_job(spark: SparkSession, landing: str, requests: DataFrame, open_table: Callable[[str], object],
                           state: str, checkpoint: str, tables: dict[str, str] | None = None, k: int = 10,
                           gap_days: int = 2, cutoff: int = 1200, trigger: str | None = None,
                           max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Exports, after every trigger: each airport's ``k`` carriers and destinations with the
    highest share of departures not early, each route's mean departure delay, and the
    best two-leg trip per start date for every requested route.

    Returns two queries: one keeps counts per route and carrier, from which the first
    three follow; the other keeps the best legs. A trip that the store held before
    the job's first start is replaced only by one with a strictly lower total delay,
    so those totals are read from the store once and remembered under ``state``.
    Items are never deleted. Files may land in any order.
    """
    tables = tables or TABLES
    flights = normalize_flights(read_flight_files(spark, landing, True, max_files_per_trigger))
    send = lambda items, key, kind: send_changes(items, key, partial(open_table, tables[kind]), f"{state}/sent-{kind}")

    departures = known(flights, "dep_delay", "origin")
    counts = departures.groupBy("origin", "dest", "carrier").agg(
        F.sum(delay_flag("dep_delay")).alias("hits"), F.count(F.lit(1)).alias("total"), F.sum("dep_delay").alias("delay_sum"))

    def export_counts(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch)
        for item, kind in (("carrier", "carriers"), ("dest", "destinations")):
            per_item = batch.groupBy("origin", item).agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
            name = f"top_{k}_{kind}"
            lists = ranked_list(rank_airport_items(per_item, item, k), "airport", item, name=name)
            send(lists.select("airport", listed(name).alias(name)), "airport", kind)
        sums = batch.where(F.col("dest").isNotNull()).groupBy("origin", "dest").agg(
            F.sum("delay_sum").alias("delay_sum"), F.sum("total").alias("n"))
        send(route_means(sums), "trip", "route_delays")

    trip_store = partial(open_table, tables["trips"])
    total = parse_whole("total_delay").cast("long").alias("stored_delay")
    seed_keyed(read_items(spark, trip_store, ["trip", "total_delay"]).select("trip", total), f"{state}/trips-before")
    before = read_keyed(spark, f"{state}/trips-before").withColumnRenamed("trip", "stored_trip")
    routes = stored(requested_routes(requests))
    best = best_legs(requested_legs(trip_legs(flights, cutoff), routes))

    def export_trips(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch)
        found = trips_on_routes(batch.where("half = 'am'"), batch.where("half = 'pm'"), routes, gap_days)
        better = F.col("stored_trip").isNull() | (F.col("total_delay") < F.col("stored_delay"))
        send(found.join(before, F.col("trip") == F.col("stored_trip"), "left").where(better).select(*TRIP_COLUMNS),
             "trip", "trips")

    return [on_batch(counts, export_counts, f"{checkpoint}/counts", "complete", trigger, "export_counts", SMALL_STATE, hold=False),
            on_batch(best, export_trips, f"{checkpoint}/trips", "complete", trigger, "export_trips", SMALL_STATE, hold=False)]
