"""First legs of requested trips that never got an onward flight.

Flights of a trip may land in any files until the trip's deadline. Whatever waits for
its deadline is kept in a versioned table, one version for each trigger, so a replayed
trigger starts from the same table. Once a file lands after a deadline, the trip is
settled: its stranded legs are written and all its rows leave the table, which thus
holds some weeks of requested legs, however long the job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import shift_date, trip_key
from tarmac.plans.normalize import normalize_flights
from tarmac.plans.trips import requested_legs, requested_routes, trip_legs
from tarmac.session import stored
from tarmac.sources.readers import read_flight_files
from tarmac.sources.sinks import read_version_before, write_version
from tarmac.streaming.jobs import on_batch

STRANDED = "trip string, carrier1 string, dep_time1 string"


def settle(waiting: DataFrame, routes: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Stranded legs of the trips whose deadline lies before ``now``, and what still
    waits. A leg that landed several times is stranded as often."""
    passed = F.col("deadline") < F.lit(now)
    due = waiting.where(passed)
    first = due.where("half = 'am'").select(
        F.col("origin").alias("start"), F.col("dest").alias("via"), "deadline", "flight_date",
        F.col("carrier").alias("carrier1"), F.col("dep_time").alias("dep_time1"), "n").join(routes, ["start", "via"])
    onward = due.where("half = 'pm'").select(F.col("origin").alias("via"), F.col("dest").alias("end"), "deadline")
    alone = first.join(onward, ["via", "end", "deadline"], "left_anti").select(
        trip_key("start", "via", "end", "flight_date").alias("trip"), "carrier1", "dep_time1",
        F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    return alone.select("trip", "carrier1", "dep_time1"), waiting.where(~passed)


def stranded_first_legs_job(spark: SparkSession, landing: str, requests: DataFrame, output: str, waiting: str,
                            checkpoint: str, wait_days: int = 30, gap_days: int = 2, cutoff: int = 1200,
                            trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Writes below ``output``, once and for good, each first leg of a requested trip
    for which no onward flight landed within ``wait_days`` of the onward date.

    Read the result with ``read_stranded``. ``waiting`` is the job's own table of legs
    whose deadline has not passed. Flights that land after their deadline do not count.
    """
    flights = normalize_flights(read_flight_files(spark, landing, True, max_files_per_trigger), ["file_modified_at"])
    routes = stored(requested_routes(requests))
    keys = ["half", "origin", "dest", "flight_date", "deadline", "carrier", "dep_time"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch)
        now = batch.agg(F.max("file_modified_at")).first()[0]
        if now is None:
            return
        legs = requested_legs(trip_legs(batch, cutoff, ["file_modified_at"]), routes)
        # Both legs of a trip have the same deadline.
        onward = F.when(F.col("half") == "am", shift_date("flight_date", -gap_days)).otherwise(F.col("flight_date"))
        legs = legs.withColumn("deadline", shift_date(onward, -wait_days).cast("timestamp"))
        new = legs.where(F.col("file_modified_at") <= F.col("deadline")).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        before = read_version_before(spark, waiting, batch_id + 1)
        every = new if before is None else new.union(before).groupBy(*keys).agg(F.sum("n").alias("n"))
        alone, left = settle(stored(every), routes, now)
        alone.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        write_version(left, waiting, batch_id + 1)

    return on_batch(flights, publish, checkpoint, "append", trigger, "stranded_first_legs")


def read_stranded(spark: SparkSession, output: str) -> DataFrame:
    """The stranded legs found so far: ``trip, carrier1, dep_time1``."""
    return spark.read.schema(STRANDED).parquet(output).select("trip", "carrier1", "dep_time1")
