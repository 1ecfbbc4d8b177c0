"""Loads delivered files into clean tables, with a ledger of what each file gave.

Every trigger writes one folder per table, named after the trigger. A trigger that
stops half-way is replayed and replaces what it wrote, so no record is loaded twice
and none is lost, wherever it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.quality import write_validated
from tarmac.sources.readers import read_flight_files, read_segment_files
from tarmac.streaming.jobs import on_batch

#: Each feed with its reader and the kind of records it delivers.
FEEDS = {"ontime": (read_flight_files, "flights"), "segment_traffic": (read_segment_files, "segments")}
LEDGER = "feed string, source_file string, file_rows bigint, loaded bigint, rejected bigint"


def delivery_load_job(spark: SparkSession, landings: dict[str, str], tables: str, checkpoint: str,
                      trigger: str | None = None, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Loads flight and segment files into tables below the folder ``tables``, and
    returns one query for each feed.

    ``landings`` gives the landing folder of each feed (``ontime``,
    ``segment_traffic``). Records without a problem go to the clean part of
    ``<tables>/flights`` or ``<tables>/segments``, all others, with their reasons, to
    the quarantine part (read them with ``read_clean`` and ``read_quarantine`` of
    ``tarmac.plans.quality``). ``read_ledger`` tells what each file gave.
    """
    return [_load(spark, feed, landing, tables, checkpoint, trigger, max_files_per_trigger)
            for feed, landing in landings.items()]


def _load(spark: SparkSession, feed: str, landing: str, tables: str, checkpoint: str,
          trigger: str | None, max_files_per_trigger: int | None) -> StreamingQuery:
    read, kind = FEEDS[feed]

    def load(batch: DataFrame, batch_id: int) -> None:
        part = f"{tables}/{kind}/batch={batch_id}"
        write_validated(batch, part, kind)
        rejected = F.col("quarantined").cast("boolean")
        # The source reads a file whole within one trigger, so its counts are final.
        counts = spark.read.parquet(part).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("file_rows"), F.count_if(~rejected).alias("loaded"), F.count_if(rejected).alias("rejected"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{tables}/ledger/feed={feed}/batch={batch_id}")

    return on_batch(read(spark, landing, True, max_files_per_trigger), load, f"{checkpoint}/{feed}", "append",
                    trigger, f"load_{feed}")


def read_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """One row per delivered file: ``feed, source_file, file_rows, loaded, rejected``."""
    ledger = spark.read.schema(LEDGER).parquet(f"{tables}/ledger")
    return ledger.select("feed", "source_file", "file_rows", "loaded", "rejected")
