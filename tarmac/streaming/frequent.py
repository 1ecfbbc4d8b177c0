"""Frequent lines of an endless feed, from a fixed number of counters.

Each trigger's lines are counted and added to the counters kept so far. If that makes
too many, the count of the first one too many, by size, is taken from all, and those
at zero go. Every line taken from a kept counter is thereby matched by one from each
of the others, so with k counters no count is ever short by more than 1 / (k + 1) of
all lines, for any feed and in any order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.session import stored
from tarmac.sources.readers import read_line_files
from tarmac.sources.sinks import read_version_before, write_version
from tarmac.streaming.jobs import BatchSink, on_batch, printing_sink


def add_lines(counters: DataFrame | None, lines: DataFrame, most: int) -> DataFrame:
    """``value, n``: at most ``most`` counters after further ``lines``. The row whose
    value is null holds the number of all lines."""
    new = lines.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    new = stored(new)
    every = new.union(new.agg(F.lit(None).cast("string"), F.coalesce(F.sum("n"), F.lit(0))))
    if counters is not None:
        every = every.union(counters)
    summed = stored(every.groupBy("value").agg(F.sum("n").alias("n")))
    held = summed.where(F.col("value").isNotNull())
    largest = held.select("n").orderBy(F.col("n").desc()).limit(most + 1)
    count, least = largest.agg(F.count(F.lit(1)), F.min("n")).first()
    short = least if count > most else 0
    left = F.when(F.col("value").isNull(), F.col("n")).otherwise(F.col("n") - short)
    return summed.select("value", left.alias("n")).where(F.col("value").isNull() | (F.col("n") > 0))


def frequent_lines_job(spark: SparkSession, landing: str, counters: str, checkpoint: str, share: float = 0.001,
                       error: float = 0.0002, sink: BatchSink | None = None, trigger: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """After each trigger, prints (or hands to ``sink``) the lines that make up at least
    ``share`` of all text lines landed so far, with counts short by at most ``error``
    of all lines. No line below ``share - error`` is among them.

    Whole lines are compared exactly. The 1 / ``error`` counters are kept in the versioned
    table ``counters``, one version for each trigger, so a replayed trigger starts
    from the same counters and counts nothing twice.
    """
    out, most = sink or printing_sink(), math.ceil(1 / error)

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        write_version(add_lines(read_version_before(spark, counters, version), batch, most), counters, version)
        now = read_version_before(spark, counters, version + 1)
        every = now.where(F.col("value").isNull()).first()["n"]
        out(now.where(F.col("value").isNotNull() & (F.col("n") >= (share - error) * every)).orderBy(F.col("n").desc(), "value"), batch_id)

    return on_batch(read_line_files(spark, landing, True, max_files_per_trigger), publish, checkpoint, "append",
                    trigger, "frequent_lines")
