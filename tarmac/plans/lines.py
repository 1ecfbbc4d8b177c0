"""Counts over whole text lines of delivered files.

Lines compare as exact strings: case, surrounding spaces or tabs and Unicode
form all matter, and nothing is split into words. Feeds repeat some lines
heavily; every count here combines map-side, so a line that makes up a third
of the feed costs one partial counter per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import count_by, top_k
from tarmac.sources.readers import read_table


def line_frequency(lines: DataFrame) -> DataFrame:
    """Count of each distinct whole line (the empty line is one group)."""
    return count_by(lines, ["value"], name="n")


def rank_lines(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of per-line counts (``value, n``) with the highest counts,
    ties by value in code-point order."""
    return top_k(counts, [F.col("n").desc(), F.col("value").asc()], k)


def top_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent lines, ties by value in code-point order."""
    return rank_lines(line_frequency(lines), k)


def interval_line_count(lines: DataFrame, interval: str = "10 seconds",
                        time_col: str = "file_modified_at") -> DataFrame:
    """Lines per interval of landing time, intervals aligned to whole
    multiples of ``interval`` since the epoch; idle intervals give no row and
    counts are not cumulative."""
    return lines.groupBy(F.window(time_col, interval)).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("window.start").alias("window_start"), "n")


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: its landing time, lines, distinct lines, empty lines
    and the longest line's length in code points.

    Two aggregates: first per (file, line), which also collapses repeated lines
    map-side, then per file.
    """
    per_value = lines.groupBy("source_file", "value").agg(
        F.max("file_modified_at").alias("file_modified_at"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_value.groupBy("source_file").agg(
        F.max("file_modified_at").alias("file_modified_at"),
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).cast("long").alias("empty_lines"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def approx_distinct_lines(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line count and an estimate of distinct lines (HyperLogLog++,
    relative standard deviation ``rsd``); the same data gives the same estimate."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("value", rsd).cast("long").alias("distinct_lines"),
    )


def run_line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return line_frequency(read_table(spark, folder, "feed_lines"))


def run_top_lines(spark: SparkSession, folder: str) -> DataFrame:
    return top_lines(read_table(spark, folder, "feed_lines"))


def run_interval_line_count(spark: SparkSession, folder: str) -> DataFrame:
    return interval_line_count(read_table(spark, folder, "feed_lines"))


def run_lines_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return lines_per_file(read_table(spark, folder, "feed_lines"))


def run_approx_distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_lines(read_table(spark, folder, "feed_lines"))
