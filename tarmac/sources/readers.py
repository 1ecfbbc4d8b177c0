"""Readers for delivered files and for stored tables.

Two forms of input are supported:

* **Delivered files**: folders that receive CSV flight or segment files, or
  plain text files, over time. ``read_*_files`` read them as a batch or, with
  ``streaming=True``, as a Structured Streaming source that picks up each new
  file exactly once (the checkpoint remembers which files were read).
* **Stored tables**: one Parquet table per record kind (``ontime``,
  ``segment_traffic``, ``feed_lines``, ...) in a folder, holding the raw text
  fields plus ``source_file`` and ``file_modified_at``. ``read_table`` loads
  one. Column pruning and filters reach the Parquet scan.

Both forms give the same raw columns, so every analysis runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.schemas import FLIGHT_SCHEMA, SEGMENT_SCHEMA

ANY_AGE = "36500d"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored Parquet table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, parts: int | None = None) -> DataFrame:
    """``df`` spread round-robin over ``parts`` tasks (default: the cores of
    the cluster) when its scan has fewer splits than that, else unchanged.

    For whole-row work such as grouping by every field, where a few large
    input files would otherwise leave most cores idle. A round-robin spread
    keeps the map-side combine of a later aggregate, so a record repeated
    very many times still never gathers in one task. Large inputs already
    have more splits than cores and are not shuffled.
    """
    parts = parts or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parts:
        return df.repartition(parts)
    return df


def _relative_path(path_col, root: str | None):
    """A file path made relative to the landing folder, so records keep the
    name they were delivered under wherever the folder is mounted."""
    # _metadata.file_path is a URI such as file:///landing/on%20time/x.csv, in
    # which a plus sign stands for itself.
    path = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    if not root:
        return path
    return F.regexp_replace(path, r"^.*?" + _escape(root.rstrip("/")) + "/", "")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def _with_ingest(df: DataFrame, fields, root: str | None) -> DataFrame:
    return df.select(
        *[F.col(f) for f in fields],
        _relative_path(F.col("_metadata.file_path"), root).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
    )


def _list_in_few_tasks(spark: SparkSession) -> None:
    """Lets Spark look up many files in each task, unless the session sets a number itself.

    A trigger looks up each of its files again. By default each has a task of its own,
    which takes far longer than reading a small file. Streams read the setting from the
    session while they run, so it stays set.
    """
    if spark.conf.get(LISTING_TASKS) == "10000":
        spark.conf.set(LISTING_TASKS, str(max(32, spark.sparkContext.defaultParallelism)))


def _file_reader(spark, streaming: bool, max_files_per_trigger: int | None):
    """Every file under a folder at any depth, whatever its name or ending.

    A stream takes files of any age: one dated long before those already read
    is new all the same.
    """
    reader = (spark.readStream if streaming else spark.read).option("recursiveFileLookup", True)
    if streaming:
        _list_in_few_tasks(spark)
        reader = reader.option("maxFileAge", ANY_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def _csv_reader(spark, schema, streaming: bool, max_files_per_trigger: int | None):
    return (
        _file_reader(spark, streaming, max_files_per_trigger).schema(schema)
        .option("header", True)
        # Bind by position: the header line is skipped, never matched.
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        # A quote inside a quoted field is written twice.
        .option("escape", '"')
    )


def read_flight_files(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivered 76-field on-time CSV files under ``path`` (any depth).

    Gives the raw text fields without the unnamed trailing one, plus
    ``source_file`` (relative to ``path``) and ``file_modified_at``.
    """
    df = _csv_reader(spark, FLIGHT_SCHEMA, streaming, max_files_per_trigger).csv(path)
    fields = [f.name for f in FLIGHT_SCHEMA.fields if f.name != "trailing"]
    return _with_ingest(df, fields, path)


def read_segment_files(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivered 32-field segment statistics CSV files under ``path``."""
    df = _csv_reader(spark, SEGMENT_SCHEMA, streaming, max_files_per_trigger).csv(path)
    return _with_ingest(df, [f.name for f in SEGMENT_SCHEMA.fields], path)


def read_line_files(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Text files under ``path``, one row per line: ``value``, ``source_file``,
    ``file_modified_at``. Lines are kept whole, never trimmed or split."""
    reader = _file_reader(spark, streaming, max_files_per_trigger)
    return _with_ingest(reader.text(path), ["value"], path)


def read_new_line_files(
    spark: SparkSession,
    path: str,
    since,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the lines of text files that landed at or after ``since``.

    Files last modified before ``since`` are left out by their modification
    time, a file-level metadata filter, so their lines are never counted.
    """
    lines = read_line_files(spark, path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return lines.where(F.col("file_modified_at") >= F.lit(since).cast("timestamp"))
