"""Sinks: CSV snapshots, printed results, versioned keyed tables and exports.

A keyed table is a folder of versions, ``<table>/v=<n>/``, each a complete
Parquet snapshot. A version counts only once Spark has committed it (its
``_SUCCESS`` marker exists), so readers never see a half-written table, and
a writer that fails mid-way leaves the previous version in force. Merges are
idempotent, so a streaming batch that is replayed after a failure writes the
same version content again. One writer per table is assumed.

A large table of which each batch changes little can take the changed rows alone,
as versions of its folder ``changes``. ``read_keyed`` gives the last row of each key.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import ranked_list

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def _version_numbers(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all version folders, complete or not, newest first.

    A table has a version for each trigger of its stream, so their names are fetched
    in one call, not in several for each."""
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    listed = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 1)
    listed[0] = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(root))
    paths = jvm.java.util.Arrays.deepToString(listed)
    return sorted({int(n) for n in re.findall(rf"/{VERSION_PREFIX}([0-9]+)(?=, |\])", paths)}, reverse=True)


def _complete(spark: SparkSession, table: str, numbers: Iterable[int]) -> Iterator[int]:
    """Those of ``numbers`` that were completely written, each looked up when it is asked for."""
    return (n for n in numbers if exists(spark, f"{_version_path(table, n)}/_SUCCESS"))


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of a keyed table that were completely written."""
    return sorted(_complete(spark, table, _version_numbers(spark, table)))


def newest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """The newest completely written version, numbered below ``before`` if that is given."""
    numbers = _version_numbers(spark, table)
    return next(_complete(spark, table, (n for n in numbers if before is None or n < before)), None)


def _version_path(table: str, n: int) -> str:
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{n:08d}"


def _changes(table: str) -> str:
    return f"{table.rstrip('/')}/changes"


def _next_version(spark: SparkSession, table: str) -> int:
    """Whole versions and changes are numbered in one row."""
    return max(newest_version(spark, table) or 0, newest_version(spark, _changes(table)) or 0) + 1


def read_keyed(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed version of a keyed table, with all changes made since, or
    None if there is none."""
    newest = newest_version(spark, table)
    whole = None if newest is None else spark.read.parquet(_version_path(table, newest))
    folder = _changes(table)
    numbers = [n for n in _version_numbers(spark, folder) if newest is None or n > newest]
    later = [_version_path(folder, n) for n in _complete(spark, folder, numbers)]
    if later:
        last = spark.read.option("basePath", folder).parquet(*later).groupBy("key").agg(F.max_by("row", "v").alias("row"))
        rows = last.select("row.*")
        return rows if whole is None else _without_keys(whole, rows, last.schema["key"].dataType.names).unionByName(rows)
    if whole is None and schema is not None:
        return spark.createDataFrame([], schema)
    return whole


def read_version_before(spark: SparkSession, table: str, n: int) -> DataFrame | None:
    """The newest committed version numbered below ``n``, or None if there is none."""
    newest = newest_version(spark, table, before=n)
    return None if newest is None else spark.read.parquet(_version_path(table, newest))


def write_version(df: DataFrame, table: str, n: int | None = None) -> int:
    """Writes ``df`` as version ``n`` of a keyed table, by default the next one;
    returns its number. A version that exists is replaced."""
    if n is None:
        n = _next_version(df.sparkSession, table)
    df.write.mode("overwrite").parquet(_version_path(table, n))
    return n


def _without_keys(current: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``new``; a null is a key like others."""
    named = new.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
    return current.join(named, same, "left_anti")


def write_changes(df: DataFrame, table: str, keys: Iterable[str]) -> int:
    """Stores one row per key, as ``upsert_by_key`` does, but writes only the rows of
    ``df``, whose keys must differ. Returns the number of the change."""
    rows = df.select(F.struct(*keys).alias("key"), F.struct(*df.columns).alias("row"))
    return write_version(rows, _changes(table), _next_version(df.sparkSession, table))


def upsert_by_key(df: DataFrame, table: str, keys: Iterable[str]) -> int:
    """Stores one row per key: rows of ``df`` replace stored rows with the same
    key, other stored rows stay. Never deletes. Returns the new version."""
    keys = list(keys)
    current = read_keyed(df.sparkSession, table)
    merged = df if current is None else _without_keys(current, df, keys).unionByName(df)
    return write_version(merged, table)


def upsert_keep_min(df: DataFrame, table: str, keys: Iterable[str], score: str,
                    prior: str = "prior") -> int:
    """Stores a row of ``df`` if its key is new, or if the stored row for the
    key came from an earlier run (``prior`` true) and the new score is strictly
    lower. A stored row this job wrote itself is replaced by the newer row of
    its key, since each batch of ``df`` carries the best rows over all input so
    far. New rows are stored with ``prior`` false.
    """
    keys = list(keys)
    spark = df.sparkSession
    new = df.withColumn(prior, F.lit(False))
    current = read_keyed(spark, table)
    if current is None:
        return write_version(new, table)
    old_score = f"_old_{score}"
    old = current.select(*[F.col(k).alias(f"_old_{k}") for k in keys],
                         F.col(score).alias(old_score), F.col(prior).alias("_old_prior"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys])
    cand = new.join(old, same, "left")
    wins = cand.where(
        F.col(old_score).isNull() & F.col("_old_prior").isNull()
        | ~F.coalesce(F.col("_old_prior"), F.lit(False))
        | (F.col(score) < F.col(old_score))
    ).select(*new.columns)
    merged = _without_keys(current, wins, keys).unionByName(wins)
    return write_version(merged, table)


def upsert_ranked_lists(ranked: DataFrame, table: str, key: str, item: str, name: str,
                        rank: str = "rank") -> int:
    """Stores one row per ``key`` holding its ranked ``item`` values as the
    array ``name``, in rank order, replacing the stored row of that key."""
    return upsert_by_key(ranked_list(ranked, key, item, rank=rank, name=name), table, [key])


def seed_keyed(df: DataFrame, table: str, prior: str | None = None) -> int | None:
    """Writes ``df`` as the first version of a keyed table if the table has no
    committed version yet (rows marked ``prior`` when a name is given)."""
    if newest_version(df.sparkSession, table) is not None:
        return None
    if prior:
        df = df.withColumn(prior, F.lit(True))
    return write_version(df, table)


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Replaces a CSV folder, with header, by the whole of ``df``.

    Written as one file so that a sorted result keeps its order; meant for
    published results of bounded size, such as a top-k list."""
    (df.coalesce(1).write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def print_result(df: DataFrame) -> None:
    """Prints the whole result in order, one partition at a time."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


def remembered(spark: SparkSession, path: str, value: str) -> str:
    """The text stored at ``path``; the first call stores ``value`` there."""
    fs, file, _ = _fs(spark, path)
    if not fs.exists(file):
        out = fs.create(file, False)
        out.writeUTF(value)
        out.close()
    stored = fs.open(file)
    try:
        return stored.readUTF()
    finally:
        stored.close()


def write_items(df: DataFrame, client_factory: Callable[[], object], batch_size: int = 25) -> None:
    """Exports rows to an outside key-value store from the executors.

    Each task opens one client with ``client_factory()``, sends its rows as
    field-name-to-text maps, without null fields, in batches of ``batch_size`` through
    ``client.put_items(list_of_dicts)``, and closes the client (if it has a
    ``close`` method) even when sending fails.
    """
    names = df.columns

    def send(rows):
        client = client_factory()
        try:
            batch = []
            for row in rows:
                batch.append({n: str(row[n]) for n in names if row[n] is not None})
                if len(batch) >= batch_size:
                    client.put_items(batch)
                    batch = []
            if batch:
                client.put_items(batch)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.foreachPartition(send)


def read_items(spark: SparkSession, client_factory: Callable[[], object], columns: Iterable[str],
               parts: int = 8) -> DataFrame:
    """The items of an outside key-value store, as text ``columns``.

    Each task opens one client and reads its share of the store through
    ``client.read_items(part, parts)``, which gives field-name-to-text maps.
    """
    names = list(columns)

    def read(batches):
        for batch in batches:
            for part in batch["id"]:
                items = client_factory().read_items(int(part), parts)
                yield pd.DataFrame([[item.get(n) for n in names] for item in items], columns=names, dtype=object)

    return spark.range(0, parts, 1, parts).mapInPandas(read, ", ".join(f"{n} string" for n in names))
