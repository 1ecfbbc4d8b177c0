"""Mixing sources to target weights.

Every source has a weight and may be repeated a limited number of times
(epochs). Weights are turned into target sizes by capped water-filling: sources
whose share exceeds their cap are clamped to it, and what they leave is dealt
again among the others by weight, until none is above. Each source is then taken
as whole repetitions plus a seeded part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tarmac.session import cut_lineage
from tarmac.sources.readers import read_table

GAP = r"[\x20\x09-\x0D]+"


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``source, weight``: sources in code point order, null last, weighing
    1, 2, ... ``cycle`` and again. Sorted and numbered across partitions."""
    ordered = sources.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
    numbered = ordered.rdd.zipWithIndex().map(lambda x: (x[0][0], float(x[1] % cycle + 1)))
    return sources.sparkSession.createDataFrame(numbered, "source string, weight double")


def target_sizes(sizes: DataFrame, weights: DataFrame, epochs: float = 3.0) -> DataFrame:
    """``source, source_size, docs, target``: capped water-filling.

    ``sizes`` has ``source, source_size, docs``. The targets share the total
    size; each is at most ``epochs`` times its source. Each pass clamps every
    source that its share would overfill, so passes are few; only totals reach
    the driver.
    """
    w = weights.select(F.col("source").alias("of"), "weight")
    held = cut_lineage(sizes.join(w, F.col("source").eqNullSafe(F.col("of")))
                       .select("source", "source_size", "docs", "weight",
                               (F.col("source_size") * epochs).alias("most")))
    total = held.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * level
        row = held.agg(F.count(F.when(full, 1)), F.sum(F.when(full, F.col("most"))),
                       F.sum(F.when(~full, F.col("weight")))).first()
        if row[0] == clamped or not row[2]:
            break
        clamped, level = row[0], (total - (row[1] or 0)) / row[2]
    return held.select("source", "source_size", "docs",
                       F.least(F.col("most"), F.col("weight") * level).cast("double").alias("target"))


def mix(docs: DataFrame, cycle: int = 3, epochs: float = 3.0, seed: int = 42, bin_docs: int = 1000) -> DataFrame:
    """All rows of ``docs`` with ``size, source_size, target`` and ``copies``,
    the times the mix repeats the document (0: left out).

    Size is the number of words. A source whose target is 1.4 times its size
    gives one whole repetition and 0.4 of another: its documents are dealt by a
    seeded hash into bins of about ``bin_docs``, and each bin repeats documents
    in hash order until it has its part, so however large a source is, no task
    holds all of it. Reruns agree. Null texts have size 0; documents without
    words are repeated like the rest. Null sources form one source.
    """
    dice = F.xxhash64("doc_id", "text", F.lit(seed))
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), GAP, -1), "")).cast("long")
    sized = docs.select(F.struct("*").alias("doc"), F.col("source").alias("of_source"),
                        words.alias("size"), dice.alias("dice"))
    sizes = cut_lineage(sized.groupBy(F.col("of_source").alias("source")).agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")))
    targets = target_sizes(sizes, cycled_weights(sizes, cycle), epochs)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    known = sized.join(targets, F.col("of_source").eqNullSafe(F.col("source")))
    binned = known.withColumn("share", share).withColumn(
        "bin", F.pmod(F.xxhash64("dice"), F.ceil(F.col("docs") / bin_docs)))
    in_bin = Window.partitionBy("of_source", "bin")
    so_far = F.sum("size").over(in_bin.orderBy("dice").rowsBetween(Window.unboundedPreceding, 0))
    part = F.col("share") - F.floor("share")
    return (binned.withColumn("so_far", so_far).withColumn("bin_size", F.sum("size").over(in_bin))
            .select("doc", "size", "source_size", "target",
                    (F.floor("share") + (F.col("so_far") - F.col("size") / 2 < part * F.col("bin_size")).cast("int"))
                    .alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    taken = mix(docs, **options).where(F.col("copies") > 0)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def run_mix(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc.doc_id", "size", "source_size", "target",
                            (F.col("size") * F.col("copies")).alias("taken"))
