"""Near-duplicate groups by SimHash, with candidates from a ring of segments.

Fingerprints are cut into segments on a ring. If two of them differ in at most
``max_bits`` places, then some segment starts a chain in which the differences
of the first 1, 2, 3, ... segments never exceed their proportional part of
``max_bits``. The parts that allow no difference at all give the key under which
candidates meet; the longer chains prune them before the full comparison.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.components import connected_groups
from tarmac.session import cut_lineage
from tarmac.sources.readers import read_table

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    A-Z are lower-cased, words are separated by ASCII white space, repeated
    shingles count each time. Fewer words than a shingle count as one whole; no
    words give 0. A bit is set if more than half of the hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], SEED) for a, b in zip(starts, ends[last:])], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at:at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with the column ``fp``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("*", of("text").alias("fp"))


def _ring(segments: int) -> list[int]:
    """The bit mask of each segment."""
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _differ(a, b, mask: int):
    return F.bit_count(a.bitwiseXOR(b).bitwiseAND(F.lit(_signed(mask)).cast("long")))


def near_links(prints: DataFrame, max_bits: int = 2, segments: int = 7, most_pairs_of: int = 64) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints ``fp`` that join all those
    within ``max_bits`` (1 or 2) into the right groups.

    Buckets of up to ``most_pairs_of`` fingerprints are compared pair by pair.
    A large group of near copies fills larger buckets; its members meet instead
    at the fingerprints one bit away from them: two that share such a neighbour
    differ in two bits at most. That is exact too, and grows with the group,
    not with its square.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    ring = _ring(segments)
    budget = [length * max_bits // segments for length in range(segments + 1)]
    exact = budget.index(1) - 1
    chain = [[sum(ring[(s + i) % segments] for i in range(length)) for length in range(segments + 1)]
             for s in range(segments)]
    keys = prints.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(_signed(chain[s][exact])).cast("long")) for s in range(segments)]))
        .alias("start", "bits"))
    shared = cut_lineage(keys.groupBy("start", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    met = cut_lineage(keys.join(shared, ["start", "bits"]))

    few = met.where(F.col("n") <= most_pairs_of).groupBy("start", "bits").agg(
        F.sort_array(F.collect_list("fp")).alias("all"))
    ones = few.select("start", "all", F.posexplode("all").alias("i", "x"))
    pairs = ones.select("start", "x", F.explode(F.slice("all", F.col("i") + 2, F.size("all"))).alias("y"))
    x, y = F.col("x"), F.col("y")
    within = F.lit(False)
    for s in range(segments):
        holds = F.col("start") == s
        for length in range(exact + 1, segments):
            holds = holds & (_differ(x, y, chain[s][length]) <= budget[length])
        within = within | holds
    near = pairs.where(within).where(F.bit_count(x.bitwiseXOR(y)) <= max_bits).select(
        x.alias("a"), y.alias("b"))

    many = met.where(F.col("n") > most_pairs_of).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)).cast("long") for i in range(64)])
    beside = many.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("at"), (F.col("flip") == 0).alias("own"))
    centre = beside.groupBy("at").agg(F.min("fp").alias("centre"), F.count(F.lit(1)).alias("n"),
                                      F.max("own").alias("taken")).where(F.col("n") > 1)
    if max_bits == 1:
        centre = centre.where("taken")
    stars = beside.join(centre, "at").select(F.col("fp").alias("a"), F.col("centre").alias("b"))
    return near.union(stars).where(F.col("a") != F.col("b")).distinct()


def groups_of(printed: DataFrame, max_bits: int = 2) -> DataFrame:
    """``of_fp, group_fp, component_id`` for every distinct ``fp`` of
    ``printed`` (``doc_id, fp``): its group and the smallest ``doc_id`` in it.

    Equal fingerprints are first reduced to one, so a text repeated any number
    of times costs one. Rows without a ``doc_id`` are grouped like others but
    never name a group.
    """
    prints = cut_lineage(printed.groupBy("fp").agg(F.min("doc_id").alias("rep")))
    groups = connected_groups(near_links(prints, max_bits))
    member = cut_lineage(prints.join(groups, F.col("fp") == F.col("node"), "left").select(
        F.col("fp").alias("of_fp"), F.coalesce("group", "fp").alias("group_fp"), "rep"))
    names = member.groupBy("group_fp").agg(F.min("rep").alias("component_id"))
    return member.join(names, "group_fp").select("of_fp", "group_fp", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fp, component_id`` of every document: ``component_id`` is the
    smallest ``doc_id`` reachable over links of at most ``max_bits`` bits.

    Null and empty texts share the fingerprint 0. An empty table gives an
    empty result. Texts are read once; only ids and fingerprints are stored,
    grouped and joined.
    """
    printed = cut_lineage(fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fp"))
    return printed.join(groups_of(printed, max_bits), F.col("fp") == F.col("of_fp")).select(
        "doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest ``doc_id`` (of repeated rows, one)."""
    printed = fingerprints(docs.select(F.struct("*").alias("doc"), "doc_id", "text"), shingle)
    groups = groups_of(cut_lineage(printed.select("doc_id", "fp")), max_bits)
    first = printed.drop("text").join(groups, F.col("fp") == F.col("of_fp")).where(
        F.col("doc_id").eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["group_fp"]).select("doc.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
