"""Ranked lexical search in which every term has an owner.

The postings of a term lie with one of a few owners, the rarest terms with the
first. Items travel from owner to owner in bundles. Each owner adds what its terms
contribute to the scores of documents and hands the bundle on, with the scores so
far. All scores are whole numbers, so the order of adding does not matter.

A bundle drops a document once what the remaining owners could add no longer lifts
it to the item's k best. That is exact, and keeps bundles small, as the frequent
terms that nearly every document holds come last and count least.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.terms import terms
from tarmac.operators import top_k_per_group
from tarmac.session import stored
from tarmac.sources.readers import read_table

ROWS_AT_ONCE = 500
#: Stands for the text itself among its terms, so that its length is always known.
WHOLE = b""
#: Owners part where a term is in this share of all documents.
OWNED_UP_TO = (0.001, 0.02, 0.2)

BUNDLE = ("bundle long, part long, item long, terms array<long>, repeats array<long>, owners array<int>, "
          "most array<long>, least long, at array<long>, ids array<long>, scores array<long>")
COLUMNS = [field.split()[0] for field in BUNDLE.split(", ")]


def term_counts(rows: DataFrame, key: str) -> DataFrame:
    """``key, row, n, term, tf``: how often each term occurs in each text, and
    the number ``n`` of all its terms. Every row is a text of its own."""

    def count(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                lengths, words, tf = [], [], []
                starts = [0]
                for text in some.column(2).to_pylist():
                    found = terms(text, digits=True)
                    counts = Counter(found)
                    lengths.append(len(found))
                    words += [WHOLE, *counts]
                    tf += [1, *counts.values()]
                    starts.append(len(words))
                lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)
                         for values in (pa.array(words, pa.binary()), pa.array(tf, pa.int64()))]
                yield pa.RecordBatch.from_arrays([*some.columns[:2], pa.array(lengths, pa.int64()), *lists],
                                                 [key, "row", "n", "terms", "tf"])

    read = rows.select(key, F.monotonically_increasing_id().alias("row"), "text")
    counted = read.mapInArrow(count, f"{key} long, row long, n long, terms array<binary>, tf array<long>")
    return counted.select(key, "row", "n", F.explode(F.arrays_zip("terms", "tf")).alias("x")).select(
        key, "row", "n", F.col("x.terms").alias("term"), "x.tf")


def _best(scores: np.ndarray, ids: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((at[near], ids[near], -scores[near]))[:k]]
    return np.arange(len(scores))


def _visit(owner: int, k: int, last: bool):
    """What one owner does with a bundle: adds up, then drops what cannot win."""

    def visit(bundle: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        postings = postings.sort_values("term")
        known, first = np.unique(postings["term"].to_numpy(np.int64), return_index=True)
        bounds = np.append(first, len(postings))
        rows, first_of, place = np.unique(postings["at"].to_numpy(np.int64), return_index=True, return_inverse=True)
        row_ids, adds = postings["doc_id"].to_numpy(np.int64)[first_of], postings["adds"].to_numpy(np.int64)
        out = []
        for item in bundle.itertuples(index=False):
            sums = np.zeros(len(rows), np.int64)
            of, owners = np.asarray(item.terms, np.int64), np.asarray(item.owners)
            most = np.asarray(item.most, np.int64) * np.asarray(item.repeats, np.int64)
            for i in np.flatnonzero(owners == owner):
                t = np.searchsorted(known, of[i])
                if t < len(known) and known[t] == of[i]:
                    mine = slice(bounds[t], bounds[t + 1])
                    sums[place[mine]] += item.repeats[i] * adds[mine]
            at, ids, scores = (np.asarray(x, np.int64) for x in (item.at, item.ids, item.scores))
            # Documents met before go on; new ones only if they can still win.
            seen = np.searchsorted(rows, at)
            here = seen < len(rows)
            here[here] = rows[seen[here]] == at[here]
            scores = scores.copy()
            scores[here] += sums[seen[here]]
            if most[owners >= owner].sum() >= item.least:
                sums[seen[here]] = 0
                new = np.flatnonzero(sums)
                at, ids = np.concatenate((at, rows[new])), np.concatenate((ids, row_ids[new]))
                scores = np.concatenate((scores, sums[new]))
            left = most[owners > owner].sum()
            if last:
                keep = _best(scores, ids, at, k)
                least = item.least
            else:
                least = max(item.least, np.partition(scores, -k)[-k]) if len(scores) >= k else item.least
                keep = np.flatnonzero(scores + left >= least)
            out.append((*item[:7], int(least), at[keep], ids[keep], scores[keep]))
        return pd.DataFrame(out, columns=COLUMNS)

    return visit


def search(docs: DataFrame, items: DataFrame, k: int = 10, items_per_bundle: int = 256,
           postings_per_part: int = 1_000_000) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents of highest score above
    0 for each item, equal scores by ``doc_id``.

    Rows of ``docs`` (``doc_id, text``) are documents of their own, also if they
    repeat an id; rows without an id take no part. Rows of ``items`` (``item_id,
    text``) that repeat each other count once, and different texts of one
    ``item_id`` form one item. Null and empty texts hold no term, so such items,
    and any item when there are no documents, have no rows.

    Documents are dealt into parts by their number of postings, and each part
    meets each bundle on its own: no term's postings gather in one task.
    """
    asked = stored(term_counts(items.select("item_id", "text").distinct(), "item_id")
                   .groupBy("item_id", "term").agg(F.sum("tf").alias("repeats")))
    whole = F.when(F.col("term") == F.lit(WHOLE), -1)
    numbers = stored(asked.select("term").union(asked.sparkSession.createDataFrame([(WHOLE,)], "term binary")).distinct()
                     .select("term", F.coalesce(whole, F.monotonically_increasing_id()).alias("t")))
    found = stored(term_counts(docs.where(F.col("doc_id").isNotNull()), "doc_id").join(
        numbers, "term").select("t", "doc_id", "row", "n", "tf"))
    n_docs, n_terms, n_postings = found.agg(
        F.count(F.when((F.col("t") == -1) & (F.col("n") > 0), 1)), F.sum(F.when(F.col("t") == -1, F.col("n"))),
        F.count(F.lit(1))).first()
    n_docs, n_terms = F.lit(n_docs).cast("long"), F.lit(n_terms or 1).cast("long")
    length = 25 + F.call_function("div", 75 * F.col("n") * n_docs, n_terms)
    share = F.call_function("div", F.lit(1_000_000_000) * F.col("tf"), 1000 * F.col("tf") + 8 * length)
    postings = found.where(F.col("t") >= 0).withColumn("share", share)
    weight = F.floor(1000 * F.log((2 * n_docs + 2).cast("double") / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > edge * n_docs).cast("int") for edge in OWNED_UP_TO)
    rated = stored(postings.groupBy("t").agg(F.count(F.lit(1)).alias("df"), F.max("share").alias("top"))
                   .select("t", weight.alias("weight"), owner.alias("owner"), (weight * F.col("top")).alias("most")))

    entry = F.struct("t", "repeats", "owner", "most")
    wanted = asked.join(numbers, "term").join(rated, "t").groupBy("item_id").agg(F.collect_list(entry).alias("x"))
    wanted = stored(wanted.select("item_id", F.monotonically_increasing_id().alias("item"), "x"))
    bundles = max(1, -(-wanted.count() // items_per_bundle))
    parts = max(1, -(-n_postings // postings_per_part))
    bundle_of = F.pmod(F.xxhash64("item"), F.lit(bundles))
    nothing = F.array().cast("array<long>")
    moving = wanted.select(
        bundle_of.alias("bundle"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
        "item", F.col("x.t").alias("terms"), F.col("x.repeats").alias("repeats"), F.col("x.owner").alias("owners"),
        F.col("x.most").alias("most"), F.lit(1).cast("long").alias("least"), nothing.alias("at"), nothing.alias("ids"),
        nothing.alias("scores"))
    users = wanted.select(bundle_of.alias("bundle"), F.explode("x.t").alias("t")).distinct()
    lists = postings.join(rated.select("t", "weight", "owner"), "t").join(users, "t").select(
        "bundle", F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"), "owner", F.col("t").alias("term"),
        F.col("row").alias("at"), "doc_id", (F.col("weight") * F.col("share")).alias("adds"))
    for stage in range(len(OWNED_UP_TO) + 1):
        mine = lists.where(F.col("owner") == stage).drop("owner")
        moving = moving.groupBy("bundle", "part").cogroup(mine.groupBy("bundle", "part")).applyInPandas(
            _visit(stage, k, stage == len(OWNED_UP_TO)), BUNDLE)
    scored = moving.select("item", F.explode(F.arrays_zip("at", "ids", "scores")).alias("x")).select(
        "item", "x.at", F.col("x.ids").alias("doc_id"), F.col("x.scores").alias("score"))
    best = top_k_per_group(scored, ["item"], [F.col("score").desc(), "doc_id", "at"], k)
    return best.join(wanted.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def run_term_search(spark: SparkSession, folder: str) -> DataFrame:
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
