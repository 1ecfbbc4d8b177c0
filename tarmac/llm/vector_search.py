"""Exact search for the highest inner products, pruned by segment statistics.

Cut two vectors into segments with means m, n and deviations s, t. Their squared
distance is at least the sum over segments of length * ((m-n)^2 + (s-t)^2), so
their inner product is at most the sum of length * (m*n + s*t). Few long segments
give a rough bound cheaply, more and shorter ones a tighter bound; only vectors
that could still be among the best are compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tarmac.session import cut_lineage
from tarmac.sources.readers import read_table

LEVELS = (4, 16)
QUERIES_AT_ONCE = 128
PAIRS_AT_ONCE = 1 << 18


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that the inner product
    of two rows is the bound."""
    out = []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        weight = np.sqrt(part.shape[1])
        out += [part.mean(axis=1) * weight, part.std(axis=1) * weight]
    return np.stack(out, axis=1)


def _dots(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Row i[n] of a times row j[n] of b, in slices of bounded size."""
    out = [np.einsum("nd,nd->n", a[i[at:at + PAIRS_AT_ONCE]], b[j[at:at + PAIRS_AT_ONCE]])
           for at in range(0, len(i), PAIRS_AT_ONCE)]
    return np.concatenate(out) if out else np.empty(0, a.dtype)


def best_of_block(query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, int]]:
    """(query, id, score) that may be among each query's ``k`` best of this block."""
    levels = [(_statistics(queries.astype(float), s), _statistics(vectors.astype(float), s)) for s in LEVELS]
    found = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        block = slice(at, at + QUERIES_AT_ONCE)
        bound = levels[0][0][block] @ levels[0][1].T
        own = query_ids[block, None] == ids[None, :]
        bound[own] = -np.inf
        n, seeds = len(bound), min(k, len(ids))
        # The exact scores of the most promising vectors tell what to beat.
        first = np.argpartition(-bound, seeds - 1, axis=1)[:, :seeds]
        rows = np.repeat(np.arange(n), seeds)
        score = _dots(queries[block], vectors, rows, first.ravel()).reshape(n, seeds).astype(float)
        score[np.take_along_axis(own, first, axis=1)] = -np.inf
        least = score.min(axis=1) if seeds == k else np.full(n, -np.inf)
        slack = 1e-9 * np.abs(bound, where=~own, out=np.zeros_like(bound)).max(initial=1.0) + 1e-6
        i, j = np.nonzero((bound >= least[:, None] - slack) & ~own)
        for of_queries, of_vectors in levels[1:]:
            close = _dots(of_queries[block], of_vectors, i, j) >= least[i] - slack
            i, j = i[close], j[close]
        exact = _dots(queries[block], vectors, i, j)
        order = np.lexsort((ids[j], -exact, i))
        i, j, exact = i[order], j[order], exact[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        top = place < k
        found += zip(query_ids[block][i[top]].tolist(), ids[j[top]].tolist(), exact[top].tolist())
    return found


def integer_vectors(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, v``: components as floor(scale * x). Vectors that are null or
    hold a null or non-finite component are left out. Rows that repeat an id are
    one vector, the smallest."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")
    ).groupBy("vec_id").agg(F.min("v").alias("v"))


def top_k_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, rows_per_block: int = 8192,
                 queries_per_block: int = 16384) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of
    each query with all other vectors, ties to the smaller id.

    Both sides (``vec_id, v``) are cut into blocks of bounded size and every
    block of queries meets every block of vectors in a task of its own. Shorter
    vectors count as padded with zeros.
    """
    n, m = vectors.count(), queries.count()
    blocks, groups = -(-n // rows_per_block) or 1, -(-m // queries_per_block) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    mine = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    right = vectors.select("vec_id", "v", mine(blocks).alias("block"), every(groups).alias("of"))
    left = queries.select("vec_id", "v", mine(groups).alias("of"), every(blocks).alias("block"))

    def compare(of: pd.DataFrame, to: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(of) and len(to):
            width = max(1, *map(len, of["v"]), *map(len, to["v"]))
            packed = [np.zeros((len(x), width), np.int64) for x in (of, to)]
            for table, x in zip(packed, (of, to)):
                for row, v in zip(table, x["v"]):
                    row[:len(v)] = v
            found = best_of_block(of["vec_id"].to_numpy(), packed[0], to["vec_id"].to_numpy(), packed[1], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    some = left.groupBy("block", "of").cogroup(right.groupBy("block", "of")).applyInPandas(
        compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return some.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    vectors = cut_lineage(integer_vectors(read_table(spark, folder, "embeddings")))
    return top_k_scores(vectors, vectors.where(F.col("vec_id") % 100 == 0))
