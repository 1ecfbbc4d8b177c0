"""Operators that compare documents or vectors, against brute force."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from corpus_samples import table
from tarmac.llm.mixing import mix, mixed_documents
from tarmac.llm.simhash import groups_of, near_duplicates, without_near_duplicates
from tarmac.llm.vector_search import integer_vectors, top_k_scores


def smallest_reachable(prints, max_bits):
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in itertools.combinations(sorted(prints), 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
            x, y = root(a), root(b)
            group[max(x, y)] = min(x, y)
    return {p: root(p) for p in prints}


@pytest.mark.parametrize("max_bits", [1, 2])
def test_groups_equal_brute_force_also_in_large_groups(spark, max_bits):
    rng = random.Random(max_bits)
    flip = lambda p, n: p ^ sum(1 << b for b in rng.sample(range(63), n))
    centre = rng.getrandbits(62)
    prints = {flip(centre, rng.randint(0, 3)) for _ in range(250)} | {rng.getrandbits(62) for _ in range(50)}
    prints |= {flip(p, 2) for p in list(prints)[:40]}
    rows = spark.createDataFrame([(p, p) for p in prints], "doc_id long, fp long")
    got = {r.of_fp: r.component_id for r in groups_of(rows, max_bits).collect()}
    assert got == smallest_reachable(prints, max_bits)


def test_one_document_of_each_group_stays(table):
    text = " ".join(f"w{i}" for i in range(300))
    docs = table([text, text.upper(), text + " end", "other words here now", None, "", "short"])
    docs = docs.union(docs.where("doc_id = 0"))
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert groups[1] == 0 and groups[5] == 4 and groups[3] == 3
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sources_reach_their_targets(spark, table):
    rng = random.Random(9)
    docs = table(["w " * rng.randint(1, 40) for _ in range(900)], source="big")
    docs = docs.union(table(["w " * 10] * 40, source="few")).union(table(["w " * 20, None, ""], source=None))
    per = mix(docs).groupBy("doc.source").agg(
        F.sum("size").alias("size"), F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    got = {r.source: r for r in per.collect()}
    total = sum(r["size"] for r in got.values())
    assert got["few"].target == 3 * 400 and got[None].target == 3 * 20
    assert got["big"].target == pytest.approx(total - 1260)
    assert all(abs(r.taken - r.target) <= 40 for r in got.values())
    first, again = (sorted(mixed_documents(docs).select("doc_id", "source").collect(), key=str) for _ in range(2))
    assert first == again
    assert mix(docs.limit(0)).count() == 0


def test_scores_equal_brute_force(spark):
    rng = random.Random(10)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(12)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(20)] + [(400, None), (401, [None] * 12), (402, [float("nan")] * 12), (403, [])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).cache()
    known = {r.vec_id: r.v for r in vectors.collect()}
    assert {400, 401, 402}.isdisjoint(known)
    got = {}
    found = top_k_scores(vectors, vectors.where("vec_id % 50 = 0"), 5, rows_per_block=90, queries_per_block=3)
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q, best in got.items():
        scores = [(i, sum(a * b for a, b in zip(v, known[q]))) for i, v in known.items() if i != q]
        assert best == sorted(scores, key=lambda x: (-x[1], x[0]))[:5]
    assert len(got) == 7
    assert top_k_scores(vectors.limit(0), vectors.limit(0)).count() == 0
