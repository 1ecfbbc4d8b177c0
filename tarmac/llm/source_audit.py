"""How far the sources of a language differ in their use of words.

The vocabulary of a language is the terms that enough of its documents hold. It is
kept as a minimal acyclic transducer: a graph of letters in which words share their
beginnings and their endings, and whose every path tells the word's place in the
sorted vocabulary. It is built from the sorted terms in one pass. All texts then
stream through it to be counted again by source, so counts of rare terms, which are
most terms, are never kept. Places sort like the terms, so they also settle ties.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.terms import terms
from tarmac.operators import top_k_per_group
from tarmac.session import stored
from tarmac.sources.readers import read_table

ROWS_AT_ONCE = 500
MOST_COUNTED = 400_000


class Transducer:
    """A minimal acyclic transducer over sorted, distinct, non-empty terms.

    ``keys`` holds each arc as state * 256 + letter, sorted; ``to`` is where the
    arc leads and ``skips`` how many words sort before those that go through it.
    """

    def __init__(self, words: list[bytes]):
        self.first, self.size, self.longest = words[0], len(words), max(map(len, words))
        known: dict[tuple, int] = {}
        below: list[int] = []
        arcs: list[tuple] = []

        def close(state: list) -> int:
            """The number of a finished state; equal ones are the same state."""
            shape = (state[0], *state[1])
            number = known.get(shape)
            if number is None:
                number = known[shape] = len(arcs)
                arcs.append(shape)
                below.append(state[0] + sum(below[to] for _, to in state[1]))
            return number

        # The states along the last word: whether a word ends there, and closed arcs.
        path, before = [[False, []]], b""
        for word in [*words, b""]:
            shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            for depth in range(len(before), shared, -1):
                path[depth - 1][1].append((before[depth - 1], close(path.pop())))
            path += [[False, []] for _ in word[shared:]]
            path[-1][0] = bool(word) or path[-1][0]
            before = word
        self.start = close(path[0])
        keys, to, skips = [], [], []
        for state, (ends, *out) in enumerate(arcs):
            passed = int(ends)
            for letter, target in out:
                keys.append(state << 8 | letter)
                to.append(target)
                skips.append(passed)
                passed += below[target]
        self.keys, self.to, self.skips = np.array(keys), np.array(to, np.int32), np.array(skips, np.int64)
        self.ends = np.array([shape[0] for shape in arcs])

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the vocabulary, or -1. All words take a step at a time."""
        place = np.full(len(words), -1, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        left = np.flatnonzero(sizes <= self.longest)
        letters = np.array([words[i] for i in left], f"S{self.longest}").view(np.uint8).reshape(-1, self.longest)
        sizes, state, so_far = sizes[left], np.full(len(left), self.start), np.zeros(len(left), np.int64)
        for step in range(self.longest + 1):
            done = sizes == step
            found = done & self.ends[state]
            place[left[found]] = so_far[found]
            if step == self.longest or done.all():
                break
            key = state.astype(np.int64) << 8 | letters[:, step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            go = ~done & (self.keys[at] == key)
            at = at[go]
            left, letters, sizes = left[go], letters[go], sizes[go]
            state, so_far = self.to[at], so_far[go] + self.skips[at]
        return place


def _texts(docs: DataFrame) -> DataFrame:
    """``lang, source, text``, with nulls read as empty."""
    return docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])


def _rows(batches):
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns))


def document_counts(texts: DataFrame) -> DataFrame:
    """``lang, term, df``: the documents of a language that hold a term. Each
    task adds up its own before they are shuffled."""

    def sent(lang, counts):
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()),
             pa.array(list(counts.values()), pa.int64())], ["lang", "term", "df"])

    def count(batches):
        held: dict[str, Counter] = {}
        for lang, text in _rows(batches):
            counts = held.setdefault(lang, Counter())
            counts.update(set(terms(text)))
            if len(counts) > MOST_COUNTED:
                yield sent(lang, held.pop(lang))
        for lang, counts in held.items():
            yield sent(lang, counts)

    each = texts.select("lang", "text").mapInArrow(count, "lang string, term binary, df long")
    return each.groupBy("lang", "term").agg(F.sum("df").alias("df"))


def vocabulary(texts: DataFrame, least_docs: int = 30, terms_per_part: int = 200_000) -> DataFrame:
    """``lang, term, place``: the kept terms of each language, numbered from 0 in the
    order of their bytes. Sorted in parts, so no task holds a whole vocabulary."""
    kept = stored(document_counts(texts).where(F.col("df") >= least_docs).select("lang", "term"))
    parts = kept.count() // terms_per_part + 1
    ordered = kept.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term")
    # These numbers grow with the terms but leave gaps between the sorted parts.
    loose = stored(ordered.select("lang", "term", F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33).alias("part")
    sizes = loose.groupBy("lang", part).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("lang", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return stored(loose.withColumn("part", part).join(starts, ["lang", "part"]).select(
        "lang", "term", (F.col("at") + F.col("shift")).alias("place")))


def transducers(kept: DataFrame, terms_per_part: int = 200_000) -> DataFrame:
    """``lang, start, size, body``: one transducer for each ``terms_per_part`` terms
    of a language; ``start`` is the place of its first term."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("place")
        body = pickle.dumps(Transducer([bytes(t) for t in part["term"]]))
        return pd.DataFrame({"lang": part["lang"].iloc[:1], "start": part["place"].iloc[:1], "size": len(body), "body": [body]})

    return kept.groupBy("lang", F.floor(F.col("place") / terms_per_part).alias("part")).applyInPandas(
        build, "lang string, start long, size long, body binary")


def _loads(parts: list, most_bytes: int) -> list[list]:
    """Parts in loads that may be sent to every task at once."""
    loads, room = [[]], most_bytes
    for part in parts:
        if part.size > room and loads[-1]:
            loads.append([])
            room = most_bytes
        loads[-1].append(part.key)
        room -= part.size
    return loads


def recount(texts: DataFrame, built: DataFrame, most_bytes: int = 128 << 20) -> DataFrame:
    """``lang, source, place, n``: how often each source of a language uses each kept
    term. Every source has a row without a place as well.

    Transducers go to the tasks up to ``most_bytes`` at a time; a vocabulary beyond
    that has the texts read once more for each further load.
    """
    context = texts.sparkSession.sparkContext
    built = built.withColumn("key", F.concat_ws(" ", "start", "lang"))
    parts = built.select("key", "size").orderBy("lang", "start").collect()
    counted = []
    for load in _loads(parts, most_bytes):
        chosen = built.where(F.col("key").isin(load)).orderBy("lang", "start").toLocalIterator()
        shared = context.broadcast([(r.lang, r.start, bytes(r.body)) for r in chosen])

        def count(batches, shared=shared):
            by_lang: dict[str, list] = {}
            for lang, start, body in shared.value:
                by_lang.setdefault(lang, []).append((start, pickle.loads(body)))

            def sent(lang, source, counts):
                words = sorted(counts)
                n = np.fromiter(map(counts.__getitem__, words), np.int64, len(words))
                places, totals = [np.array([-1])], [np.array([0])]
                parts = by_lang.get(lang, [])
                cuts = [bisect_left(words, part.first) for _, part in parts] + [len(words)]
                for (start, part), a, b in zip(parts, cuts, cuts[1:]):
                    place = part.places(words[a:b])
                    known = place >= 0
                    places.append(start + place[known])
                    totals.append(n[a:b][known])
                place = np.concatenate(places)
                return pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(place), pa.string()), pa.array([source] * len(place), pa.string()),
                     pa.array(place, pa.int64()), pa.array(np.concatenate(totals), pa.int64())],
                    ["lang", "source", "place", "n"])

            held: dict[tuple, Counter] = {}
            size = 0
            for lang, source, text in _rows(batches):
                counts = held.setdefault((lang, source), Counter())
                size -= len(counts)
                counts.update(terms(text))
                size += len(counts)
                if size > MOST_COUNTED:
                    yield from (sent(*group, counts) for group, counts in held.items())
                    held, size = {}, 0
            yield from (sent(*group, counts) for group, counts in held.items())

        counted.append(texts.mapInArrow(count, "lang string, source string, place long, n long"))
    every = counted[0]
    for more in counted[1:]:
        every = every.union(more)
    return every.groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def per_billion(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """floor(10**9 * part / whole) for part <= whole, digit by digit, so that no
    product outgrows 64 bits."""
    found, rest = np.divmod(part, whole)
    for _ in range(9):
        digit, rest = np.divmod(rest * 10, whole)
        found = found * 10 + digit
    return found


def _compare(smoothing: int, ranks: int):
    """What a block of terms adds to the distances between the sources of a
    language, and the terms that each source prefers most in it."""

    def compare(sources: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        names = sources["source"].tolist()
        row = {name: i for i, name in enumerate(names)}
        places, column = np.unique(counts["place"].to_numpy(np.int64), return_inverse=True)
        n = np.zeros((len(names), len(places)), np.int64)
        n[counts["source"].map(row).to_numpy(np.int64), column] = counts["n"]
        whole = sources["total"].to_numpy(np.int64) + smoothing * sources["terms"].to_numpy(np.int64)
        every = sources["all_total"].to_numpy(np.int64) + smoothing * sources["terms"].to_numpy(np.int64)
        p = 1 + per_billion(n + smoothing, whole[:, None])
        q = 1 + per_billion(n.sum(axis=0) + smoothing, every[0])
        out = []
        for i, name in enumerate(names):
            apart = np.abs(p - p[i]).sum(axis=1)
            out.append(pd.DataFrame({"source": name, "other": names, "place": -1, "value": apart}).drop(index=i))
            more = p[i] - q
            liked = np.flatnonzero((n[i] > 0) & (more > 0))
            liked = liked[np.lexsort((places[liked], -more[liked]))[:ranks]]
            out.append(pd.DataFrame({"source": name, "other": None, "place": places[liked], "value": more[liked]}))
        found = pd.concat(out)
        found.insert(0, "lang", sources["lang"].iloc[0])
        return found

    return compare


def audit(docs: DataFrame, least_docs: int = 30, ranks: int = 50, smoothing: int = 5, cells: int = 1 << 21,
          most_bytes: int = 128 << 20, terms_per_part: int = 200_000) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Shares are whole parts of a billion, plus one, of the counts with ``smoothing``
    added. Part ``pair`` ranks all other sources of the language by the sum of the
    differences in share over all kept terms, the farthest first. Part ``term`` ranks
    up to ``ranks`` terms that the source uses more than its language does.

    Null texts, languages and sources are read as empty ones. A language without
    kept terms has only pairs, with value 0; its only source has none. Repeated rows
    count each time. No documents give no rows.

    Terms are compared in blocks of at most ``cells`` counts, so neither many sources
    nor many terms gather in one task.
    """
    texts = _texts(docs)
    kept = vocabulary(texts, least_docs, terms_per_part)
    counts = stored(recount(texts, stored(transducers(kept, terms_per_part)), most_bytes))
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = stored(sources.groupBy("lang").agg(F.sum("total").alias("all_total"), F.count(F.lit(1)).alias("sources")).join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").fillna(0, ["terms"]))
    # A block is no narrower than it is high, so it has no more pairs than counts.
    width = F.greatest(F.floor(F.lit(cells) / F.col("sources")), F.col("sources"))
    used = counts.where(F.col("place") >= 0).join(langs.select("lang", "sources"), "lang").select(
        "lang", "source", "place", "n", F.call_function("div", F.col("place"), width).alias("block"))
    blocks = langs.join(used.select("lang", "block").distinct(), "lang", "left").fillna(-1, ["block"])
    sides = sources.join(blocks.drop("sources"), "lang")
    sides = sides.toDF(*sides.columns)
    found = stored(sides.groupBy("lang", "block").cogroup(used.groupBy("lang", "block")).applyInPandas(
        _compare(smoothing, ranks), "lang string, source string, other string, place long, value long"))
    pairs = found.where(F.col("place") < 0).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "other"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", rank.alias("rank"))
    best = top_k_per_group(found.where(F.col("place") >= 0), ["lang", "source"], [F.col("value").desc(), "place"], ranks)
    named = best.join(kept, ["lang", "place"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank")
    return pairs.union(named)


def run_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit(read_table(spark, folder, "documents"))
