"""Language identification with Bloom filters whose slots hold language bits.

One table of slots serves all languages: bit l of a slot says that language l
has an n-gram hashing there. A slot has as many 64-bit words as that takes. The AND of an n-gram's slots is thus the set of all
languages that (may) contain it. A text's hits are counted per language,
corrected by the share of hits that chance alone would give, and the language
with the highest corrected share wins.

The winner may still be wrong, as a text's own language may never have been
learned. It is sure only if chance could hardly give so many hits, and if the
text's share is near what texts of that language usually reach.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tarmac.sources.readers import read_table

NOT_LETTERS = re.compile(r"[\W\d_]+")
GRAM = 4
SLOTS_LOG2 = 19
PIECE = 1 << 20
WORD_BITS = 64
#: How rarely chance may make any language sure of a text.
FALSE_ALARM = 1e-6
#: The least part of a language's usual share that a text of it must reach.
LEAST_OF_USUAL = 0.5


def _gram_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every 4-gram of lower-cased letters and single spaces."""
    clean = " " + NOT_LETTERS.sub(" ", text.lower()).strip() + " "
    points = np.frombuffer(clean.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    n = len(points) - GRAM + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for i in range(GRAM):
        h = (h ^ points[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def _pieces(text: str):
    """Very long texts in overlapping pieces, so memory stays bounded."""
    for at in range(0, max(1, len(text)), PIECE):
        yield text[at:at + PIECE + GRAM - 1]


def _slots(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << SLOTS_LOG2) - 1)
    return (h & mask).astype(np.int64), ((h >> np.uint64(32)) & mask).astype(np.int64)


def _evidence(hits: np.ndarray, n: int, chance: np.ndarray) -> np.ndarray:
    """A bound for how unlikely chance alone gives as many ``hits`` among ``n``
    different n-grams: its negative logarithm (Chernoff), valid for any ``n``."""
    share, chance = (np.clip(x, 1e-12, 1 - 1e-12) for x in (hits / max(n, 1), chance))
    apart = share * np.log(share / chance) + (1 - share) * np.log((1 - share) / (1 - chance))
    return np.where(share > chance, n * apart, 0)


class LanguageFilter:
    """The slots, the languages by bit, each bit's chance of a false hit, and the
    share of n-grams that new texts of each language usually have in it."""

    def __init__(self, grams: dict[str, np.ndarray], usual: dict[str, float]):
        self.languages = sorted(grams)
        self.usual = np.array([usual[lang] for lang in self.languages])
        self.slots = np.zeros((-(-len(self.languages) // WORD_BITS), 1 << SLOTS_LOG2), np.uint64)
        for i, lang in enumerate(self.languages):
            word, bit = divmod(i, WORD_BITS)
            for at in _slots(grams[lang]):
                self.slots[word][at] |= np.uint64(1 << bit)
        everywhere = np.arange(1 << SLOTS_LOG2)
        self.chance = np.array([np.mean(k) for k in self._known(everywhere, everywhere)]) ** 2

    def _known(self, one: np.ndarray, two: np.ndarray):
        """For each language, which n-grams with slots ``one`` and ``two`` it may have."""
        for i in range(len(self.languages)):
            word, bit = divmod(i, WORD_BITS)
            if bit == 0:
                found = self.slots[word][one] & self.slots[word][two]
            yield (found & np.uint64(1 << bit)) != 0

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its corrected share of n-grams, 0 to 1, and whether it is
        sure; ``und`` and 0 for a null text or one without letters."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return "und", 0.0, False
        hits, n, evidence = np.zeros(len(self.languages)), 0, np.zeros(len(self.languages))
        for piece in _pieces(text):
            # Repeats of an n-gram hit together, so only different ones are evidence.
            grams, times = np.unique(_gram_hashes(piece), return_counts=True)
            n += int(times.sum())
            all_hits, different = np.array([(times[k].sum(), np.count_nonzero(k)) for k in self._known(*_slots(grams))]).T
            hits += all_hits
            evidence = np.maximum(evidence, _evidence(different, len(grams), self.chance))
        share = np.clip((hits / max(n, 1) - self.chance) / (1 - self.chance), 0, 1)
        best = int(np.argmax(share))
        sure = evidence[best] > np.log(len(self.languages) / FALSE_ALARM) and (
            share[best] >= LEAST_OF_USUAL * self.usual[best])
        return self.languages[best], float(share[best]), bool(sure)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its corrected share of n-grams, sure or not."""
        return self.judge(text)[:2]


def learn_filter(labelled: DataFrame, docs_per_language: int = 3000, grams_per_language: int = 20000,
                 seed: int = 7) -> LanguageFilter:
    """Learn from ``text, lang`` of a sample of about ``docs_per_language``
    documents of each language, drawn by a seeded hash, its most frequent
    ``grams_per_language`` n-grams. Every labelled language is learned; each
    brings at most that many numbers to the driver.

    The share that new texts usually reach is taken from the same counts: an
    n-gram seen in one document only would not have been known to it.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.groupBy("lang").count().collect()
    if not counts:
        return LanguageFilter({}, {})
    rate = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, docs_per_language / r["count"]))])
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(draw < rate[F.col("lang")]).select("lang", "text")

    def count_grams(batches):
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                each = [np.unique(np.concatenate([_gram_hashes(p) for p in _pieces(t)]), return_counts=True)
                        for t in texts]
                h, at, docs = np.unique(np.concatenate([h for h, _ in each]), return_inverse=True, return_counts=True)
                n = np.bincount(at, np.concatenate([n for _, n in each]), len(h)).astype(np.int64)
                yield pd.DataFrame({"lang": lang, "gram": h.view(np.int64), "n": n, "docs": docs})

    grams = sample.mapInPandas(count_grams, "lang string, gram long, n long, docs long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram"))
    taken = F.col("r") <= grams_per_language
    learned = grams.withColumn("r", rank).groupBy("lang").agg(
        F.collect_list(F.when(taken, F.col("gram"))).alias("grams"),
        (F.sum(F.when(taken & (F.col("docs") > 1), F.col("n")).otherwise(0)) / F.sum("n")).alias("usual")).toArrow()
    names = learned["lang"].to_pylist()
    return LanguageFilter(
        {lang: g.values.to_numpy().view(np.uint64) for lang, g in zip(names, learned["grams"])},
        dict(zip(names, learned["usual"].to_pylist())))


def identify(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``docs`` with a struct column ``found`` (``lang``, ``score``, ``sure``)
    from the whole text alone. The filter sent to the tasks has 4 MB for every 64 languages."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.pandas_udf("lang string, score double, sure boolean")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judge(t) for t in texts], columns=["lang", "score", "sure"])

    return docs.select("*", find("text").alias("found"))


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, chosen by id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    languages = learn_filter(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), languages).select(
        "doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"))
