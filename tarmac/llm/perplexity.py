"""Text quality as perplexity under a language model of trusted documents.

The model is an interpolated, modified Kneser-Ney bigram model over words. Its log
probabilities are rewritten as a sum of one value for each word and one for each
known pair, so a document's perplexity is a join of its words and pairs with a
table of values, summed by document. The values used most are sent to every task
as arrays of fixed size; only the other known ones are joined through a shuffle.
"""

from __future__ import annotations

import uuid
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import checkpoint_dir
from tarmac.sources.readers import read_table

#: Marks for the start and end of a text, which no word's number may equal.
START, END = 1, 2
BITS_LOG2 = 27


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder, and read back."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def _word_numbers(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "replace").split()
    numbers = np.fromiter(map(crc32, words), np.int64, len(words))
    return np.concatenate(([START], np.maximum(numbers, END + 1), [END]))


def _pairs(numbers: np.ndarray) -> np.ndarray:
    """One number for each pair of neighbouring words."""
    return ((numbers[:-1].astype(np.uint64) << np.uint64(32)) | numbers[1:].astype(np.uint64)).view(np.int64)


def count_pairs(texts: DataFrame, most_held: int = 4_000_000) -> DataFrame:
    """``pair, n`` over the whole column ``text``.

    Each task sums its own pairs, up to ``most_held`` at a time, and sends them as
    sorted arrays, one row for each of a few hundred shards: a pair takes half the
    room of a row of its own. A frequent first word is spread over four shards.
    """
    shards = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def arrays(pairs, n):
        first, second = (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
        shard = ((pairs >> 32) * 4 + (pairs & 3)) % shards
        order = np.argsort(shard, kind="stable")
        found, starts = np.unique(shard[order], return_index=True)
        return pd.DataFrame({"shard": found} | {name: np.split(of[order], starts[1:]) for name, of in
                                                (("first", first), ("second", second), ("n", n))})

    def count(batches):
        pairs, n = np.empty(0, np.int64), np.empty(0, np.int64)
        for rows in batches:
            more = np.concatenate([_pairs(_word_numbers(t)) for t in rows["text"]])
            pairs, at = np.unique(np.concatenate((pairs, more)), return_inverse=True)
            n = np.bincount(at, np.concatenate((n, np.ones(len(more))))).astype(np.int64)
            if len(pairs) >= most_held:
                yield arrays(pairs, n)
                pairs, n = pairs[:0], n[:0]
        if len(pairs):
            yield arrays(pairs, n)

    sent = texts.select("text").mapInPandas(count, "shard long, first array<int>, second array<int>, n array<long>")
    each = sent.repartition("shard").select("shard", F.explode(F.arrays_zip("first", "second", "n")).alias("x"))
    pair = F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR(F.col("second").cast("long").bitwiseAND(F.lit(0xFFFFFFFF).cast("long")))
    return each.select("shard", "x.*").groupBy("shard", "first", "second").agg(F.sum("n").alias("n")).select(pair.alias("pair"), "n")


def _discounts(pairs: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for counts 1, 2 and 3 or more."""
    found = dict(pairs.where(F.col("n") <= 4).groupBy("n").count().collect())
    n1, n2, n3, n4 = (found.get(i, 0) + 1 for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), i - 0.1) for i, d in
            ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


class Model:
    """``values`` (``key, value, uses``) and the constants of every text."""

    def __init__(self, trusted: DataFrame, least_pairs: int = 2):
        """Pairs seen fewer than ``least_pairs`` times count in all statistics
        but get no value of their own: they are scored by their words, with the
        probability they leave."""
        pairs = _stored(count_pairs(trusted).sortWithinPartitions("pair"))
        d1, d2, d3 = _discounts(pairs)
        cut = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        first, second = F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
        kept = F.col("n") >= least_pairs
        sides = pairs.select(F.explode(F.array(
            F.struct(first.alias("word"), F.col("n").alias("total"),
                     F.when(kept, F.col("n") - cut).otherwise(0.0).alias("held"), F.lit(0).alias("before")),
            F.struct(second.alias("word"), F.lit(0).cast("long").alias("total"), F.lit(0.0).alias("held"),
                     F.lit(1).alias("before")))).alias("x")).select("x.*")
        words = _stored(sides.groupBy("word").agg(
            F.sum("total").alias("total"), F.sum("held").alias("held"), F.sum("before").alias("before")))
        total, distinct = words.agg(F.sum("before"), F.count(F.when(F.col("before") > 0, 1))).first()
        total = total or 1
        # Half a count of every known word is shared out evenly. A word never seen is
        # as likely as one seen once, so neither needs a value of its own.
        even = (0.5 * distinct or 1.0) / total / (distinct + 1)
        self.unknown = float(np.log(0.5 / total + even))
        own = F.log((F.greatest("before", F.lit(1)) - 0.5) / total + even)
        left = F.when(F.col("total") > 0, F.log(F.greatest(1 - F.col("held") / F.col("total"), F.lit(1e-6)))).otherwise(0.0)
        # Words seen once stand in no pair that is kept, so this table is much smaller.
        uses = F.greatest("total", "before")
        rated = _stored(words.where(uses > 1).select("word", "total", own.alias("own"), left.alias("left"), uses.alias("uses")))
        a = rated.select(F.col("word").alias("w1"), "total", "left")
        b = rated.select(F.col("word").alias("w2"), "own")
        both = pairs.where(kept).join(a, first == F.col("w1")).join(b, second == F.col("w2"))
        more = F.log((F.col("n") - cut) / F.col("total") + F.exp(F.col("left") + F.col("own"))) - F.col("left") - F.col("own")
        self.values = _stored(both.select(F.col("pair").alias("key"), more.cast("float").alias("value"), F.col("n").alias("uses")).union(
            rated.select("word", (F.col("own") - self.unknown + F.col("left")).cast("float"), "uses")))


def _spot(key):
    """A key's place in a bit table; the same for columns and numpy arrays."""
    if isinstance(key, np.ndarray):
        u = key.view(np.uint64)
        return (u ^ (u >> np.uint64(29))) & np.uint64((1 << BITS_LOG2) - 1)
    return F.col(key).bitwiseXOR(F.shiftrightunsigned(key, 29)).bitwiseAND(F.lit((1 << BITS_LOG2) - 1))


def _bit_table(keys: DataFrame, key: str) -> np.ndarray:
    """A table of 2**27 bits, one set for each key: 16 MB for any number of keys."""
    spots = keys.select(_spot(key).alias("spot"))
    words = spots.groupBy(F.shiftright("spot", 6).cast("int").alias("i")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(spot & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (BITS_LOG2 - 6), np.uint64)
    table[words["i"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def _may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    spot = _spot(keys)
    return (table[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63))) & np.uint64(1) == 1


def only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is in ``ids``, without a shuffle of the texts.

    A bit table of the ids leaves out nearly all others where they are read. The
    few that it lets through by chance are found by joining ids alone.
    """
    wanted = ids.where(F.col("doc_id").isNotNull()).select("doc_id")
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(wanted, "doc_id"))

    @F.pandas_udf("boolean")
    def likely(ids: pd.Series) -> pd.Series:
        return pd.Series(_may_hold(table.value, ids.fillna(-1).to_numpy(np.int64)))

    passed = docs.where(F.col("doc_id").isNotNull()).where(likely("doc_id"))
    by_chance = _stored(passed.select("doc_id").join(wanted, "doc_id", "left_anti").distinct())
    return passed.join(by_chance, "doc_id", "left_anti")


def log_perplexity(docs: DataFrame, model: Model, shared_values: int = 4_000_000) -> DataFrame:
    """``doc_id, lang, n_words, log_perplexity`` of every whole text.

    Up to ``shared_values`` of the most used values go to every task, at 12 bytes
    each. What a text needs beyond them is joined, if a bit table says that the model may know it.
    A null or empty text has the perplexity of an empty one.
    """
    context = docs.sparkSession.sparkContext
    level = F.floor(F.log2(F.greatest("uses", F.lit(1)))).cast("int")
    lowest, room = 64, shared_values
    for at, n in sorted(model.values.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        lowest = at
    top = model.values.where(level >= lowest).select("key", "value").toArrow().sort_by("key")
    rest = model.values.where(level < lowest).select("key", "value")
    last = np.iinfo(np.int64).max
    tables = context.broadcast((np.append(top["key"].to_numpy(), last),
                                np.append(top["value"].to_numpy(), np.float32(0)), _bit_table(rest, "key")))

    @F.pandas_udf("n_words long, total double, needs array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        keys, values, others = tables.value
        out = []
        for text in texts:
            numbers = _word_numbers(text)
            wanted = np.concatenate((numbers, _pairs(numbers)))
            at = np.searchsorted(keys, wanted)
            known = keys[at] == wanted
            missing = wanted[~known]
            out.append((len(numbers) - 2, float(values[at[known]].sum(dtype=float)), missing[_may_hold(others, missing)]))
        return pd.DataFrame(out, columns=["n_words", "total", "needs"])

    scored = _stored(docs.select("doc_id", "lang", F.monotonically_increasing_id().alias("row"), score("text").alias("x")))
    joined = scored.select("row", F.explode("x.needs").alias("key")).join(rest, "key").groupBy("row").agg(
        F.sum("value").alias("more"))
    total = F.col("x.total") + F.coalesce("more", F.lit(0.0)) + (F.col("x.n_words") + 1) * model.unknown
    return scored.join(joined, "row", "left").select(
        "doc_id", "lang", F.col("x.n_words").alias("n_words"), (-total / (F.col("x.n_words") + 1)).alias("log_perplexity"))


def judge(scored: DataFrame, reach: float = 3.0, least_spread: float = 0.25) -> DataFrame:
    """``scored`` with ``kept``: within ``reach`` interquartile ranges above the
    upper quartile of all documents of its language. Null is a language too."""
    quartiles = scored.groupBy(F.col("lang").alias("of_lang")).agg(
        F.percentile_approx("log_perplexity", [0.25, 0.75], 1000).alias("q"))
    low, high = F.get("q", F.lit(0)), F.get("q", F.lit(1))
    limits = quartiles.select("of_lang", (high + reach * F.greatest(high - low, F.lit(least_spread))).alias("most"))
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "doc_id", "lang", "n_words", "log_perplexity", (F.col("log_perplexity") <= F.col("most")).alias("kept"))


def run_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    good = read_table(spark, folder, "labels").where((F.col("quality") == 1) & (F.col("toxic") == 0))
    return judge(_stored(log_perplexity(docs, Model(only_ids(docs, good)))))
