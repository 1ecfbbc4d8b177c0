"""Quality rules whose limits follow each language and source.

A document first passes fixed base rules (long enough, not mostly repeated
passages). Every other limit is learned: mergeable quantile sketches of each
measure are built per language and source, small groups fall back to the merged
sketch of their language, and a document is kept while its measures stay within
fences drawn around the quartiles of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import cut_lineage
from tarmac.sources.readers import read_table

GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Measures of a document, and the least spread that their fences allow for.
MEASURES = {
    "word_length": 0.8,
    "symbols_per_word": 0.03,
    "marks_per_word": 0.1,
    "dup_line_share": 0.05,
    "repeat_share": 0.1,
}


def _repeated_windows(hashes: str) -> Column:
    """Where the sorted (hash, position) pairs of column ``hashes`` share their
    hash with a neighbour, the position, in order."""
    pairs = F.col(hashes)
    again = F.transform(pairs, lambda x, i: F.when(
        (x["h"] == F.get(pairs, i - 1)["h"]) | (x["h"] == F.get(pairs, i + 1)["h"]), x["i"]))
    return F.sort_array(F.array_compact(again))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of every whole text, all built from array functions:

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_marks`` (neither letters nor white space),
    ``n_dup_lines`` (lines with a word that repeat an earlier line) and
    ``n_repeat_words`` (words inside 8-word windows that occur more than once
    in the text). A null or empty text counts zero everywhere.
    """
    ids = ["doc_id", "lang", "source"]
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = docs.select(
        *ids,
        F.array_remove(F.split(text, GAP, -1), "").alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counted = cut.select(
        *ids, F.array_join("words", "").alias("joined"),
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    done = ["n_words", "n_dup_lines"]
    windows = counted.select(
        *ids, *done,
        F.length("joined").cast("long").alias("word_chars"),
        (F.length("joined") - F.length(F.translate("joined", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("joined", r"\p{L}+", "")).cast("long").alias("n_marks"),
        F.when(F.size("hashes") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))).alias("windows"),
    )
    done += ["word_chars", "n_symbols", "n_marks"]
    # Few texts repeat a window; only theirs are sorted.
    sorted_windows = windows.select(*ids, *done, F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("pairs"))
    starts = sorted_windows.select(*ids, *done, _repeated_windows("pairs").alias("starts"))
    # Each repeated window adds the words up to the next one's start, 8 at most.
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW))).cast("long")),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return starts.select(*ids, *done, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _per_word(name: str) -> Column:
    return F.col(name) / F.greatest(F.col("n_words"), F.lit(1))


def _with_rates(measures: DataFrame) -> DataFrame:
    return measures.select(
        "*", _per_word("word_chars").alias("word_length"), _per_word("n_symbols").alias("symbols_per_word"),
        _per_word("n_marks").alias("marks_per_word"), _per_word("n_dup_lines").alias("dup_line_share"),
        _per_word("n_repeat_words").alias("repeat_share"))


def learned_fences(measured: DataFrame, min_docs: int = 200, reach: float = 4.0) -> DataFrame:
    """``lang, source`` and, for each measure, its lowest and highest kept value.

    One sketch per measure, language and source; sources with fewer than
    ``min_docs`` documents take the merged sketch of their whole language. The
    fences lie ``reach`` interquartile ranges beyond the quartiles.
    """
    own = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in MEASURES])
    own = cut_lineage(own)
    whole = own.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.expr(f"kll_merge_agg_double({m})").alias(f"all_{m}") for m in MEASURES])
    both = own.join(whole, F.col("lang").eqNullSafe(F.col("of_lang")))
    quartiles = both.select("lang", "source", *[
        F.expr(f"kll_sketch_get_quantile_double(if(n >= {int(min_docs)}, {m}, all_{m}), array(0.25D, 0.75D))").alias(m)
        for m in MEASURES])
    fences = []
    for m, least in MEASURES.items():
        low, high = F.get(m, F.lit(0)), F.get(m, F.lit(1))
        slack = reach * F.greatest(high - low, F.lit(least))
        fences += [(low - slack).alias(f"{m}_from"), (high + slack).alias(f"{m}_to")]
    return quartiles.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *fences)


def quality_verdicts(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                     min_docs: int = 200, reach: float = 4.0) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` percent of them in repeated windows; the others
    are kept if every measure lies within the learned fences of their language
    and source. Null languages and sources form groups of their own; equal rows
    get equal verdicts; an empty table gives an empty result.
    """
    measured = cut_lineage(text_measures(docs))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rated = _with_rates(measured.withColumn("base_failed", failed))
    fences = learned_fences(rated.where(~F.col("base_failed")), min_docs, reach)
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"{m}_from"), F.col(f"{m}_to"))
    judged = rated.join(fences, F.col("lang").eqNullSafe(F.col("of_lang"))
                        & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))


def run_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality_verdicts(read_table(spark, folder, "documents"))
