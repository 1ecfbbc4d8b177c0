"""Personal data: identifiers found by pattern, and terms that give them away.

Emails, IP addresses, payment cards and phone numbers are found by their form
and checked (ranges, digit counts, check digits). Removing them may not be
enough: a name that always comes with one address still points to its owner.
How much a term tells about an identifier is estimated from the whole corpus: the
information they share, as a part of all the information that the identifier
holds. Terms above a threshold are treated as personal data too, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import cut_lineage
from tarmac.sources.readers import read_table

#: Possessive repeats and look-behinds keep the search linear on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be worth looking for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
TERM = r"\p{L}[\p{L}\p{M}'-]+"
FOUND = "array<struct<start:int,end:int,value:string>>"
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
KINDS = [*PATTERNS, "term"]
#: Two mentions with the same so many characters on either side are copies of one passage.
REACH = 80
#: A table of at most so many rows is sent whole to every task.
FEW = 500_000
#: What makes up more of all words is ordinary language, even if all the few texts that
#: lack it also lack an identifier.
ORDINARY = 0.05


def find_all(text: Column, pattern: str, wanted=lambda value: F.lit(True)) -> Column:
    """Every ``wanted`` match of ``pattern``, left to right: start, end (code points,
    end exclusive) and value. The pieces between matches give the positions."""
    steps = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("found"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.length(x["value"])
        one = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        found = F.when(wanted(x["value"]), F.concat(done["found"], F.array(one))).otherwise(done["found"])
        return F.when(x["value"].isNull(), done).otherwise(F.struct(end.alias("at"), found.alias("found")))

    return F.aggregate(steps, start, step, lambda done: done["found"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _of_kind(text: Column, kind: str) -> Column:
    found = F.when(text.rlike(HINTS[kind]), find_all(text, PATTERNS[kind])).otherwise(F.array().cast(FOUND))
    return F.transform(F.filter(found, lambda x: _valid(kind, x["value"])), lambda x: F.struct(
        F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))


def identifier_spans(text: Column) -> Column:
    """Checked identifiers of a text by kind, then start; none for a null text."""
    parts = [_of_kind(text, kind) for kind in PATTERNS]
    return F.coalesce(F.concat(*parts), F.array().cast(SPANS))


def _light(table: DataFrame) -> DataFrame:
    """A stored table, to be joined without a shuffle of the other side if it is small."""
    return F.broadcast(table) if table.count() <= FEW else table


def _all_terms(words: str) -> Column:
    return F.regexp_extract_all(words, F.lit(TERM), F.lit(0))


def _terms(words: str) -> Column:
    return F.explode(F.array_distinct(_all_terms(words))).alias("term")


def _together(docs: DataFrame, min_contexts: int) -> DataFrame:
    """``entity, term, n_entity, n_both``: how many different texts hold an
    identifier, and how many hold it with a term, for pairs met in enough contexts."""
    start, end = F.col("x.start"), F.col("x.end")
    first = F.greatest(start - REACH, F.lit(0))
    context = F.xxhash64(F.substring("text", first + 1, start - first), F.substring("text", end + 1, F.lit(REACH)))
    holding = docs.where(F.size("base") > 0)
    mentions = cut_lineage(holding.select("text_hash", "text", F.explode("base").alias("x")).select(
        "text_hash", F.col("x.value").alias("entity"), context.alias("context")).distinct())
    enough = (F.col("n_entity") >= min_contexts) & (F.col("n_contexts") >= min_contexts)
    entities = mentions.groupBy("entity").agg(
        F.count_distinct("text_hash").alias("n_entity"), F.count_distinct("context").alias("n_contexts")).where(enough)
    repeated = cut_lineage(mentions.join(entities.drop("n_contexts"), "entity"))
    texts = _light(cut_lineage(repeated.select("text_hash").distinct()))
    words = holding.join(texts, "text_hash", "left_semi").select("text_hash", _terms("words")).distinct()
    return repeated.join(words, "text_hash").groupBy("entity", "term", "n_entity").agg(
        F.count_distinct("text_hash").alias("n_both"), F.count_distinct("context").alias("n_contexts")).where(
        (F.col("n_both") >= min_contexts) & (F.col("n_contexts") >= min_contexts)).drop("n_contexts")


def revealing_terms(docs: DataFrame, threshold: float = 0.9, min_contexts: int = 3) -> DataFrame:
    """``term``: every term that discloses an identifier of the corpus.

    A term discloses identifier e if PMI(e; term) is at least ``threshold`` of
    e's information, -log p(e), and the two stand together in at least
    ``min_contexts`` different texts and contexts; copies of one passage are one
    context. All frequencies are numbers of different texts, so copies of a text
    count once.
    """
    together = cut_lineage(_together(docs, min_contexts))
    copies = cut_lineage(docs.groupBy("text_hash").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size(_all_terms("words"))).alias("n_words")))
    n_texts, n_words = copies.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    total = F.lit(float(max(n_texts, 2)))
    asked = _light(cut_lineage(together.select("term").distinct()))
    copied = _light(cut_lineage(copies.where("n > 1").select("text_hash", "n")))
    part = (1 / F.coalesce("n", F.lit(1))).alias("part")
    # Every word, and once more each different word of a text, to count both in one pass.
    marked = lambda terms, once: F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(once).alias("once")))
    both = F.concat(marked(_all_terms("words"), 0), marked(F.array_distinct(_all_terms("words")), 1))
    corpus = docs.select("text_hash", "words").join(copied, "text_hash", "left").select(
        part, F.explode(both).alias("x")).select("part", "x.*").join(asked, "term").groupBy("term").agg(
        F.round(F.sum(F.col("part") * F.col("once"))).alias("n_term"),
        F.sum(F.col("part") * (1 - F.col("once"))).alias("n_places"))
    shared = F.log(F.col("n_both") * total / (F.col("n_entity") * F.col("n_term")))
    holds = F.log(total / F.least(F.col("n_entity"), total - 1))
    rare = F.col("n_places") <= ORDINARY * n_words
    return together.join(corpus, "term").where(rare & (shared >= threshold * holds)).select("term").distinct()


def personal_spans(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, text_hash, base, extra`` for every document: checked
    identifiers, and all places of terms that disclose one anywhere in the corpus.

    A null text counts as empty and has none. Equal rows get equal spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    whole = docs.select("doc_id", text.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    # Of all identifiers only emails hold letters; blanks in their place keep every position.
    emails = F.filter("base", lambda x: x["kind"] == "email")
    blank = lambda x: F.repeat(F.lit(" "), x["end"] - x["start"])
    based = whole.withColumn("base", identifier_spans(F.col("text"))).withColumn(
        "words", redact(F.col("text"), emails, blank))
    telling = _light(cut_lineage(revealing_terms(based, **options)))
    held = _light(cut_lineage(based.select("text_hash", _terms("words")).join(telling, "term").groupBy("text_hash").agg(
        F.collect_set("term").alias("telling"))))
    places = find_all(F.col("words"), TERM, lambda value: F.array_contains("telling", value))
    extra = F.transform(places, lambda x: F.struct(
        F.lit("term").alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))
    return based.join(held, "text_hash", "left").select(
        "doc_id", "text_hash", "base",
        F.when(F.col("telling").isNotNull(), extra).otherwise(F.array().cast(SPANS)).alias("extra"))


def _tag(span: Column) -> Column:
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def redact(text: Column, spans: Column, put=_tag) -> Column:
    """``text`` with every span generalised to its kind, such as ``[EMAIL]``, or to
    what ``put`` gives; overlapping spans become the first one's kind."""
    order = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["kind"])))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, x: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, x["start"] - done["at"])
        return F.when(x["start"] >= done["at"], F.struct(
            x["end"].alias("at"), F.concat(done["out"], F.array(kept, put(x))).alias("out"))).otherwise(
            F.struct(F.greatest(done["at"], x["end"]).alias("at"), done["out"].alias("out")))

    rest = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(
        text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(order, begin, step, rest)).otherwise(text)


def redacted_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; null texts stay null."""
    spans = personal_spans(docs, **options).where(F.size("base") + F.size("extra") > 0).select(
        F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text"),
        F.concat("base", "extra").alias("spans")).dropDuplicates(["of_id", "of_text"])
    met = docs.select(F.struct("*").alias("doc"), "doc_id", "text").join(
        spans, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_text")), "left")
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("spans")))
    return met.select(F.col("doc").withField("text", clean).alias("doc")).select("doc.*")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _number(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    found = personal_spans(read_table(spark, folder, "documents"))
    counts = [_number("base", kind).alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"),
                        F.concat_ws(",", F.nullif(_listed("base"), F.lit("")), F.nullif(_listed("extra"), F.lit("")))
                        .alias("spans"))
