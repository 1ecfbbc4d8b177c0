"""The whole pipeline over a few documents made up for the test."""

import os
import random

import corpus_pipeline
import numpy as np
from corpus_samples import vocabulary
from pyspark.sql import functions as F
from tarmac.llm.byte_pairs import BytePairs

WORDS = {"en": "the river walks along green hills and over old stones to a small town by the sea",
         "de": "der Fluss wandert durch grüne Täler und über alte Steine zu einer kleinen Stadt am Meer"}


def test_stages_keep_clean_documents_and_give_their_tokens(spark, scratch, vocabulary):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=80)), lang, f"s{i % 2}", i)
            for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(200, rows[0][1], "en", "s0", 1), (201, "река течёт мимо старого города " * 20, None, "s0", 1),
             (202, None, "en", "s1", 1), (203, rows[1][1] + " mail@example.org", "de", "s1", 1)]
    # Columns named like those that the stages make themselves.
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, found long")
    docs = docs.select("*", F.lit(1).alias("fp"), F.lit("x").alias("spans"), F.lit(0).alias("size"), F.lit(0).alias("ids"))
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    got = corpus_pipeline.run(spark, scratch)
    assert "text" not in got.columns and {"doc_id", "lang", "source", "found", "ids"} <= set(got.columns)
    pairs, texts = BytePairs(vocabulary("byte_bpe_multi_50k.tiktoken")), {r[0]: r[1] for r in rows}
    found = {r.doc_id: pairs.decode(np.array(r.ids)).decode() for r in got.select("doc_id", "ids").collect()}
    assert {200, 201, 202}.isdisjoint(found) and len(found) >= 90
    assert all(text == texts[i] for i, text in found.items() if i < 200)
    assert "mail@example.org" not in found.get(203, "")
