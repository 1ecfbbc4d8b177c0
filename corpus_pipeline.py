"""A training corpus from raw documents, in five stages.

Each stage takes and returns a table of documents; the last gives their tokens.
``run`` writes each stage's result below the session's shared checkpoint folder, so
a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.byte_pairs import encoded
from tarmac.llm.language_id import identify, learn_filter
from tarmac.llm.mixing import mixed_documents
from tarmac.llm.personal_data import redacted_documents
from tarmac.llm.simhash import without_near_duplicates
from tarmac.session import checkpoint_dir
from tarmac.sources.readers import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; ``lang`` becomes the
    language found. Texts in other languages and texts too short to tell go."""
    found = identify(docs.select(F.struct("*").alias("doc"), "text"), learn_filter(docs))
    return found.where("found.sure").select(F.col("doc").withField("lang", F.col("found.lang")).alias("doc")).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs, shingle=3, max_bits=2)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``n_chars`` follows the changed text."""
    return redacted_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the token ids of their texts, ``ids``, in place of the texts."""
    return encoded(docs.drop("n_chars"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", remove_personal_data),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = f"{checkpoint_dir(spark)}/stage-{uuid.uuid4().hex}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
