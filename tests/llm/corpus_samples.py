"""Fixtures that make small tables of documents and find vocabulary files."""

import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_words string, fp string"


@pytest.fixture(scope="session")
def table(spark):
    """Documents made up for a test from their texts, with two further columns
    whose names the operators use themselves."""

    def make(texts, lang="en", source="a"):
        rows = [(i, t, lang, source, "x", "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT).repartition(3)

    return make


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)
