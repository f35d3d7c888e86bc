"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

from loanscore.llm import shared

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"
TEXTS = [
    None, "", " \t\n ", "one", "one two", "one two three four", "one  two\tthree\nfour", "one two three four ",
    "it's   what we'll do 'til 12:30…  ", "naïve café 漢字 😀😀 ²Ⅷ ​\xa0end", "<|endoftext|> is text here",
    "word " * 3000, "x" * 20000, "A longer line of words that ends in a vowel, and more. " * 400,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts."""
    rows = [(k, t, None, "s", None) for k, t in enumerate(TEXTS + TEXTS[:8] + TEXTS[-3:])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing_docs(spark, odd_docs):
    """The same rows with extra columns named like those the operators work with, and a repeated row."""
    extra = ["row", "hash", "digest", "recipe", "block", "component", "ids", "a", "b", "node", "kept", "piece", "score"]
    docs = odd_docs.selectExpr("*", *(f"'x' AS {c}" for c in extra))
    return docs.union(docs.where("doc_id = 5"))


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return shared.tokenizer_file


def rows(df, *columns):
    """The rows of ``df`` as sorted tuples of ``columns``."""
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)
