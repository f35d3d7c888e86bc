"""Prepares a corpus for training: filter toxic texts, drop copies, redact personal data, pack into sequences.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage before it kept
and ``folder`` holds the tables that models are fitted on, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscore.llm import exact, jaccard, packing, private, toxicity
from loanscore.llm.shared import load, tokenizer_file, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject. Null and empty texts stay; each repeated row is judged alike."""
    return toxicity.without_toxic(docs, toxicity.trained(spark, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group with equal texts, of the smallest id; null and empty texts are one group, and ids may repeat."""
    return exact.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group linked by a similarity of 0.8 over five-word n-grams; texts without words stay, and ids may repeat."""
    return jaccard.without_near_duplicates(docs)


def redact_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All rows, with personal data replaced by its kind; null texts stay null."""
    return private.redacted(docs, private.trained(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each row lies in sequences of at most 2,048 tokens; null and empty texts have their end only."""
    # Small slices leave room for what earlier stages left in the workers.
    return packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), slice_bytes=1 << 20)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing and rereading what each returns."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
