"""Toxicity by a chain of linear classifiers, each seeing the probabilities of the categories before it."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscore.llm import linear
from loanscore.llm.shared import id_and_text, load, map_batches, record

# Words that tell the category of a document labelled toxic; those without any keep only the last category.
CATEGORIES = {
    "insult": {"idiot", "moron", "loser", "clown", "scum", "stupid", "fool", "imbecile"},
    "contempt": {"trash", "disgusting", "worthless", "pathetic", "garbage", "vile"},
    "toxic": None,
}
TRAINING_ROWS = 6000
FOLDS = 4
RIDGE = 0.1
MAX_FEATURES = 300
WORD = re.compile(r"[^\W\d_]{3,}")


def wordings(text: str) -> set[str]:
    """The words of a text in lower case and their beginnings, marked by a star."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:4] + "*" for w in words} | {w[:5] + "*" for w in words}


@dataclass
class Chain:
    """Categories in order, the wordings that count, and a linear model per category."""

    categories: list[str]
    features: dict[str, int]
    weights: list[np.ndarray]

    def matrix(self, texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.features)), np.float32)
        for row, text in zip(x, texts):
            row[[self.features[w] for w in wordings(text) & self.features.keys()]] = 1
        return x

    def predict(self, texts: list[str]) -> np.ndarray:
        """A column of probabilities per category."""
        x = self.matrix(texts).astype(float)
        for weights in self.weights:
            x = np.column_stack([x, linear.predict(x, weights)])
        return x[:, len(self.features) :]


def telling(texts: list[str], labels: np.ndarray) -> dict[str, int]:
    """Wordings at least eight times as frequent in documents labelled 1, and in two or more of these.

    Reads one text at a time and counts in the other documents only what the first have.
    """
    toxic = Counter(w for text, y in zip(texts, labels) if y for w in wordings(text))
    toxic = {w: n for w, n in toxic.items() if n >= 2}
    clean = Counter(w for text, y in zip(texts, labels) if not y for w in wordings(text) & toxic.keys())
    totals = np.bincount(labels, minlength=2) + 1
    ratio = {w: (n / totals[1]) / ((clean[w] + 0.5) / totals[0]) for w, n in toxic.items()}
    best = sorted((w for w, r in ratio.items() if r >= 8), key=lambda w: (-toxic[w] * np.log(ratio[w]), w))
    return {w: k for k, w in enumerate(best[:MAX_FEATURES])}


def fit(sample: pd.DataFrame) -> Chain:
    """Fit the chain on rows (text, label).

    Later models see earlier categories as predicted by models that were fitted
    without the row, as they will on new texts.
    """
    texts, toxic = sample["text"].tolist(), sample["label"].to_numpy(int)
    chain = Chain(list(CATEGORIES), telling(texts, toxic), [])
    named = set().union(*filter(None, CATEGORIES.values()))
    found = [wordings(t) & named for t in texts]
    x = chain.matrix(texts).astype(float)
    fold = np.arange(len(texts)) % FOLDS
    for words in CATEGORIES.values():
        y = toxic if words is None else toxic * np.array([bool(words & f) for f in found], int)
        chain.weights.append(linear.fit(x, y, RIDGE))
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            unseen[fold == k] = linear.predict(x[fold == k], linear.fit(x[fold != k], y[fold != k], RIDGE))
        x = np.column_stack([x, unseen])
    return chain


def score(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and the probability of each category. Null counts as empty."""

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        return record(schema, rows.column("doc_id"), *chain.predict(rows.column("text").to_pylist()).T)

    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.float64()) for c in chain.categories)])
    return map_batches(id_and_text(docs, id_col, text_col), run, "doc_id bigint, " + ", ".join(f"{c} double" for c in chain.categories))


def without_toxic(docs: DataFrame, chain: Chain, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is toxic with a probability under ``limit``, all columns unchanged."""

    def keep(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.filter(pa.array(chain.predict([t or "" for t in rows.column("text").to_pylist()])[:, -1] < limit))

    return map_batches(docs, keep, docs.schema)


def trained(spark: SparkSession, folder: str) -> Chain:
    """A chain fitted on the labelled documents of ``folder``, at most about TRAINING_ROWS."""
    return fit(linear.labelled_sample(load(spark, folder, "documents"), load(spark, folder, "labels"), "toxic", TRAINING_ROWS))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each category for every document, and whether it is rejected."""
    scores = score(load(spark, folder, "documents"), trained(spark, folder))
    return scores.withColumn("rejected", F.col("toxic") >= 0.5)
