"""Logistic regression for models that are small enough to fit on the driver, and bounded labelled samples for them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 20) -> np.ndarray:
    """Weights by Newton's method, the intercept last. With one class only the result is a constant."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - labels) + penalty * weights
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        weights -= step * min(1, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def predict(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid(features @ weights[:-1] + weights[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """At most about ``rows`` labelled documents, chosen by a hash of their id: columns doc_id, text, label."""
    labels = labels.select(labels["doc_id"].alias("id"), labels[label].alias("label")).where("id is not null and label in (0, 1)")
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 60)) < int(share * (1 << 60)))
    texts = docs.select(docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["id"]).select("doc_id", "text", "label").toPandas().sort_values("doc_id", ignore_index=True)
