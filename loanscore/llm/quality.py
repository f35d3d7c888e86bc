"""Quality by compression: texts compress better with a dictionary made from texts like them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscore.llm import linear
from loanscore.llm.shared import id_and_text, load, map_batches, record

TRAINING_ROWS = 8000
DICTIONARY_BYTES = 64 << 10
DICTIONARY_BLOCKS = 1 << 16  # blocks that a dictionary is made from, spread evenly over the sampled texts
BLOCK = 1024  # bytes compressed at a time, so that the dictionary counts throughout a long text


@dataclass
class CompressionModel:
    """Dictionaries of good and bad text and the calibration of their difference."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return self.good, self.bad, self.weights

    def __setstate__(self, state):
        self.good, self.bad, self.weights = state
        self._compressors = None

    def differences(self, texts: list[str]) -> np.ndarray:
        """How much smaller each text gets with the dictionary of good texts, as a share of its smaller size."""
        if self._compressors is None:
            plain = {"write_content_size": False, "write_dict_id": False, "level": 3}
            self._compressors = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **plain) for d in (self.good, self.bad)]
        result = np.zeros(len(texts))
        for k, text in enumerate(texts):
            data = text.encode("utf-8", "replace")
            blocks = [data[at : at + BLOCK] for at in range(0, len(data), BLOCK)]
            good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self._compressors)
            result[k] = (bad - good) / max(1, min(good, bad))
        return result

    def score(self, texts: list[str]) -> np.ndarray:
        return linear.predict(self.differences(texts)[:, None], self.weights)


def fit(sample: pd.DataFrame) -> CompressionModel:
    """Make the dictionaries from half of the rows (text, label) and calibrate on the other half."""

    def dictionary(texts: pd.Series) -> bytes:
        blocks = [b[at : at + BLOCK] for b in (t.encode("utf-8", "replace") for t in texts) for at in range(0, len(b), BLOCK)]
        if sum(map(len, blocks)) < 20 * DICTIONARY_BYTES:  # too little to choose from: the text itself serves
            return b"".join(blocks)[-DICTIONARY_BYTES:] or b"\n" * 8
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks[:: -(-len(blocks) // DICTIONARY_BLOCKS)]).as_bytes()

    first, second = sample.iloc[::2], sample.iloc[1::2]
    model = CompressionModel(*(dictionary(first["text"][first["label"] == y]) for y in (1, 0)), np.zeros(2))
    model.weights = linear.fit(model.differences(second["text"].tolist())[:, None], second["label"].to_numpy(int), ridge=1e-3)
    return model


def score(docs: DataFrame, model: CompressionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and score, 0 to 1. Null counts as empty; empty texts get the score of no difference."""

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        return record(schema, rows.column("doc_id"), model.score(rows.column("text").to_pylist()))

    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
    return map_batches(id_and_text(docs, id_col, text_col), run, "doc_id bigint, score double")


def held_out(doc_id):
    """Column: whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a model that has not seen the held-out ones."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    sample = linear.labelled_sample(docs, labels.where(~held_out(labels["doc_id"])), "quality", TRAINING_ROWS)
    scores = score(docs, fit(sample))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
