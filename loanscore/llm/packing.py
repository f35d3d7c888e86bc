"""Packing documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscore.llm.pretokens import library_encoder
from loanscore.llm.shared import id_and_text, load, map_batches, record, tokenizer_file, written

PIECE = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
END_ID = 0


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold. ``attention`` bounds the sum of squared piece lengths.

    The defaults for ``pieces`` and ``attention`` are what ``tokens`` already
    implies, so that only a caller who lowers them pays with more sequences.
    """

    tokens: int = 2048
    pieces: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.1)

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.pieces or self.tokens, self.attention or self.tokens**2], float)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, taken in the given order (longest first packs best).

    A piece goes to the open bin that it leaves with the smallest weighted norm of
    residual capacities, among the bins that hold it under every constraint.
    """
    full, weights = capacity.vector(), np.array(capacity.weights)
    left = np.empty((len(lengths), 3))
    bins, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    live = np.empty(0, np.int64)  # bins with room for the shortest piece
    shortest = np.minimum.accumulate(lengths[::-1])[::-1]
    for k, length in enumerate(lengths.tolist()):
        need = np.array([length, 1, length * length], float)
        if k % 64 == 0:
            live = live[(left[live, 0] >= shortest[k]) & (left[live, 1] >= 1)]
        after = left[live] - need
        fits = np.flatnonzero((after >= 0).all(axis=1))
        if len(fits):
            chosen = live[fits[np.argmin(((after[fits] / full) ** 2) @ weights)]]
        else:
            chosen, opened = opened, opened + 1
            left[chosen] = full
            live = np.append(live, chosen)
        bins[k], offsets[k] = chosen, full[0] - left[chosen, 0]
        left[chosen] -= need
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int, id_col: str = "doc_id", text_col: str = "text",
                 slice_bytes: int = 4 << 20) -> DataFrame:
    """Encode every text, append END_ID, and cut only what is longer than ``max_tokens``; a first piece may be shorter.

    A worker encodes about ``slice_bytes`` of text at a time and takes some fifty times as much memory.
    """

    def cut(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = library_encoder(tokenizer, 32 * slice_bytes).encode(rows.column("text"))
        ids = memoryview(np.insert(ids, bounds[1:], END_ID).astype("<u4")).cast("B")
        lengths = np.diff(bounds) + 1
        pieces = -(-lengths // max_tokens)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        whole = np.repeat(lengths, pieces)
        first = (whole - 1) % max_tokens + 1
        start = np.where(piece, first + (piece - 1) * max_tokens, 0)
        length = np.where(piece, max_tokens, first)
        begin = np.repeat(np.cumsum(lengths) - lengths, pieces) + start
        crcs = [zlib.crc32(ids[4 * b : 4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist())]
        return record(schema, rows.column("doc_id").take(pa.array(np.repeat(np.arange(len(pieces)), pieces))), piece, start, length, crcs)

    schema = pa.schema(PIECE)
    return map_batches(id_and_text(docs, id_col, text_col), cut, PIECE_SCHEMA, max_bytes=slice_bytes)


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), block_pieces: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece so that each sequence keeps within ``capacity``.

    Pieces are dealt at random into blocks of about ``block_pieces``, packed each by
    itself; a block wastes at most its last few sequences. Repeated rows are packed
    as often as they occur. A piece over the capacity by itself raises an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for a, b in zip(cuts, cuts[1:]):
                if held and b > a and held[0].column("block")[0].as_py() != blocks[a]:
                    yield packed(held)
                    held = []
                if b > a:
                    held.append(batch.slice(a, b - a))
        if held:
            yield packed(held)

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        lengths = rows.column("length").to_numpy()
        if (np.array([lengths.max(), 1, lengths.max() ** 2]) > capacity.vector()).any():
            raise ValueError(f"a piece of {lengths.max()} tokens exceeds {capacity}")
        bins, offsets = best_fit(lengths, capacity)
        block = rows.column("block")[0].as_py()
        return record(schema, *rows.columns[:5], (np.int64(block) << 24) + bins, offsets)

    schema = pa.schema([*PIECE, ("sequence_id", pa.int64()), ("offset", pa.int64())])
    blocks = max(1, pieces.count() // block_pieces)
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    ordered = dealt.repartition("block").sortWithinPartitions("block", F.desc("length"), "doc_id", "piece")
    return ordered.mapInArrow(run, PIECE_SCHEMA + ", sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: Capacity = Capacity(), slice_bytes: int = 4 << 20) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack(written(token_pieces(docs, tokenizer, capacity.tokens, slice_bytes=slice_bytes), "pieces"), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return packed_documents(load(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
