"""Token ids as compressed wavelet-matrix files: one succinct index per shard of documents.

A shard keeps the ids of whole consecutive documents as bit planes. From the
planes alone a reader gets any token, counts a token in any range, finds its
occurrences, or restores all ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscore.llm.pretokens import library_encoder
from loanscore.llm.shared import id_and_text, load, record, slices, tokenizer_file
from loanscore.session import fresh_dir

END_ID = 0
SHARD_SCHEMA = "part int, shard int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, planes array<binary>"
TOKENS_SCHEMA = "part int, shard int, doc_id bigint, begin bigint, n_tokens bigint, ids_crc32 bigint"


class WaveletMatrix:
    """A sequence of ids as bit planes, highest bit first; each plane holds the order left by those above it."""

    def __init__(self, planes: list[bytes], length: int):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self._ranks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes = []
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (ids >> bit & 1).astype(bool)
            planes.append(np.packbits(ones).tobytes())
            ids = np.concatenate([ids.compress(~ones), ids.compress(ones)])
        return cls(planes, len(ids))

    def _bits(self, plane: np.ndarray) -> np.ndarray:
        return np.unpackbits(plane, count=self.length).view(bool)

    def restore(self) -> np.ndarray:
        """All ids in order, undoing the planes from the lowest bit up."""
        ids = np.zeros(self.length, np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = self._bits(plane)
            zeros, before = self.length - int(np.count_nonzero(ones)), np.empty_like(ids)
            before[np.flatnonzero(~ones)] = ids[:zeros]
            before[np.flatnonzero(ones)] = ids[zeros:] | np.uint32(1 << bit)
            ids = before
        return ids

    def _rank(self, level: int, at: int) -> int:
        """Set bits of a plane before position ``at``: whole bytes from a running sum, then part of one byte."""
        if self._ranks is None:
            self._ranks = [np.r_[0, np.cumsum(np.bitwise_count(p), dtype=np.int64)] for p in self.planes]
        rest = int(self.planes[level][at // 8]) >> (8 - at % 8) if at % 8 else 0
        return int(self._ranks[level][at // 8]) + rest.bit_count()

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            before, after = self._rank(level, at), self._rank(level, at + 1)
            value = value << 1 | (after - before)
            at = self._zeros(level) + before if after > before else at - before
        return value

    def _zeros(self, level: int) -> int:
        return self.length - self._rank(level, self.length)

    def _range(self, value: int, begin: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` within [begin, end) lie below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._rank(level, begin), self._rank(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                begin, end = (self._zeros(level) + r for r in ones)
            else:
                begin, end = begin - ones[0], end - ones[1]
        return begin, end

    def count(self, value: int, begin: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs in [begin, end)."""
        low, high = self._range(value, begin, self.length if end is None else end)
        return high - low

    def select(self, value: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of ``value``."""
        low, high = self._range(value, 0, self.length)
        if not 0 <= k < high - low:
            raise IndexError(f"{value} occurs {high - low} times")
        at = low + k
        for level in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - level) & 1
            k = at - self._zeros(level) if one else at
            low, high = 0, self.length  # smallest position with k + 1 such bits up to it
            while low < high:
                middle = (low + high) // 2
                ones = self._rank(level, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > k else (middle + 1, high)
            at = low
        return at


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                       shard_bytes: int = 4 << 20) -> None:
    """Encode every text, append END_ID, and write wavelet-matrix shards to ``path`` in ascending id order.

    A shard covers whole documents, about ``shard_bytes`` of text. Null and empty
    texts hold only END_ID; null ids come first; rows with the same id are all kept.
    """
    import pyspark

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = pyspark.TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", shard_bytes):
                ids, bounds = library_encoder(tokenizer).encode(rows.column("text"))
                ids = np.insert(ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32), bounds[1:], END_ID)
                planes = [p.tobytes() for p in WaveletMatrix.build(ids).planes]
                columns = ([part], [shard], [rows.column("doc_id").to_pylist()], [np.diff(bounds) + 1], [len(ids)], [planes])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
                shard += 1

    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.binary())]
    names = ["part", "shard", "doc_ids", "lengths", "n_tokens", "planes"]
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shards at ``path``: doc_id, start, n_tokens and the CRC-32 of its restored ids.

    ``start`` counts the ids of all documents before it over all shards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, shard, doc_ids, lengths, n, planes = (batch.column(c)[row].as_py() for c in range(6))
                ids = memoryview(WaveletMatrix(planes, n).restore().astype("<u4")).cast("B")
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[4 * (e - k) : 4 * e]) for e, k in zip(ends.tolist(), lengths)]
                yield record(schema, [part] * len(crcs), [shard] * len(crcs), doc_ids, ends - lengths, lengths, crcs)

    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), *((c, pa.int64()) for c in ("doc_id", "begin", "n_tokens", "ids_crc32"))])
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    tokens = shards.mapInArrow(run, TOKENS_SCHEMA)
    # Ids before each range partition, then before each shard within it: the only global order is over partitions.
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard")
    starts = shards.select("part", "shard", (F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("shard_start")).join(parts, "part")
    return tokens.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids as wavelet-matrix shards and describe each document as read back from them."""
    path = fresh_dir(spark, "token-shards")
    write_token_shards(load(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_counts(spark, path)
