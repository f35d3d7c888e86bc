"""Byte-pair encoding of texts that are first cut where no token can reach across.

Two neighbouring bytes that stand side by side in no token of the vocabulary are never
merged, so a text can be cut between them, as it is where the split pattern cuts it.
The fragments are encoded independently, each distinct one once, and their ids joined.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanscore.llm.pretokens import WORD_BYTES, word_starts
from loanscore.llm.shared import id_and_text, load, map_batches, record, tokenizer_file

SLICE_BYTES = 1 << 20
CACHE_BYTES = 100 << 20  # of distinct fragments that a worker keeps


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class FragmentCodec:
    """Encodes and decodes with the byte-level BPE of a ``tokenizers`` vocabulary file.

    Special tokens in a text get their own ids, as the library does by default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path} isn't a plain byte-level vocabulary")
        letters, vocabulary = byte_letters(), spec["model"]["vocab"]
        self.tokens = {k: bytes(map(letters.__getitem__, token)) for token, k in vocabulary.items()}
        self.byte_ids = {token[0]: k for k, token in self.tokens.items() if len(token) == 1}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.inside = np.zeros(1 << 16, bool)
        for token in self.tokens.values():
            side = np.frombuffer(token, np.uint8).astype(np.int64)
            self.inside[side[:-1] << 8 | side[1:]] = True
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.tokens |= {k: token for token, k in self.special.items()}
        self.special_pattern = re.compile(b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or b"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.known, self.held = {token: place for place, token in enumerate(self.special)}, 0
        self.ids, self.counts = np.array([*self.special.values()], np.uint32), np.ones(len(self.special), np.int64)

    def merged(self, fragment: bytes) -> list[int]:
        """The ids of one fragment: the merge of lowest rank comes first, of equal ones the leftmost."""
        ids, n = [self.byte_ids[b] for b in fragment], len(fragment)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*self.merges[pair], at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        queue = [(rank, at, whole, pair) for rank, whole, at, pair in queue]
        heapq.heapify(queue)
        while queue:
            _, at, whole, pair = heapq.heappop(queue)
            right = after[at]
            if right >= n or (ids[at], ids[right]) != pair:
                continue  # one of the two has been merged since
            ids[at], ids[right], after[at] = whole, -1, after[right]
            if after[at] < n:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < n and (made := self.merges.get(pair := (ids[left], ids[after[left]]))):
                    heapq.heappush(queue, (made[0], left, made[1], pair))
        return [k for k in ids if k >= 0]

    def starts(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where the fragments of ``data`` begin; ``texts`` are the bounds of the texts in it."""
        special = np.zeros((0, 2), np.int64)
        if self.special_pattern.search(raw := data.tobytes()):
            special = np.array([(a + m.start(), a + m.end()) for a, b in zip(texts.tolist(), texts[1:].tolist())
                                for m in self.special_pattern.finditer(raw[a:b])], np.int64).reshape(-1, 2)
        cut = np.zeros(len(data) + 1, bool)
        cut[word_starts(data, np.union1d(texts[:-1], special))] = True
        cut[1:-1] |= ~self.inside[data[:-1].astype(np.int64) << 8 | data[1:]]
        for a, b in special.tolist():
            cut[a + 1 : b] = False
        return np.flatnonzero(cut[:-1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the bounds of each text within them (one more than texts)."""
        texts = texts.cast(pa.string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets or bytes(4), np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        starts = self.starts(data, bounds)
        ends = pa.py_buffer(np.r_[starts, len(data)].astype(np.int32))
        fragments = pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()
        place = self._places(fragments.dictionary.to_pylist())[fragments.indices.to_numpy()]
        counts = self.counts[place]
        last = np.cumsum(counts)
        first = (np.cumsum(self.counts) - self.counts)[place]
        ids = self.ids[np.repeat(first - (last - counts), counts) + np.arange(last[-1])]
        return ids, np.r_[0, last][np.searchsorted(starts, bounds)]

    def _places(self, fragments: list[bytes]) -> np.ndarray:
        """The place of each fragment among the known ones, after encoding the new ones."""
        if self.held > CACHE_BYTES:
            self._forget()
        if new := [f for f in fragments if f not in self.known]:
            encoded = [self.merged(f) for f in new]
            counts = np.fromiter(map(len, encoded), np.int64, len(new))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.held += sum(map(len, new)) + WORD_BYTES * len(new)
            self.ids = np.r_[self.ids, np.fromiter((k for ids in encoded for k in ids), np.uint32, counts.sum())]
            self.counts = np.r_[self.counts, counts]
        return np.fromiter(map(self.known.__getitem__, fragments), np.int64, len(fragments))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.cache
def codec(path: str) -> FragmentCodec:
    """The codec of a vocabulary file, one per Python worker."""
    return FragmentCodec(path)


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every text: doc_id, ids. Null and empty texts have none; every row is kept."""

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = codec(vocabulary).encode(rows.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], names=["doc_id", "ids"])

    return map_batches(id_and_text(docs, id_col, text_col), run, "doc_id bigint, ids array<int>", max_bytes=SLICE_BYTES)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The texts of ``encoded`` (doc_id, ids): doc_id, text. Null ids count as none."""

    def run(batches):
        for batch in batches:
            texts = [codec(vocabulary).decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass: token count, and digests of the ids and of the decoded text."""

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = codec(vocabulary).encode(rows.column("text"))
        own = [ids[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        return record(schema, rows.column("doc_id"), np.diff(bounds), [hashlib.sha256(k.astype("<u4")).hexdigest() for k in own],
                      [hashlib.sha256(codec(vocabulary).decode(k).encode()).hexdigest() for k in own])

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    return map_batches(id_and_text(docs, id_col, text_col), run,
                       "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", max_bytes=SLICE_BYTES)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by their fragments, decode them again, and return counts and digests."""
    return round_trip(load(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
