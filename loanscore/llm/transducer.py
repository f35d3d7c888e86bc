"""Byte-pair encoding by a finite-state transducer whose states are made as texts need them.

A state is what the input read so far leaves open: where a later token may begin,
and the tokens up to each such place. Reading a byte leads to another state and may
emit tokens that no further input can change. Decoding goes byte by byte through
an incremental UTF-8 decoder, so it can stream.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanscore.llm.pretokens import ColumnEncoder
from loanscore.llm.shared import id_and_text, load, map_batches, record, tokenizer_file

MAX_STATES = 300_000
ROUND_TRIP = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids, which are also the order of the merges."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTransducer:
    """Encodes one piece of the split pattern at a time; ids are ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.starts = {token[:n] for token in ranks for n in range(1, len(token))}
        self.made_of: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._clear()

    def _clear(self) -> None:
        # A state holds, for every place where a later token may begin, the bytes since
        # then and the tokens up to there; the first of these is already emitted or empty.
        start = ((b"", (b"",)),)
        self.adjacent: dict[tuple[bytes, bytes], bool] = {}
        self.numbers: dict[tuple, int] = {start: 0}
        self.states: list[tuple] = [start]
        self.moves: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None if the merges never make it."""
        if token not in self.made_of:
            parts = [token[k : k + 1] for k in range(len(token))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, len(self.ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= self.ranks[token]:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.made_of[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.made_of[token]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the merges leave these two tokens, read together, as they are.

        Goes back in time from both tokens: a merge across the border may not come
        before the merges that made the parts beside it. Among equal ranks the
        leftmost merge comes first.
        """
        known = self.adjacent.get((left, right))
        if known is not None:
            return known
        if (len(right) > 1 and self._halves(right) is None) or (len(left) > 1 and self._halves(left) is None):
            apart = False
        else:
            apart, a, b, before = True, left, right, len(self.ranks)
            while left:
                if self.ranks.get(a + b, before) < before:
                    apart = False
                    break
                made_a, made_b = (self.ranks[t] if len(t) > 1 else -1 for t in (a, b))
                if made_a == made_b == -1:
                    break
                if made_a > made_b:
                    before, a = made_a, self._halves(a)[1]
                else:
                    before, b = made_b + 1, self._halves(b)[0]
        self.adjacent[left, right] = apart
        return apart

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Make the transition from a state by a byte, with the tokens that it settles."""
        places, next_byte, whole = [], bytes((byte,)), None
        for since, path in self.states[state]:
            since += next_byte
            if since in self.starts:
                places.append((since, path))
            if whole is None and since in self.ranks and self._stay_apart(path[-1], since):
                whole = (*path, since)
        if whole is not None:
            places.append((b"", whole))
        # What the tokens up to all places have in common can't change any more.
        paths = [path for _, path in places]
        settled = 1
        while all(len(p) > settled and p[settled] == paths[0][settled] for p in paths):
            settled += 1
        emitted = tuple(self.ranks[t] for t in paths[0][1:settled])
        if settled > 1:
            places = [(since, path[settled - 1 :]) for since, path in places]
        key = tuple(places)
        if (number := self.numbers.setdefault(key, len(self.states))) == len(self.states):
            self.states.append(key)
            self.moves.append({})
        move = self.moves[state][byte] = number, emitted
        return move

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        if len(self.states) > MAX_STATES:
            self._clear()
        state, ids = 0, []
        for byte in piece[:-1]:
            state, settled = self.moves[state].get(byte) or self._move(state, byte)
            if settled:
                ids += settled
        for since, path in self.states[state]:
            since += piece[-1:]
            if since in self.ranks and self._stay_apart(path[-1], since):
                return ids + [self.ranks[t] for t in (*path[1:], since)]
        raise ValueError(f"the merges can't encode {piece!r}")

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        gc.disable()  # new states are many small tuples, none of them in cycles
        try:
            encoded = [self.encode(w) for w in words]
        finally:
            gc.enable()
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter((k for ids in encoded for k in ids), np.uint32, counts.sum()), counts


class StreamDecoder:
    """Turns ids into text as they arrive, holding back the bytes of an unfinished character."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], final: bool = False) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), final)


@functools.cache
def codec(path: str) -> tuple[ColumnEncoder, dict[int, bytes]]:
    """Encoder and token bytes for a rank file, one per Python worker."""
    ranks = read_ranks(path)
    return ColumnEncoder(MergeTransducer(ranks).encode_words), {rank: token for token, rank in ranks.items()}


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every text: doc_id, ids. Null and empty texts have none; every row is kept."""

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = codec(ranks)[0].encode(rows.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], names=["doc_id", "ids"])

    return map_batches(id_and_text(docs, id_col, text_col), run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: str, chunk: int = 65536) -> DataFrame:
    """The texts of ``encoded`` (doc_id, ids): doc_id, text. Null ids count as none."""

    def run(batches):
        tokens = codec(ranks)[1]
        for batch in batches:
            texts = []
            for ids in batch.column("ids"):
                ids, stream = ids.values.to_pylist() if ids.is_valid else [], StreamDecoder(tokens)
                texts.append("".join(stream.feed(ids[k : k + chunk]) for k in range(0, len(ids), chunk)) + stream.feed([], True))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def round_trip(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text in one pass: token count, and digests of the ids and of the decoded bytes."""

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        encoder, tokens = codec(ranks)
        ids, bounds = encoder.encode(rows.column("text"))
        raw, bounds = memoryview(ids.astype("<u4")).cast("B"), bounds.tolist()
        digests, decoded = [], []
        for a, b in zip(bounds, bounds[1:]):
            digests.append(hashlib.sha256(raw[4 * a : 4 * b]).hexdigest())
            decoded.append(hashlib.sha256(StreamDecoder(tokens).feed(ids[a:b].tolist(), True).encode()).hexdigest())
        return record(schema, rows.column("doc_id"), np.diff(bounds), digests, decoded)

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    return map_batches(id_and_text(docs, id_col, text_col), run, ROUND_TRIP)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by the merge ranks, decode them again, and return counts and digests."""
    return round_trip(load(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
