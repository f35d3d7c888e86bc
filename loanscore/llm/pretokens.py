"""Byte-level BPE over whole Arrow text columns: vectorised splitting and encoding of each distinct word once."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

LETTER, NUMBER, OTHER, SPACE = 1, 2, 3, 4
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WORD_BYTES = 200  # what an encoder keeps for a known word, beside its own bytes


@functools.cache
def kinds() -> np.ndarray:
    """The kind of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        major = unicodedata.category(chr(point))[0]
        if major in "LN":
            table[point] = LETTER if major == "L" else NUMBER
    table[WHITE_SPACE] = SPACE
    return table


def word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Byte offsets at which the pieces of the split pattern begin.

    ``data`` is the UTF-8 of texts that begin at ``text_starts``. The pattern is
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``:
    runs of one kind, with a single space joined to the run after it.
    """
    at = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(at):
        return at
    byte = data[at]
    kind = kinds()[byte]
    for low, high, mask, more in ((0xC0, 0xE0, 0x1F, 1), (0xE0, 0xF0, 0x0F, 2), (0xF0, 0x100, 0x07, 3)):
        wide = np.flatnonzero((byte >= low) & (byte < high))
        point = (byte[wide] & mask).astype(np.int64)
        for k in range(1, more + 1):
            point = point << 6 | data[np.minimum(at[wide] + k, len(data) - 1)] & 0x3F
        kind[wide] = kinds()[np.minimum(point, 0x10FFFF)]
    first = np.zeros(len(at) + 4, bool)
    first[np.searchsorted(at, text_starts[text_starts < len(data)])] = True
    first[0] = first[len(at):] = True
    space = kind == SPACE
    before = np.r_[False, space[:-1]]
    word_follows = np.r_[~space[1:], False] & ~first[1 : len(at) + 1]
    start = np.where(space, ~before | word_follows, np.where(before, np.r_[0, byte[:-1]] != 32, np.r_[0, kind[:-1]] != kind))
    start |= first[: len(at)]
    padded = np.r_[byte, np.zeros(4, np.uint8)]
    quote = np.flatnonzero((byte == ord("'")) & start)
    quote = quote[~first[quote + 1]]
    one, two = padded[quote + 1], padded[quote + 2]
    short = quote[np.isin(one, list(b"stmd"))]
    long = quote[((two == ord("e")) & np.isin(one, list(b"rv")) | (one == ord("l")) & (two == ord("l"))) & ~first[quote + 2]]
    start = np.r_[start, np.zeros(4, bool)]
    start[short + 1] = start[long + 1] = False
    start[short + 2] = start[long + 3] = True
    return at[start[: len(at)]]


class ColumnEncoder:
    """Encodes text columns, calling ``encode_words`` once for each distinct piece and keeping its ids.

    ``encode_words`` takes a list of UTF-8 pieces and returns all their ids in
    order and the number of ids of each. Known words are forgotten when they take more than ``max_bytes``.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], max_bytes: int = 200 << 20):
        self.encode_words, self.max_bytes = encode_words, max_bytes
        self._clear()

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.held = 0
        self.ids, self.counts, self.begins = np.zeros(0, np.uint32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the bounds of each text within them (one more than texts)."""
        texts = texts.cast(pa.string()).fill_null("")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        starts = word_starts(data, offsets[:-1])
        bounds = pa.py_buffer(np.r_[starts, len(data)].astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        known = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        found = words.indices.to_numpy()
        counts = self.counts[known][found]
        ends = np.cumsum(counts, dtype=np.int32)
        from_ = self.begins[known][found]
        ids = self.ids[np.repeat(from_ - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]
        return ids, np.r_[0, ends][np.searchsorted(starts, offsets)]

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        if self.held > self.max_bytes:
            self._clear()
        if new := [w for w in words if w not in self.known]:
            ids, counts = self.encode_words(new)
            self.held += sum(map(len, new)) + WORD_BYTES * len(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.begins = np.r_[self.begins, len(self.ids) + np.cumsum(counts) - counts].astype(np.int32)
            self.ids, self.counts = np.r_[self.ids, ids.astype(np.uint32)], np.r_[self.counts, counts].astype(np.int32)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


@functools.cache
def library_encoder(path: str, max_bytes: int = 200 << 20) -> ColumnEncoder:
    """Encoder with the ``tokenizers`` vocabulary file at ``path``, one per Python worker.

    Special tokens' strings in a text are ordinary text.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Its pieces are already split.
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    # Vocabulary strings have one character for each byte of their token.
    length = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, k in tokenizer.get_vocab().items():
        length[k] = len(token)

    def encode_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [w.decode("utf-8", "replace") for w in words]
        (out,) = tokenizer.encode_batch_fast([pieces], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(out.ids, np.uint32)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        return ids, np.diff(np.searchsorted(np.cumsum(length[ids]), ends) + 1, prepend=0)

    return ColumnEncoder(encode_words, max_bytes)
