"""Encoding by fragments against the tokenizers library, special tokens included."""

from __future__ import annotations

import functools
import hashlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanscore.llm import boundaries
from tests.llm.conftest import rows

PARTS = st.sampled_from(["'s", "'re", "'", " ", "  ", "\n", "\xa0", "a", "ing", "the", "x9", "é", "漢", "😀", "=", "--", ".", "\x1c", "<|endoftext|>", "<|end", "oftext|>"])
TEXTS = st.lists(st.one_of(st.none(), st.lists(PARTS, max_size=12).map("".join), st.text(max_size=30)), max_size=8)


@functools.cache
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_ids_and_texts_equal_the_library(vocabulary, texts):
    path = vocabulary("byte_bpe_50k.json")
    codec, exact = boundaries.codec(path), library(path)
    ids, bounds = codec.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        expected = exact.encode(text or "", add_special_tokens=False).ids
        assert ids[a:b].tolist() == expected
        assert codec.decode(ids[a:b]) == exact.decode(expected, skip_special_tokens=False) == (text or "")


def test_no_token_reaches_across_a_cut(vocabulary):
    codec = boundaries.codec(vocabulary("byte_bpe_50k.json"))
    text = "漢字 jqxz ÿþ".encode() * 3
    data = np.frombuffer(text, np.uint8)
    cuts = codec.starts(data, np.array([0, len(data)]))
    pairs = {text[c - 1 : c + 1] for c in cuts[1:] if not codec.inside[int(text[c - 1]) << 8 | text[c]]}
    assert pairs and not any(pair in token for pair in pairs for token in codec.tokens.values())


def test_round_trips_of_odd_tables(odd_docs, no_docs, clashing_docs, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    for docs in (odd_docs, no_docs, clashing_docs):
        texts = [(r.doc_id, r.text or "") for r in docs.collect()]
        assert rows(boundaries.decode(boundaries.encode(docs, path), path)) == sorted(texts, key=repr)
        expected = []
        for doc_id, text in texts:
            ids = np.array(library(path).encode(text, add_special_tokens=False).ids, "<u4")
            expected.append((doc_id, len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
        assert rows(boundaries.round_trip(docs, path)) == sorted(expected, key=repr)
