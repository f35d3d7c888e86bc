"""Token operators against the tokenizer libraries: same ids, exact round trips, full sequences."""

from __future__ import annotations

import functools
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanscore.llm import packing, transducer, wavelet
from loanscore.llm.pretokens import library_encoder
from loanscore.llm.shared import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = st.sampled_from(["'s", "'re", "'ll", "'", " ", "  ", "\n", "\t", "\xa0", "a", "ing", "the", "x9", "é", "漢", "😀", "=", "--", ".", "\x1c"])
TEXTS = st.lists(st.lists(PARTS, max_size=12).map("".join), max_size=8)


@functools.cache
def library(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_column_encoding_equals_the_library(vocabulary, texts):
    path = vocabulary("byte_bpe_50k.json")
    ids, bounds = library_encoder(path).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library(path)(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_transducer_equals_the_library(vocabulary, texts):
    import tiktoken

    path = vocabulary("byte_bpe_50k.tiktoken")
    exact = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=transducer.read_ranks(path), special_tokens={})
    encoder, tokens = transducer.codec(path)
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == exact.encode_ordinary(text)
        stream = transducer.StreamDecoder(tokens)
        assert "".join(stream.feed([k]) for k in ids[a:b].tolist()) + stream.feed([], True) == text


def test_encode_and_decode_give_back_every_text(odd_docs, no_docs, clashing_docs, vocabulary):
    path = vocabulary("byte_bpe_50k.tiktoken")
    for docs in (odd_docs, no_docs, clashing_docs):
        back = transducer.decode(transducer.encode(docs, path), path)
        assert sorted(map(tuple, back.collect())) == sorted((r.doc_id, r.text or "") for r in docs.collect())
        assert transducer.round_trip(docs, path).where("decoded_sha256 is null").count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=70))
def test_wavelet_matrix_answers_like_a_list(ids):
    matrix = wavelet.WaveletMatrix.build(np.array(ids, np.uint32))
    assert matrix.restore().tolist() == ids == [matrix.access(k) for k in range(len(ids))]
    for value in {*ids[:5], 41, 99}:
        places = [k for k, x in enumerate(ids) if x == value]
        assert [matrix.select(value, k) for k in range(matrix.count(value))] == places
        assert matrix.count(value, 3, max(3, len(ids) - 2)) == sum(3 <= p < len(ids) - 2 for p in places)


def test_shards_keep_all_ids_in_order(spark, odd_docs, no_docs, clashing_docs, vocabulary, tmp_path):
    path = vocabulary("byte_bpe_50k.json")
    encode = library(path)
    for n, docs in enumerate((odd_docs, no_docs, clashing_docs)):
        wavelet.write_token_shards(docs, f"{tmp_path}/{n}", path, shard_bytes=30_000)
        got = sorted(map(tuple, wavelet.read_token_counts(spark, f"{tmp_path}/{n}").collect()), key=lambda r: r[:2])
        start, expected = 0, []
        for row in sorted(docs.collect(), key=lambda r: r.doc_id):
            ids = np.array(encode(row.text) + [0], "<u4")
            expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
        assert got == expected


@pytest.mark.parametrize("capacity", [packing.Capacity(100), packing.Capacity(100, pieces=3, attention=4000)])
def test_sequences_keep_every_capacity(odd_docs, no_docs, clashing_docs, vocabulary, capacity):
    path = vocabulary("byte_bpe_50k.json")
    if capacity.attention:
        capacity = packing.Capacity(60, capacity.pieces, capacity.attention)
    for docs in (odd_docs, no_docs, clashing_docs):
        sequences, lengths = defaultdict(list), defaultdict(int)
        for r in packing.packed_documents(docs, path, capacity).collect():
            sequences[r.sequence_id].append((r.offset, r.length))
            lengths[r.doc_id] += r.length
        copies = defaultdict(int)
        for r in docs.collect():
            copies[r.doc_id] += len(library(path)(r.text)) + 1
        assert lengths == copies
        for pieces in sequences.values():
            ends = [0]
            for offset, length in sorted(pieces):
                assert offset == ends[-1]
                ends.append(offset + length)
            assert ends[-1] <= capacity.tokens and len(pieces) <= capacity.vector()[1]
            assert sum(n * n for _, n in pieces) <= capacity.vector()[2]


def test_best_fit_wastes_little():
    lengths = np.sort(np.random.default_rng(1).integers(5, 900, 4000))[::-1]
    bins, _ = packing.best_fit(lengths, packing.Capacity(2048))
    assert bins.max() + 1 <= 1.005 * lengths.sum() / 2048 + 1


def test_vocabulary_folder_is_read_from_the_environment(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/some/where")
    assert tokenizer_file("x") == "/some/where/x"
