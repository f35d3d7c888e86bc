"""Periodic runs against a search of every period; all texts are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loanscore.llm import periods
from tests.llm.conftest import rows

PIECES = st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=20), st.integers(1, 60)).map(lambda p: (p[0] * 12)[: p[1]])
TEXTS = st.lists(st.lists(PIECES, max_size=6).map(lambda p: [w.encode() for piece in p for w in piece]), max_size=4)


def every_run(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_runs_equal_those_of_every_period(texts):
    assert list(periods.runs_of(texts)) == [every_run(t) for t in texts]


def test_long_periods_are_found_with_large_blocks():
    words = [str(k).encode() for k in range(5000)]
    assert list(periods.runs_of([words * 3 + words[:7], [b"x"] * 100_000])) == [[(0, 15_007, 5000)], [(0, 100_000, 1)]]


def test_differences_are_exact():
    random = np.random.default_rng(0)
    blocks, windows = random.integers(0, 10_000, (4, 16)), random.integers(0, 10_000, (4, 32))
    expected = [[((b - w[s : s + 16]) ** 2).sum() for s in range(16)] for b, w in zip(blocks, windows)]
    assert periods.differences(blocks, windows).tolist() == np.array(expected).tolist()


def test_report_of_each_document(spark, odd_docs, no_docs, clashing_docs):
    for docs in (odd_docs, no_docs, clashing_docs):
        expected = []
        for doc in docs.collect():
            words = (doc.text or "").encode().split()
            runs = every_run(words)
            best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
            kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in runs)]
            listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
            expected.append((doc.doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                             hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(kept)).hexdigest()))
        assert rows(periods.run_report(periods.periodic_runs(docs))) == sorted(expected, key=repr)
