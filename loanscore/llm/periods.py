"""Runs of words that repeat with a period, found by convolving blocks with what follows them.

A run is a stretch of consecutive words with smallest period q that no neighbouring word
extends, at least MIN_LENGTH words long and MIN_PERIODS periods. For each power of two B,
a run with B <= q < 2B holds a whole block of B words and its copy q words later. The sums
of squared differences between a block and all such places come from one exact integer
convolution; where the sum is 0 the distance is tried as a period.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscore.llm.shared import id_and_text, map_batches

MIN_LENGTH, MIN_PERIODS, SMALLEST_BLOCK = 24, 3, 8
PRIME, GENERATOR = 15 * 2**27 + 1, 31  # products of two residues fit 64 bits; transforms of up to 2^27 numbers
CHUNK = 1 << 20  # numbers transformed at a time
SLICE_BYTES = 1 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _residue(values: np.ndarray) -> np.ndarray:
    return values - values // PRIME * PRIME


@functools.lru_cache(64)
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first size/2 powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.int64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, _residue(powers * pow(root, len(powers), PRIME))])
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row modulo PRIME; the row length is a power of two."""
    count, size = rows.shape
    powers, half, step = _powers(size, inverse), size // 2, 1
    while half:
        pairs = rows.reshape(count, 2, half, step)
        low, high = pairs[:, 0], pairs[:, 1]
        rows = np.stack([_residue(low + high), _residue((low - high + PRIME) * powers[:: step][:, None])], axis=2)
        half, step = half // 2, step * 2
    rows = rows.reshape(count, size)
    return _residue(rows * pow(size, -1, PRIME)) if inverse else rows


def differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences of each block and its window at the first B shifts, B being the block length.

    Windows are 2B long. The sums are exact if they are below PRIME.
    """
    size = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, :size] = blocks[:, ::-1]
    product = transform(_residue(transform(turned) * transform(windows)), inverse=True)[:, size - 1 : 2 * size - 1]
    squares = np.cumsum(np.pad(windows * windows, ((0, 0), (1, 0))), axis=1)
    own = (blocks * blocks).sum(axis=1, keepdims=True)
    return _residue(own + squares[:, size:-1] - squares[:, :size] + 2 * (PRIME - product))


class Runs:
    """The runs of a sequence of words given as numbers, found with growing blocks."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.found: dict[tuple[int, int], int] = {}  # (start, end): period
        order = np.argsort(words, kind="stable")
        gap = np.full(len(words), len(words), np.int64)  # how far away a word comes next
        same = words[order[1:]] == words[order[:-1]]
        gap[order[:-1][same]] = np.diff(order)[same]
        self.gap = gap

    def search(self, longest: int) -> list[tuple[int, int, int]]:
        """(start, length, period) of all runs, by start and then period, none being over ``longest``."""
        size, widest = SMALLEST_BLOCK, self.gap
        widest = widest[: len(widest) // size * size].reshape(-1, size).max(axis=1)
        for first in (0, size):
            self._try(size, first, np.flatnonzero(widest < 2 * size) * size)
        while MIN_PERIODS * (size := 2 * size) <= longest:
            widest = widest[: len(widest) // 2 * 2].reshape(-1, 2).max(axis=1)
            # Every word of a run comes again within a period.
            self._try(size, size, np.flatnonzero(widest < 2 * size) * size)
        return sorted((start, end - start, period) for (start, end), period in self.found.items())

    def _inside(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether a stretch lies in one run found so far."""
        if not self.found:
            return np.zeros(len(begin), bool)
        runs = np.array(sorted(self.found))
        reach = np.maximum.accumulate(runs[:, 1])
        at = np.searchsorted(runs[:, 0], begin, "right") - 1
        return (at >= 0) & (reach[at] >= end)

    def _try(self, size: int, first: int, begin: np.ndarray) -> None:
        """Find the runs with a period from ``first`` to first + size - 1 that hold one of the blocks at ``begin``."""
        # A stretch as long as two periods together that has both has a smaller one too, so
        # blocks deep in runs of smaller periods tell nothing new, and neither do such places.
        begin = begin[~self._inside(begin, begin + first + 2 * size)] if first else begin
        periods = [np.zeros(0, np.int64)]
        for part in np.array_split(begin, max(1, len(begin) * 2 * size // CHUNK)):
            if len(part):
                at, shift = np.nonzero(differences(*self._numbers(part, size, first)) == 0)
                distance = shift + first
                new = (distance > 0) & ~(self._inside(part[at], part[at] + size + distance) & (first > 0))
                periods.append(np.unique(distance[new]))
        for period in np.unique(np.concatenate(periods)).tolist():
            self._extend(period)

    def _numbers(self, begin: np.ndarray, size: int, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Blocks and windows as numbers so small that no sum of squared differences reaches PRIME."""
        limit = math.isqrt((PRIME - 1) // size)
        places = begin[:, None] + np.arange(3 * size if first else 2 * size)
        words = self.words[np.minimum(places, len(self.words) - 1)]
        codes = (words * 0x9E3779B1 >> 7) % limit
        return codes[:, :size], codes[:, first : first + 2 * size]

    def _extend(self, period: int) -> None:
        """Record the stretches with this period that are long enough, unless a smaller period is known for them."""
        same = np.zeros(len(self.words) - period + 2, bool)
        same[1:-1] = self.words[period:] == self.words[:-period]
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= max(MIN_LENGTH, MIN_PERIODS * period)
        for stretch in zip(starts[long].tolist(), ends[long].tolist()):
            self.found.setdefault(stretch, period)


def runs_of(texts: list[list[bytes]]) -> Iterator[list[tuple[int, int, int]]]:
    """The runs of each text, a list of words. All texts are searched as one sequence with unique words between them."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(lengths + 1) - lengths - 1
    words = np.empty(int((lengths + 1).sum()), np.int64)
    divider = np.zeros(len(words), bool)
    divider[first + lengths] = True
    coded = pa.array([w for words_ in texts for w in words_], pa.binary()).dictionary_encode()
    words[~divider] = coded.indices.to_numpy()
    words[divider] = len(coded.dictionary) + np.arange(len(texts))
    found = Runs(words).search(int(lengths.max(initial=0))) if len(words) >= MIN_LENGTH else []
    own = np.searchsorted(first, [start for start, *_ in found], "right") - 1
    bounds = np.searchsorted(own, np.arange(len(texts) + 1))
    for begin, a, b in zip(first.tolist(), bounds, bounds[1:]):
        yield [(start - begin, length, period) for start, length, period in found[a:b]]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, of each run only the first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text and the text without their repetitions: doc_id, runs, collapsed.

    Words are what ASCII white space parts. One row per input row; a null or empty text has no
    runs and collapses to an empty one. Runs are ordered by start and then period.
    """

    def find(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t.split() for t in rows.column("text").cast(pa.binary()).to_pylist()]
        runs = list(runs_of(texts))
        structs = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        collapsed = pa.array(map(collapse, texts, runs), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(structs, kind), collapsed], names=["doc_id", "runs", "collapsed"])

    return map_batches(id_and_text(docs, id_col, text_col), find, f"doc_id bigint, runs {RUNS}, collapsed string", max_bytes=SLICE_BYTES)


def most_repeated(runs: Column) -> Column:
    """Of ordered runs the one with most periods, the first of equal ones; null without any."""
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    return F.reduce(runs, F.get(runs, F.lit(0)), more)


def run_report(found: DataFrame) -> DataFrame:
    """One row per row of ``periodic_runs``: number of runs, the most repeated one, digests of all runs and of the collapsed text."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    best = found.withColumn("best", most_repeated(F.col("runs")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
