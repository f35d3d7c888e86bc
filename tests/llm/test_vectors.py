"""Near-duplicate vectors against all pairs, with odd vectors among them."""

from __future__ import annotations

import numpy as np
import pytest

from loanscore.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def table(spark, seed=1, count=500):
    """Random vectors, groups of near copies, exact copies, and rows that can't link."""
    r = np.random.default_rng(seed)
    rows = [r.normal(size=16) for _ in range(count // 2)]
    while len(rows) < count:
        rows.append(rows[r.integers(0, 40)] + r.normal(size=16) * r.choice([0, 0.05, 0.2, 0.3]))
    rows = [v.astype(np.float32).tolist() for v in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] + [1.0] * 14, [float("inf")] * 16, [1.0] * 3, rows[0], rows[0]]
    return spark.createDataFrame([(k, v, None) for k, v in enumerate(rows + odd)], SCHEMA).repartition(3), rows


@pytest.mark.parametrize("blocks", [4000, 60])
def test_links_equal_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(vectors, "TASK_VECTORS", blocks)
    monkeypatch.setattr(vectors, "SHARD_VECTORS", 100)
    df, rows = table(spark)
    unit = vectors.unit_rows(rows + [rows[0], rows[0]])
    similar = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(df).collect()}
    ids = [*range(len(rows)), len(rows) + 7, len(rows) + 8]
    assert len(got) == df.count()
    counted = sum(got[k].n_links for k in ids)
    assert 0.97 * (similar.sum() - len(ids)) <= counted <= similar.sum() - len(ids)
    for k, near in zip(ids, similar):
        assert got[k].n_links <= near.sum() - 1 and got[k].kept == (got[k].component_id == k)
    for k in range(len(rows), len(rows) + 7):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True)
    assert got[len(rows) + 8].component_id == got[0].component_id


@pytest.mark.parametrize("size, blocks", [(300, 4000), (1500, 4000), (1500, 500)])
def test_large_groups_of_near_copies_stay_whole(spark, monkeypatch, size, blocks):
    monkeypatch.setattr(vectors, "TASK_VECTORS", blocks)
    monkeypatch.setattr(vectors, "SHARD_VECTORS", 100)
    r = np.random.default_rng(7)
    rows = np.r_[r.normal(size=64) + 0.16 * r.normal(size=(size, 64)), r.normal(size=(1000, 64))].astype(np.float32)
    df = spark.createDataFrame([(k, v.tolist(), None) for k, v in enumerate(rows)], SCHEMA).repartition(3)
    unit = vectors.unit_rows(rows)
    exact = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = sorted(vectors.near_duplicate_vectors(df).collect())
    assert [g.n_links for g in got] == exact.tolist()
    assert [g.component_id for g in got] == [0] * size + list(range(size, len(rows)))


def test_vectors_of_each_length_link_among_themselves(spark, monkeypatch):
    """Few centres, so that offsets divide the clusters further; rarer and longer vectors link, too."""
    monkeypatch.setattr(vectors, "MAX_CENTRES", 4)
    monkeypatch.setattr(vectors, "SHARD_VECTORS", 50)
    monkeypatch.setattr(vectors, "WIDTH", 24)
    r, rows = np.random.default_rng(3), []
    for size, count in ((16, 600), (24, 60), (40, 60)):
        firsts = r.normal(size=(count, size))
        rows += [v for first in firsts for v in (first, first + 0.1 * r.normal(size=size))]
    df = spark.createDataFrame([(k, v.tolist(), None) for k, v in enumerate(rows)], SCHEMA).repartition(3)
    got = vectors.near_duplicate_vectors(df)
    assert vectors.recall(df, got, share=1) >= 0.9
    linked = {r.vec_id: r.component_id for r in got.collect() if r.n_links}
    for low, high in ((0, 1200), (1200, 1320), (1320, 1440)):
        some = [k for k in range(low, high) if k in linked]
        assert len(some) >= 0.9 * (high - low) and all(low <= linked[k] < high for k in some)


def test_recall_is_measured_against_all_vectors(spark):
    df, rows = table(spark)
    df = df.where(f"vec_id < {len(rows)}")
    assert vectors.recall(df, vectors.near_duplicate_vectors(df)) >= 0.9


def test_empty_table(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
