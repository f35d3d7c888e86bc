"""The Jaccard join against all pairs of real n-gram sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from loanscore.llm import jaccard
from tests.llm.conftest import SCHEMA, rows


def real_set(text, words):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(parts[k : k + words]) for k in range(max(1, len(parts) - words + 1))} if parts else set()


def all_pairs(texts, like):
    """Smallest id reachable by links, comparing every two texts."""
    sets, label = {k: real_set(t, like.words) for k, t in texts}, {k: k for k, _ in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return sorted([(k, len(sets[k]), label[k]) for k in sets], key=repr)


def edited_copies(seed, count=160):
    """Made-up texts and copies of them with a few words changed, at all similarities around the limits."""
    r = random.Random(seed)
    texts = []
    for _ in range(count):
        if texts and r.random() < 0.75:
            parts = r.choice(texts[-12:]).split()
            for _ in range(r.randint(0, 1 + len(parts) // 25)):
                parts[r.randrange(len(parts))] = f"new{r.randrange(50)}"
        else:
            parts = [f"w{r.randrange(60)}" for _ in range(r.choice([1, 2, 3, 5, 9, 40, 120, 400]))]
        texts.append(" ".join(parts))
    return list(enumerate(texts))


@pytest.mark.parametrize("like", [jaccard.Similarity(), jaccard.Similarity(3, 90)])
def test_groups_equal_all_pairs(spark, odd_docs, like, monkeypatch):
    texts = edited_copies(3) + [(1000 + r.doc_id, r.text) for r in odd_docs.collect()]
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in texts], SCHEMA).repartition(4)
    assert rows(jaccard.near_duplicates(docs, like)) == all_pairs(texts, like)
    monkeypatch.setattr(jaccard, "GROUP_SHINGLES", 300)  # groups cut into blocks
    assert rows(jaccard.near_duplicates(docs, like)) == all_pairs(texts, like)


@pytest.mark.parametrize("seed", range(6))
def test_prefix_tree_joins_all_that_link(seed):
    like = jaccard.Similarity(3, 80)
    sets = list({s.tobytes(): s for _, t in edited_copies(seed, 90) if len(s := jaccard.shingles(t, 3))}.values())
    tree = jaccard.PrefixTree([np.searchsorted(u := np.unique(np.concatenate(sets)), s) for s in sets], len(u))
    for own in sets:
        expected = [k for k, s in enumerate(sets) if 100 * len(np.intersect1d(own, s)) >= 80 * len(np.union1d(own, s))]
        assert sorted(tree.linked(np.searchsorted(u, own), like)) == expected


def test_copies_link_across_slices_behind_a_longer_text(spark):
    """A long text quotes one that many copies in its slice have, and a near copy lies in another slice."""
    like, words = jaccard.Similarity(3, 90), lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    quoted, common = words("q", 52), words("c", 148)
    texts = [(0, f"{quoted} {common}"), *((k, quoted) for k in range(1, 17)),
             *((k, f"{common} {words(f'own{k}x', 60)}") for k in range(17, 57)), (57, f"{quoted} end")]
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in texts], SCHEMA)
    docs = docs.repartitionByRange(2, "doc_id").sortWithinPartitions("doc_id")
    assert rows(jaccard.near_duplicates(docs, like)) == all_pairs(texts, like)


def test_odd_tables(no_docs, clashing_docs):
    assert jaccard.near_duplicates(no_docs).count() == 0
    assert jaccard.near_duplicates(clashing_docs).count() == clashing_docs.count()
    assert jaccard.without_near_duplicates(clashing_docs).columns == clashing_docs.columns


def test_keys_meet_only_near_copies_however_many_texts_there_are():
    """Texts that share single n-grams have no key in common that connects them, even if no n-gram counts as rare."""
    like, r = jaccard.Similarity(3, 90), random.Random(4)
    texts = [" ".join(f"w{r.randrange(30)}" for _ in range(400)) for _ in range(60)]
    sets = [jaccard.shingles(t, 3) for t in [*texts, f"{texts[0]} end"]]
    found = [jaccard.keys(s, np.full(len(s), 1000), 1200.0, like) for s in sets]
    telling = [set(k[sure].tolist()) for k, sure in found]
    assert telling[0] & telling[-1]
    assert not any(a & b for i, a in enumerate(telling[:-1]) for b in telling[:i])


def test_small_groups_share_small_tasks(spark):
    """A worker compares a bounded number of n-grams at a time, as it keeps much of the memory that this takes."""
    members = spark.range(4000).selectExpr("id AS node", "id DIV 2 AS component", "1000L AS n")
    tasks = jaccard.placed(members).selectExpr("node", "explode(tasks) AS task").groupBy("task").count()
    assert tasks.count() > 1 and tasks.agg({"count": "max"}).first()[0] <= 1000
