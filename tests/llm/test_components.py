"""Connected components against a plain search, on chains, hubs and random links."""

from __future__ import annotations

import random

from loanscore.llm.shared import components


def searched(edges):
    """The smallest node that each linked node leads to."""
    root = {n: n for edge in edges for n in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {n: low for n, low in root.items()}


def test_components_equal_a_search(spark):
    r = random.Random(3)
    chain = [(k, k + 1) for k in range(100, 120)]
    hub = [(500, k) for k in range(480, 530)]
    loose = [(r.randrange(1000, 1200), r.randrange(1000, 1200)) for _ in range(90)]
    edges = chain + hub + loose + [(7, 7), (9, 8), (8, 9)]
    got = {row.node: row.component for row in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: low for n, low in searched([e for e in edges if e[0] != e[1]]).items() if n in linked}


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
