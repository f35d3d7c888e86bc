"""Default rates at each score, against the definition by averages over all ranges of scores."""

from __future__ import annotations

import numpy as np
import pytest

from loanscore.operators.calibration import score_calibration

SCHEMA = "SK_ID_CURR bigint, model string, label double, probability double"


def by_definition(n_rows, n_pos):
    """For each place: the greatest over all starts of the least average over all ends."""
    n, rows, pos = len(n_rows), np.r_[0, np.cumsum(n_rows)], np.r_[0, np.cumsum(n_pos)]
    return [max(min((pos[e] - pos[b]) / (rows[e] - rows[b]) for e in range(k + 1, n + 1)) for b in range(k + 1)) for k in range(n)]


@pytest.mark.parametrize("slice_scores", [7, 1000])
def test_rates_equal_the_definition(spark, slice_scores):
    r = np.random.default_rng(5)
    rows = [(k, m, float(r.random() < p), float(p)) for m, steps in (("rf", 60), ("lr", 9)) for k, p in enumerate(r.integers(0, steps, 300) / steps)]
    rows += [(k, "good", 0.0, k / 10) for k in range(5)]
    df = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(3)
    got = sorted(score_calibration(df, slice_scores).collect())
    assert len(got) == len({(m, p) for _, m, _, p in rows})
    for model in ("rf", "lr", "good"):
        some = [g for g in got if g.model == model]
        assert [g.n_rows for g in some] == [sum(m == model and p == g.probability for _, m, _, p in rows) for g in some]
        assert sum(g.n_pos for g in some) == sum(y for _, m, y, _ in rows if m == model)
        assert [g.default_rate for g in some] == pytest.approx(by_definition([g.n_rows for g in some], [g.n_pos for g in some]))


def test_no_scores(spark):
    assert score_calibration(spark.createDataFrame([], SCHEMA)).count() == 0
