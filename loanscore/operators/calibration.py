"""Calibration: from a model's scores to the default rates observed at them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscore.operators.ordering import running_total

SLICE_SCORES = 1_000_000  # distinct scores of a model that one task pools


def pool_starts(n_rows, n_pos) -> list[int]:
    """Where each pool begins when neighbours are pooled until the share of positives rises from pool to pool."""
    pools: list[tuple[int, int, int]] = []
    for start, (rows, pos) in enumerate(zip(map(int, n_rows), map(int, n_pos))):
        while pools and pools[-1][2] * rows >= pos * pools[-1][1]:
            start, rows, pos = pools[-1][0], pools[-1][1] + rows, pools[-1][2] + pos
            pools.pop()
        pools.append((start, rows, pos))
    return [start for start, _, _ in pools]


def score_calibration(scores: DataFrame, slice_scores: int = SLICE_SCORES) -> DataFrame:
    """The default rate at each probability of each model: never falling, with the least squared error.

    Identical rows count once. Scores are first counted, then pooled in slices of
    neighbouring ones. Only the pools, far fewer than the scores, meet per model to be
    pooled across slices; pooling in two steps gives the same rates as in one.
    """
    counts = scores.distinct().groupBy("model", "probability").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1).alias("n_pos"), F.lit(1).cast("bigint").alias("one"))
    slices = running_total(counts, "probability", ["one"], ["model"]).select(
        "model", "probability", "n_rows", "n_pos", F.floor(F.col("one_before") / slice_scores).alias("slice"))

    def within_slice(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("probability", ignore_index=True)
        first = rows["probability"].iloc[pool_starts(rows["n_rows"], rows["n_pos"])]
        return rows.assign(pool=first.reindex(rows.index).ffill()).drop(columns="slice")

    def across_slices(pools: pd.DataFrame) -> pd.DataFrame:
        pools = pools.sort_values("pool", ignore_index=True)
        whole = pools.index.isin(pool_starts(pools["n_rows"], pools["n_pos"])).cumsum()
        sums = pools[["n_rows", "n_pos"]].groupby(whole).transform("sum")
        return pools[["model", "pool"]].assign(default_rate=sums["n_pos"] / sums["n_rows"])

    pooled = slices.groupBy("model", "slice").applyInPandas(
        within_slice, "model string, probability double, n_rows bigint, n_pos bigint, pool double")
    rates = pooled.groupBy("model", "pool").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_pos").alias("n_pos")).groupBy("model").applyInPandas(
        across_slices, "model string, pool double, default_rate double")
    return pooled.join(rates, ["model", "pool"]).select("model", "probability", "n_rows", "n_pos", "default_rate")
