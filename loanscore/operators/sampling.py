"""Reproducible splits, folds and shards from a hash of the key.

A row's part depends only on its key and the seed, never on row order, repeats
or partitioning, and adding rows never moves existing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "SK_ID_CURR"

# The job's split seed and training share, the folds' count, and the feed's slices.
SPLIT_SEED = 1234
TRAIN_SHARE = 0.7
N_FOLDS = 3
SLICE_SEED = 123
N_SLICES = 1000


def key_bucket(key: str | Column, seed: int, n: int, salt: str = "") -> Column:
    """Bucket ``0..n-1`` of a key: a 64-bit xxHash of (seed, salt, key) modulo ``n``."""
    col = F.col(key) if isinstance(key, str) else key
    parts = [F.lit(seed)] + ([F.lit(salt)] if salt else []) + [col]
    return F.pmod(F.xxhash64(*parts), F.lit(n)).cast("int")


def split_column(key: str = KEY, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """'train' or 'holdout' for a key."""
    return F.when(key_bucket(key, seed, 10_000) < int(round(train_share * 10_000)), F.lit("train")).otherwise(F.lit("holdout"))


def train_test_split(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """One row per distinct key with its split."""
    return df.select(key).distinct().select(key, split_column(key, seed, train_share).alias("split"))


def fold_column(key: str = KEY, seed: int = SPLIT_SEED, n_folds: int = N_FOLDS) -> Column:
    """Cross-validation fold ``0..n_folds-1`` of a key, independent of its split bucket."""
    return key_bucket(key, seed, n_folds, salt="fold")


def cv_fold_assign(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED, n_folds: int = N_FOLDS) -> DataFrame:
    """One row per distinct training key with its fold."""
    keys = df.select(key).distinct().where(split_column(key, seed) == "train")
    return keys.select(key, fold_column(key, seed, n_folds).alias("fold"))


def shard_assign(df: DataFrame, key: str, n: int = N_SLICES, seed: int = SLICE_SEED, name: str = "slice") -> DataFrame:
    """Add a shard number ``0..n-1`` from the key, for equal, disjoint parts."""
    return df.withColumn(name, key_bucket(key, seed, n))
