"""The shared working folder: taken from the session, one fresh folder per run."""

from __future__ import annotations

from loanscore.session import checkpoint_root, fresh_dir


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()


def test_fresh_dirs_are_new_and_under_the_root(spark):
    a, b = fresh_dir(spark, "store"), fresh_dir(spark, "store")
    root = checkpoint_root(spark)
    assert a != b and a.startswith(root) and b.startswith(root)
    assert "/loanscore/store-" in a
