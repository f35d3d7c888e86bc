"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from loanscore.session import build_session

LOAN_TABLES = ("application", "prev_application", "installment", "credit_stream", "model_scores", "blend_weights", "tuning_axes")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not found")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "loanscore-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanscore-tests-"))
    yield session
    session.stop()


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOAN_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(spark_df, expected_rows, columns, keys, rel=1e-9):
    """Compare a Spark result with reference rows by columns, row count and values."""
    got_cols = spark_df.columns
    assert got_cols == list(columns), f"columns {got_cols} != {list(columns)}"
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in expected_rows]
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)}"
    idx = [list(columns).index(k) for k in keys]

    def sort_key(r):
        return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in (r[i] for i in idx))

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        for c, a, b in zip(columns, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, f"{c}: {a} != {b} in {g}"
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), f"{c}: {a} != {b} in {g}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g}"
