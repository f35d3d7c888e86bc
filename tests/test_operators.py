"""Edge cases of the operators on small frames built here, checked by hand or by brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from loanscore.operators import hashing, history, profile, reports, sampling

APP_DDL = "SK_ID_CURR bigint, TARGET int, AMT_CREDIT double, AMT_ANNUITY double"
PREV_DDL = (
    "SK_ID_PREV bigint, SK_ID_CURR bigint, AMT_ANNUITY double, AMT_APPLICATION double, AMT_CREDIT double, "
    "AMT_GOODS_PRICE double, DAYS_DECISION int, CNT_PAYMENT double"
)
INST_DDL = (
    "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, "
    "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
)


def test_sparse_columns_keep_a_ratio_equal_to_the_threshold(spark):
    rows = [(i, 0, None if i < 2 else 1.0, None if i < 3 else 1.0, None) for i in range(5)]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET int, two double, three double, AMT_CREDIT double")
    sel = profile.fit_column_selection(df, "application", 0.4)
    assert "two" in sel.kept and "three" in sel.dropped
    # AMT_CREDIT is all null but protected.
    assert "AMT_CREDIT" in sel.kept


def test_empty_table_drops_nothing(spark):
    df = spark.createDataFrame([], "SK_ID_CURR bigint, TARGET int, x double")
    decisions = profile.sparse_column_drop(profile.null_profile(df, "application")).collect()
    assert decisions and not any(r["dropped"] for r in decisions)
    assert all(r["null_ratio"] is None for r in decisions)


def test_selection_round_trip(spark, tmp_path):
    sel = profile.ColumnSelection("application", 0.4, ("SK_ID_CURR", "a"), ("b",))
    sel.save(spark, str(tmp_path / "sel"))
    assert profile.ColumnSelection.load(spark, str(tmp_path / "sel")) == sel


def test_zero_or_null_annuity_gives_null_duration_then_zero(spark):
    app = spark.createDataFrame([(1, 0, 100.0, 0.0), (2, 1, 100.0, None), (3, 0, 100.0, 20.0)], APP_DDL)
    prev = spark.createDataFrame([], PREV_DDL)
    inst = spark.createDataFrame([], INST_DDL)
    dur = {r["record_id"]: r["loan_duration"] for r in history.loan_durations(app, prev).collect()}
    assert dur == {1: None, 2: None, 3: 5.0}
    ft = {r["SK_ID_CURR"]: r for r in history.feature_table(app, prev, inst).collect()}
    assert ft[1]["LOAN_DURATION"] == 0.0 and ft[2]["AMT_ANNUITY"] == 0.0 and ft[3]["LOAN_DURATION"] == 5.0
    assert ft[2]["label"] == 1 and ft[1]["prev_avg_AMT_CREDIT"] == 0.0


def test_fill_changes_numbers_only(spark):
    df = spark.createDataFrame([(None, float("nan"), None, None)], "i int, d double, s string, label int")
    row = profile.fill_numeric_zero(df, exclude=("label",)).first()
    assert row["i"] == 0 and row["d"] == 0.0 and row["s"] is None and row["label"] is None


def test_mean_duration_is_a_mean_of_ratios(spark):
    prev = spark.createDataFrame(
        [(1, 7, 10.0, 0.0, 100.0, None, -1, 6.0), (2, 7, 50.0, 0.0, 100.0, None, -3, None), (3, 7, 0.0, 0.0, 100.0, None, -5, 12.0)],
        PREV_DDL,
    )
    row = history.prev_application_means(prev).first()
    assert row["prev_avg_LOAN_DURATION"] == pytest.approx(6.0)
    assert row["n_prev"] == 3 and row["prev_avg_CNT_PAYMENT"] == pytest.approx(9.0) and row["prev_avg_AMT_GOODS_PRICE"] is None


def test_repeated_applications_count_once(spark):
    app = spark.createDataFrame([(1, 0, 10.0, 1.0), (1, 0, 10.0, 1.0), (2, 1, 20.0, 2.0)], APP_DDL)
    prev = spark.createDataFrame([], PREV_DDL)
    inst = spark.createDataFrame([], INST_DDL)
    assert history.feature_table(app, prev, inst).count() == 2
    shape = profile.table_shape(app, "application").first()
    assert (shape["n_rows"], shape["n_distinct_rows"], shape["n_columns"]) == (3, 2, 4)


def test_label_index_puts_the_frequent_label_first(spark):
    app = spark.createDataFrame([(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0), (3, 0, 1.0, 1.0)], APP_DDL)
    idx = {r["label"]: (r["n"], r["label_index"]) for r in reports.label_index(app).collect()}
    assert idx == {"1": (2, 0.0), "0": (1, 1.0)}


def test_known_token_buckets():
    assert hashing.bucket_of("AMT_CREDIT", 1000) == 492
    assert hashing.bucket_of("CODE_GENDER=M", 1000) == 40


def test_hashed_entries_match_the_feature_hasher(spark):
    from pyspark.ml.feature import FeatureHasher

    rnd = random.Random(7)
    cols = [f"c{i}" for i in range(12)]
    rows = [(k, *[None if rnd.random() < 0.2 else float(rnd.randint(-3, 3)) for _ in cols]) for k in range(40)]
    df = spark.createDataFrame(rows, "k bigint, " + ", ".join(f"{c} double" for c in cols))
    mine = {(r["k"], r["bucket"]): r["value"] for r in hashing.hashed_entries(df, "k", cols, 8).collect()}
    hashed = FeatureHasher(inputCols=cols, outputCol="f", numFeatures=8).transform(df)
    theirs = {}
    for r in hashed.select("k", "f").collect():
        for i, v in zip(r["f"].indices, r["f"].values):
            if v != 0:
                theirs[(r["k"], int(i))] = float(v)
    assert mine == theirs


def test_bucket_tokens_count_collisions(spark):
    tokens = spark.createDataFrame([("a",), ("b",), ("c",), ("a",)], "token string")
    got = {r["token"]: (r["bucket"], r["n_sharing"]) for r in hashing.bucket_tokens(tokens, 2).collect()}
    assert set(got) == {"a", "b", "c"}
    for t, (b, n) in got.items():
        assert b == hashing.bucket_of(t, 2)
        assert n == sum(1 for x in got.values() if x[0] == b)


def test_split_ignores_partitioning_and_new_rows(spark):
    base = spark.createDataFrame([(i,) for i in range(500)], "SK_ID_CURR bigint")
    one = {r[0]: r[1] for r in sampling.train_test_split(base.coalesce(1)).collect()}
    four = {r[0]: r[1] for r in sampling.train_test_split(base.repartition(4)).collect()}
    more = {r[0]: r[1] for r in sampling.train_test_split(base.union(spark.range(500, 900).toDF("SK_ID_CURR"))).collect()}
    assert one == four and all(more[k] == v for k, v in one.items())
    assert 0.2 < sum(v == "holdout" for v in one.values()) / 500 < 0.4
    folds = sampling.cv_fold_assign(base).collect()
    assert {r["SK_ID_CURR"] for r in folds} == {k for k, v in one.items() if v == "train"}
    assert {r["fold"] for r in folds} == {0, 1, 2}


def _brute_auc(pairs):
    pos = [s for s, l in pairs if l == 1]
    neg = [s for s, l in pairs if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_share_with_other_folds_rows_not_groups(spark):
    df = spark.createDataFrame(
        [(1, "A", 300000.0), (2, "A", 100000.0), (3, None, 500000.0), (4, "Other", 250000.0), (5, "B", None)],
        "SK_ID_CURR bigint, ORGANIZATION_TYPE string, AMT_CREDIT double",
    )
    got = {r["name"]: (r["total_credit"], r["share"]) for r in reports.share_with_other(df).collect()}
    assert got["A"][0] == 300000.0 and got["Other"][0] == 850000.0
    assert sum(s for _, s in got.values()) == pytest.approx(1.0)


def test_gender_counts_report_absent_codes_as_zero(spark):
    df = spark.createDataFrame([(1, "F"), (2, "f"), (3, "XNA"), (4, None)], "SK_ID_CURR bigint, CODE_GENDER string")
    assert {r["label"]: r["n"] for r in reports.gender_counts(df).collect()} == {"Male": 0, "Female": 1}


def test_application_cap_numbers_the_smallest_ids(spark):
    app = spark.createDataFrame([(k, 0, 1.0, 1.0) for k in (9, 3, 7, 3, 1)], APP_DDL)
    rows = reports.application_cap(app, cap=3).collect()
    assert [(r["position"], r["SK_ID_CURR"]) for r in rows] == [(1, 1), (2, 3), (3, 7)]
