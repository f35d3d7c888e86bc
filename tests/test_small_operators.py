"""Small column and row helpers, on frames built here."""

from __future__ import annotations

import json

from loanscore.functions import columns
from loanscore.operators import profile, reports, sampling
from loanscore.streaming import envelope

ROWS = [(3, 1, "F", None), (1, 0, "M", 5.0), (2, 0, "F", 7.0)]
DDL = "SK_ID_CURR bigint, TARGET int, CODE_GENDER string, AMT_ANNUITY double"


def test_rename_select_and_null_filter(spark):
    df = spark.createDataFrame(ROWS, DDL)
    renamed = profile.rename_label(df)
    assert renamed.columns == ["SK_ID_CURR", "label", "CODE_GENDER", "AMT_ANNUITY"]
    assert profile.select_features(renamed, ["label"]).columns == ["SK_ID_CURR", "CODE_GENDER", "AMT_ANNUITY"]
    assert [r["SK_ID_CURR"] for r in profile.filter_null(df, "AMT_ANNUITY").collect()] == [3]


def test_count_where_and_first_match(spark):
    df = spark.createDataFrame(ROWS, DDL)
    assert reports.count_where(df).first()["n"] == 3
    assert reports.count_where(df, {"CODE_GENDER": "F", "TARGET": 0}).first()["n"] == 1
    assert reports.first_match(df, {"CODE_GENDER": "F"}, "SK_ID_CURR").first()["SK_ID_CURR"] == 2
    assert reports.first_match(df, None, "SK_ID_CURR").first()["SK_ID_CURR"] == 1
    assert reports.first_match(df, {"CODE_GENDER": "X"}, "SK_ID_CURR").count() == 0
    assert [r["SK_ID_CURR"] for r in reports.limit_rows(df, 2, "SK_ID_CURR").collect()] == [1, 2]


def test_ids_and_text_columns(spark):
    df = spark.createDataFrame([(5, 1.0, 2), (6, None, 3)], "SK_ID_PREV bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int")
    ids = [r["_id"] for r in df.select(columns.composite_id("SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER").alias("_id")).collect()]
    assert ids == ["5-1.0-2", None]
    assert [r["_id"] for r in columns.natural_id(df, "SK_ID_PREV").select("_id").collect()] == [5, 6]
    text = spark.createDataFrame([(-0.00123456789,), (2.0,), (1e-12,)], "c double").select(columns.format_fixed("c").alias("t"))
    assert [r["t"] for r in text.collect()] == ["-0.0012345679", "2.0000000000", "0.0000000000"]


def test_shards_cover_every_row_once(spark):
    df = spark.range(2000).withColumnRenamed("id", "seq")
    sharded = sampling.shard_assign(df, "seq", n=10, seed=123).collect()
    assert len(sharded) == 2000 and {r["slice"] for r in sharded} == set(range(10))


def test_route_by_type_splits_valid_records(spark):
    # Feed lines made up for the test.
    lines = [
        (1, json.dumps({"type": "application", "data": {"SK_ID_CURR": 1}})),
        (2, json.dumps({"type": "prev_application", "data": {"SK_ID_PREV": 9, "SK_ID_CURR": 1}})),
        (3, json.dumps({"type": "bureau", "data": {"SK_ID_CURR": 1}})),
    ]
    feed = spark.createDataFrame([(s, None, l) for s, l in lines], "seq bigint, sent_at timestamp, line string")
    routes = envelope.route_by_type(envelope.parse_envelopes(feed))
    assert {k: v.count() for k, v in routes.items()} == {"application": 1, "prev_application": 1, "installment": 0}
    assert routes["prev_application"].first()["record_id"] == "9"
