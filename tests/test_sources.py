"""Readers: CSV and NDJSON round trips over files written here."""

from __future__ import annotations

import json

from loanscore.sources.files import csv_scan, json_infer, ndjson_scan, write_csv
from loanscore.sources.tables import table_schema


def test_csv_round_trip_with_declared_schema(spark, tmp_path):
    rows = [(1, 0, "Cash loans", None, 10.5), (2, 1, "Revolving loans", "F", None)]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, AMT_CREDIT double")
    path = str(tmp_path / "app.csv")
    df.write.option("header", True).csv(path)
    back = csv_scan(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = csv_scan(spark, path)
    assert dict(inferred.dtypes)["AMT_CREDIT"] == "double"


def test_csv_keeps_every_value_apart(spark, tmp_path):
    """The values are made up to hold what CSV files often lose."""
    texts = [None, "", " ", "  a ", 'say "hi"', '"', '""', "\\", "\\\"", "a,b", "one\ntwo", "one\r\ntwo\r", "#x", "naïve 漢字", "null", "\t", "'", "a\\"]
    rows = [(k, t, 0.1 * k if k % 3 else None, t) for k, t in enumerate(texts)] + [(None, None, 1e-300, "x"), (2**53 + 1, "y", -0.0, None)]
    df = spark.createDataFrame(rows, "a bigint, b string, c double, d string").repartition(3)
    write_csv(df, str(tmp_path / "odd.csv"))
    assert sorted(csv_scan(spark, str(tmp_path / "odd.csv"), df.schema).collect(), key=repr) == sorted(df.collect(), key=repr)


def test_ndjson_lines_and_union_schema(spark, tmp_path):
    # Two record kinds made up for the test; inference unions their fields.
    lines = [
        json.dumps({"type": "application", "data": {"SK_ID_CURR": 1}}),
        json.dumps({"type": "installment", "data": {"SK_ID_PREV": 2, "NUM_INSTALMENT_VERSION": 1.0}}),
        "not json",
    ]
    path = tmp_path / "feed.ndjson"
    path.write_text("\n".join(lines) + "\n")
    raw = ndjson_scan(spark, str(path), min_partitions=2)
    assert sorted(r["value"] for r in raw.collect()) == sorted(lines)
    parsed = json_infer(spark, str(path))
    data_fields = set(parsed.schema["data"].dataType.fieldNames())
    assert {"SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_VERSION"} <= data_fields


def test_declared_schemas_match_the_stored_tables(spark):
    from loanscore.sources.tables import TABLE_DDL, load_table, table_columns
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    for name in TABLE_DDL:
        assert table_schema(name).fieldNames() == table_columns(name)
        stored = spark.read.parquet(f"{folder}/{name}.parquet")
        assert stored.columns == table_columns(name)
        assert load_table(spark, folder, name).dtypes == [
            (f.name, f.dataType.simpleString()) for f in table_schema(name).fields
        ]


def test_merging_instalments_keeps_other_keys_and_repeats_change_nothing(spark, tmp_path):
    from loanscore.sources.store import merge_installments, merged_installments
    from loanscore.sources.tables import INSTALLMENT_DDL

    path = str(tmp_path / "installments")
    first = spark.createDataFrame([(1, 7, 1.0, 1, -30.0, -31.0, 10.0, 10.0), (1, 7, 1.0, 2, -9.0, None, 10.0, None)], INSTALLMENT_DDL)
    second = spark.createDataFrame([(1, 7, 1.0, 2, -8.0, -8.0, 10.0, 10.0), (2, 8, 0.0, 1, -5.0, -5.0, 4.0, 4.0)], INSTALLMENT_DDL)
    for batch in (first, second):
        merge_installments(batch, path)
    merged = sorted(merged_installments(spark, path).collect())
    assert [(r["_id"], r["DAYS_INSTALMENT"]) for r in merged] == [("1-1.0-1", -30.0), ("1-1.0-2", -8.0), ("2-0.0-1", -5.0)]
    for batch in (second, first):
        merge_installments(batch, path)
    assert sorted(merged_installments(spark, path).collect()) == merged
