"""The command-line training and ingest runs on the smallest tables."""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import functions as F

from loanscore.__main__ import LOAN_TABLES, main
from loanscore.sources.files import write_csv
from loanscore.sources.store import KeyedStore
from loanscore.sources.tables import load_table, table_path
from loanscore.streaming.ingest import write_feed_slices
from tests.conftest import data_dir


def test_train_writes_seven_metrics_and_the_column_selection(spark):
    from loanscore.operators.profile import ColumnSelection

    work = tempfile.mkdtemp(prefix="cli-")
    out, sel = posixpath.join(work, "metrics"), posixpath.join(work, "selection")
    main(["train", "--tables", data_dir("sf0.001"), "--output", out, "--selection", sel, "--rf-trees", "5"])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 7 and {r["split"] for r in rows} == {"holdout"}
    selection = ColumnSelection.load(spark, sel)
    assert selection.table_name == "application" and "SK_ID_CURR" in selection.kept


def test_daily_runs_from_csv_to_scores(spark):
    """Train on CSV tables, stream text lines, merge the tables into the store, and score its applications."""
    work, tables = tempfile.mkdtemp(prefix="cli-"), data_dir("sf0.001")
    for name in (*LOAN_TABLES, "blend_weights"):
        write_csv(load_table(spark, tables, name), table_path(posixpath.join(work, "tables"), name, "csv"))
    load_table(spark, tables, "credit_stream").select(F.translate("line", "\r\n", "  ")).write.text(posixpath.join(work, "feed"))
    run = lambda command, *options: main([command, *(posixpath.join(work, o[1:]) if o[0] == "/" else o for o in options)])
    run("train", "--tables", "/tables", "--format", "csv", "--output", "/metrics", "--rf-trees", "5")
    run("ingest", "--source", "/feed", "--format", "text", "--store", "/store", "--checkpoint", "/ckpt")
    before = KeyedStore(spark, posixpath.join(work, "store")).collection("application").select("_id")
    fed = {r[0] for r in before.collect()}
    run("import", "--tables", "/tables", "--format", "csv", "--store", "/store")
    run("fit", "--tables", "/tables", "--format", "csv", "--models", "/models")
    run("score", "--store", "/store", "--models", "/models", "--output", "/scores")
    assert spark.read.parquet(posixpath.join(work, "metrics")).count() == 7
    known = {r[0] for r in load_table(spark, tables, "application").select("SK_ID_CURR").collect()}
    assert {r[0] for r in spark.read.parquet(posixpath.join(work, "scores")).collect()} == fed | known


def test_ingest_fills_the_store(spark):
    work = tempfile.mkdtemp(prefix="cli-")
    write_feed_slices(load_table(spark, data_dir("sf0.001"), "credit_stream"), posixpath.join(work, "feed"), n_slices=4)
    main(["ingest", "--source", posixpath.join(work, "feed"), "--store", posixpath.join(work, "store"),
          "--checkpoint", posixpath.join(work, "ckpt"), "--files-per-trigger", "2"])
    inv = {r["collection"]: r["n_records"] for r in KeyedStore(spark, posixpath.join(work, "store")).inventory().collect()}
    assert set(inv) == {"application", "prev_application", "installment"} and all(n > 0 for n in inv.values())
