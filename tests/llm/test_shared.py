"""Helpers that keep whole texts from being copied or moved without need."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanscore.llm import exact, jaccard, shared


def test_ids_are_found_and_few_others(spark):
    ids = spark.range(0, 50_000, 7).union(spark.createDataFrame([(-5,), (2**62,)], "id bigint"))
    held, others = shared.sifted(ids, "id", ids)
    assert held.count() == ids.count() and others.count() == 0
    held, others = shared.sifted(spark.range(10**6, 10**6 + 100_000), "id", ids)
    assert held.count() < 1000 and held.count() + others.count() == 100_000
    assert shared.sifted(spark.range(1000), "id", ids.limit(0))[0].count() == 0


def test_exact_copies_are_dropped_without_python(odd_docs, monkeypatch):
    """Every table written on the way and the result come from DataFrame functions only."""
    plans, written = [], shared.written

    def noted(df, purpose):
        plans.append(df._jdf.queryExecution().toString())
        return written(df, purpose)

    for module in (shared, exact):
        monkeypatch.setattr(module, "written", noted)
    plans.append(exact.without_duplicates(odd_docs)._jdf.queryExecution().toString())
    assert len(plans) > 5 and not any("Python" in plan or "InArrow" in plan for plan in plans)


def test_texts_are_copied_only_if_ids_repeat(spark, odd_docs, monkeypatch):
    """Dropping copies writes the texts to disk only to number rows that their ids don't tell apart."""
    tables, written = [], shared.written
    monkeypatch.setattr(shared, "written", lambda df, purpose: tables.append(df.columns) or written(df, purpose))
    repeated = odd_docs.union(odd_docs.where("doc_id = 5"))
    for drop in (exact.without_duplicates, jaccard.without_near_duplicates):
        tables.clear()
        once = sorted(r.doc_id for r in drop(odd_docs).collect())
        assert tables and not any("text" in columns for columns in tables)
        assert sorted(r.doc_id for r in drop(repeated).collect()) == once
        assert any("text" in columns for columns in tables)


def test_missing_ids_do_not_tell_rows_apart(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "b")], "doc_id bigint, text string")
    assert not shared.tells_rows_apart(docs, "doc_id")
    assert shared.tells_rows_apart(docs.where("doc_id = 1"), "doc_id")
    assert not shared.tells_rows_apart(docs.withColumn("doc_id", F.col("text")), "doc_id")
