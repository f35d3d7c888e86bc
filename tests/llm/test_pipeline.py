"""The whole pipeline: every stage takes effect and keeps clean documents."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_clean_documents(spark, vocabulary):
    folder = data_dir("sf0.01")
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.schema.names == source.schema.names, name
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] > kept[3] == kept[4] > kept[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == kept[-1]
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = labels.where("toxic = 1")
    assert docs.join(toxic, "doc_id").count() < 0.2 * toxic.count()


def test_exact_copies_without_words_go_only_in_their_own_stage(spark, odd_docs):
    """Texts without words are never near copies, so the stage for exact copies decides what follows."""
    blank = odd_docs.where("text IS NULL OR trim(text) = ''")
    stages = dict(corpus_pipeline.STAGES)
    assert stages["near copies"](spark, blank, "").count() == blank.count() > 1
    assert stages["near copies"](spark, stages["exact copies"](spark, blank, ""), "").count() < blank.count()
