"""Invariants of the fitted models on the sf0.01 tables (values themselves are not fixed)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanscore import jobs
from loanscore.operators import hashing
from loanscore.plans import explain, scoring, training
from loanscore.sources.tables import load_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def prepared(spark):
    folder = data_dir("sf0.01")
    app, prev, inst = load_tables(spark, folder, "application", "prev_application", "installment")
    features, selection = training.build_training_features(app, prev, inst)
    config = training.TrainingConfig()
    encoded = training.encode(features, config)
    fitted = training.fit_models(encoded, config)
    return folder, features, selection, config, encoded, fitted


def test_selection_drops_only_sparse_unprotected_columns(prepared):
    _, features, selection, *_ = prepared
    assert "SK_ID_CURR" in selection.kept and "TARGET" in selection.kept
    assert not set(selection.dropped) & {"AMT_CREDIT", "AMT_ANNUITY"}
    assert all(c not in features.columns for c in selection.dropped)


def test_one_probability_per_holdout_applicant(prepared):
    _, _, _, _, encoded, fitted = prepared
    scored = training.score(fitted, encoded.where("split = 'holdout'"))
    n_holdout = encoded.where("split = 'holdout'").count()
    assert scored.count() == n_holdout == scored.select("SK_ID_CURR").distinct().count()
    for m in training.MODELS:
        bad = scored.where((F.col(f"p_{m}") < 0) | (F.col(f"p_{m}") > 1) | F.col(f"p_{m}").isNull()).count()
        assert bad == 0


def test_same_seed_same_rows(spark, prepared):
    folder = prepared[0]
    a = jobs.train_gbt(spark, folder).collect()
    b = jobs.train_gbt(spark, folder).collect()
    assert sorted(a) == sorted(b)


def test_evaluator_and_exact_auc_agree(spark, prepared):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    _, _, _, _, encoded, fitted = prepared
    scored = fitted["lr"].transform(encoded.where("split = 'holdout'"))
    exact = BinaryClassificationEvaluator(rawPredictionCol="lr_probability", numBins=0).evaluate(scored)
    mine = training.model_aucs(training.score({"lr": fitted["lr"]}, encoded.where("split = 'holdout'")), ("lr",)).first()["auc"]
    assert mine == pytest.approx(exact, abs=1e-12)


def test_importances_sum_to_one_over_named_buckets(spark, prepared):
    _, features, _, config, _, fitted = prepared
    tokens = hashing.feature_tokens(features, training.feature_columns(features, config))
    rows = explain.tree_importances(spark, fitted, tokens, config.num_features).collect()
    for m in ("rf", "gbt"):
        imps = [r["importance"] for r in rows if r["model"] == m]
        assert min(imps) >= 0 and sum(imps) == pytest.approx(1.0, abs=1e-9)


def test_coefficient_text_has_ten_decimals(spark, prepared):
    _, features, _, config, _, fitted = prepared
    tokens = hashing.feature_tokens(features, training.feature_columns(features, config))
    rows = explain.logistic_coefficients(spark, fitted["lr"], tokens, config.num_features).collect()
    assert sum(r["bucket"] is None for r in rows) == 1
    for r in rows:
        assert len(r["coefficient_text"].split(".")[1]) == 10
        assert abs(float(r["coefficient_text"]) - r["coefficient"]) <= 5e-11


def test_training_job_reports_seven_holdout_rows(spark, prepared):
    folder = prepared[0]
    rows = jobs.training_job(spark, folder).collect()
    assert sorted(r["model"] for r in rows) == ["blend_0", "blend_1", "blend_2", "blend_3", "gbt", "lr", "rf"]
    assert len({r["n_rows"] for r in rows}) == 1 and all(r["split"] == "holdout" for r in rows)
    assert all(0.0 <= r["auc"] <= 1.0 for r in rows)


def test_saved_models_score_without_labels(spark, prepared, tmp_path):
    app, prev, inst = load_tables(spark, prepared[0], "application", "prev_application", "installment")
    scorer, aucs = scoring.fit_scorer(app, prev, inst)
    assert {r["model"] for r in aucs.collect()} == {"rf", "lr", "gbt"}
    scorer.save(spark, str(tmp_path / "models"))
    loaded = scoring.Scorer.load(spark, str(tmp_path / "models"))
    assert loaded.selection == scorer.selection and "EXT_SOURCE_2" in loaded.selection.kept
    some = app.where("SK_ID_CURR % 7 = 0")
    plain = {r[0]: tuple(r) for r in loaded.scores(app, prev, inst).collect()}
    # Other labels, unseen text and fewer applications beside them change nothing for the rest.
    changed = some.withColumn("TARGET", F.lit(None).cast("int")).withColumn(
        "CODE_GENDER", F.when(F.col("SK_ID_CURR") % 2 == 0, "new").otherwise(F.col("CODE_GENDER")))
    again = [tuple(r) for r in loaded.scores(changed, prev, inst).collect()]
    assert len(again) == some.select("SK_ID_CURR").distinct().count() and all(0 <= p <= 1 for r in again for p in r[1:])
    assert all(r == plain[r[0]] for r in again if r[0] % 2) and all(r[4] == pytest.approx(sum(r[1:4]) / 3) for r in again)


def test_every_application_of_the_store_gets_a_score(spark, prepared):
    scored = jobs.score_store_applications(spark, prepared[0])
    assert scored.columns == ["SK_ID_CURR", "p_rf", "p_lr", "p_gbt", "blend"]
    apps = jobs.collection_application(spark, prepared[0])
    assert scored.count() == apps.count() == scored.join(apps, "SK_ID_CURR").count()


def test_models_hold_filled_buckets_only_and_score_the_same(prepared):
    _, _, _, config, encoded, fitted = prepared
    train, holdout = encoded.where("split = 'train'"), encoded.where("split = 'holdout'")
    assert max(fitted[m].stages[-1].numFeatures for m in ("lr", "gbt")) < config.num_features / 2
    for m in training.MODELS:
        plain = training.estimator(m, config, prefix=f"{m}_").setFeaturesCol("features").fit(train)
        scores = [{r[0]: r[f"p_{m}"] for r in training.score({m: model}, holdout).collect()} for model in (plain, fitted[m])]
        assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_no_partition_holds_very_many_applicants(prepared, monkeypatch):
    """However few partitions the features come in, a task of a fit reads a bounded number of applicants."""
    _, features, _, config, encoded, _ = prepared
    monkeypatch.setattr(training, "PARTITION_ROWS", 100)
    dealt = training.encode(features.coalesce(1), config)
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 130
    assert sorted(r[0] for r in dealt.select("SK_ID_CURR").collect()) == sorted(r[0] for r in encoded.select("SK_ID_CURR").collect())
