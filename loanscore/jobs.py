"""Runnable jobs: each takes a session and a folder of loan tables and returns a DataFrame.

These are the entry points a scheduler or an interactive session calls. The folder holds
one Parquet file per table (``application.parquet``, ...). Jobs that need a
working folder (the keyed store, stream checkpoints) create a fresh one under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import functools
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscore.operators import calibration, drift, evaluation, hashing, history, profile, reports, sampling
from loanscore.plans import explain, scoring, training, tuning
from loanscore.session import fresh_dir
from loanscore.sources import store as keyed_store
from loanscore.sources.store import KeyedStore
from loanscore.sources.tables import load_table, load_tables, table_path
from loanscore.streaming import envelope
from loanscore.streaming.ingest import BatchIngest, run_stream_ingest, write_feed_slices

LOAN_TABLES = ("application", "prev_application", "installment")


def _loans(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return load_tables(spark, folder, *LOAN_TABLES)


def column_audit(spark: SparkSession, folder: str, file_format: str = "parquet") -> DataFrame:
    """Type, rows, nulls, distinct values and total of every column of the three loan tables."""
    return functools.reduce(DataFrame.unionByName, (
        profile.column_audit(load_table(spark, folder, name, file_format), name) for name in LOAN_TABLES))


# ---------------------------------------------------------------- profiling

def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row, distinct-row and column counts of the three loan tables."""
    app, prev, inst = _loans(spark, folder)
    return (
        profile.table_shape(app, "application")
        .unionByName(profile.table_shape(prev, "prev_application"))
        .unionByName(profile.table_shape(inst, "installment"))
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share of every application and earlier-application column."""
    app, prev = load_tables(spark, folder, "application", "prev_application")
    return profile.null_profile(profile.distinct_rows(app, "SK_ID_CURR"), "application").unionByName(
        profile.null_profile(prev, "prev_application")
    )


def sparse_column_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Drop decisions for both tables at the training job's (0.4) and the tuning experiment's (0.5) threshold."""
    return profile.sparse_column_drop(null_profile(spark, folder))


# ---------------------------------------------------------------- features

def loan_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Credit / annuity for every current and earlier application."""
    app, prev = load_tables(spark, folder, "application", "prev_application")
    return history.loan_durations(app, prev)


def prev_application_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per-applicant means of seven earlier-application measures."""
    return history.prev_application_means(load_table(spark, folder, "prev_application"))


def installment_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per-applicant means of four instalment measures."""
    return history.installment_means(load_table(spark, folder, "installment"))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The applicant feature table: duration plus history means, gaps set to 0."""
    return history.feature_table(*_loans(spark, folder))


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table widened with every application column kept at threshold 0.4."""
    app, prev, inst = _loans(spark, folder)
    features, _ = training.build_training_features(app, prev, inst)
    return features


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Applicants without history and history applicants missing from the applications."""
    return history.history_coverage(*_loans(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Referential checks between the three loan tables."""
    return history.orphan_references(*_loans(spark, folder))


def repayment_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """How each applicant paid earlier loans: late and unpaid instalments, longest delay, amounts due and paid."""
    return history.repayment_behaviour(load_table(spark, folder, "installment"))


def loan_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of earlier loans still paid on time up to each instalment, by year of decision."""
    return history.loan_survival(*load_tables(spark, folder, "prev_application", "installment"))


def installment_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Instalment keys found on more than one row."""
    return history.installment_key_duplicates(load_table(spark, folder, "installment"))


# ---------------------------------------------------------------- reports

def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per label value."""
    return reports.class_balance(load_table(spark, folder, "application"))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values with counts of the surveyed categorical columns."""
    return reports.distinct_values(load_table(spark, folder, "application"))


def gender_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Male and female applicant counts."""
    return reports.gender_counts(load_table(spark, folder, "application"))


def grouped_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Applications and total credit by contract type and gender."""
    return reports.grouped_totals(load_table(spark, folder, "application"), "NAME_CONTRACT_TYPE", "CODE_GENDER", "AMT_CREDIT")


def share_with_other(spark: SparkSession, folder: str) -> DataFrame:
    """Share of total credit by organisation type, loans under 200,000 folded into Other."""
    return reports.share_with_other(load_table(spark, folder, "application"))


def applications_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Revolving loans of female applicants."""
    return reports.applications_matching(load_table(spark, folder, "application"))


def application_cap(spark: SparkSession, folder: str) -> DataFrame:
    """The 10,000 applications with the smallest ids, numbered."""
    return reports.application_cap(load_table(spark, folder, "application"))


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """The label encoder's mapping with label counts."""
    return reports.label_index(load_table(spark, folder, "application"))


# ---------------------------------------------------------------- stored scores

def align_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The three models' stored probabilities side by side, applicants scored by all three."""
    return evaluation.align_scores(load_table(spark, folder, "model_scores"), "inner")


def align_scores_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every rf-scored applicant with the other models' probabilities where present."""
    return evaluation.align_scores(load_table(spark, folder, "model_scores"), "left")


def score_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Dense positions of the rf-scored applicants by id."""
    return evaluation.score_row_index(load_table(spark, folder, "model_scores"))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each model's stored probabilities."""
    scores = evaluation.distinct_scores(load_table(spark, folder, "model_scores"))
    return evaluation.exact_auc(scores, "probability", "label", ["model"])


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC per model from the evaluator's default curve of about 1,000 points."""
    scores = evaluation.distinct_scores(load_table(spark, folder, "model_scores"))
    return evaluation.binned_auc(scores, "probability", "label", "model", 1000)


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """The default rate that each probability of each model stands for."""
    return calibration.score_calibration(load_table(spark, folder, "model_scores"))


def weighted_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Blend of the stored probabilities per applicant and weight set."""
    scores, weights = load_tables(spark, folder, "model_scores", "blend_weights")
    return evaluation.weighted_blend(evaluation.align_scores(scores, "inner"), weights)


def blend_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of each weight set's blend of the stored probabilities."""
    scores, weights = load_tables(spark, folder, "model_scores", "blend_weights")
    blended = evaluation.weighted_blend(evaluation.align_scores(scores, "inner"), weights)
    return evaluation.blend_sweep(blended, weights)


def hard_prediction_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of hard 0/1 predictions per model."""
    return evaluation.hard_prediction_auc(load_table(spark, folder, "model_scores"))


def score_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Share of defaulters caught by refusing the riskiest tenth, two tenths, ... of the applicants, per model."""
    return evaluation.score_gains(load_table(spark, folder, "model_scores"))


# ---------------------------------------------------------------- sampling

def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """70/30 split of the applicants, seed 1234, by a hash of the id."""
    return sampling.train_test_split(load_table(spark, folder, "application"))


def cv_fold_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Three folds of the training applicants, seed 1234."""
    return sampling.cv_fold_assign(load_table(spark, folder, "application"))


# ---------------------------------------------------------------- the feed

# The streaming ingest job takes about so much of the feed's files at a time.
STREAM_BATCH_BYTES = 64 << 30


def _parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    # Redelivered lines are dropped after parsing, on the small projected rows.
    return envelope.parse_envelopes(load_table(spark, folder, "credit_stream"))


def envelope_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line classified as a valid record or rejected with a reason."""
    return envelope.envelope_status(_parsed_feed(spark, folder))


def ingest_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per outcome and distinct keys per record kind."""
    return envelope.ingest_type_counts(_parsed_feed(spark, folder))


def payload_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Payload fields per record kind with presence, non-null counts and JSON kinds."""
    # Measured fastest here: drop redeliveries on the raw lines, then parse.
    feed = envelope.distinct_lines(load_table(spark, folder, "credit_stream"))
    return envelope.payload_field_census(envelope.parse_envelopes(feed))


def unwrap_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Valid instalment lines as typed rows with their composite id."""
    return envelope.unwrap_installments(_parsed_feed(spark, folder))


def ingested_store(spark: SparkSession, folder: str):
    """Ingest the whole feed as one batch into a fresh store and return the store."""
    store = KeyedStore(spark, fresh_dir(spark, "store"))
    BatchIngest(store)(load_table(spark, folder, "credit_stream"), 0)
    return store


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table written by the ingest: refused lines with their reason."""
    return ingested_store(spark, folder).rejected()


def collection_application(spark: SparkSession, folder: str) -> DataFrame:
    """The application collection after ingesting the feed."""
    return ingested_store(spark, folder).collection("application")


def collection_prev_application(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier-application collection after ingesting the feed."""
    return ingested_store(spark, folder).collection("prev_application")


def collection_installment(spark: SparkSession, folder: str) -> DataFrame:
    """The instalment collection after ingesting the feed."""
    return ingested_store(spark, folder).collection("installment")


def store_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Collections of the ingested store with their record counts."""
    return ingested_store(spark, folder).inventory()


def store_first_records(spark: SparkSession, folder: str) -> DataFrame:
    """The first record by key of each collection of the ingested store."""
    return ingested_store(spark, folder).first_records()


def gender_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Male and female counts over the ingested application collection."""
    return reports.gender_counts(ingested_store(spark, folder).collection("application"), distinct=False)


def revolving_loan_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Count of revolving-loan applications in the store and the first one by id."""
    apps = ingested_store(spark, folder).collection("application")
    matching = reports.filter_equals(apps, {"NAME_CONTRACT_TYPE": "Revolving loans"})
    first = F.min_by(F.struct("SK_ID_CURR", "CODE_GENDER", "AMT_CREDIT", "AMT_ANNUITY"), "SK_ID_CURR")
    return matching.agg(F.count(F.lit(1)).cast("bigint").alias("n_matching"), first.alias("f")).select(
        "n_matching", F.col("f.SK_ID_CURR").alias("first_id"), "f.CODE_GENDER", "f.AMT_CREDIT", "f.AMT_ANNUITY"
    )


def feed_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share and shift of each application field between the training table and the ingested store."""
    app = profile.distinct_rows(load_table(spark, folder, "application"))
    return drift.drift(app, ingested_store(spark, folder).collection("application"), drift.APPLICATION_FIELDS)


def store_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The applicant feature table built from the ingested collections."""
    store = ingested_store(spark, folder)
    return history.feature_table(
        store.collection("application"), store.collection("prev_application"), store.collection("installment")
    )


def installment_keyed_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Batch upsert of the instalment table into a keyed collection, written and read back."""
    path = fresh_dir(spark, "installment-collection")
    keyed_store.merge_installments(load_table(spark, folder, "installment"), path)
    return keyed_store.merged_installments(spark, path)


def stream_slices(spark: SparkSession, folder: str) -> DataFrame:
    """The feed cut into 1,000 slices by a hash of seq (seed 123), written one folder per slice."""
    path = fresh_dir(spark, "feed-slices")
    write_feed_slices(load_table(spark, folder, "credit_stream"), path)
    return spark.read.parquet(path).select("seq", F.col("slice").cast("int")).dropDuplicates(["seq"])


def _run_stream(spark: SparkSession, folder: str):
    work = fresh_dir(spark, "stream-ingest")
    source, glob = table_path(folder, "credit_stream"), None
    if posixpath.basename(load_table(spark, folder, "credit_stream").inputFiles()[0]) == posixpath.basename(source):
        source, glob = folder, posixpath.basename(source)  # a single file is streamed from its folder
    store = KeyedStore(spark, f"{work}/store")
    run_stream_ingest(
        spark, source, store, f"{work}/checkpoint",
        path_glob=glob, bytes_per_trigger=STREAM_BATCH_BYTES,
    )
    return store


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into the keyed store; one row per (collection, record_id) of the final store."""
    return _run_stream(spark, folder).records().select("collection", "record_id", "last_seq")


def store_table_import(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the three loan tables into the store that the feed has filled; one row per record of the merged store."""
    store = _run_stream(spark, folder)
    store.import_tables(dict(zip(LOAN_TABLES, _loans(spark, folder))))
    return store.records()


def stream_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch: lines received, records written per collection, rejected lines, seconds."""
    return _run_stream(spark, folder).metrics()


# ---------------------------------------------------------------- hashing

def feature_hash(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table hashed into 1,024 buckets, as (applicant, bucket, value) rows."""
    features = history.feature_table(*_loans(spark, folder))
    cols = [c for c in features.columns if c not in ("SK_ID_CURR", "label")]
    return hashing.hashed_entries(features, "SK_ID_CURR", cols, 1024)


def hash_bucket_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket of each feature-table feature name and how many names share it."""
    features = history.feature_table(*_loans(spark, folder))
    cols = [c for c in features.columns if c not in ("SK_ID_CURR", "label")]
    return hashing.bucket_tokens(hashing.feature_tokens(features, cols), 1024)


def compat_feature_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Compatibility hashing: applicant id hashed too, one bucket per feature column."""
    features = history.feature_table(*_loans(spark, folder))
    cols = [c for c in features.columns if c != "label"]
    return hashing.hashed_entries(features, "SK_ID_CURR", cols, len(cols))


# ---------------------------------------------------------------- models

def _encoded(spark: SparkSession, folder: str, config=None):
    config = config or training.TrainingConfig()
    app, prev, inst = _loans(spark, folder)
    features, _ = training.build_training_features(app, prev, inst, config.threshold)
    return features, training.encode(features, config), config


def _single_model(spark: SparkSession, folder: str, model: str) -> DataFrame:
    _, encoded, config = _encoded(spark, folder)
    fitted = training.fit_models(encoded, config, (model,))
    scored = training.score(fitted, encoded.where("split = 'holdout'"))
    return training.holdout_predictions(scored, model)


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest (20 trees, depth 15) fit on training applicants; holdout predictions."""
    return _single_model(spark, folder, "rf")


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression (5 iterations, regularisation 0.03); holdout predictions."""
    return _single_model(spark, folder, "lr")


def train_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees (10 iterations, depth 5); holdout predictions."""
    return _single_model(spark, folder, "gbt")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC per model on the training and the holdout split."""
    _, encoded, config = _encoded(spark, folder)
    fitted = training.fit_models(encoded, config)
    return training.model_aucs(training.score(fitted, encoded), training.MODELS, ("train", "holdout"))


def model_blend_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Exact holdout AUC of the fitted models' blends for each stored weight set."""
    _, encoded, config = _encoded(spark, folder)
    fitted = training.fit_models(encoded, config)
    scored = training.score(fitted, encoded.where("split = 'holdout'"))
    return training.blend_aucs(scored, load_table(spark, folder, "blend_weights"))


def training_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run: holdout AUC of the three models and of the four blends."""
    app, prev, inst, weights = load_tables(spark, folder, *LOAN_TABLES, "blend_weights")
    return training.training_job(app, prev, inst, weights)


def score_store_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the models, load them again, and score every application of the store that the feed has filled."""
    work = fresh_dir(spark, "scores")
    scorer, _ = scoring.fit_scorer(*_loans(spark, folder))
    scorer.save(spark, f"{work}/models")
    scoring.score_store(ingested_store(spark, folder), f"{work}/models", f"{work}/scores")
    return spark.read.parquet(f"{work}/scores")


def tree_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Forest and boosted-tree importances per hash bucket, with the features in each bucket."""
    features, encoded, config = _encoded(spark, folder)
    fitted = training.fit_models(encoded, config, ("rf", "gbt"))
    tokens = hashing.feature_tokens(features, training.feature_columns(features, config))
    return explain.tree_importances(spark, fitted, tokens, config.num_features)


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic-regression weight per hash bucket with its features, and the intercept."""
    features, encoded, config = _encoded(spark, folder)
    fitted = training.fit_models(encoded, config, ("lr",))
    tokens = hashing.feature_tokens(features, training.feature_columns(features, config))
    return explain.logistic_coefficients(spark, fitted["lr"], tokens, config.num_features)


# ---------------------------------------------------------------- tuning

def param_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered grid points of the three models with their settings."""
    return tuning.param_grid(load_table(spark, folder, "tuning_axes"))


def _cv(spark: SparkSession, folder: str, model: str) -> DataFrame:
    _, encoded, config = _encoded(spark, folder)
    points = tuning.model_points(param_grid(spark, folder), model)
    return tuning.cv_table(spark, points, tuning.cross_validate(encoded, points, config))


def cv_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold AUC of each random-forest grid point on the training applicants."""
    return _cv(spark, folder, "rf")


def cv_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold AUC of each logistic-regression grid point on the training applicants."""
    return _cv(spark, folder, "lr")


def cv_gbt(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold AUC of each boosted-trees grid point on the training applicants."""
    return _cv(spark, folder, "gbt")


def _tuning_rows(spark: SparkSession, folder: str):
    _, encoded, config = _encoded(spark, folder)
    for model in training.MODELS:
        points = tuning.model_points(param_grid(spark, folder), model)
        cv_model = tuning.cross_validate(encoded, points, config)
        point, cv_auc = tuning.best_point(points, cv_model)
        yield model, point, cv_auc, cv_model, encoded


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    """The best grid point of each model by mean cross-validated AUC, with its settings."""
    rows = []
    for model, point, cv_auc, _, _ in _tuning_rows(spark, folder):
        rows.append((model, point["point"], point.get("num_trees"), point.get("max_depth"), point.get("max_iter"),
                     None if point.get("reg_param") is None else float(point["reg_param"]), cv_auc))
    ddl = "model string, point int, num_trees int, max_depth int, max_iter int, reg_param double, mean_auc double"
    return spark.createDataFrame(rows, ddl)


def tuning_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each model by 3-fold grid search on the training split, refit the winner, score the holdout."""
    rows = []
    for model, point, cv_auc, cv_model, encoded in _tuning_rows(spark, folder):
        rows.append((model, point["point"], tuning.settings_text(point), cv_auc, tuning.holdout_auc(cv_model.bestModel, encoded)))
    return spark.createDataFrame(rows, "model string, point int, params string, cv_auc double, holdout_auc double")


def refit_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """Refit each model with the hand-picked settings and report its holdout AUC."""
    _, encoded, config = _encoded(spark, folder)
    train = encoded.where("split = 'train'")
    rows = []
    for model in training.MODELS:
        params = tuning.REFIT_PRESET[model]
        fitted = training.on_used_buckets(training.estimator(model, config, **params), train).fit(train)
        s = tuning.model_settings(model, params)
        rows.append((model, s["num_trees"], s["max_depth"], s["max_iter"], s["reg_param"], tuning.holdout_auc(fitted, encoded)))
    ddl = "model string, num_trees int, max_depth int, max_iter int, reg_param double, holdout_auc double"
    return spark.createDataFrame(rows, ddl)
