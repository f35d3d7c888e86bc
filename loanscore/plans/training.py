"""The daily training job.

Steps: load the three loan tables with declared schemas; prune sparse
application columns (threshold 0.4) and keep the selection; build the
feature table; split applicants 70/30 by a hash of the id; hash features once
and checkpoint the encoded frame; fit a random forest, a logistic regression
and gradient-boosted trees, each seeded; score the holdout once with all three;
report each model's exact holdout AUC and the AUCs of the weighted blends.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscore.operators import evaluation, history, profile, sampling

log = logging.getLogger("loanscore.training")

KEY = "SK_ID_CURR"
MODELS = ("rf", "lr", "gbt")
# Applicants in one partition at most: tree learners hold some 8 KB for each of them, and a task reads it all.
PARTITION_ROWS = 150_000


@dataclass(frozen=True)
class TrainingConfig:
    """Thresholds, seeds and model settings of the training job."""

    threshold: float = profile.JOB_THRESHOLD
    split_seed: int = sampling.SPLIT_SEED
    train_share: float = sampling.TRAIN_SHARE
    n_folds: int = sampling.N_FOLDS
    num_features: int = 1024
    hash_key: bool = False
    model_seed: int = 42
    # One-third feature subsets and a 30-row leaf floor keep deep trees from
    # fitting noise when most of the hash buckets are empty; caching each
    # row's tree node saves shipping deep trees to executors at every level.
    rf: dict = field(
        default_factory=lambda: {
            "numTrees": 20,
            "maxDepth": 15,
            "featureSubsetStrategy": "onethird",
            "minInstancesPerNode": 30,
            "cacheNodeIds": True,
        }
    )
    lr: dict = field(default_factory=lambda: {"maxIter": 5, "regParam": 0.03})
    gbt: dict = field(default_factory=lambda: {"maxIter": 10, "maxDepth": 5})


def compat_config() -> TrainingConfig:
    """Compatibility hashing: the applicant id hashed as a feature; buckets = feature count (0 = auto)."""
    return TrainingConfig(num_features=0, hash_key=True)


def build_training_features(app: DataFrame, prev: DataFrame, inst: DataFrame, threshold: float = profile.JOB_THRESHOLD):
    """Feature table widened with the application columns kept at ``threshold``.

    Returns the features and the fitted ``ColumnSelection`` (reapply it when scoring).
    """
    selection = profile.fit_column_selection(profile.distinct_rows(app, KEY), "application", threshold)
    extras = [c for c in selection.kept if c not in (KEY, "TARGET")]
    return history.feature_table(app, prev, inst, extra_columns=extras), selection


def feature_columns(features: DataFrame, config: TrainingConfig) -> list[str]:
    """Columns hashed as features: all but the label (and the key unless ``hash_key``)."""
    skip = {"label"} if config.hash_key else {"label", KEY}
    return [c for c in features.columns if c not in skip]


def hasher(features: DataFrame, config: TrainingConfig):
    """The transformer that hashes the feature columns into the vector ``features``."""
    from pyspark.ml.feature import FeatureHasher

    cols = feature_columns(features, config)
    return FeatureHasher(inputCols=cols, outputCol="features", numFeatures=config.num_features or len(cols))


def encode(features: DataFrame, config: TrainingConfig) -> DataFrame:
    """Hash features once and pin the label mapping ('0' -> 0.0, '1' -> 1.0, so 1 is positive).

    Output: SK_ID_CURR, label (double), features (vector), split, fold. The
    frame is checkpointed to the shared checkpoint folder, so every fit reads
    it without recomputing the joins, and a lost executor re-reads the files.
    No partition has more than about PARTITION_ROWS applicants.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexerModel

    from loanscore.session import checkpoint_root

    pipeline = Pipeline(
        stages=[
            StringIndexerModel.from_labels(["0", "1"], inputCol="_label_text", outputCol="_label_index"),
            hasher(features, config),
        ]
    )
    labelled = features.withColumn("_label_text", F.col("label").cast("string"))
    encoded = pipeline.fit(labelled).transform(labelled).select(
        KEY,
        F.col("_label_index").alias("label"),
        "features",
        sampling.split_column(KEY, config.split_seed, config.train_share).alias("split"),
        sampling.fold_column(KEY, config.split_seed, config.n_folds).alias("fold"),
    )
    checkpoint_root(features.sparkSession)
    return spread(encoded.checkpoint(eager=True))


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` as they are if no partition is over PARTITION_ROWS, else dealt anew by applicant and checkpointed.

    Encoded rows are small, so that adaptive execution puts very many into one partition.
    """
    sizes = rows.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    if (sizes[0] or 0) <= PARTITION_ROWS:
        return rows
    # Hashing deals unevenly, the more so the fewer rows a partition has.
    return rows.repartition(-(-sizes[1] * 5 // (4 * PARTITION_ROWS)), KEY).checkpoint(eager=True)


def estimator(model: str, config: TrainingConfig, prefix: str = "", **overrides):
    """A seeded classifier for ``rf``, ``lr`` or ``gbt``, to be fit by ``on_used_buckets``, writing ``<prefix>probability`` etc."""
    from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier

    cols = dict(
        featuresCol=f"{prefix}used",
        labelCol="label",
        probabilityCol=f"{prefix}probability",
        rawPredictionCol=f"{prefix}rawPrediction",
        predictionCol=f"{prefix}prediction",
    )
    if model == "rf":
        est = RandomForestClassifier(seed=config.model_seed, **{**config.rf, **overrides})
    elif model == "lr":
        est = LogisticRegression(**{**config.lr, **overrides})
    elif model == "gbt":
        est = GBTClassifier(seed=config.model_seed, **{**config.gbt, **overrides})
    else:
        raise ValueError(model)
    for name, value in cols.items():
        est.set(est.getParam(name), value)
    return est


def on_used_buckets(est, train: DataFrame):
    """``est`` as the last stage of a pipeline that first drops the hash buckets that are 0 in all of ``train``.

    Such a bucket can't split a tree or get a weight, but the tree learners hold and
    count every bucket of every row. A forest that draws subsets of the buckets keeps
    them all, as its draws depend on their number.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorSizeHint, VectorSlicer
    from pyspark.ml.stat import Summarizer

    filled = train.select(Summarizer.numNonZeros(F.col("features"))).first()[0].toArray()
    draws = est.hasParam("featureSubsetStrategy") and est.getOrDefault("featureSubsetStrategy") != "all"
    used = list(range(len(filled))) if draws else [int(bucket) for bucket in filled.nonzero()[0]] or [0]
    return Pipeline(
        stages=[
            VectorSizeHint(inputCol="features", size=len(filled)),
            VectorSlicer(inputCol="features", outputCol=est.getFeaturesCol(), indices=used),
            est,
        ]
    )


def fit_models(encoded: DataFrame, config: TrainingConfig, models: tuple[str, ...] = MODELS) -> dict:
    """Fit each model on the training split.

    The fits are independent, so they are submitted from parallel threads and
    Spark runs their jobs side by side when one fit alone cannot fill the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    train = encoded.where(F.col("split") == "train")
    with ThreadPoolExecutor(max_workers=max(1, len(models))) as pool:
        futures = {m: pool.submit(on_used_buckets(estimator(m, config, prefix=f"{m}_"), train).fit, train) for m in models}
        return {m: f.result() for m, f in futures.items()}


def score(fitted: dict, rows: DataFrame) -> DataFrame:
    """Apply every fitted model to one frame: SK_ID_CURR, label, split, p_<model>."""
    from loanscore.functions.columns import positive_probability

    out = rows
    for model in fitted.values():
        out = model.transform(out)
    return out.select(KEY, "label", "split", *[positive_probability(f"{m}_probability").alias(f"p_{m}") for m in fitted])


def holdout_predictions(scored: DataFrame, model: str) -> DataFrame:
    """One model's holdout rows: SK_ID_CURR, label, probability, prediction (probability above 0.5)."""
    p = F.col(f"p_{model}")
    return scored.where(F.col("split") == "holdout").select(
        KEY, "label", p.alias("probability"), F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )


def long_scores(scored: DataFrame, models: tuple[str, ...]) -> DataFrame:
    """Scored frame in long form: SK_ID_CURR, label, split, model, probability."""
    entries = F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"p_{m}").alias("probability")) for m in models])
    return scored.select(KEY, "label", "split", F.inline(entries))


def model_aucs(scored: DataFrame, models: tuple[str, ...], splits: tuple[str, ...] = ("holdout",)) -> DataFrame:
    """Exact AUC per model and split in one distributed pass: model, split, n_rows, auc."""
    rows = long_scores(scored, models).where(F.col("split").isin(*splits))
    aucs = evaluation.exact_auc(rows, "probability", "label", ["model", "split"])
    return aucs.select("model", "split", (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n_rows"), "auc")


def blend_aucs(scored: DataFrame, weights: DataFrame) -> DataFrame:
    """Exact holdout AUC of each weight set's blend: weight_set, n_rows, auc."""
    holdout = scored.where(F.col("split") == "holdout").select(KEY, "label", "p_rf", "p_lr", "p_gbt")
    blended = evaluation.weighted_blend(holdout, weights)
    return evaluation.blend_sweep(blended, weights).select("weight_set", "n_rows", "auc")


def training_job(
    app: DataFrame,
    prev: DataFrame,
    inst: DataFrame,
    weights: DataFrame,
    config: TrainingConfig | None = None,
    selection_path: str | None = None,
) -> DataFrame:
    """The daily run: 7 rows (rf, lr, gbt, blend_0..blend_3) of holdout AUC.

    With ``selection_path`` the kept application columns are saved there, so a
    later scoring run applies exactly the same columns.
    """
    config = config or TrainingConfig()
    features, selection = build_training_features(app, prev, inst, config.threshold)
    log.info("application columns kept at %.2f: %d, dropped: %s", config.threshold, len(selection.kept), selection.dropped)
    if selection_path:
        selection.save(app.sparkSession, selection_path)
    encoded = encode(features, config)
    log.info("feature table: %d rows, %d columns", encoded.count(), len(features.columns))
    fitted = fit_models(encoded, config)
    scored = score(fitted, encoded.where(F.col("split") == "holdout"))
    per_model = model_aucs(scored, MODELS)
    blends = blend_aucs(scored, weights).select(
        F.concat(F.lit("blend_"), F.col("weight_set").cast("string")).alias("model"),
        F.lit("holdout").alias("split"),
        "n_rows",
        "auc",
    )
    return per_model.unionByName(blends).select("model", "split", "auc", "n_rows")
