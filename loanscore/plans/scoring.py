"""Scoring new applications with saved models.

The models are fit on what the training tables and the feed's collections both offer. The
fitted models and the kept columns are saved together, so that a later run scores any
applications with exactly these, without their labels.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscore.functions.columns import positive_probability
from loanscore.operators import history, profile
from loanscore.plans import training
from loanscore.sources.store import KeyedStore
from loanscore.streaming.envelope import payload_fields


@dataclass
class Scorer:
    """Fitted models by name, and the application columns that they use."""

    models: dict
    selection: profile.ColumnSelection

    def features(self, app: DataFrame, prev: DataFrame, inst: DataFrame) -> DataFrame:
        """The models' features of each applicant; a column that was kept in training and is missing now is an error."""
        return history.feature_table(self.selection.apply(app), prev, inst, extra_columns=self.selection.kept)

    def scores(self, app: DataFrame, prev: DataFrame, inst: DataFrame) -> DataFrame:
        """One row per applicant: each model's probability of payment difficulties as p_<model>, and blend, their mean.

        Labels play no part. Text that training never saw is allowed.
        """
        features = self.features(app, prev, inst)
        size = next(iter(self.models.values())).stages[0].getSize()
        rows = training.hasher(features, training.TrainingConfig(num_features=size)).transform(features)
        for model in self.models.values():
            rows = model.transform(rows)
        scored = rows.select(training.KEY, *[positive_probability(f"{m}_probability").alias(f"p_{m}") for m in self.models])
        mean = sum((F.col(f"p_{m}") for m in self.models), F.lit(0.0)) / len(self.models)
        return scored.withColumn("blend", mean)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models and the kept columns below ``path``, which may not hold any yet."""
        for name, model in self.models.items():
            model.save(posixpath.join(path, name))
        self.selection.save(spark, posixpath.join(path, "columns"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """What ``save`` wrote."""
        from pyspark.ml import PipelineModel

        models = {name: PipelineModel.load(posixpath.join(path, name)) for name in training.MODELS}
        return cls(models, profile.ColumnSelection.load(spark, posixpath.join(path, "columns")))


def shared_selection(app: DataFrame, threshold: float) -> profile.ColumnSelection:
    """The application columns dense enough to keep, of those that the feed delivers as well."""
    offered = [name for name, _ in payload_fields("application")]
    return profile.fit_column_selection(profile.distinct_rows(app, training.KEY).select(*offered), "application", threshold)


def fit_scorer(app: DataFrame, prev: DataFrame, inst: DataFrame, config: training.TrainingConfig | None = None) -> tuple[Scorer, DataFrame]:
    """A scorer fitted on the training applicants, and the exact AUC of each model on the others: model, split, n_rows, auc."""
    config = config or training.TrainingConfig()
    scorer = Scorer({}, shared_selection(app, config.threshold))
    encoded = training.encode(scorer.features(app, prev, inst), config)
    scorer.models = training.fit_models(encoded, config)
    return scorer, training.model_aucs(training.score(scorer.models, encoded.where("split = 'holdout'")), training.MODELS)


def score_store(store: KeyedStore, models: str, output: str) -> None:
    """Score every application in ``store`` with the models saved at ``models`` and write the scores to ``output``."""
    scorer = Scorer.load(store.spark, models)
    scorer.scores(*(store.collection(name) for name in ("application", "prev_application", "installment"))).write.parquet(output)
