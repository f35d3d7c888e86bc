"""Model explanation per hash bucket, naming the features that share each bucket.

Importances and coefficients are indexed by hash bucket, not by column; the
bucket -> token table is hashed on the executors from the training data's
own tokens, so a collision shows as several names in one bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscore.functions.columns import format_fixed
from loanscore.operators.hashing import bucket_names


def _vector_rows(spark: SparkSession, pipeline, values, ddl: str = "bucket int, weight double") -> DataFrame:
    """A vector of the model in ``pipeline`` as (bucket, weight) rows, one for every bucket; those that it doesn't use weigh 0."""
    size, used, _ = pipeline.stages
    arr = np.zeros(size.getSize())
    arr[used.getIndices()] = values.toArray()
    return spark.createDataFrame([(int(i), float(v)) for i, v in enumerate(arr)], ddl)


def tree_importances(spark: SparkSession, fitted: dict, tokens: DataFrame, num_buckets: int) -> DataFrame:
    """Importance per (model, bucket holding a token) for the rf and gbt models, with their settings."""
    names = bucket_names(tokens, num_buckets)
    out = None
    for model in ("rf", "gbt"):
        m = fitted[model].stages[-1]
        if model == "rf":
            num_trees, max_depth = m.getNumTrees, m.getOrDefault("maxDepth")
        else:
            num_trees, max_depth = len(m.trees), m.getOrDefault("maxDepth")
        rows = _vector_rows(spark, fitted[model], m.featureImportances).join(names, "bucket").select(
            F.lit(model).alias("model"), "bucket", "tokens", F.col("weight").alias("importance"),
            F.lit(int(num_trees)).alias("num_trees"), F.lit(int(max_depth)).alias("max_depth"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def logistic_coefficients(spark: SparkSession, fitted, tokens: DataFrame, num_buckets: int) -> DataFrame:
    """Weight per bucket holding a token, plus the intercept, with 10-decimal text."""
    names = bucket_names(tokens, num_buckets)
    lr_model = fitted.stages[-1]
    coef = _vector_rows(spark, fitted, lr_model.coefficients).join(names, "bucket").select(
        "bucket", "tokens", F.col("weight").alias("coefficient")
    )
    intercept = spark.createDataFrame([(None, "(intercept)", float(lr_model.intercept))], "bucket int, tokens string, coefficient double")
    return coef.unionByName(intercept).withColumn("coefficient_text", format_fixed("coefficient", 10))
