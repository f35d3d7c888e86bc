"""Feature hashing: which bucket each feature lands in, and hashed values as rows.

Spark ML's ``FeatureHasher`` adds a numeric column C's value at bucket h(C)
and 1.0 at h('C=v') for a string column C with value v, h being 32-bit
MurmurHash3 (x86, seed 42) of the UTF-8 text, taken modulo the bucket count.
``HashingTF`` uses the same hash for a term, so it names the bucket of any
token without re-implementing the hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

DEFAULT_BUCKETS = 1024


def bucket_of(name: str, num_buckets: int = DEFAULT_BUCKETS) -> int:
    """Bucket of one token (a column name), computed by Spark's hashing term-frequency stage."""
    from pyspark.ml.feature import HashingTF

    return int(HashingTF(numFeatures=num_buckets).indexOf(name))


def token_buckets(tokens: DataFrame, num_buckets: int = DEFAULT_BUCKETS, token_col: str = "token") -> DataFrame:
    """Add ``bucket`` to a DataFrame of tokens, hashing on the executors."""
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_buckets)
    hashed = tf.transform(tokens.withColumn("_terms", F.array(F.col(token_col))))
    return hashed.withColumn("bucket", (F.array_position(vector_to_array("_tf"), 1.0) - 1).cast("int")).drop("_terms", "_tf")


def feature_tokens(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """All tokens the hasher can emit for ``df``: numeric column names and 'C=v' for string values seen."""
    spark = df.sparkSession
    numeric = [c for c in feature_cols if isinstance(df.schema[c].dataType, NumericType)]
    strings = [c for c in feature_cols if c not in numeric]
    out = spark.createDataFrame([(c,) for c in numeric], "token string")
    for c in strings:
        out = out.unionByName(
            df.where(F.col(c).isNotNull()).select(F.concat(F.lit(f"{c}="), F.col(c).cast("string")).alias("token")).distinct()
        )
    return out


def bucket_tokens(tokens: DataFrame, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per token: its bucket and how many tokens share that bucket (itself included)."""
    from pyspark.sql import Window

    with_bucket = token_buckets(tokens.distinct(), num_buckets)
    return with_bucket.select(
        "token", "bucket", F.count(F.lit(1)).over(Window.partitionBy("bucket")).cast("int").alias("n_sharing")
    )


def bucket_names(tokens: DataFrame, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per bucket holding a token: the tokens, sorted and joined by ','."""
    return token_buckets(tokens.distinct(), num_buckets).groupBy("bucket").agg(
        F.array_join(F.array_sort(F.collect_list("token")), ",").alias("tokens")
    )


def hashed_entries(df: DataFrame, key: str, feature_cols: list[str], num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(key, bucket, value) rows of the hashed vectors of numeric features, zero sums left out.

    The bucket of each column is fixed by its name, so colliding columns are
    summed inside each row (in column order) and exploded: no shuffle.
    """
    for c in feature_cols:
        if not isinstance(df.schema[c].dataType, NumericType):
            raise ValueError(f"hashed_entries handles numeric features only; {c} is {df.schema[c].dataType}")
    by_bucket: dict[int, list[str]] = {}
    for c in feature_cols:
        by_bucket.setdefault(bucket_of(c, num_buckets), []).append(c)
    entries = []
    for b, cols in sorted(by_bucket.items()):
        total = None
        for c in cols:
            term = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
            total = term if total is None else total + term
        entries.append(F.struct(F.lit(b).cast("int").alias("bucket"), total.alias("value")))
    return (
        df.select(key, F.inline(F.array(*entries)))
        .where(F.col("value") != 0)
        .select(key, "bucket", "value")
    )
