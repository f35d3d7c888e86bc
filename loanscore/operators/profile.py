"""Table profiling and sparse-column pruning.

A column whose null share is strictly above a threshold is dropped before
features are built. The decision is measured once in a single aggregation pass
per table, kept as a ``ColumnSelection``, and reapplied unchanged when scoring.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Columns never dropped: keys, the label, and the inputs of loan duration and of
# the history means, per table.
PROTECTED_COLUMNS = {
    "application": ("SK_ID_CURR", "SK_ID_PREV", "TARGET", "AMT_CREDIT", "AMT_ANNUITY"),
    "prev_application": (
        "SK_ID_CURR", "SK_ID_PREV", "TARGET", "AMT_ANNUITY", "AMT_APPLICATION",
        "AMT_CREDIT", "AMT_GOODS_PRICE", "DAYS_DECISION", "CNT_PAYMENT",
    ),
}

# The training job's threshold and the tuning experiment's.
JOB_THRESHOLD = 0.4
TUNING_THRESHOLD = 0.5


def distinct_rows(df: DataFrame, key: str | list[str] | None = None) -> DataFrame:
    """Drop repeated rows.

    With ``key``, rows sharing the key are taken to be copies and one is kept;
    the shuffle then hashes on the key only, and a later join or aggregation on
    the same key reuses that partitioning.
    """
    if key is None:
        return df.dropDuplicates()
    return df.dropDuplicates([key] if isinstance(key, str) else list(key))


def rename_label(df: DataFrame, source: str = "TARGET", target: str = "label") -> DataFrame:
    """Rename the target column to ``label``."""
    return df.withColumnRenamed(source, target)


def select_features(df: DataFrame, exclude: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep every column except ``exclude``, in their original order."""
    return df.select(*[c for c in df.columns if c not in set(exclude)])


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def fill_numeric_zero(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Set null and NaN to 0 in numeric columns; string and boolean nulls stay."""
    from loanscore.functions.columns import numeric_columns

    cols = numeric_columns(df.schema, exclude)
    return df.na.fill(0, subset=cols) if cols else df


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, distinct-row count (nulls equal) and column count of a table.

    One aggregation: identical rows collapse map-side before the shuffle, then
    the group counts are summed.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return groups.agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
        "n_distinct_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def column_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Per column its type, rows, nulls, distinct values and, for numbers, their total, in one pass over the table.

    Text compares exactly; 0.0 and -0.0 are one value. The total is null for text and without any value.
    """
    entries, number = [], {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    for name, dtype in df.dtypes:
        value = F.col(name) + F.lit(0).cast(dtype) if name in number else F.col(name)
        entries.append(F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"), value.cast("string").alias("value"),
                                (F.col(name).cast("double") if name in number else F.lit(None).cast("double")).alias("number")))
    values = df.select(F.inline(F.array(*entries))).groupBy("column_name", "data_type", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("number").alias("total"))
    audit = values.groupBy("column_name", "data_type").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("value").alias("n_distinct"), F.sum("total").alias("total"))
    columns = df.sparkSession.createDataFrame(df.dtypes, "column_name string, data_type string")
    return columns.join(audit, ["column_name", "data_type"], "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_null", "n_distinct")], "total")


def null_profile(df: DataFrame, table_name: str, exclude: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Null count and null share of every column, in one pass over the table.

    NaN, 0 and empty strings are values, not nulls. The ratio is null for an
    empty table.
    """
    cols = [c for c in df.columns if c not in set(exclude)]
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)]
    )
    return counts.select("n_rows", F.inline(entries)).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("null_count").cast("bigint").alias("null_count"),
        F.when(F.col("n_rows") > 0, F.col("null_count") / F.col("n_rows")).alias("null_ratio"),
    )


def sparse_column_drop(
    profile: DataFrame,
    thresholds: tuple[float, ...] = (JOB_THRESHOLD, TUNING_THRESHOLD),
    protected: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Drop decision per column and threshold from a ``null_profile`` frame.

    A column is dropped when it is not protected and its null ratio is strictly
    above the threshold; a ratio equal to it is kept, and an empty table (null
    ratio) drops nothing.
    """
    protected = PROTECTED_COLUMNS if protected is None else protected
    is_protected = F.lit(False)
    for table, cols in protected.items():
        is_protected = F.when(F.col("table_name") == table, F.col("column_name").isin(*cols)).otherwise(is_protected)
    with_t = profile.select(
        "table_name", "column_name", "null_ratio",
        F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"),
    )
    return with_t.select(
        "table_name", "column_name", "threshold", "null_ratio",
        is_protected.alias("protected"),
        (~is_protected & F.coalesce(F.col("null_ratio") > F.col("threshold"), F.lit(False))).alias("dropped"),
    )


@dataclass(frozen=True)
class ColumnSelection:
    """The columns one table keeps after sparse-column pruning at a threshold."""

    table_name: str
    threshold: float
    kept: tuple[str, ...]
    dropped: tuple[str, ...]

    def apply(self, df: DataFrame) -> DataFrame:
        """Keep exactly the fitted columns; a column missing from ``df`` is an error."""
        missing = [c for c in self.kept if c not in df.columns]
        if missing:
            raise ValueError(f"{self.table_name}: columns missing at scoring time: {missing}")
        return df.select(*self.kept)

    def to_json(self) -> str:
        return json.dumps(
            {"table_name": self.table_name, "threshold": self.threshold, "kept": list(self.kept), "dropped": list(self.dropped)}
        )

    @classmethod
    def from_json(cls, text: str) -> "ColumnSelection":
        d = json.loads(text)
        return cls(d["table_name"], float(d["threshold"]), tuple(d["kept"]), tuple(d["dropped"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the selection as a one-line text table (works on any shared file system)."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ColumnSelection":
        return cls.from_json(spark.read.text(path).first()["value"])


def fit_column_selection(
    df: DataFrame,
    table_name: str,
    threshold: float = JOB_THRESHOLD,
    protected: dict[str, tuple[str, ...]] | None = None,
) -> ColumnSelection:
    """Measure null shares once and fix the kept columns of ``df``.

    Only one small row per column reaches the driver.
    """
    decisions = sparse_column_drop(null_profile(df, table_name), (threshold,), protected)
    dropped = {r["column_name"] for r in decisions.where("dropped").select("column_name").collect()}
    kept = tuple(c for c in df.columns if c not in dropped)
    return ColumnSelection(table_name, float(threshold), kept, tuple(c for c in df.columns if c in dropped))


def drop_sparse_columns(
    df: DataFrame, table_name: str, threshold: float = JOB_THRESHOLD
) -> tuple[DataFrame, ColumnSelection]:
    """Prune ``df`` and return the selection used, for reuse at scoring time."""
    selection = fit_column_selection(df, table_name, threshold)
    return selection.apply(df), selection


_NULL_PROFILE_TEMPLATE = """
WITH app AS (SELECT DISTINCT * FROM application),
app_long AS (
  SELECT 'application' AS table_name, column_name, (SELECT count(*) FROM app) AS n_rows, null_count
  FROM (UNPIVOT (SELECT {app_null_counts} FROM app) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
),
prev_long AS (
  SELECT 'prev_application' AS table_name, column_name, (SELECT count(*) FROM prev_application) AS n_rows, null_count
  FROM (UNPIVOT (SELECT {prev_null_counts} FROM prev_application) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
)
SELECT table_name, column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(null_count AS BIGINT) AS null_count,
       CASE WHEN n_rows > 0 THEN null_count / n_rows END AS null_ratio
FROM (SELECT * FROM app_long UNION ALL SELECT * FROM prev_long)
"""


def null_profile_sql(app_columns: list[str], prev_columns: list[str]) -> str:
    """Fill the reference SQL with one null count per column."""
    def counts(cols: list[str]) -> str:
        return ", ".join(f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in cols)

    return _NULL_PROFILE_TEMPLATE.format(app_null_counts=counts(app_columns), prev_null_counts=counts(prev_columns))


def _columns(table: str) -> list[str]:
    from loanscore.sources.tables import table_columns

    return table_columns(table)


# Reference SQL (DuckDB) of the null profile of both tables.
NULL_PROFILE_SQL = null_profile_sql(_columns("application"), _columns("prev_application"))

# Reference SQL (DuckDB) of the drop decisions at thresholds 0.4 and 0.5.
SPARSE_COLUMN_DROP_SQL = f"""
WITH profile AS ({NULL_PROFILE_SQL}),
t AS (SELECT * FROM (VALUES (0.4::DOUBLE), (0.5::DOUBLE)) v(threshold)),
d AS (
  SELECT p.table_name, p.column_name, t.threshold, p.null_ratio,
    CASE WHEN p.table_name = 'application'
           THEN p.column_name IN ('SK_ID_CURR', 'SK_ID_PREV', 'TARGET', 'AMT_CREDIT', 'AMT_ANNUITY')
         WHEN p.table_name = 'prev_application'
           THEN p.column_name IN ('SK_ID_CURR', 'SK_ID_PREV', 'TARGET', 'AMT_ANNUITY', 'AMT_APPLICATION',
                                  'AMT_CREDIT', 'AMT_GOODS_PRICE', 'DAYS_DECISION', 'CNT_PAYMENT')
         ELSE false END AS protected
  FROM profile p, t
)
SELECT table_name, column_name, threshold, null_ratio, protected,
       (NOT protected) AND coalesce(null_ratio > threshold, false) AS dropped
FROM d
"""

# Reference SQL (DuckDB) of the loan tables' shapes.
TABLE_SHAPES_SQL = f"""
SELECT 'application' AS table_name, (SELECT count(*) FROM application) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM application)) AS n_distinct_rows,
       {len(_columns("application"))}::INT AS n_columns
UNION ALL
SELECT 'prev_application', (SELECT count(*) FROM prev_application),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM prev_application)), {len(_columns("prev_application"))}::INT
UNION ALL
SELECT 'installment', (SELECT count(*) FROM installment),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM installment)), {len(_columns("installment"))}::INT
"""
