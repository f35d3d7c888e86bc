"""Report tables behind the dashboard and the store lookups.

Each is one aggregation (or one filter) over the application table, with
identical repeated rows counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscore.operators.profile import distinct_rows

KEY = "SK_ID_CURR"

# Categorical application columns surveyed for the dashboard and store queries.
SURVEYED_COLUMNS = ("CODE_GENDER", "NAME_CONTRACT_TYPE", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "ORGANIZATION_TYPE")

# Gender codes shown on the dashboard pie, with their labels.
GENDER_LABELS = (("Male", "M"), ("Female", "F"))


def class_balance(app: DataFrame, label: str = "TARGET") -> DataFrame:
    """Rows per label value and their share of all rows."""
    counts = distinct_rows(app.select(KEY, label), KEY).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select(
        F.col(label).alias("label"), F.col("n").cast("bigint").alias("n"), F.try_divide(F.col("n"), total).alias("share")
    )


def distinct_values(app: DataFrame, columns: tuple[str, ...] = SURVEYED_COLUMNS) -> DataFrame:
    """Every stored value (null included) of each surveyed column, with its row count.

    The columns are unpivoted to (column_name, value) and counted in one
    aggregation; values are compared exactly as stored.
    """
    rows = distinct_rows(app.select(KEY, *columns), KEY)
    long = rows.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        )
    )
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def gender_counts(app: DataFrame, gender: str = "CODE_GENDER", distinct: bool = True) -> DataFrame:
    """Exactly two rows, Male and Female; other codes and nulls count in neither.

    With ``distinct`` repeated application rows count once; a keyed collection
    (one record per applicant) needs no such step.
    """
    rows = distinct_rows(app.select(KEY, gender), KEY) if distinct else app
    counts = rows.agg(*[F.count_if(F.col(gender) == code).alias(lbl) for lbl, code in GENDER_LABELS])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(lbl).alias("label"), F.col(lbl).cast("bigint").alias("n")) for lbl, _ in GENDER_LABELS]))
    )


def grouped_totals(df: DataFrame, x: str, series: str, value: str, key: str | None = KEY) -> DataFrame:
    """Row count and total ``value`` per (x, series) pair; nulls form their own groups."""
    rows = distinct_rows(df.select(key, x, series, value), key) if key else df
    return rows.groupBy(x, series).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_applications"),
        F.sum(F.col(value).cast("double")).alias("total_credit"),
    )


def share_with_other(
    df: DataFrame, name: str = "ORGANIZATION_TYPE", value: str = "AMT_CREDIT", floor: float = 200000.0, key: str | None = KEY
) -> DataFrame:
    """Each name's share of the total value, rows below ``floor`` (or unnamed) folded into Other.

    The fold is decided per row, so one name can feed both itself and Other.
    """
    rows = distinct_rows(df.select(key, name, value), key) if key else df
    rows = rows.where(F.col(value).isNotNull())
    labelled = rows.select(
        F.when((F.col(value) < floor) | F.col(name).isNull(), F.lit("Other")).otherwise(F.col(name)).alias("name"),
        F.col(value).cast("double").alias("v"),
    )
    totals = labelled.groupBy("name").agg(F.sum("v").alias("total_credit"))
    grand = totals.agg(F.sum("total_credit")).scalar()
    return totals.select("name", "total_credit", F.try_divide(F.col("total_credit"), grand).alias("share"))


def filter_equals(df: DataFrame, conditions: dict[str, object]) -> DataFrame:
    """Rows matching every field equality (exact; null never matches)."""
    pred = F.lit(True)
    for column, value in conditions.items():
        pred = pred & (F.col(column) == F.lit(value))
    return df.where(pred)


def count_where(df: DataFrame, conditions: dict[str, object] | None = None) -> DataFrame:
    """One row: all records, or those matching the equalities."""
    if not conditions:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    pred = F.lit(True)
    for column, value in conditions.items():
        pred = pred & (F.col(column) == F.lit(value))
    return df.agg(F.count_if(pred).cast("bigint").alias("n"))


def applications_matching(app: DataFrame, conditions: dict[str, object] | None = None) -> DataFrame:
    """Store-style lookup: applications matching all equalities (default: revolving loans of women)."""
    conditions = conditions or {"NAME_CONTRACT_TYPE": "Revolving loans", "CODE_GENDER": "F"}
    rows = distinct_rows(app.select(KEY, "TARGET", "AMT_CREDIT", "AMT_ANNUITY", *conditions), KEY)
    return filter_equals(rows, conditions).select(KEY, "TARGET", "AMT_CREDIT", "AMT_ANNUITY")


def limit_rows(df: DataFrame, n: int, order_by: str | list[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n, planned per partition then merged)."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*cols).limit(n)


def application_cap(app: DataFrame, cap: int = 10000) -> DataFrame:
    """The ``cap`` applications with the smallest ids, numbered 1, 2, ... by id.

    The top-n keeps at most ``cap`` rows, so numbering them in one ordered
    window touches a bounded amount of data.
    """
    top = limit_rows(distinct_rows(app.select(KEY, "TARGET", "AMT_CREDIT", "AMT_ANNUITY"), KEY), cap, KEY)
    return top.select(F.row_number().over(Window.orderBy(KEY)).cast("bigint").alias("position"), "*")


def first_match(df: DataFrame, conditions: dict[str, object] | None, order_by: str) -> DataFrame:
    """The first record by ``order_by`` among those matching the equalities."""
    rows = filter_equals(df, conditions) if conditions else df
    return rows.orderBy(order_by).limit(1)


def label_index(app: DataFrame, label: str = "TARGET") -> DataFrame:
    """Label values, their counts and the label encoder's index (most frequent first).

    The mapping is the one Spark's ``StringIndexer`` fits (frequency descending,
    equal counts by text); only the distinct labels are transformed.
    """
    from pyspark.ml.feature import StringIndexer

    text = distinct_rows(app.select(KEY, label), KEY).select(F.col(label).cast("string").alias("label"))
    model = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(text)
    counts = text.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return model.transform(counts).select("label", "n", "label_index")


# Reference SQL (DuckDB) for the reports.
CLASS_BALANCE_SQL = """
WITH a AS (SELECT DISTINCT SK_ID_CURR, TARGET FROM application)
SELECT TARGET AS label, count(*) AS n, count(*) / (SELECT count(*) FROM a) AS share FROM a GROUP BY TARGET
"""

DISTINCT_VALUES_SQL = """
WITH a AS (SELECT DISTINCT SK_ID_CURR, CODE_GENDER, NAME_CONTRACT_TYPE, NAME_TYPE_SUITE, NAME_INCOME_TYPE,
                  ORGANIZATION_TYPE FROM application)
SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS value, count(*) AS n FROM a GROUP BY ALL
UNION ALL SELECT 'NAME_CONTRACT_TYPE', NAME_CONTRACT_TYPE, count(*) FROM a GROUP BY ALL
UNION ALL SELECT 'NAME_TYPE_SUITE', NAME_TYPE_SUITE, count(*) FROM a GROUP BY ALL
UNION ALL SELECT 'NAME_INCOME_TYPE', NAME_INCOME_TYPE, count(*) FROM a GROUP BY ALL
UNION ALL SELECT 'ORGANIZATION_TYPE', ORGANIZATION_TYPE, count(*) FROM a GROUP BY ALL
"""

GENDER_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT SK_ID_CURR, CODE_GENDER FROM application)
SELECT 'Male' AS label, count(*) FILTER (WHERE CODE_GENDER = 'M') AS n FROM a
UNION ALL SELECT 'Female', count(*) FILTER (WHERE CODE_GENDER = 'F') FROM a
"""

GROUPED_TOTALS_SQL = """
SELECT NAME_CONTRACT_TYPE, CODE_GENDER, count(*) AS n_applications, sum(AMT_CREDIT) AS total_credit
FROM (SELECT DISTINCT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, AMT_CREDIT FROM application) GROUP BY ALL
"""

SHARE_WITH_OTHER_SQL = """
WITH a AS (SELECT DISTINCT SK_ID_CURR, ORGANIZATION_TYPE, AMT_CREDIT FROM application WHERE AMT_CREDIT IS NOT NULL),
l AS (SELECT CASE WHEN AMT_CREDIT < 200000 OR ORGANIZATION_TYPE IS NULL THEN 'Other' ELSE ORGANIZATION_TYPE END AS name,
             AMT_CREDIT FROM a),
t AS (SELECT name, sum(AMT_CREDIT) AS total_credit FROM l GROUP BY name)
SELECT name, total_credit, total_credit / (SELECT sum(total_credit) FROM t) AS share FROM t
"""

APPLICATIONS_MATCHING_SQL = """
SELECT DISTINCT SK_ID_CURR, TARGET, AMT_CREDIT, AMT_ANNUITY FROM application
WHERE NAME_CONTRACT_TYPE = 'Revolving loans' AND CODE_GENDER = 'F'
"""

APPLICATION_CAP_SQL = """
SELECT row_number() OVER (ORDER BY SK_ID_CURR) AS position, SK_ID_CURR, TARGET, AMT_CREDIT, AMT_ANNUITY
FROM (SELECT DISTINCT SK_ID_CURR, TARGET, AMT_CREDIT, AMT_ANNUITY FROM application)
ORDER BY SK_ID_CURR LIMIT 10000
"""

LABEL_INDEX_SQL = """
WITH c AS (SELECT CAST(TARGET AS VARCHAR) AS label, count(*) AS n
           FROM (SELECT DISTINCT SK_ID_CURR, TARGET FROM application) GROUP BY 1)
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index FROM c
"""
