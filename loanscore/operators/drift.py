"""Distribution drift between two tables, such as the feed's applications and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscore.streaming.envelope import COLLECTION_APPLICATION_SQL, payload_fields

# The application fields that both the feed and the training table have, keys and label aside.
APPLICATION_FIELDS = {n: t for n, t in payload_fields("application") if n not in ("SK_ID_CURR", "TARGET")}


def value_shares(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One pass over ``df``: per field the missing values, per text value its rows, and the numbers' mean and deviation.

    Columns: field, value (null for numbers and missing text), n, missing, mean, deviation. Null and NaN are missing.
    """
    entries = []
    for name, dtype in fields.items():
        text, column = dtype == "string", F.col(name)
        number = F.lit(None).cast("double") if text else F.nanvl(column.cast("double"), F.lit(None).cast("double"))
        entries.append(F.struct(F.lit(name).alias("field"), (column if text else F.lit(None).cast("string")).alias("value"), number.alias("number"),
                                (column if text else number).isNull().alias("missing")))
    return df.select(F.inline(F.array(*entries))).groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("missing").alias("missing"), F.avg("number").alias("mean"), F.stddev_pop("number").alias("deviation"))


def drift(table: DataFrame, store: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Per field: missing_table, missing_store (shares, null for an empty side) and shift.

    The shift of a number is the difference of the means in standard deviations of ``table``;
    that of a text is half the sum of the differences between its values' shares, from 0 (the
    same shares) to 1 (no value in common). It is null if a side has no values.
    """
    sides = [value_shares(df, fields).withColumn("side", F.lit(k)) for k, df in enumerate((table, store))]
    shares = sides[0].unionByName(sides[1])
    known = F.col("n") - F.col("missing")
    totals = [F.sum(F.when(F.col("side") == k, v)).alias(f"{name}{k}") for k in (0, 1) for name, v in (("n", F.col("n")), ("missing", F.col("missing")))]
    moments = [F.max(F.when(F.col("side") == k, F.col(c))).alias(f"{c}{k}") for k in (0, 1) for c in ("mean", "deviation")]
    by_field = shares.groupBy("field").agg(*totals, *moments)
    rows = [F.coalesce(F.sum(F.when(F.col("side") == k, known)), F.lit(0)).alias(f"rows{k}") for k in (0, 1)]
    values = shares.where("value is not null").groupBy("field", "value").agg(*rows).join(by_field.select("field", "n0", "n1", "missing0", "missing1"), "field")
    apart = F.abs(F.try_divide("rows0", F.col("n0") - F.col("missing0")) - F.try_divide("rows1", F.col("n1") - F.col("missing1")))
    # A side without values makes every difference null, and so their sum.
    text = values.groupBy("field").agg((F.sum(apart) / 2).alias("text_shift"))
    names = table.sparkSession.createDataFrame([(n,) for n in fields], "field string")
    return names.join(by_field, "field", "left").join(text, "field", "left").select(
        "field", F.try_divide("missing0", "n0").alias("missing_table"), F.try_divide("missing1", "n1").alias("missing_store"),
        F.coalesce("text_shift", F.try_divide(F.col("mean1") - F.col("mean0"), F.col("deviation0"))).alias("shift"))


def _numeric_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS field, avg(CAST(t.v IS NULL AS INT)) FILTER (side = 0) AS missing_table, avg(CAST(t.v IS NULL AS INT)) FILTER (side = 1) AS missing_store,
       (avg(v) FILTER (side = 1) - avg(v) FILTER (side = 0)) / nullif(stddev_pop(v) FILTER (side = 0), 0) AS shift
FROM (SELECT 0 AS side, CAST("{name}" AS DOUBLE) AS v FROM a UNION ALL SELECT 1, CAST("{name}" AS DOUBLE) FROM s) t"""


def _text_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS field, (SELECT avg(CAST("{name}" IS NULL AS INT)) FROM a) AS missing_table, (SELECT avg(CAST("{name}" IS NULL AS INT)) FROM s) AS missing_store,
       (SELECT sum(abs(coalesce(x.p, 0) - coalesce(y.p, 0))) / 2
        FROM (SELECT "{name}" AS v, count(*) / sum(count(*)) OVER () AS p FROM a WHERE "{name}" IS NOT NULL GROUP BY 1) x
        FULL JOIN (SELECT "{name}" AS v, count(*) / sum(count(*)) OVER () AS p FROM s WHERE "{name}" IS NOT NULL GROUP BY 1) y USING (v)) AS shift"""


def drift_sql(table: str, store: str, fields: dict[str, str]) -> str:
    """DuckDB SQL for ``drift`` between two queries."""
    parts = [(_text_sql if t == "string" else _numeric_sql)(n) for n, t in fields.items()]
    return f"WITH a AS ({table}), s AS ({store}) " + " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)


# Reference SQL (DuckDB): the training table against the applications that the feed has brought.
FEED_DRIFT_SQL = drift_sql("SELECT DISTINCT * FROM application", COLLECTION_APPLICATION_SQL, APPLICATION_FIELDS)
