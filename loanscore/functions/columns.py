"""Column expressions for loan data.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


def loan_duration(credit: str = "AMT_CREDIT", annuity: str = "AMT_ANNUITY") -> Column:
    """Loan duration in payments: credit / annuity, null for a 0 or null annuity."""
    return F.try_divide(F.col(credit).cast("double"), F.col(annuity).cast("double"))


def composite_id(*parts: str, sep: str = "-") -> Column:
    """Text key joining parts with ``sep``; null when any part is null.

    ``concat`` is used on purpose: ``concat_ws`` would skip a null part and build
    a wrong key that collides with another record's.
    """
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(F.col(part).cast("string"))
    return F.concat(*pieces)


def instalment_id(
    prev: str = "SK_ID_PREV",
    version: str = "NUM_INSTALMENT_VERSION",
    number: str = "NUM_INSTALMENT_NUMBER",
) -> Column:
    """Instalment record key ``SK_ID_PREV-V-N``, V written as a double (``1.0``)."""
    return F.concat(
        F.col(prev).cast("bigint").cast("string"),
        F.lit("-"),
        F.col(version).cast("double").cast("string"),
        F.lit("-"),
        F.col(number).cast("int").cast("string"),
    )


def positive_probability(probability: str = "probability") -> Column:
    """Probability of label 1 from a Spark ML probability vector."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(probability)).getItem(1)


def format_fixed(column: str | Column, digits: int = 10) -> Column:
    """Fixed-point text of a double with exactly ``digits`` decimals."""
    col = F.col(column) if isinstance(column, str) else column
    return F.format_string(f"%.{digits}f", col.cast("double"))


def numeric_columns(schema: StructType, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of the numeric columns of ``schema``, minus ``exclude``."""
    return [f.name for f in schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def natural_id(df, column: str, name: str = "_id"):
    """Copy a record's own key to ``_id``, keeping its type."""
    return df.withColumn(name, F.col(column))
