"""Readers for the raw formats the loan data arrives in: CSV and NDJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Quotes inside a value are doubled, so backslashes are ordinary; blanks at its ends stay. An empty
# text is written in quotes and a null as nothing. Values may hold line breaks, for which a file is
# read by one task: deliver a large table in many files.
CSV_DIALECT = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# The reader puts this where a file has nothing and makes it a null. It must differ from an empty text.
CSV_NULL = "\0null\0"


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header line.

    With ``schema`` the columns get the declared types; a header that names others, or a
    value that doesn't fit its type, is an error. Without it Spark infers them with one
    extra pass over the files.
    """
    reader = spark.read.options(**CSV_DIALECT, nullValue=CSV_NULL)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.option("mode", "FAILFAST").schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files that ``csv_scan`` reads back unchanged."""
    df.write.options(**CSV_DIALECT, emptyValue='""').csv(path)


def ndjson_scan(spark: SparkSession, path: str, min_partitions: int = 8) -> DataFrame:
    """Read a newline-delimited JSON file as raw text lines (column ``value``).

    Lines are kept verbatim so that malformed ones can be quarantined instead of
    being dropped by the JSON reader.
    """
    lines = spark.read.text(path)
    if lines.rdd.getNumPartitions() < min_partitions:
        lines = lines.repartition(min_partitions)
    return lines


def json_infer(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Parse NDJSON records into columns.

    Without ``schema`` the schema is inferred from all records, so it is the union
    of every record kind's fields; pass the envelope schema to skip inference.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
