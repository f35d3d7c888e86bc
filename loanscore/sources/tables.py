"""Declared schemas of the loan tables and how to load them.

Every table is read with its declared schema, never by inference, so a job sees
the same columns and types whatever the files hold.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanscore.sources.files import csv_scan

# One current loan application per applicant.
APPLICATION_DDL = (
    "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
    "FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN int, AMT_INCOME_TOTAL double, "
    "AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, "
    "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, "
    "NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, DAYS_BIRTH int, "
    "DAYS_EMPLOYED int, DAYS_REGISTRATION double, DAYS_ID_PUBLISH int, OWN_CAR_AGE double, "
    "OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, REGION_RATING_CLIENT int, "
    "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START int, ORGANIZATION_TYPE string, "
    "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, APARTMENTS_AVG double, "
    "FLOORSMAX_AVG double, TOTALAREA_MODE double, OBS_30_CNT_SOCIAL_CIRCLE double, "
    "DAYS_LAST_PHONE_CHANGE double, FLAG_DOCUMENT_3 int, AMT_REQ_CREDIT_BUREAU_YEAR double"
)

# Earlier loan applications of the same applicants.
PREV_APPLICATION_DDL = (
    "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
    "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, AMT_GOODS_PRICE double, "
    "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START int, "
    "FLAG_LAST_APPL_PER_CONTRACT string, RATE_DOWN_PAYMENT double, RATE_INTEREST_PRIMARY double, "
    "NAME_CONTRACT_STATUS string, DAYS_DECISION int, NAME_PAYMENT_TYPE string, "
    "CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, NAME_GOODS_CATEGORY string, "
    "CHANNEL_TYPE string, CNT_PAYMENT double, NAME_YIELD_GROUP string, DAYS_FIRST_DUE double, "
    "DAYS_TERMINATION double"
)

# One row per payment (or due, unpaid instalment) of an earlier loan.
INSTALLMENT_DDL = (
    "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, "
    "NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
    "AMT_INSTALMENT double, AMT_PAYMENT double"
)

# The raw NDJSON feed: one delivered line per row, seq being the delivery position.
CREDIT_STREAM_DDL = "seq bigint, sent_at timestamp, line string"

# Stored holdout predictions of three models, long form.
MODEL_SCORES_DDL = "SK_ID_CURR bigint, model string, label double, probability double"

# Weight sets for blending the three models.
BLEND_WEIGHTS_DDL = "weight_set int, w_rf double, w_lr double, w_gbt double"

# Ranges of settings to search when tuning the models.
TUNING_AXES_DDL = "axis_id bigint, model string, setting string, first_value double, last_value double, n_values int"

TABLE_DDL = {
    "application": APPLICATION_DDL,
    "prev_application": PREV_APPLICATION_DDL,
    "installment": INSTALLMENT_DDL,
    "credit_stream": CREDIT_STREAM_DDL,
    "model_scores": MODEL_SCORES_DDL,
    "blend_weights": BLEND_WEIGHTS_DDL,
    "tuning_axes": TUNING_AXES_DDL,
}


def table_schema(name: str) -> StructType:
    """The declared schema of a loan table."""
    return StructType.fromDDL(TABLE_DDL[name])


def table_columns(name: str) -> list[str]:
    """Column names of a loan table, in declared order (no session needed)."""
    return [part.strip().split(" ", 1)[0] for part in TABLE_DDL[name].split(",")]


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Where a table lives inside a folder of tables."""
    return posixpath.join(folder, f"{name}.{file_format}")


def load_table(spark: SparkSession, folder: str, name: str, file_format: str = "parquet") -> DataFrame:
    """Read one table of ``folder`` (``parquet`` or ``csv``) with its declared schema."""
    path = table_path(folder, name, file_format)
    if file_format == "csv":
        return csv_scan(spark, path, table_schema(name))
    return spark.read.schema(table_schema(name)).parquet(path)


def load_tables(spark: SparkSession, folder: str, *names: str, file_format: str = "parquet") -> tuple[DataFrame, ...]:
    """Read several tables of ``folder``, in the order named."""
    return tuple(load_table(spark, folder, n, file_format) for n in names)
