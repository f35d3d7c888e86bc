"""Parse and classify feed lines.

Each delivered line should be ``{"type": T, "data": {...}}`` with T one of the
three record kinds. A line is parsed once into a VARIANT (binary JSON, no
schema inference), so a field seen in one line of a million keeps its value:
each payload is then read with its own kind's declared schema. Lines that are
not valid records are kept with a reason instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanscore.functions.columns import instalment_id
from loanscore.sources.tables import INSTALLMENT_DDL

RECORD_TYPES = ("application", "prev_application", "installment")

# Payload fields per record kind, with their types (unknown fields are ignored).
PAYLOAD_DDL = {
    "application": (
        "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, "
        "AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, DAYS_BIRTH int, "
        "DAYS_EMPLOYED int, EXT_SOURCE_2 double, ORGANIZATION_TYPE string"
    ),
    "prev_application": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, AMT_APPLICATION double, "
        "AMT_CREDIT double, AMT_GOODS_PRICE double, NAME_CONTRACT_STATUS string, DAYS_DECISION int, CNT_PAYMENT double, "
        "RATE_INTEREST_PRIVILEGED double"
    ),
    "installment": INSTALLMENT_DDL,
}

# Fields that make up each kind's record key, with their types; all must be
# JSON numbers that fit the type.
KEY_FIELDS = {
    "application": (("SK_ID_CURR", "bigint"),),
    "prev_application": (("SK_ID_PREV", "bigint"),),
    "installment": (("SK_ID_PREV", "bigint"), ("NUM_INSTALMENT_VERSION", "double"), ("NUM_INSTALMENT_NUMBER", "int")),
}

# Rejection reasons, in the order they are tested.
REJECTIONS = ("malformed", "unknown_type", "null_key")

# Variant type names of JSON numbers (DECIMAL carries a precision suffix).
_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "FLOAT", "DOUBLE")


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def payload_fields(record_type: str) -> list[tuple[str, str]]:
    """(name, type) of a record kind's payload fields, in declared order."""
    out = []
    for part in PAYLOAD_DDL[record_type].split(","):
        name, dtype = part.strip().split(" ", 1)
        out.append((name, dtype))
    return out


def payload_schema(record_type: str) -> StructType:
    return StructType.fromDDL(PAYLOAD_DDL[record_type])


def _field(data: Column, name: str, dtype: str = "variant") -> Column:
    return F.try_variant_get(data, f"$.{name}", dtype)


def json_kind(value: Column) -> Column:
    """JSON kind of a variant value: object, array, string, number, boolean, or null."""
    k = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(k.startswith("OBJECT"), "object")
        .when(k.startswith("ARRAY"), "array")
        .when(k == "STRING", "string")
        .when(k == "BOOLEAN", "boolean")
        .when(k == "VOID", "null")
        .when(_is_number_kind(k), "number")
        .otherwise("other")
    )


def record_key(record_type: Column, data: Column) -> Column:
    """The record key as text: applicant id, earlier-loan id, or ``SK_ID_PREV-V-N``."""
    prev = _field(data, "SK_ID_PREV", "bigint")
    return (
        F.when(record_type == "application", _field(data, "SK_ID_CURR", "bigint").cast("string"))
        .when(record_type == "prev_application", prev.cast("string"))
        .when(
            record_type == "installment",
            F.concat(
                prev.cast("string"), F.lit("-"),
                _field(data, "NUM_INSTALMENT_VERSION", "double").cast("string"), F.lit("-"),
                _field(data, "NUM_INSTALMENT_NUMBER", "int").cast("string"),
            ),
        )
    )


def parse_envelopes(feed: DataFrame) -> DataFrame:
    """Classify every line of ``feed`` (seq, sent_at, line).

    Adds ``record_type`` (the envelope's type when it is a JSON string, as sent),
    ``status`` (ok, malformed, unknown_type or null_key, first that applies),
    ``record_key`` for valid lines, and ``data``, the payload as a VARIANT.
    """
    # A repeated field, known or not, doesn't make a line malformed: its last value counts.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. As an array that ends with the line's hash, a
    # line that holds two records or any other text after the object shows it.
    mark = F.xxhash64("line")
    lines = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(lines, "$[1]", "bigint") == mark
    parsed = feed.withColumn("_v", F.when(whole, F.try_variant_get(lines, "$[0]", "variant")))
    data = _field(F.col("_v"), "data")
    type_value = _field(F.col("_v"), "type")
    parsed = parsed.withColumn("data", data).withColumn(
        "record_type",
        F.when(F.schema_of_variant(type_value) == "STRING", F.try_variant_get(F.col("_v"), "$.type", "string")),
    )
    rt = F.col("record_type")
    key_ok = F.lit(False)
    for kind in RECORD_TYPES:
        ok = F.lit(True)
        for name, dtype in KEY_FIELDS[kind]:
            is_number = _is_number_kind(F.schema_of_variant(_field(F.col("data"), name)))
            # A key with a fraction would be cut to another record's key.
            same = _field(F.col("data"), name, dtype).cast("double") == _field(F.col("data"), name, "double")
            ok = ok & F.coalesce(is_number & same, F.lit(False))
        key_ok = F.when(rt == kind, ok).otherwise(key_ok)
    status = (
        F.when(~F.coalesce(F.schema_of_variant(F.col("data")).startswith("OBJECT"), F.lit(False)), "malformed")
        .when(~F.coalesce(rt.isin(*RECORD_TYPES), F.lit(False)), "unknown_type")
        .when(~key_ok, "null_key")
        .otherwise("ok")
    )
    parsed = parsed.withColumn("status", status)
    return parsed.withColumn(
        "record_key", F.when(F.col("status") == "ok", record_key(rt, F.col("data")))
    ).drop("_v")


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per delivered line: rows sharing a seq are redeliveries (identical copies).

    Reports on parsed lines do not need this on the raw feed: parsing is
    row-local, so they project the few columns they need and drop repeated
    seqs afterwards, shuffling small rows instead of whole lines.
    """
    return feed.dropDuplicates(["seq"])


def envelope_status(parsed: DataFrame) -> DataFrame:
    """seq, record_type, status of every delivered line (redeliveries once)."""
    return parsed.select("seq", "record_type", "status").dropDuplicates(["seq"])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Every line refused, verbatim, with its reason."""
    return parsed.where(F.col("status") != "ok").select("seq", "sent_at", "line", F.col("status").alias("reason"))


def records(parsed: DataFrame, record_type: str) -> DataFrame:
    """Valid lines of one kind as typed rows: seq, record_id, then the payload fields.

    Each field is read from the payload with its declared type; an absent field
    or JSON null gives null, and fields outside the schema are ignored.
    """
    rows = parsed.where((F.col("status") == "ok") & (F.col("record_type") == record_type))
    fields = [_field(F.col("data"), name, dtype).alias(name) for name, dtype in payload_fields(record_type)]
    return rows.select("seq", F.col("record_key").alias("record_id"), *fields)


def route_by_type(parsed: DataFrame, types: tuple[str, ...] = RECORD_TYPES) -> dict[str, DataFrame]:
    """Typed rows of each valid record kind, one DataFrame per kind."""
    return {kind: records(parsed, kind) for kind in types}


def unwrap_installments(parsed: DataFrame) -> DataFrame:
    """Typed instalment rows with their composite record id, before any upsert (redeliveries once)."""
    rows = records(parsed, "installment")
    return rows.withColumn("record_id", instalment_id()).dropDuplicates(["seq"])


def outcome(parsed: DataFrame) -> Column:
    return F.when(F.col("status") == "ok", F.col("record_type")).otherwise(F.col("status"))


def ingest_type_counts(parsed: DataFrame) -> DataFrame:
    """Lines per outcome (record kind if valid, else the reason) and distinct keys per kind."""
    lines = parsed.select("seq", outcome(parsed).alias("outcome"), "status", "record_key").dropDuplicates(["seq"])
    return lines.groupBy("outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.when(F.first("status") == "ok", F.count_distinct("record_key")).cast("bigint").alias("n_keys"),
    )


def payload_field_census(parsed: DataFrame) -> DataFrame:
    """Every top-level payload field per record kind: lines present, non-null, and JSON kinds seen.

    ``parsed`` should hold each delivered line once (see ``distinct_lines``).
    """
    rows = parsed.where(F.col("status").isin("ok", "null_key"))
    entries = rows.select(
        "record_type", F.explode(F.try_variant_get(F.col("data"), "$", "map<string,variant>")).alias("field", "value")
    ).select("record_type", "field", json_kind(F.col("value")).alias("kind"))
    return entries.groupBy("record_type", "field").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_present"),
        F.count_if(F.col("kind") != "null").cast("bigint").alias("n_non_null"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))), ",").alias("json_kinds"),
    )


def _key_ok_sql(kind: str) -> str:
    sql_type = {"bigint": "BIGINT", "double": "DOUBLE", "int": "INTEGER"}
    return " AND ".join(
        f"json_type(j, '$.data.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"AND TRY_CAST(json_extract_string(j, '$.data.{name}') AS {sql_type[dtype]}) IS NOT NULL"
        for name, dtype in KEY_FIELDS[kind]
    )


# Reference SQL (DuckDB) over the feed. The parsed-lines block classifies every
# distinct line; later blocks build the typed rows and the final collections.
PARSED_LINES_SQL = """
SELECT seq, sent_at, line, record_type, j,
  CASE WHEN NOT data_ok THEN 'malformed'
       WHEN record_type IS NULL OR record_type NOT IN ('application', 'prev_application', 'installment') THEN 'unknown_type'
       WHEN NOT key_ok THEN 'null_key' ELSE 'ok' END AS status
FROM (
  SELECT *,
    CASE record_type
      WHEN 'application' THEN coalesce({app_key}, false)
      WHEN 'prev_application' THEN coalesce({prev_key}, false)
      WHEN 'installment' THEN coalesce({inst_key}, false)
      ELSE false END AS key_ok
  FROM (
    SELECT seq, sent_at, line, j,
      CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS record_type,
      coalesce(json_type(j, '$.data') = 'OBJECT', false) AS data_ok
    FROM (
      SELECT seq, sent_at, line,
        CASE WHEN json_valid(line) AND regexp_matches(line, '\\}\\s*$') THEN CAST(line AS JSON) END AS j
      FROM (SELECT DISTINCT seq, sent_at, line FROM credit_stream)
    )
  )
)
""".replace("{app_key}", _key_ok_sql("application")).replace("{prev_key}", _key_ok_sql("prev_application")).replace(
    "{inst_key}", _key_ok_sql("installment")
)

ENVELOPE_PARSE_SQL = f"SELECT seq, record_type, status FROM ({PARSED_LINES_SQL})"

REJECTED_LINES_SQL = (
    f"SELECT seq, timezone('UTC', sent_at) AS sent_at, line, status AS reason FROM ({PARSED_LINES_SQL}) WHERE status <> 'ok'"
)


def _typed(field: str, dtype: str) -> str:
    sql_type = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}[dtype]
    return f"TRY_CAST(json_extract_string(j, '$.data.{field}') AS {sql_type}) AS {field}"


def _typed_rows_sql(record_type: str) -> str:
    fields = ", ".join(_typed(n, t) for n, t in payload_fields(record_type))
    return (
        f"SELECT seq, {fields} FROM ({PARSED_LINES_SQL}) "
        f"WHERE status = 'ok' AND record_type = '{record_type}'"
    )


_INSTALMENT_ID = (
    "CAST(SK_ID_PREV AS VARCHAR) || '-' || CAST(CAST(NUM_INSTALMENT_VERSION AS DOUBLE) AS VARCHAR) || '-' "
    "|| CAST(NUM_INSTALMENT_NUMBER AS VARCHAR)"
)

_INSTALLMENT_FIELDS = ", ".join(n for n, _ in payload_fields("installment"))

UNWRAP_INSTALLMENTS_SQL = (
    f"SELECT seq, {_INSTALMENT_ID} AS record_id, {_INSTALLMENT_FIELDS} FROM ({_typed_rows_sql('installment')})"
)


def _collection_sql(record_type: str) -> str:
    fields = ", ".join(n for n, _ in payload_fields(record_type))
    key = {"application": "SK_ID_CURR", "prev_application": "SK_ID_PREV", "installment": _INSTALMENT_ID}[record_type]
    return (
        f"SELECT _id, {fields}, last_seq FROM ("
        f"SELECT {key} AS _id, {fields}, seq AS last_seq, "
        f"row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) AS rn FROM ({_typed_rows_sql(record_type)})"
        f") WHERE rn = 1"
    )


COLLECTION_APPLICATION_SQL = _collection_sql("application")
COLLECTION_PREV_APPLICATION_SQL = _collection_sql("prev_application")
COLLECTION_INSTALLMENT_SQL = _collection_sql("installment")

INGEST_TYPE_COUNTS_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
k AS (
  SELECT seq, CASE WHEN status = 'ok' THEN record_type ELSE status END AS outcome, status,
    CASE WHEN status = 'ok' THEN CASE record_type
      WHEN 'application' THEN CAST(TRY_CAST(json_extract_string(j, '$.data.SK_ID_CURR') AS BIGINT) AS VARCHAR)
      WHEN 'prev_application' THEN CAST(TRY_CAST(json_extract_string(j, '$.data.SK_ID_PREV') AS BIGINT) AS VARCHAR)
      ELSE CAST(TRY_CAST(json_extract_string(j, '$.data.SK_ID_PREV') AS BIGINT) AS VARCHAR) || '-'
        || CAST(TRY_CAST(json_extract_string(j, '$.data.NUM_INSTALMENT_VERSION') AS DOUBLE) AS VARCHAR) || '-'
        || CAST(TRY_CAST(json_extract_string(j, '$.data.NUM_INSTALMENT_NUMBER') AS INTEGER) AS VARCHAR) END END AS k
  FROM p
)
SELECT outcome, count(*) AS n_lines, CASE WHEN any_value(status) = 'ok' THEN count(DISTINCT k) END AS n_keys
FROM k GROUP BY outcome
"""

STREAM_INGEST_SQL = f"""
SELECT 'application' AS collection, CAST(_id AS VARCHAR) AS record_id, last_seq FROM ({COLLECTION_APPLICATION_SQL})
UNION ALL SELECT 'prev_application', CAST(_id AS VARCHAR), last_seq FROM ({COLLECTION_PREV_APPLICATION_SQL})
UNION ALL SELECT 'installment', _id, last_seq FROM ({COLLECTION_INSTALLMENT_SQL})
"""

STORE_INVENTORY_SQL = f"""
SELECT collection, count(*) AS n_records FROM ({STREAM_INGEST_SQL}) GROUP BY collection
UNION ALL SELECT c, 0 FROM (VALUES ('application'), ('prev_application'), ('installment')) v(c)
WHERE c NOT IN (SELECT collection FROM ({STREAM_INGEST_SQL}))
"""

GENDER_DASHBOARD_SQL = f"""
SELECT 'Male' AS label, count(*) FILTER (WHERE CODE_GENDER = 'M') AS n FROM ({COLLECTION_APPLICATION_SQL})
UNION ALL SELECT 'Female', count(*) FILTER (WHERE CODE_GENDER = 'F') FROM ({COLLECTION_APPLICATION_SQL})
"""

REVOLVING_LOAN_LOOKUP_SQL = f"""
WITH m AS (SELECT * FROM ({COLLECTION_APPLICATION_SQL}) WHERE NAME_CONTRACT_TYPE = 'Revolving loans')
SELECT (SELECT count(*) FROM m) AS n_matching, f.SK_ID_CURR AS first_id, f.CODE_GENDER, f.AMT_CREDIT, f.AMT_ANNUITY
FROM (SELECT 1) d LEFT JOIN (SELECT * FROM m ORDER BY SK_ID_CURR LIMIT 1) f ON true
"""

STORE_FIRST_RECORDS_SQL = f"""
SELECT * FROM (SELECT 'application' AS collection, CAST(_id AS VARCHAR) AS record_id, SK_ID_CURR AS sk_id_curr, last_seq
               FROM ({COLLECTION_APPLICATION_SQL}) ORDER BY _id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'prev_application', CAST(_id AS VARCHAR), SK_ID_CURR, last_seq
               FROM ({COLLECTION_PREV_APPLICATION_SQL}) ORDER BY _id LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'installment', _id, SK_ID_CURR, last_seq
               FROM ({COLLECTION_INSTALLMENT_SQL}) ORDER BY _id COLLATE "C" LIMIT 1)
"""

STORE_FEATURE_TABLE_SQL = f"""
WITH app AS ({COLLECTION_APPLICATION_SQL}),
p AS (
  SELECT SK_ID_CURR, avg(AMT_CREDIT / nullif(AMT_ANNUITY, 0)) AS prev_avg_LOAN_DURATION,
    avg(AMT_ANNUITY) AS prev_avg_AMT_ANNUITY, avg(AMT_APPLICATION) AS prev_avg_AMT_APPLICATION,
    avg(AMT_CREDIT) AS prev_avg_AMT_CREDIT, avg(AMT_GOODS_PRICE) AS prev_avg_AMT_GOODS_PRICE,
    avg(DAYS_DECISION) AS prev_avg_DAYS_DECISION, avg(CNT_PAYMENT) AS prev_avg_CNT_PAYMENT
  FROM ({COLLECTION_PREV_APPLICATION_SQL}) GROUP BY SK_ID_CURR
),
i AS (
  SELECT SK_ID_CURR, avg(DAYS_INSTALMENT) AS inst_avg_DAYS_INSTALMENT, avg(DAYS_ENTRY_PAYMENT) AS inst_avg_DAYS_ENTRY_PAYMENT,
    avg(AMT_INSTALMENT) AS inst_avg_AMT_INSTALMENT, avg(AMT_PAYMENT) AS inst_avg_AMT_PAYMENT
  FROM ({COLLECTION_INSTALLMENT_SQL}) GROUP BY SK_ID_CURR
)
SELECT app.SK_ID_CURR, app.TARGET AS label,
  coalesce(app.AMT_CREDIT, 0) AS AMT_CREDIT, coalesce(app.AMT_ANNUITY, 0) AS AMT_ANNUITY,
  coalesce(app.AMT_CREDIT / nullif(app.AMT_ANNUITY, 0), 0) AS LOAN_DURATION,
  coalesce(p.prev_avg_LOAN_DURATION, 0) AS prev_avg_LOAN_DURATION, coalesce(p.prev_avg_AMT_ANNUITY, 0) AS prev_avg_AMT_ANNUITY,
  coalesce(p.prev_avg_AMT_APPLICATION, 0) AS prev_avg_AMT_APPLICATION, coalesce(p.prev_avg_AMT_CREDIT, 0) AS prev_avg_AMT_CREDIT,
  coalesce(p.prev_avg_AMT_GOODS_PRICE, 0) AS prev_avg_AMT_GOODS_PRICE, coalesce(p.prev_avg_DAYS_DECISION, 0) AS prev_avg_DAYS_DECISION,
  coalesce(p.prev_avg_CNT_PAYMENT, 0) AS prev_avg_CNT_PAYMENT,
  coalesce(i.inst_avg_DAYS_INSTALMENT, 0) AS inst_avg_DAYS_INSTALMENT, coalesce(i.inst_avg_DAYS_ENTRY_PAYMENT, 0) AS inst_avg_DAYS_ENTRY_PAYMENT,
  coalesce(i.inst_avg_AMT_INSTALMENT, 0) AS inst_avg_AMT_INSTALMENT, coalesce(i.inst_avg_AMT_PAYMENT, 0) AS inst_avg_AMT_PAYMENT
FROM app LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN i USING (SK_ID_CURR)
"""

PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_LINES_SQL}) WHERE status IN ('ok', 'null_key')),
f AS (
  SELECT record_type, field, json_type(json_extract(j, '$.data'), '$."' || field || '"') AS kind
  FROM (SELECT record_type, j, unnest(json_keys(j, '$.data')) AS field FROM p)
),
k AS (
  SELECT record_type, field,
    CASE WHEN kind = 'NULL' THEN NULL WHEN kind = 'OBJECT' THEN 'object' WHEN kind = 'ARRAY' THEN 'array'
         WHEN kind = 'VARCHAR' THEN 'string' WHEN kind = 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind
  FROM f
)
SELECT record_type, field, count(*) AS n_present, count(kind) AS n_non_null,
       coalesce(array_to_string(list_sort(list_distinct(list(kind) FILTER (WHERE kind IS NOT NULL))), ','), '') AS json_kinds
FROM k GROUP BY record_type, field
"""
