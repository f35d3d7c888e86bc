"""A keyed record store on Parquet: batch upserts, latest record per key on read.

Every micro-batch of the feed is written to its own folder of the ``records`` table,
partitioned by collection, and its refused lines to the ``rejected`` table. Writing a
batch id again replaces that batch, so a retried or replayed batch never duplicates
anything. Full extracts of tables are merged in as further batches.

Readers settle each key: of its versions the one that stands last in the feed counts,
and an extract counts as later than all that the store held when it was merged. The
merge is a per-key top-1 that Spark pre-limits map-side, so a key updated many times
costs one row per task.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscore.functions.columns import instalment_id
from loanscore.sources.tables import INSTALLMENT_DDL
from loanscore.streaming import envelope
from loanscore.streaming.envelope import RECORD_TYPES, payload_fields

# Key type of each collection's _id.
ID_TYPES = {"application": "bigint", "prev_application": "bigint", "installment": "string"}

# Where a line stands in the feed: its delivery number, or in text files the file, the
# first byte of the part that was read at once, and a number that grows within that part.
POSITION = {"seq": "bigint", "file": "string", "block": "bigint", "row": "bigint"}

REJECTED_DDL = ", ".join(f"{n} {t}" for n, t in POSITION.items()) + ", sent_at timestamp, line string, reason string"

METRICS_DDL = (
    "batch_id bigint, n_lines bigint, n_application bigint, n_prev_application bigint, "
    "n_installment bigint, n_rejected bigint, seconds double"
)


def _union_fields() -> list[tuple[str, str]]:
    out: dict[str, str] = {}
    for kind in RECORD_TYPES:
        for name, dtype in payload_fields(kind):
            if out.setdefault(name, dtype) != dtype:
                raise ValueError(f"payload field {name} has two types")
    return list(out.items())


# Stored layout shared by all collections (the partition column ``collection`` comes from
# the folder name). ``import_no`` numbers the extracts merged in; it is null for feed lines.
BATCH_FIELDS = [("record_id", "string"), *POSITION.items(), ("import_no", "int")] + _union_fields()
BATCH_DDL = ", ".join(f"{n} {t}" for n, t in BATCH_FIELDS)


def _is_missing(exc: Exception, *conditions: str) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    condition = getattr(exc, "getCondition", lambda: None)()
    return condition in conditions or any(c in str(exc) for c in conditions)


def latest_by_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` values (nulls lowest).

    Planned as a per-key top-1: Spark limits each key to one row inside every
    map task before the shuffle (a window group limit), so a key updated many
    times, or a hot key, sends one row per task, and no wide struct aggregate
    has to be sorted.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


class KeyedStore:
    """The three record collections, the quarantine of rejected lines, and batch metrics.

    Layout under ``root``: ``records/batch=<name>/collection=<name>/``,
    ``rejected/batch=<name>/`` and ``_metrics/``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._records = posixpath.join(root, "records")
        self._rejected = posixpath.join(root, "rejected")

    def write_records(self, rows: DataFrame, batch_id: int) -> None:
        """Write the records of one feed batch (``BATCH_FIELDS`` plus ``collection``); the same batch id replaces it."""
        rows.select(*[n for n, _ in BATCH_FIELDS], "collection").write.mode("overwrite").partitionBy(
            "collection"
        ).parquet(posixpath.join(self._records, f"batch={batch_id}"))

    def write_rejected(self, rows: DataFrame, batch_id: int) -> None:
        """Write the refused lines of one feed batch; the same batch id replaces them."""
        rows.write.mode("overwrite").parquet(posixpath.join(self._rejected, f"batch={batch_id}"))

    def batch_counts(self, batch_id: int) -> dict[str, int]:
        """Rows that one feed batch wrote per collection, and to ``rejected``; only file footers are read."""
        records = self._read(posixpath.join(self._records, f"batch={batch_id}"), "collection string").groupBy("collection").count()
        rejected = self._read(posixpath.join(self._rejected, f"batch={batch_id}"), REJECTED_DDL).count()
        return {row["collection"]: row["count"] for row in records.collect()} | {"rejected": rejected}

    def write_metrics(self, rows: DataFrame, batch_id: int) -> None:
        rows.coalesce(1).write.mode("overwrite").parquet(posixpath.join(self.root, "_metrics", f"batch-{batch_id:012d}"))

    def import_tables(self, tables: dict[str, DataFrame]) -> None:
        """Merge full extracts, by collection name, into the collections.

        An extract's row replaces the record of its key whole; keys that it lacks stay as they
        are, and lines that the feed delivers later replace it in turn. Merging the same extract
        again changes nothing. Of rows that share a key, ``keyed_rows`` says which one counts.
        """
        last = self._read(self._records, BATCH_DDL).agg(
            F.max(F.struct(*POSITION)).alias("position"), F.coalesce(F.max("import_no"), F.lit(0)).alias("import_no")).first()
        position = last["position"].asDict() if last["position"] else {}
        given = {**{n: F.lit(position.get(n)) for n in POSITION}, "import_no": F.lit(last["import_no"] + 1)}
        merged = None
        for name, rows in tables.items():
            own = {n for n, _ in payload_fields(name)} & set(rows.columns)
            keyed = keyed_rows(rows, name)
            rows = keyed.select(F.lit(name).alias("collection"), *[
                given.get(n, F.col("_id") if n == "record_id" else F.col(n) if n in own else F.lit(None)).cast(t).alias(n) for n, t in BATCH_FIELDS])
            merged = rows if merged is None else merged.unionByName(rows)
        merged.write.mode("append").partitionBy("collection").parquet(posixpath.join(self._records, f"batch=import-{last['import_no'] + 1}"))

    def _read(self, path: str, ddl: str, recursive: bool = False) -> DataFrame:
        reader = self.spark.read.schema(ddl)
        if recursive:
            reader = reader.option("recursiveFileLookup", "true")
        try:
            return reader.parquet(path)
        except Exception as exc:  # nothing written yet reads as empty
            if _is_missing(exc, "PATH_NOT_FOUND"):
                return self.spark.createDataFrame([], ddl)
            raise

    def versions(self, name: str) -> DataFrame:
        """Every stored version of a collection's records: _id, the payload fields, and what orders them."""
        rows = self._read(self._records, f"{BATCH_DDL}, batch string, collection string").where(F.col("collection") == name)
        return rows.select(F.col("record_id").cast(ID_TYPES[name]).alias("_id"), *[n for n, _ in payload_fields(name)], *POSITION, "import_no")

    def collection(self, name: str) -> DataFrame:
        """The current records of a collection: _id, the payload fields, and last_seq, the delivery number of the
        record's feed line (null if it came from an extract or from a feed without such numbers)."""
        latest = latest_by_key(self.versions(name), "_id", [*POSITION, "import_no"])
        return latest.select("_id", *[n for n, _ in payload_fields(name)], F.when(F.col("import_no").isNull(), F.col("seq")).alias("last_seq"))

    def rejected(self) -> DataFrame:
        """Quarantined lines, each delivered line once: seq, sent_at, line, reason."""
        lines = self._read(self._rejected, f"{REJECTED_DDL}, batch string").dropDuplicates([*POSITION])
        return lines.select("seq", "sent_at", "line", "reason")

    def metrics(self) -> DataFrame:
        """One row per micro-batch written."""
        return self._read(posixpath.join(self.root, "_metrics"), METRICS_DDL, recursive=True)

    def inventory(self) -> DataFrame:
        """Each collection with its number of records (distinct keys)."""
        out = None
        for name in RECORD_TYPES:
            f = self.versions(name).agg(F.count_distinct("_id").cast("bigint").alias("n_records")).select(
                F.lit(name).alias("collection"), "n_records"
            )
            out = f if out is None else out.unionByName(f)
        return out

    def records(self) -> DataFrame:
        """Every record of the final store: collection, record_id (the key as text), last_seq, sk_id_curr (its
        applicant) and amount (its credit, of an instalment what was paid)."""
        out = None
        for name in RECORD_TYPES:
            f = self.collection(name).select(
                F.lit(name).alias("collection"), F.col("_id").cast("string").alias("record_id"), "last_seq",
                F.col("SK_ID_CURR").alias("sk_id_curr"), F.col("AMT_PAYMENT" if name == "installment" else "AMT_CREDIT").alias("amount"),
            )
            out = f if out is None else out.unionByName(f)
        return out

    def first_records(self) -> DataFrame:
        """The record with the smallest key of each non-empty collection (numbers as numbers, text as text)."""
        out = None
        for name in RECORD_TYPES:
            # Only versions of the smallest key have to be settled.
            versions = self.versions(name)
            first = versions.where(F.col("_id") == versions.agg(F.min("_id")).scalar())
            f = latest_by_key(first, "_id", [*POSITION, "import_no"]).select(
                F.lit(name).alias("collection"),
                F.col("_id").cast("string").alias("record_id"),
                F.col("SK_ID_CURR").cast("bigint").alias("sk_id_curr"),
                F.when(F.col("import_no").isNull(), F.col("seq")).alias("last_seq"),
            )
            out = f if out is None else out.unionByName(f)
        return out


def keyed_rows(rows: DataFrame, collection: str) -> DataFrame:
    """A table's rows with their record key in ``_id``, one per key; rows without a whole key are left out.

    Of instalments that share a key the greatest by the merge order counts; other rows
    that share one are taken to be copies.
    """
    if collection == "installment":
        keyed = installment_keyed_merge(rows)
    else:
        key = "SK_ID_CURR" if collection == "application" else "SK_ID_PREV"
        keyed = rows.withColumn("_id", F.col(key)).dropDuplicates([key])
    return keyed.where(F.col("_id").isNotNull())


# Order that picks the surviving instalment row per key in a batch upsert.
INSTALLMENT_MERGE_ORDER = ["DAYS_INSTALMENT", "AMT_INSTALMENT", "AMT_PAYMENT", "DAYS_ENTRY_PAYMENT"]


def installment_keyed_merge(inst: DataFrame) -> DataFrame:
    """One instalment per composite key ``SK_ID_PREV-V-N``: the greatest by the merge order.

    Deterministic whatever the row order or partitioning, so merging the same
    rows again gives the same collection.
    """
    cols = inst.columns
    keyed = inst.select(instalment_id().alias("_id"), *cols)
    return latest_by_key(keyed, "_id", INSTALLMENT_MERGE_ORDER)


def merge_installments(inst: DataFrame, path: str) -> None:
    """Merge a table of instalments into the collection at ``path``.

    Keys that ``inst`` lacks stay as they are. The batch is appended and versions of a key
    are settled on reading, so merging the same rows again changes nothing.
    """
    write_keyed(installment_keyed_merge(inst), path, mode="append")


def merged_installments(spark: SparkSession, path: str) -> DataFrame:
    """The collection that ``merge_installments`` keeps at ``path``: one instalment per key."""
    return latest_by_key(spark.read.schema(f"_id string, {INSTALLMENT_DDL}").parquet(path), "_id", INSTALLMENT_MERGE_ORDER)


def write_keyed(df: DataFrame, path: str, key: str = "_id", mode: str = "overwrite") -> None:
    """Write a collection keyed by ``key``, replacing what is at ``path`` or adding to it.

    ``df`` comes out of a per-key merge, so it is already hash-partitioned on
    the key: every key sits in exactly one file. Sorting within partitions
    adds no shuffle and gives each file tight min/max statistics on the key
    for lookups.
    """
    df.sortWithinPartitions(key).write.mode(mode).parquet(path)


# Reference SQL (DuckDB): batch upsert of the instalment table.
INSTALLMENT_KEYED_MERGE_SQL = """
SELECT _id, SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT,
       DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT
FROM (
  SELECT CAST(SK_ID_PREV AS VARCHAR) || '-' || CAST(NUM_INSTALMENT_VERSION AS VARCHAR) || '-'
         || CAST(NUM_INSTALMENT_NUMBER AS VARCHAR) AS _id, *,
    row_number() OVER (PARTITION BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER
                       ORDER BY DAYS_INSTALMENT DESC NULLS LAST, AMT_INSTALMENT DESC NULLS LAST,
                                AMT_PAYMENT DESC NULLS LAST, DAYS_ENTRY_PAYMENT DESC NULLS LAST) AS rn
  FROM installment
) WHERE rn = 1
"""

# Reference SQL (DuckDB): the loan tables merged into the store that the feed has filled.
STORE_TABLE_IMPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS collection, CAST(coalesce(t._id, f._id) AS VARCHAR) AS record_id,
       CASE WHEN t._id IS NULL THEN f.last_seq END AS last_seq,
       CASE WHEN t._id IS NULL THEN f.SK_ID_CURR ELSE t.SK_ID_CURR END AS sk_id_curr,
       CASE WHEN t._id IS NULL THEN f.{amount} ELSE t.{amount} END AS amount
FROM ({table}) t FULL JOIN ({feed}) f ON t._id = f._id
"""
    for name, amount, table, feed in [
        ("application", "AMT_CREDIT", "SELECT DISTINCT SK_ID_CURR AS _id, SK_ID_CURR, AMT_CREDIT FROM application", envelope.COLLECTION_APPLICATION_SQL),
        ("prev_application", "AMT_CREDIT", "SELECT SK_ID_PREV AS _id, SK_ID_CURR, AMT_CREDIT FROM prev_application", envelope.COLLECTION_PREV_APPLICATION_SQL),
        ("installment", "AMT_PAYMENT", INSTALLMENT_KEYED_MERGE_SQL, envelope.COLLECTION_INSTALLMENT_SQL),
    ]
)
