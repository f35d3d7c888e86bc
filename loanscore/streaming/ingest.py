"""Structured Streaming ingest of the credit feed into the keyed store.

The feed comes as Parquet files of numbered lines (seq, sent_at, line) or as plain
NDJSON text files, and is read as a file stream. Every micro-batch is handled by
``BatchIngest``: valid records go to their collection and refused lines to the
quarantine, plus one metrics row per batch. Redelivered lines need no shuffle
here: copies share their seq and content and collapse when read. The query is
checkpointed, so a stopped job resumes where it stopped; a replayed batch
rewrites the same batch folders and changes nothing.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscore.operators.sampling import N_SLICES, SLICE_SEED, key_bucket
from loanscore.sources.store import BATCH_FIELDS, METRICS_DDL, POSITION, KeyedStore
from loanscore.sources.tables import CREDIT_STREAM_DDL
from loanscore.streaming import envelope

log = logging.getLogger("loanscore.ingest")


def positioned(batch: DataFrame) -> DataFrame:
    """Feed lines with their place in the feed: the columns of ``POSITION``, sent_at and line.

    Text lines (``text_source``) stand in the order of their files' paths and of the files. The
    numbers of a part differ from one reading to the next, but not their order; a batch that is
    read again is written again whole.
    """
    if "seq" in batch.columns:
        return batch.select("seq", *[F.lit(None).cast(t).alias(n) for n, t in POSITION.items() if n != "seq"], "sent_at", "line")
    return batch.select(F.lit(None).cast("bigint").alias("seq"), "file", "block", F.monotonically_increasing_id().alias("row"),
                        F.lit(None).cast("timestamp").alias("sent_at"), "line")


def batch_records(parsed: DataFrame) -> DataFrame:
    """The valid lines in the store's layout: record id and typed payload fields, with the collection of each."""
    kinds_with = {}
    for kind in envelope.RECORD_TYPES:
        for name, dtype in envelope.payload_fields(kind):
            kinds_with.setdefault(name, []).append(kind)
    given = {"record_id": F.col("record_key"), "import_no": F.lit(None).cast("int"), **{n: F.col(n) for n in POSITION}}
    fields = [
        given[name].alias(name) if name in given else
        F.when(F.col("record_type").isin(*kinds_with[name]), F.try_variant_get(F.col("data"), f"$.{name}", dtype)).alias(name)
        for name, dtype in BATCH_FIELDS
    ]
    return parsed.where("status = 'ok'").select(F.col("record_type").alias("collection"), *fields)


class BatchIngest:
    """``foreachBatch`` handler writing one micro-batch into a ``KeyedStore``.

    Lines are counted by what the written files say they hold, so that no line is read again.
    A redelivered line counts each time it is received.
    """

    def __init__(self, store: KeyedStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        started = time.time()
        parsed = envelope.parse_envelopes(positioned(batch))
        self.store.write_records(batch_records(parsed), batch_id)
        self.store.write_rejected(parsed.where("status <> 'ok'").select(*POSITION, "sent_at", "line", F.col("status").alias("reason")), batch_id)
        counts, seconds = self.store.batch_counts(batch_id), time.time() - started
        log.info("batch %d: %s in %.2fs", batch_id, counts, seconds)
        metrics = [(batch_id, sum(counts.values()), *(counts.get(k, 0) for k in (*envelope.RECORD_TYPES, "rejected")), seconds)]
        self.store.write_metrics(self.store.spark.createDataFrame(metrics, METRICS_DDL), batch_id)


def write_feed_slices(feed: DataFrame, path: str, n_slices: int = N_SLICES, seed: int = SLICE_SEED) -> None:
    """Write the feed split into ``n_slices`` disjoint parts by a hash of seq, one folder per slice.

    Each slice folder can then feed one trigger of a file stream. Rows are
    range-partitioned on (slice, seq) before the write, so every task writes an
    equal share whatever the slice sizes, a large slice spreads over several
    files, and the file count stays near the larger of tasks and slices.
    Redelivered lines stay in the slice of their seq.
    """
    spark = feed.sparkSession
    n_writers = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sliced = feed.withColumn("slice", key_bucket("seq", seed, n_slices))
    sliced.repartitionByRange(n_writers, "slice", "seq").write.mode("overwrite").partitionBy("slice").parquet(path)


def stream_source(spark: SparkSession, source: str, files_per_trigger: int = 100, path_glob: str | None = None,
                  bytes_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame (seq, sent_at, line) over the Parquet files of ``source``.

    Each trigger takes at most ``files_per_trigger`` new files, oldest first, or with
    ``bytes_per_trigger`` as many as hold about that much.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(CREDIT_STREAM_DDL).option(*limit)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.parquet(source).select("seq", "sent_at", "line")


def text_source(spark: SparkSession, source: str, files_per_trigger: int = 100, path_glob: str | None = None,
                bytes_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame (file, block, line) over the NDJSON text files of ``source``.

    ``block`` is the first byte of the part of a large file that the line was read with.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.option(*limit)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.text(source).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


SOURCES = {"parquet": stream_source, "text": text_source}


def run_stream_ingest(
    spark: SparkSession,
    source: str,
    store: KeyedStore,
    checkpoint: str,
    files_per_trigger: int = 100,
    path_glob: str | None = None,
    available_now: bool = True,
    processing_time: str = "60 seconds",
    bytes_per_trigger: int | None = None,
    file_format: str = "parquet",
):
    """Start the ingest over the files of ``source``, of a format in ``SOURCES``, and return the query.

    With ``available_now`` the query processes everything present, in batches
    of ``files_per_trigger`` files or ``bytes_per_trigger`` bytes, and stops; otherwise it runs on a
    ``processing_time`` trigger until stopped.
    """
    lines = SOURCES[file_format](spark, source, files_per_trigger, path_glob, bytes_per_trigger)
    writer = lines.writeStream.foreachBatch(BatchIngest(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
