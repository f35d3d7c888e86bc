"""Feed parsing, the keyed store and the streaming ingest, on lines built here.

All feed lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import posixpath
import tempfile

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loanscore.sources.store import KeyedStore
from loanscore.sources.tables import CREDIT_STREAM_DDL
from loanscore.streaming import envelope
from loanscore.streaming.ingest import BatchIngest, run_stream_ingest, text_source, write_feed_slices

T0 = dt.datetime(2026, 3, 1)


def _app(k, gender="F", **extra):
    return json.dumps({"type": "application", "data": {"SK_ID_CURR": k, "CODE_GENDER": gender, **extra}})


def _inst(prev, version, number, amount):
    return json.dumps(
        {"type": "installment", "data": {"SK_ID_PREV": prev, "SK_ID_CURR": 5, "NUM_INSTALMENT_VERSION": version,
                                         "NUM_INSTALMENT_NUMBER": number, "DAYS_INSTALMENT": -1.0, "AMT_PAYMENT": amount}}
    )


CASES = [
    (1, _app(10), "application", "ok"),
    (2, "   " + _app(11) + "  ", "application", "ok"),
    (3, '{"type": "application", "data": "{\\"SK_ID_CURR\\": 12}"}', "application", "malformed"),
    (4, "", None, "malformed"),
    (5, "{}", None, "malformed"),
    (6, "[1, 2]", None, "malformed"),
    (7, '{"type": "application", "data": {"SK_ID_CURR": 1', None, "malformed"),
    (8, "not json at all", None, "malformed"),
    (9, json.dumps({"type": "Application", "data": {"SK_ID_CURR": 13}}), "Application", "unknown_type"),
    (10, json.dumps({"type": "application ", "data": {"SK_ID_CURR": 13}}), "application ", "unknown_type"),
    (11, json.dumps({"type": "bureau", "data": {"SK_ID_CURR": 13}}), "bureau", "unknown_type"),
    (12, json.dumps({"data": {"SK_ID_CURR": 13}}), None, "unknown_type"),
    (13, json.dumps({"type": 7, "data": {"SK_ID_CURR": 13}}), None, "unknown_type"),
    (14, json.dumps({"type": "application", "data": {"SK_ID_CURR": None}}), "application", "null_key"),
    (15, json.dumps({"type": "application", "data": {"SK_ID_CURR": "13"}}), "application", "null_key"),
    (16, json.dumps({"type": "installment", "data": {"SK_ID_PREV": 4, "NUM_INSTALMENT_NUMBER": 1}}), "installment", "null_key"),
    (161, json.dumps({"type": "application", "data": {"SK_ID_CURR": 1e30}}), "application", "null_key"),
    (17, _inst(4, 1, 2, 10.0), "installment", "ok"),
    (18, _inst(4, 1.0, 2, 20.0), "installment", "ok"),
    (19, json.dumps({"type": "prev_application", "data": {"SK_ID_PREV": 8, "SK_ID_CURR": 10, "RATE_INTEREST_PRIVILEGED": 0.5,
                                                          "remarks": "x" * 5000}}), "prev_application", "ok"),
]


def _feed(spark, cases):
    rows = [(seq, T0 + dt.timedelta(seconds=seq), line) for seq, line, *_ in cases]
    return spark.createDataFrame(rows, CREDIT_STREAM_DDL)


def test_every_line_gets_a_status(spark):
    parsed = envelope.parse_envelopes(_feed(spark, CASES))
    got = {r["seq"]: (r["record_type"], r["status"]) for r in envelope.envelope_status(parsed).collect()}
    assert got == {seq: (rt, st) for seq, _, rt, st in CASES}


def test_rejected_lines_are_kept_verbatim(spark):
    parsed = envelope.parse_envelopes(_feed(spark, CASES))
    rejected = {r["seq"]: (r["line"], r["reason"]) for r in envelope.rejected_lines(parsed).collect()}
    want = {seq: (line, st) for seq, line, _, st in CASES if st != "ok"}
    assert rejected == want


def test_versions_one_and_one_point_zero_share_a_key(spark):
    parsed = envelope.parse_envelopes(_feed(spark, CASES))
    ids = {r["seq"]: r["record_id"] for r in envelope.unwrap_installments(parsed).collect()}
    assert ids == {17: "4-1.0-2", 18: "4-1.0-2"}
    counts = {r["outcome"]: (r["n_lines"], r["n_keys"]) for r in envelope.ingest_type_counts(parsed).collect()}
    assert counts["installment"] == (2, 1) and counts["malformed"][1] is None
    assert sum(n for n, _ in counts.values()) == len(CASES)


def test_a_rare_field_keeps_its_value(spark):
    # One line in a thousand carries RATE_INTEREST_PRIVILEGED.
    lines = [(i, json.dumps({"type": "prev_application", "data": {"SK_ID_PREV": i, "SK_ID_CURR": 1}})) for i in range(1, 1000)]
    lines.append((1000, json.dumps({"type": "prev_application", "data": {"SK_ID_PREV": 1000, "SK_ID_CURR": 1, "RATE_INTEREST_PRIVILEGED": 0.25}})))
    parsed = envelope.parse_envelopes(_feed(spark, lines))
    rows = envelope.records(parsed, "prev_application").where("RATE_INTEREST_PRIVILEGED IS NOT NULL").collect()
    assert [(r["SK_ID_PREV"], r["RATE_INTEREST_PRIVILEGED"]) for r in rows] == [(1000, 0.25)]
    census = {(r["record_type"], r["field"]): (r["n_present"], r["n_non_null"], r["json_kinds"]) for r in envelope.payload_field_census(parsed).collect()}
    assert census[("prev_application", "RATE_INTEREST_PRIVILEGED")] == (1, 1, "number")


def test_store_keeps_the_latest_line_per_key_and_ignores_replays(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="store-"))
    ingest = BatchIngest(store)
    ingest(_feed(spark, [(1, _app(10, "F")), (2, _app(20, "M"))]), 0)
    ingest(_feed(spark, [(3, _app(10, "M", AMT_CREDIT=5.0)), (3, _app(10, "M", AMT_CREDIT=5.0))]), 1)
    ingest(_feed(spark, [(3, _app(10, "M", AMT_CREDIT=5.0))]), 1)  # replay of batch 1
    apps = {r["_id"]: (r["CODE_GENDER"], r["AMT_CREDIT"], r["last_seq"]) for r in store.collection("application").collect()}
    assert apps == {10: ("M", 5.0, 3), 20: ("M", None, 2)}
    # A batch with one kind only leaves the other collections as they were.
    inv = {r["collection"]: r["n_records"] for r in store.inventory().collect()}
    assert inv == {"application": 2, "prev_application": 0, "installment": 0}
    assert store.metrics().count() == 2


def test_stream_equals_one_batch_and_survives_a_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    feed = _feed(spark, [(seq, line) for seq, line, *_ in CASES] + [(20, _app(10, "M")), (20, _app(10, "M"))])
    write_feed_slices(feed, posixpath.join(work, "feed"), n_slices=6)
    streamed = KeyedStore(spark, posixpath.join(work, "store"))
    ckpt = posixpath.join(work, "checkpoint")
    run_stream_ingest(spark, posixpath.join(work, "feed"), streamed, ckpt, files_per_trigger=2)
    first = sorted(streamed.records().collect())
    run_stream_ingest(spark, posixpath.join(work, "feed"), streamed, ckpt, files_per_trigger=2)
    batch = KeyedStore(spark, posixpath.join(work, "batch"))
    BatchIngest(batch)(feed, 0)
    assert sorted(streamed.records().collect()) == first == sorted(batch.records().collect())
    assert sorted(streamed.rejected().collect()) == sorted(batch.rejected().collect())
    assert streamed.metrics().count() >= 2
    apps = {r["_id"]: r["last_seq"] for r in streamed.collection("application").collect()}
    assert apps[10] == 20


def test_slices_are_disjoint_and_depend_on_seq_only(spark):
    work = tempfile.mkdtemp(prefix="slices-")
    feed = spark.range(1, 5001).select(F.col("id").alias("seq"), F.current_timestamp().alias("sent_at"), F.lit("{}").alias("line"))
    write_feed_slices(feed, posixpath.join(work, "a"), n_slices=50)
    write_feed_slices(feed.repartition(7).union(feed.limit(100)), posixpath.join(work, "b"), n_slices=50)
    a = {r["seq"]: r["slice"] for r in spark.read.parquet(posixpath.join(work, "a")).collect()}
    b = {r["seq"]: r["slice"] for r in spark.read.parquet(posixpath.join(work, "b")).collect()}
    assert a == b and len(a) == 5000
    sizes = [list(a.values()).count(s) for s in range(50)]
    assert min(sizes) > 0.5 * 100 and max(sizes) < 1.5 * 100


def test_batch_metrics_count_every_received_line(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="store-"))
    BatchIngest(store)(_feed(spark, CASES + CASES[:2]), 7)
    row = store.metrics().first()
    assert tuple(row)[:-1] == (7, len(CASES) + 2, 4, 1, 2, len(CASES) - 5) and row["seconds"] > 0
    BatchIngest(store)(_feed(spark, CASES).where("seq < 0"), 8)
    assert [tuple(r)[:-1] for r in store.metrics().where("batch_id = 8").collect()] == [(8, 0, 0, 0, 0, 0)]


def test_text_lines_keep_their_order_over_files_parts_and_a_stop(spark):
    """Each of 40 applications is sent once in each of five files; the last line of a key wins, however parts are read."""
    work = tempfile.mkdtemp(prefix="text-")
    os.mkdir(posixpath.join(work, "feed"))
    for number in reversed(range(5)):  # the first file of the text is the newest one
        lines = [_app(k, AMT_CREDIT=1000.0 * number + i) for i in range(3) for k in range(40)] + ["", "{broken"]
        if number == 4:
            lines.append(json.dumps({"type": "application", "data": {"SK_ID_CURR": 7}}))
        with open(posixpath.join(work, "feed", f"part-{number}.ndjson"), "w") as file:
            file.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        store, checkpoint = KeyedStore(spark, posixpath.join(work, "store")), posixpath.join(work, "checkpoint")
        lines = text_source(spark, posixpath.join(work, "feed"), files_per_trigger=1)
        ingest, stops = BatchIngest(store), {2}

        def stopping(batch, batch_id):
            """Write the batch, but stop once before the stream can note that it has."""
            ingest(batch, batch_id)
            if batch_id in stops:
                stops.clear()
                raise RuntimeError("stopped midway")

        for _ in range(2):
            query = lines.writeStream.foreachBatch(stopping).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
            try:
                query.awaitTermination()
            except StreamingQueryException as stop:
                assert "stopped midway" in str(stop)
                assert store.metrics().count() == 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert store.metrics().count() == 5 and not stops
    found = {r["record_id"]: r["amount"] for r in store.records().collect()}
    assert found == {str(k): 4002.0 for k in range(40)} | {"7": None}
    assert store.rejected().groupBy("line").count().where("count = 5").count() == 2


def test_extracts_replace_records_until_the_feed_sends_later_ones(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(prefix="store-"))
    BatchIngest(store)(_feed(spark, [(1, _app(10, AMT_CREDIT=1.0)), (2, _app(20, AMT_CREDIT=2.0)), (3, _inst(4, 1, 2, 3.0))]), 0)

    def extract(*rows):
        return {"application": spark.createDataFrame([(k, amount, "x") for k, amount in rows], "SK_ID_CURR bigint, AMT_CREDIT double, seq string")}

    def apps():
        return {r["record_id"]: (r["amount"], r["last_seq"]) for r in store.records().where("collection = 'application'").collect()}

    for _ in range(2):  # merging an extract again changes nothing
        store.import_tables(extract((10, None), (10, None), (30, 3.0), (None, 1.0)))
        assert apps() == {"10": (None, None), "20": (2.0, 2), "30": (3.0, None)}
    BatchIngest(store)(_feed(spark, [(4, _app(30, AMT_CREDIT=4.0))]), 1)
    store.import_tables(extract((20, 5.0)))
    assert apps() == {"10": (None, None), "20": (5.0, None), "30": (4.0, 4)}
    assert store.records().where("collection = 'installment'").count() == 1


def test_text_after_the_record_is_rejected(spark):
    """The lines are made up for the test."""
    record = '{"type":"application","data":{"SK_ID_CURR":5,"x":1,"x":2}}'
    whole = [record, f"  {record} "]
    broken = [record + record, f"{record},{record}", record + "}", record + " junk}", record + "] junk", f"[{record}]", ""]
    lines = [(k, None, line) for k, line in enumerate(whole + broken)]
    feed = spark.createDataFrame(lines, "seq bigint, sent_at timestamp, line string")
    parsed = {r.line: r.status for r in envelope.parse_envelopes(feed).collect()}
    assert parsed == {line: "ok" for line in whole} | {line: "malformed" for line in broken}


def test_keys_with_a_fraction_are_rejected(spark):
    feed = spark.createDataFrame([(1, None, '{"type":"application","data":{"SK_ID_CURR":10.5}}')], "seq bigint, sent_at timestamp, line string")
    assert envelope.parse_envelopes(feed).first().status == "null_key"
