"""Helpers shared by the corpus operators: column selection, written tables, Arrow slices, components."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanscore.session import fresh_dir
from loanscore.sources.tables import table_path

FILTER_BITS = 1 << 25  # size of the filter of ids: fixed, so that it can go to every worker


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the whole table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns the operators work on, as ``doc_id`` and ``text``; a null text counts as empty."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    Cuts the lineage: work before it isn't repeated by later steps or after an
    executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sifted(rows: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose id is in the only column of ``ids``, with few others, and all the rest.

    A join after it moves hardly any rows that have no partner. The filter is a table of at most
    FILTER_BITS / 64 rows that every worker gets, so ``rows`` stay where they are.
    """

    def place(id_: Column) -> Column:
        return F.pmod(F.xxhash64(id_.cast("long")), F.lit(FILTER_BITS))

    at = ids.select(place(ids[ids.columns[0]]).alias("at"))
    words = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(at % 64))")).alias("bits"))
    words, own = F.broadcast(written(words, "filter")), place(rows[id_col])
    held = (F.floor(own / 64) == words["word"]) & (F.getbit(words["bits"], own % 64) == 1)
    return rows.join(words, held, "left_semi"), rows.join(words, held, "left_anti")


def tells_rows_apart(docs: DataFrame, id_col: str) -> bool:
    """Whether each row has a whole number of its own in ``id_col``."""
    if docs.schema[id_col].dataType.typeName() not in ("integer", "long"):
        return False
    return docs.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty()


def first_of_each(docs: DataFrame, groups: Callable[[DataFrame, str], DataFrame], id_col: str = "doc_id") -> DataFrame:
    """One row of each group of ``docs``: of the smallest id, a null id coming last; all columns unchanged.

    ``groups`` gets the documents and the name of a column that numbers their rows, and
    returns (row, group). Ids may repeat; then the rows are numbered, and written with their number.
    """
    row, numbered = id_col, docs
    if not tells_rows_apart(docs, id_col):
        row = "row"
        while row in docs.columns:
            row += "_"
        numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    members = written(groups(numbered, row).toDF("member", "group"), "members")
    ids = numbered.select(F.col(row).alias("member"), F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"))
    repeated = members.groupBy("group").agg(F.count("*").alias("copies")).where("copies > 1")
    shared = members.join(repeated, "group").join(ids, "member")
    first = shared.groupBy("group").agg(F.min(F.struct("last", "id", "member"))["member"].alias("first"))
    dropped = written(shared.join(first, "group").where("member <> first").select("member"), "dropped")
    # Only rows that may be dropped take part in the join.
    maybe, others = sifted(numbered, row, dropped)
    checked = maybe.join(dropped, maybe[row] == dropped["member"], "left_anti")
    return others.union(checked).select(docs.columns)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType,
                text_col: str = "text", max_bytes: int = 4 << 20) -> DataFrame:
    """Apply ``work`` to Arrow slices of ``df`` of about ``max_bytes`` of text (one long text may exceed it)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, max_bytes):
                yield work(part)

    # Rows shall reach Python in as small parts, too.
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, text_col: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch at rows so that each slice holds about ``max_bytes`` of text."""
    import pyarrow.compute as pc

    begin = size = 0
    for row, length in enumerate(pc.binary_length(batch.column(text_col)).to_pylist()):
        length = length or 0
        if row > begin and size + length > max_bytes:
            yield batch.slice(begin, row - begin)
            begin, size = row, 0
        size += length
    if batch.num_rows > begin:
        yield batch.slice(begin)


def record(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch from columns in schema order."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def are_stars(links: DataFrame) -> bool:
    """Whether each node of the distinct ``links`` (a > b) has either one smaller neighbour or only larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        links.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return not roles.agg(F.max(F.col("below") + F.col("above") > 1)).first()[0]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b): rows (node, component), the smallest node.

    Alternates two contractions until every component is a star: every node's larger
    neighbours are linked to the smallest one, then its smaller ones. Each is a
    minimum per node, combined before the shuffle, and a join, so a hub with a
    large share of all links stays splittable.
    """

    def linked_to_smallest(links: DataFrame, larger: bool) -> DataFrame:
        around = links if not larger else links.union(links.select("b", "a"))
        smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m")).withColumnRenamed("a", "n")
        joined = around.join(smallest, around.a == smallest.n)
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else \
            joined.select("b", "m").union(smallest.select("n", "m")).toDF("a", "b")
        return moved.where("a > b").distinct()

    links = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while not are_stars(links):
        links = written(linked_to_smallest(linked_to_smallest(links, True), False), "links")
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


