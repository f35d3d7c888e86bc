"""Exact duplicates by content-defined chunk recipes, with DataFrame functions only.

Each normalised text is cut where its content says so. Distinct chunks get
verified identifiers, and texts are compared by their ordered lists of them, so
a long text is read once and never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscore.llm.shared import first_of_each, id_and_text, load, written

# After 256 characters a chunk ends before the next two words that both begin with a
# vowel, the first of at most four letters; after 8,192 it ends anywhere.
CHUNK = r"(?s).{256,8192}? (?=[aeiou]\w{0,3} [aeiou])|.{1,8192}"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

DUPLICATES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, sha256(t) AS text_sha256
FROM t WINDOW g AS (PARTITION BY t)
"""


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are the same after each run of white space becomes one
    space; null counts as empty. The smallest id of a group stays (of rows that
    share even that id, all are marked kept; a null id stays only if all are null).
    """
    text = id_and_text(docs, id_col, text_col).select("doc_id", F.regexp_replace("text", WHITE_SPACE, " ").alias("text"))
    chunks = F.transform(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)),
                         lambda c: F.struct(F.xxhash64(c).alias("hash"), F.sha2(c, 256).alias("digest")))
    rows = written(text.select("doc_id", F.monotonically_increasing_id().alias("row"),
                               F.sha2("text", 256).alias("text_sha256"), chunks.alias("chunks")), "chunks")
    # The short hash identifies a chunk unless its digest shows that two chunks share it.
    chunk = rows.select("row", F.posexplode("chunks").alias("at", "chunk")).select("row", "at", "chunk.*")
    shared = (chunk.groupBy("hash").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
              .where("low <> high").select("hash"))
    unsure = chunk.join(shared, "hash", "left_semi").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("at", "digest"))).alias("exact"))
    recipes = rows.select("row", "doc_id", "text_sha256", F.col("chunks.hash").alias("recipe")).join(unsure, "row", "left")
    key = F.sha2(F.to_json(F.struct("recipe", "exact")), 256)
    recipes = written(recipes.select("doc_id", "text_sha256", key.alias("recipe")), "recipes")
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    # Read from a table, so that the join can split the rows of a recipe that very many documents share.
    groups = written(groups.where("copies > 1"), "groups")
    single = F.col("copies").isNull()
    found = recipes.join(groups, "recipe", "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"), "text_sha256")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, of the smallest id, all columns unchanged; ids may repeat.

    Null and empty texts are one group.
    """
    return first_of_each(docs, lambda rows, row: duplicate_groups(rows, row, text_col).select("doc_id", "text_sha256"), id_col)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate group of every document."""
    return duplicate_groups(load(spark, folder, "documents"))
