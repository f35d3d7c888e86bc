"""Near-duplicate vectors through a flat proximity graph.

Every vector goes to several overlapping shards. Each shard gives its vectors pruned
neighbour lists, in both directions; the lists of a vector are united over its shards.
Every vector is then searched for along them: greedily from a shard's medoid, and
outwards from there as long as the similarity stays in range. What is found is verified
in double precision. ``recall`` compares the links found with those among all vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscore.llm.shared import components, load, written

SHARDS_OF_A_VECTOR = 4
SHARD_VECTORS = 400  # vectors for which there is one shard
TASK_VECTORS = 4000  # a larger shard is cut into blocks, of which every two meet
SAMPLE = 20_000  # vectors that the centres are fitted on
MAX_CENTRES = 4096  # of each of the two levels
WIDTH = 1024  # components by which shards are chosen; longer vectors are folded to it
DEGREE, CANDIDATES, ALPHA = 12, 32, 1.2
SLACK = 0.15  # how far below the limit a vector may be and still lead the search on


def unit_rows(values) -> np.ndarray:
    """Vectors as rows of length 1 in double precision."""
    rows = np.array([np.asarray(v, np.float64) for v in values])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def folded(values, width: int) -> np.ndarray:
    """Vectors of any length as unit rows of ``width`` components: short ones padded, long ones summed in turns."""
    rows = np.zeros((len(values), width))
    for row, v in zip(rows, values):
        v = np.asarray(v, np.float64)
        row[:] = np.pad(v, (0, -len(v) % width)).reshape(-1, width).sum(axis=0)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (id, times, embedding) of the distinct vectors that can link: finite and not zero."""
    size = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    usable = vectors.where((size > 0) & (size < float("inf")) & F.col("vec_id").isNotNull())
    return usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("times"))


def far_apart(centre: np.ndarray, distance: float) -> np.ndarray:
    """The centres without those closer than ``distance`` to an earlier one that stays."""
    stays = np.ones(len(centre), bool)
    for first in range(len(centre)):
        if stays[first]:
            stays[first + 1 :] &= np.linalg.norm(centre[first + 1 :] - centre[first], axis=1) > distance
    return centre[stays]


def centres(distinct: DataFrame, count: int, width: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Cluster centres, and offsets from them that divide clusters further, fitted on at most about SAMPLE vectors.

    Together they name about one shard for SHARD_VECTORS vectors, however many there are.
    Centres as close as near copies would divide a large group of these; only one stays.
    """
    share = min(1.0, SAMPLE / count)
    chosen = distinct.where(F.xxhash64("id") / F.lit(2.0**64) + 0.5 <= share)
    rows = folded([r.embedding for r in chosen.select("id", "embedding").orderBy("id").collect()], width)
    random, near = np.random.default_rng(1), np.sqrt(2 - 2 * limit)
    k = min(MAX_CENTRES, len(rows), 1 + count // SHARD_VECTORS)
    centre = rows[random.choice(len(rows), k, replace=False)]
    for _ in range(4):
        nearest = np.argmax(rows @ centre.T, axis=1)
        sums = np.zeros_like(centre)
        np.add.at(sums, nearest, rows)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centre[filled] = unit_rows(sums[filled])
    centre = far_apart(centre, near)
    offsets = rows - centre[np.argmax(rows @ centre.T, axis=1)]
    more = min(MAX_CENTRES, len(rows), count // (SHARD_VECTORS * MAX_CENTRES))
    return centre, far_apart(np.r_[np.zeros((1, width)), offsets[random.choice(len(rows), more, replace=False)]], near)


def shards_of(rows: np.ndarray, centre: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """The shards of each row: its nearest centres, each with the offset that leads closest to the row."""
    near = np.argsort(-(rows @ centre.T), axis=1)[:, :SHARDS_OF_A_VECTOR]
    left = rows[:, None] - centre[near]
    return near * len(offset) + np.argmax(left @ offset.T - (offset**2).sum(axis=1) / 2, axis=2)


def in_tasks(distinct: DataFrame, centre: np.ndarray, offset: np.ndarray) -> DataFrame:
    """One row for each task in which a vector meets others, with its ``shards``.

    A task is a shard's vectors of one length, or two blocks (low, high) of a large shard;
    ``block`` is the vector's own.
    """
    shared = distinct.sparkSession.sparkContext.broadcast((centre, offset))

    @F.pandas_udf("array<int>")
    def nearest(embedding: pd.Series) -> pd.Series:
        centre, offset = shared.value
        parts = [embedding.iloc[at : at + 500] for at in range(0, len(embedding), 500)]
        return pd.Series([s for p in parts for s in shards_of(folded(p.tolist(), centre.shape[1]), centre, offset).astype(np.int32)])

    placed = written(distinct.withColumn("length", F.size("embedding")).withColumn("shards", nearest("embedding")), "sharded")
    blocks = F.when(F.col("count") <= TASK_VECTORS, 1).otherwise(F.ceil(2 * F.col("count") / TASK_VECTORS)).cast("int")
    blocks = placed.select("length", F.explode("shards").alias("shard")).groupBy("length", "shard").count().select("length", "shard", blocks.alias("blocks"))
    apart = placed.withColumn("shard", F.explode("shards")).join(blocks, ["length", "shard"])
    apart = apart.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    apart = apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return apart.select("id", "times", "embedding", "shards", "length", "shard", "block",
                        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def neighbours(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) of the pruned graph over unit ``rows``, each in both directions.

    Of a row's nearest candidates, one is left out if a chosen neighbour is nearer to it
    than the row itself by the factor ALPHA.
    """
    n, width, edges = len(rows), min(CANDIDATES, len(rows) - 1), []
    for at in range(0, n if width else 0, 500):
        own = np.arange(at, min(n, at + 500))
        similar = rows[own] @ rows.T
        similar[own - at, own] = -np.inf
        near = np.argpartition(-similar, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(similar, near, axis=1), axis=1), axis=1)
        far = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(similar, near, axis=1)))
        between = np.sqrt(np.maximum(0, 2 - 2 * rows[near] @ rows[near].transpose(0, 2, 1)))
        open_, row = np.ones(near.shape, bool), np.arange(len(own))
        for _ in range(DEGREE):
            first = np.argmax(open_, axis=1)
            some = open_[row, first]
            edges.append((own[some] * n + near[some, first[some]]))
            open_[row, first] = False
            open_ &= ALPHA * between[row, first] > far
    edges = np.concatenate(edges) if edges else np.zeros(0, np.int64)
    edges = np.unique(np.r_[edges, edges % n * n + edges // n])
    return edges // n, edges % n


def search(rows: np.ndarray, a: np.ndarray, b: np.ndarray, limit: float) -> np.ndarray:
    """Which rows are found from which, as a symmetric matrix: those with a similarity of ``limit`` or more.

    The graph's edges lead from ``a`` to ``b``. Every row is searched for.
    """
    n = len(rows)
    edges = np.unique(np.r_[a * n + b, np.arange(n) * (n + 1)])  # each row leads to itself, too
    to, begin = edges % n, np.searchsorted(edges, np.arange(n + 1) * n)
    degree, found = np.diff(begin), np.zeros((n, n), bool)

    def around(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the neighbours of each of ``at`` begin, and all these neighbours."""
        starts = np.cumsum(degree[at]) - degree[at]
        return starts, to[np.repeat(begin[at] - starts, degree[at]) + np.arange(degree[at].sum())]

    medoid = int(np.argmax(rows @ rows.mean(axis=0)))
    for low in range(0, n, 64):
        query = np.arange(low, min(n, low + 64))
        at, moving = np.full(len(query), medoid), np.arange(len(query))
        while len(moving):
            starts, near = around(at[moving])
            whose = np.repeat(np.arange(len(moving)), degree[at[moving]])
            similar = np.einsum("kd,kd->k", rows[near], rows[query[moving[whose]]])
            best = np.maximum.reduceat(similar, starts)
            here = np.einsum("kd,kd->k", rows[at[moving]], rows[query[moving]])
            top = np.flatnonzero((similar == best[whose]) & (best > here + 1e-12)[whose])
            at[moving[whose[top]]] = near[top]
            moving = moving[best > here + 1e-12]
        # Go on from there and from the query's own place, along all edges in range.
        seen = np.zeros((len(query), n), bool)
        seen[np.arange(len(query)), at] = seen[np.arange(len(query)), query] = True
        whose, front = np.nonzero(seen)
        while len(front):
            near = around(front)[1]
            new = np.zeros_like(seen)
            new[np.repeat(whose, degree[front]), near] = True
            whose, front = np.nonzero(new & ~seen)
            seen |= new
            similar = np.einsum("kd,kd->k", rows[front], rows[query[whose]])
            found[query[whose], front] = similar >= limit
            whose, front = whose[similar >= limit - SLACK], front[similar >= limit - SLACK]
        found[query, at] = np.einsum("kd,kd->k", rows[at], rows[query]) >= limit
    return found | found.T


def roots(near: np.ndarray) -> np.ndarray:
    """The first row that links lead to, for each row of a symmetric matrix of links."""
    root, open_ = np.arange(len(near)), near.any(axis=1)
    for first in range(len(near)):
        front = np.array([first])
        while len(front) and open_[front].any():
            open_[front] = False
            front = np.flatnonzero(near[front].any(axis=0) & open_)
            root[front] = first
    return root


def near_duplicate_vectors(vectors: DataFrame, limit: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest vec_id that links lead to), kept.

    Null or zero vectors and those with null or non-finite components have no links;
    vectors of different lengths don't link with each other. Equal vectors are searched
    for once and count as often as they occur. Rows with the same vec_id share one component.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding"))
    distinct = written(distinct_vectors(vectors), "vectors")
    count, length = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    task = ["length", "shard", "low", "high"]
    met = written(in_tasks(distinct, *centres(distinct, count, min(length, WIDTH), limit)), "met")

    def build(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        a, b = neighbours(unit_rows(group["embedding"]))
        return pd.DataFrame({"id": ids, "near": np.split(ids[b], np.searchsorted(a, np.arange(1, len(ids))))})

    def find(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        ids, rows, shards, block = group["id"].to_numpy(), unit_rows(group["embedding"]), np.stack(group["shards"]), group["block"].to_numpy()
        a, b = np.repeat(np.arange(len(ids)), group["near"].map(len)), np.concatenate(group["near"].tolist()).astype(np.int64)
        place = np.minimum(np.searchsorted(ids, b), len(ids) - 1)
        near = search(rows, a[ids[place] == b], place[ids[place] == b], limit)
        np.fill_diagonal(near, False)
        root = roots(near)
        # Two vectors may meet in several tasks; the first shard they share counts their link.
        for shard in np.unique(shards[shards < group["shard"][0]]):
            both = np.flatnonzero((shards == shard).any(axis=1))
            near[np.ix_(both, both)] = False
        if group["low"][0] != group["high"][0]:
            near &= block[:, None] != block
        links = (near @ group["times"].to_numpy(np.float64)).astype(np.int64)
        return pd.DataFrame({"id": ids, "links": links, "root": ids[root]})

    lists = met.select("id", "embedding", *task).groupBy(*task).applyInPandas(build, "id bigint, near array<bigint>")
    lists = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    found = written(met.join(lists, "id").groupBy(*task).applyInPandas(find, "id bigint, links bigint, root bigint"), "found")
    groups = found.groupBy("id").agg(F.sum("links").alias("links")).join(
        components(found.where("id <> root").select("id", "root").toDF("a", "b")), F.col("id") == F.col("node"), "left")
    groups = distinct.join(groups, "id").select("embedding", (F.col("links") + F.col("times") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    return vectors.join(groups, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))


def recall(vectors: DataFrame, found: DataFrame, limit: float = 0.95, share: int = 20) -> float:
    """Share of the links of the vectors whose id ``share`` divides that ``found`` counts, against all vectors.

    Vectors may be null or of any length. Each task compares its rows with the queries, which
    are read to the driver: choose ``share`` so that they fit.
    """
    usable = distinct_vectors(vectors)
    queries = usable.where(F.col("id") % share == 0).select("id", "embedding").collect()
    lengths = {n: [q for q in queries if len(q.embedding) == n] for n in {len(q.embedding) for q in queries}}
    queries = {n: (np.array([q.id for q in some]), unit_rows(q.embedding for q in some)) for n, some in lengths.items()}

    def count(batches):
        for batch in batches:
            for n, some in batch.groupby(batch["embedding"].map(len)):
                if n in queries:
                    similar = queries[n][1] @ unit_rows(some["embedding"]).T >= limit
                    yield pd.DataFrame({"vec_id": queries[n][0], "exact": similar @ some["times"].to_numpy(np.int64)})

    exact = usable.select("times", "embedding").mapInPandas(count, "vec_id bigint, exact bigint").groupBy("vec_id").agg((F.sum("exact") - 1).alias("exact"))
    sums = exact.join(found, "vec_id").agg(F.sum("n_links"), F.sum("exact")).first()
    return sums[0] / sums[1] if sums[1] else 1.0


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(load(spark, folder, "embeddings"))
