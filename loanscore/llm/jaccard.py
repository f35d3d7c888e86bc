"""Near duplicates by an exact Jaccard join over word n-grams, held in prefix trees.

Each n-gram set is cut into parts by the hashes of its n-grams, into more parts than
two similar sets can differ in, so that they agree in a whole part. Documents that do
so are brought together, and a prefix tree of their sets is walked for each of them. Sets that begin alike share
the count of what they have in common with it, and a subtree is left as soon as its
remaining length can't lead to a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscore.llm.shared import components, first_of_each, id_and_text, load, map_batches, sifted, slices, written

COUNTER_BITS = 20  # size of the table of n-gram frequencies: fixed, so that it can go to every worker
GROUP_SHINGLES = 2_000_000  # about as many n-grams of one group as a task compares at a time
SHARED_SHINGLES = 500_000  # and of small groups together, as workers keep much of the memory that they once took
PAIRED = 64  # documents with a key that are paired; more are taken as one group
COMBINED = 16  # documents of one Arrow slice with a key that reach the shuffle one by one
TELLING = 3  # n-grams of a part that connect the documents which have it without a further test
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


@dataclass(frozen=True)
class Similarity:
    """Documents link if their sets of ``words``-word n-grams have a Jaccard similarity of ``percent`` or more."""

    words: int = 5
    percent: int = 80

    def common(self, n, m):
        """The least number of common n-grams with which sets of n and m link."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def apart(self, n: int, m: int) -> int:
        """At most how many n-grams are in only one of two sets of n and m that link."""
        return (n + m) * (100 - self.percent) // (100 + self.percent)

    def prefix(self, n: int) -> int:
        """How many n-grams at the front of a set of n must hold one of any set it links to."""
        return n - -(-self.percent * n // 100) + 1


def shingles(text: str, words: int) -> np.ndarray:
    """Distinct hashes of the n-grams of a text, in ascending order; a shorter text is one n-gram.

    Words are what white space separates, with A-Z in lower case.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64, len(parts))
    words = min(words, len(parts))
    mixed = np.full(len(parts) - words + 1, words, np.uint64)
    for k in range(words):
        mixed = (mixed ^ hashes[k : len(hashes) - words + 1 + k]) * ODD[0]
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed * ODD[1]) ^ (mixed >> np.uint64(32)))


def frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How often n-grams occur over all texts, added up in 2**COUNTER_BITS counters by their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                found = [shingles(t, words) for t in part.column("text").to_pylist()]
                table += np.bincount(np.concatenate(found) >> np.uint64(64 - COUNTER_BITS), minlength=len(table)).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()])], names=["counts"])

    def add(a: np.ndarray | None, b) -> np.ndarray | None:
        b = np.frombuffer(b.counts, np.uint32) if hasattr(b, "counts") else b
        return b if a is None else a if b is None else a + b

    total = texts.select("text").mapInArrow(count, "counts binary").rdd.treeAggregate(None, add, add)
    return np.zeros(1 << COUNTER_BITS, np.uint32) if total is None else total


def keys(found: np.ndarray, often: np.ndarray, common: float, like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two sets that link have at least one in common, and which of them are telling.

    ``often`` says how frequent each n-gram of ``found`` is; those above ``common`` are left out.
    A part of the rest, dealt by hash, differs between two sets only if an n-gram in it is in
    one set alone. So of as many filled parts as sets that link can have such n-grams, and
    one more, one part is the same in both. The number of parts follows the size up to
    the next power of two; a set that may link to one beyond that has keys for both sizes.
    Sets without enough filled parts also have their rarest n-grams as keys.
    """
    n, rare, few = len(found), found[often <= common], False
    largest, sums, telling = 100 * n // like.percent, [], []
    for top in {(1 << n.bit_length()) - 1, (1 << largest.bit_length()) - 1} if n else ():
        parts = like.apart(top, top) * 9 // 8 + 4
        part = rare % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        begin = np.flatnonzero(np.diff(part[order], prepend=np.uint64(parts)))
        needed = like.apart(n, min(largest, top)) + 1
        few |= len(begin) < needed
        if len(begin):
            sums.append((np.add.reduceat(rare[order], begin)[:needed] ^ np.uint64(top)) * ODD[0])
            telling.append(np.diff(begin, append=len(rare))[:needed] >= TELLING)
    if few:
        sums.append(found[np.lexsort((found, often))[: like.prefix(n)]])
        telling.append(np.zeros(len(sums[-1]), bool))
    return (np.concatenate(sums), np.concatenate(telling)) if sums else (np.zeros(0, np.uint64), np.zeros(0, bool))


def described(texts: DataFrame, like: Similarity) -> DataFrame:
    """Per document: n_shingles, a digest and a sketch of its set, and how it meets others.

    ``tokens`` are its keys, and ``shared`` those that connect documents without a further
    test: telling ones, and any that over COMBINED documents of an Arrow slice have. That is
    left to the first of them, which the others list in ``met``, so that it reaches the shuffle
    once for each slice. ``sketch`` has the number of n-grams in each of 256 ranges of their hashes.
    """
    table = frequencies(texts, like.words)
    # Counters are shared by many rare n-grams; what is well above that level is common.
    level = float(np.median(table))
    common = level + 6 * level**0.5 + 16
    counts = texts.sparkSession.sparkContext.broadcast(table)

    def describe(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, sizes, digests, sketches, fronts, sure = rows.column("doc_id").to_pylist(), [], [], [], [], []
        for doc_id, text in zip(ids, rows.column("text").to_pylist()):
            found = shingles(text, like.words)
            sizes.append(len(found))
            # An empty set is equal to no other.
            digests.append(hashlib.blake2b(found.tobytes() or f"none {doc_id}".encode(), digest_size=16).digest())
            sketches.append(np.minimum(np.bincount(found >> np.uint64(56), minlength=256), 255).astype(np.uint8).tobytes())
            often = counts.value[found >> np.uint64(64 - COUNTER_BITS)]
            own, telling = keys(found, often, common, like)
            fronts.append(own)
            sure.append(telling)
        front, sure = np.concatenate(fronts).view(np.int64), np.concatenate(sure)
        owner = np.repeat(np.arange(len(ids)), [len(f) for f in fronts])
        _, first, inverse, times = np.unique(front, return_index=True, return_inverse=True, return_counts=True)
        few, new = times[inverse] <= COMBINED, first[inverse] == np.arange(len(front))
        ends = np.cumsum([0, *map(len, fronts)])
        tokens, shared = ([front[a:b][chosen[a:b]] for a, b in zip(ends, ends[1:])] for chosen in (few & ~sure, few & sure | new & ~few))
        met: list[set[int]] = [set() for _ in ids]
        left = ~few & ~new
        for a, b in np.unique(np.stack([owner[left], owner[first[inverse[left]]]]), axis=1).T.tolist():
            met[a].add(ids[b])
        columns = [(ids, pa.int64()), (sizes, pa.int64()), (digests, pa.binary()), (sketches, pa.binary()), *((c, pa.list_(pa.int64())) for c in (tokens, shared, map(list, met)))]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in columns], names=["doc_id", "n_shingles", "digest", "sketch", "tokens", "shared", "met"])

    schema = "doc_id bigint, n_shingles bigint, digest binary, sketch binary, tokens array<bigint>, shared array<bigint>, met array<bigint>"
    return map_batches(texts, describe, schema)


class PrefixTree:
    """Distinct sets of small numbers in ascending order, as a tree whose nodes hold 8, 16, 32, ... numbers."""

    def __init__(self, sets: list[np.ndarray], universe: int):
        self.universe, self.lengths = universe, np.array([len(s) for s in sets], np.int64)
        keys = [s.astype(">u4").tobytes() for s in sets]
        open_, node_of, begin, width, self.levels = sorted(range(len(sets)), key=keys.__getitem__), [0] * len(sets), 0, 8, []
        while open_:
            parts, parents, last, ends, sizes, before = [], [], [], [], [], None
            for k in open_:
                part = keys[k][4 * begin : 4 * (begin + width)]
                if (here := (node_of[k], part)) != before:
                    before = here
                    parts.append(part)
                    parents.append(node_of[k])
                    ends.append(-1)
                    sizes.append([len(sets[k])] * 2)
                node_of[k] = len(parts) - 1
                sizes[-1] = [min(sizes[-1][0], len(sets[k])), max(sizes[-1][1], len(sets[k]))]
                if len(sets[k]) <= begin + width:
                    ends[-1] = k
            numbers = np.full((len(parts), width), universe, np.int64)
            for row, part in zip(numbers, parts):
                row[: len(part) // 4] = np.frombuffer(part, ">u4")
                last.append(row[len(part) // 4 - 1])
            self.levels.append((numbers, np.array(parents), np.array(last), np.array(ends), np.array(sizes), begin + width))
            open_ = [k for k in open_ if len(sets[k]) > begin + width]
            begin, width = begin + width, 2 * width

    def linked(self, own: np.ndarray, like: Similarity) -> np.ndarray:
        """Indexes of the sets that ``own`` links to."""
        has, found, common, alive = np.zeros(self.universe + 1, bool), [], np.zeros(1, np.int64), np.ones(1, bool)
        has[own] = True
        for numbers, parents, last, ends, sizes, read in self.levels:
            nodes = np.flatnonzero(alive[parents])
            if not len(nodes):
                break
            both = common[parents[nodes]] + has[numbers[nodes]].sum(axis=1)
            low, high = sizes[nodes].T
            own_left = len(own) - np.searchsorted(own, last[nodes], "right")
            possible = (both + own_left >= like.common(len(own), low)) & (both + np.maximum(high - read, 0) >= like.common(len(own), high))
            end = ends[nodes]
            done = possible & (end >= 0)
            found.append(end[done][both[done] >= like.common(len(own), self.lengths[end[done]])])
            alive, common = np.zeros(len(parents), bool), np.zeros(len(parents), np.int64)
            alive[nodes], common[nodes] = possible, both
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def links(sets: list[np.ndarray], like: Similarity) -> list[tuple[int, int]]:
    """Links between distinct sets that join all that belong together; links within a joined group are left out."""
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(values), np.int64)
    order[np.lexsort((values, counts))] = np.arange(len(values))
    ordered = [np.sort(s) for s in np.split(order[inverse], np.cumsum([len(s) for s in sets])[:-1])]
    tree, group, joined = PrefixTree(ordered, len(values)), np.arange(len(sets)), []
    for k, own in enumerate(ordered):
        near = tree.linked(own, like)
        others, at = np.unique(group[near], return_index=True)
        if len(at := at[others != group[k]]):
            joined += [(k, int(near[a])) for a in at]
            group[np.isin(group, others)] = group[k]
    return joined


def candidates(seen: DataFrame, like: Similarity) -> DataFrame:
    """Pairs (a, b) that connect all documents that may link; of documents with equal sets the first stands for all.

    Few documents with a key are paired, and a pair stays only if its sizes and sketches
    allow a link. More than PAIRED count as connected without that test, and so do all with
    a key that one of them has in ``shared``.
    """
    token, least = Window.partitionBy("token"), like.percent / 100
    own = F.transform("tokens", lambda t: F.struct(t.alias("token"), F.lit(False).alias("shared")))
    shared = F.transform("shared", lambda t: F.struct(t.alias("token"), F.lit(True).alias("shared")))
    front = seen.select(F.col("first_id").alias("id"), "n", F.inline(F.concat(own, shared))).repartition("token")
    front = front.groupBy("token", "id", "n").agg(F.max("shared").alias("shared"))
    front = front.select("*", F.count("*").over(token).alias("times"), F.min("id").over(token).alias("hub"), F.max("shared").over(token).alias("joined")).where("times > 1")
    front = written(front, "front")
    paired = (F.col("times") <= PAIRED) & ~F.col("joined")
    few = front.where(paired)
    a, b = few.select("token", F.col("id").alias("a"), F.col("n").alias("n")), few.select("token", F.col("id").alias("b"), F.col("n").alias("m"))
    pairs = a.join(b, "token").where((F.col("a") < F.col("b")) & (F.least("n", "m") >= least * F.greatest("n", "m") - 1e-6))
    sketch = seen.where("doc_id = first_id").select("doc_id", "sketch")
    pairs = (pairs.select("a", "b", "n", "m").distinct()
             .join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b"))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m = batch.column("n").to_numpy(), batch.column("m").to_numpy()
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16) for c in ("sketch_a", "sketch_b"))
            keep = np.abs(x - y).sum(axis=1) <= n + m - 2 * like.common(n, m)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    many = front.where(~paired & (F.col("id") != F.col("hub"))).select("id", "hub")
    met = seen.select("doc_id", F.explode("met"))
    same = seen.where("doc_id <> first_id").select("doc_id", "first_id")
    return pairs.mapInArrow(possible, "a bigint, b bigint").union(many).union(met).union(same)


def near_duplicates(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, the smallest id that links lead to.

    Whole texts count. Documents without words link with nothing. Rows with the same
    id count as one document with several texts; a null id never links.
    """
    texts = id_and_text(docs, id_col, text_col)
    seen = written(described(texts, like), "shingled")
    same = seen.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"))
    places = placed(components(candidates(seen.join(same, "digest"), like)).join(same.where("n > 0"), F.col("node") == F.col("first_id")))
    places = written(places, "places")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["doc_id"].tolist()
        found = links([shingles(t, like.words) for t in group["text"]], like)
        return pd.DataFrame({"a": [ids[a] for a, _ in found], "b": [ids[b] for _, b in found]}, dtype="int64")

    # Most texts have no other to be compared with and don't take part in the join.
    together, _ = sifted(texts, "doc_id", places.select("node"))
    together = together.join(places, F.col("doc_id") == F.col("node")).select("doc_id", "text", F.explode("tasks").alias("task"))
    linked = components(together.groupBy("task").applyInPandas(compare, "a bigint, b bigint"))
    groups = same.join(linked, F.col("first_id") == F.col("node"), "left").select("digest", F.coalesce("component", "first_id").alias("component_id"))
    return seen.select("doc_id", "n_shingles", "digest").join(groups, "digest").select("doc_id", "n_shingles", "component_id")


def placed(members: DataFrame) -> DataFrame:
    """The comparison tasks of each document: (node, tasks).

    Small groups share tasks. A group over GROUP_SHINGLES is cut into blocks, and every
    two blocks meet in a task, so no task grows with the group.
    """
    members = written(members.select("node", "component", "n"), "met")
    sizes = members.groupBy("component").agg(F.sum("n").alias("total"), F.count("*").alias("count")).where("count > 1")
    tasks = 1 + (sizes.agg(F.sum("total")).first()[0] or 0) // SHARED_SHINGLES
    blocks = F.ceil(2 * F.col("total") / F.lit(GROUP_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.xxhash64("component", F.least(k, own), F.greatest(k, own)))
    shared = F.array(F.pmod(F.xxhash64("component"), F.lit(tasks)))
    placed_ = members.join(sizes.withColumn("blocks", blocks), "component")
    return placed_.select("node", F.when(F.col("blocks") < 3, shared).otherwise(pairs).alias("tasks"))


def without_near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row of each group of near duplicates, of the smallest id, all columns unchanged; ids may repeat.

    Texts without words are kept, as they link with nothing.
    """
    return first_of_each(docs, lambda rows, row: near_duplicates(rows, like, row).select("doc_id", "component_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.9 or more over three-word n-grams."""
    return near_duplicates(load(spark, folder, "documents"), Similarity(3, 90))
