"""Groups spelling variants: words of a corpus that one inserted, deleted or replaced letter sets apart.

Letters are hashed to a few symbols. Words that are one edit apart are then at most one
edit apart as symbols too, and the neighbourhood of a word is small with so few symbols.
Neighbourhoods are joined with the vocabulary, and the words themselves settle each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscore.llm.shared import id_and_text, written

SYMBOLS = 4
BASE = 0x9E3779B97F4A7C15
KEY_BITS = 40  # of a hash of symbols; other words that share one are told apart afterwards
CHUNK = 1 << 20  # neighbours made at a time
LONG = 64  # letters
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, min_letters: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of letters of every text with at least ``min_letters``: doc_id, word, A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    return id_and_text(docs, id_col, text_col).select("doc_id", lowered.alias("text")).select("doc_id", F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """The distinct words of ``words`` with so many letters and occurrences: word, n. Null words don't count."""
    return words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def neighbourhoods(words: list[str], symbols: int = SYMBOLS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of what one edit makes of each word in symbols: (places of words, own hashes, neighbours' hashes by row).

    All words of a part have the same length. A row may hold a hash more than once.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    with np.errstate(over="ignore"):
        for size in np.unique(length).tolist():
            own = np.flatnonzero(length == size)
            for part in np.array_split(own, max(1, len(own) * (size + 1) * (2 * symbols + 1) // CHUNK)):
                if len(part):
                    letters = np.array([words[k] for k in part]).view(np.uint32).reshape(len(part), -1).astype(np.uint64)
                    yield (part, *_edits(letters * np.uint64(0x9E3779B1) % np.uint64(1 << 32) * np.uint64(symbols) >> np.uint64(32), symbols))


def _edits(codes: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial hashes of rows of symbols and of all their one-edit neighbours, from the hashes of their two ends."""
    count, size = codes.shape
    codes, power = codes + np.uint64(1), np.ones(size + 2, np.uint64)
    np.multiply.accumulate(np.full(size + 1, BASE, np.uint64), out=power[1:])
    head, tail = np.zeros((count, size + 1), np.uint64), np.zeros((count, size + 1), np.uint64)
    for k in range(size):
        head[:, k + 1] = head[:, k] * np.uint64(BASE) + codes[:, k]
        tail[:, size - 1 - k] = tail[:, size - k] + codes[:, size - 1 - k] * power[k]
    left = power[size::-1]  # power[size - k]: what stands before place k moves so far left, if nothing is there
    near = [head[:, :-1] * left[1:] + tail[:, 1:]]
    for symbol in range(1, symbols + 1):
        near.append(head[:, :-1] * left[:-1] + np.uint64(symbol) * left[1:] + tail[:, 1:])
        near.append(head * power[size + 1 : 0 : -1] + np.uint64(symbol) * left + tail)
    return head[:, -1], np.concatenate(near, axis=1)


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs of distinct words that differ by exactly one letter, each in both directions: word, near, near_n.

    ``words`` (word, n) holds every word once.
    """

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, own, _ in neighbourhoods(batch["word"].tolist(), symbols):
                yield batch.iloc[part].assign(key=own >> np.uint64(64 - KEY_BITS))

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, own, near in neighbourhoods(batch["word"].tolist(), symbols):
                own, near = own >> np.uint64(64 - KEY_BITS), np.sort(near >> np.uint64(64 - KEY_BITS), axis=1)
                # Each neighbourhood holds the other's word, so one side is enough; the own key finds words alike in symbols.
                new = near > own[:, None]
                new[:, 1:] &= near[:, 1:] != near[:, :-1]
                row, at = np.nonzero(new)
                place = part[np.concatenate([np.arange(len(part)), row])]
                yield pd.DataFrame({"other": batch["name"].to_numpy()[place], "other_n": batch["n"].to_numpy()[place],
                                    "other_key": np.concatenate([own, near[row, at]]), "alike": np.arange(len(place)) < len(part)})

    numbered = words.select("word", "n", F.monotonically_increasing_id().alias("id"))
    table = written(numbered.mapInPandas(keyed, "word string, n bigint, id bigint, key bigint"), "vocabulary")
    columns, long = "other_n bigint, other_key bigint, alike boolean", F.char_length("word") > LONG

    def met(some: DataFrame, name: str, kind: str) -> DataFrame:
        near = some.select("word", "n", F.col(name).alias("name")).mapInPandas(around, f"other {kind}, {columns}")
        return near.join(table, near["other_key"] == table["key"]).where(~F.col("alike") | (F.col(name) < F.col("other")))

    # A long word has many neighbours, which carry its number in its place.
    names = table.select(F.col("id").alias("other"), F.col("word").alias("name"))
    by_number = met(table.where(long), "id", "bigint").join(names, "other").drop("other").withColumnRenamed("name", "other")
    pairs = met(table.where(~long), "word", "string").unionByName(by_number).where(F.levenshtein("word", "other", 1) == 1)
    one, two = F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")), \
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(one, two)))


def roots(forms: DataFrame) -> DataFrame:
    """Where following ``forms`` (word, form) ends: word, root. Each round doubles the steps taken; forms may not go in circles."""
    reached, going = forms.select("word", F.col("form").alias("root")), True
    while going:
        reached = written(reached, "forms")
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        reached = written(reached, "forms")
        going, reached = not reached.where("moved").isEmpty(), reached.select("word", "root")
    return reached


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per distinct word of ``words`` (a row per occurrence): word, form, root, n, n_near, form_n.

    Near words differ by exactly one letter. The form of a word is its commonest near word (of
    equal ones the first in code-point order), if that is at least ``ratio`` (over 1) times as
    common as the word. The root is where forms lead in the end, the word itself without any.
    """
    known = written(vocabulary(words, min_letters, min_count), "words")
    near = near_words(known).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = known.join(near, "word", "left")
    has_form = -F.col("best.n") >= ratio * F.col("n")
    found = written(found.select("word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(has_form, -F.col("best.n")).alias("form_n")), "variants")
    ends = roots(found.where("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
