"""Spelling variants against comparing every two words; all words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from loanscore.llm import spelling
from tests.llm.conftest import rows


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def compared(words, min_letters=5, min_count=3):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted(((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()), key=repr)


def table(spark, words):
    return spark.createDataFrame([(1, w, "x") for w in words], "doc_id bigint, word string, near string")


def test_variants_equal_a_comparison_of_all_words(spark):
    rng, words = random.Random(5), [None, "", "abcd"] * 4
    for _ in range(250):
        word = "".join(rng.choice("abÿ") for _ in range(rng.choice([5, 6, 7, 30])))
        words += [word] * rng.randint(1, 40)
        at = rng.randrange(len(word))
        words += [word[:at] + rng.choice(["", "a", word[at] + "b"]) + word[at + 1 :]] * rng.randint(1, 8)
    assert rows(spelling.spelling_variants(table(spark, words))) == compared(words)


def test_forms_lead_to_the_root_over_many_steps(spark):
    chain = ["aaaaaaaa", "aaaaaaab", "aaaaaabb", "aaaaabbb", "aaaabbbb", "aaabbbbb"]
    words = [w for k, w in enumerate(chain) for _ in range(3 * 2**k)] + ["zzzzz"] * 5
    found = spelling.spelling_variants(table(spark, words)).collect()
    assert {r.word: r.root for r in found} == dict.fromkeys(chain, chain[-1]) | {"zzzzz": "zzzzz"}


def test_very_long_words_and_empty_tables(spark):
    long = "ab" * 15_000
    words = [long] * 3 + [long + "c"] * 6
    found = spelling.spelling_variants(table(spark, words)).collect()
    assert {(len(r.word), len(r.root), r.n_near) for r in found} == {(30_000, 30_001, 1), (30_001, 30_001, 1)}
    assert spelling.spelling_variants(table(spark, [])).count() == 0


def test_letter_runs_of_odd_texts(spark, odd_docs, no_docs, clashing_docs):
    docs = spark.createDataFrame([(1, "Naïve CAFÉ x2y\n—Ünder"), (2, None), (3, "")], "doc_id bigint, text string")
    assert rows(spelling.letter_runs(docs)) == [(1, "cafÉ"), (1, "naïve"), (1, "x"), (1, "y"), (1, "Ünder")]
    assert rows(spelling.letter_runs(docs, 5)) == [(1, "naïve"), (1, "Ünder")]
    for found in (odd_docs, no_docs, clashing_docs):
        spelling.letter_runs(found).count()
