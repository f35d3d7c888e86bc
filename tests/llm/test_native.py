"""Exact duplicates and licences against plain Python over whole texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from loanscore.llm import exact, jaccard, licenses
from tests.conftest import assert_same_rows, data_dir, duck
from tests.llm.conftest import SCHEMA, rows


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_duplicates_equal_brute_force(odd_docs, no_docs, clashing_docs):
    for docs in (odd_docs, no_docs, clashing_docs):
        groups = {}
        for r in docs.collect():
            groups.setdefault(normal(r.text), []).append(r.doc_id)
        expected = [(k, min(ids), len(ids), k == min(ids), hashlib.sha256(text.encode()).hexdigest())
                    for text, ids in groups.items() for k in ids]
        assert rows(exact.duplicate_groups(docs)) == sorted(expected, key=repr)


def test_duplicates_equal_reference_sql(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    result = con.execute(exact.DUPLICATES_SQL)
    assert_same_rows(exact.exact_duplicates(spark, folder), result.fetchall(), [c[0] for c in result.description], ["doc_id"])


def test_chunks_cover_texts_and_follow_content():
    cut = exact.CHUNK.replace("(?s)", "")
    text = " ".join(random.Random(1).choices("an of it the other one was seen in all places at that time".split(), k=20000))
    chunks = re.findall(cut, text, re.S)
    assert "".join(chunks) == text and len(chunks) > 10
    moved = re.findall(cut, "A new first sentence. " + text, re.S)
    assert len(set(chunks) & set(moved)) > 0.9 * len(set(chunks))


def test_kept_rows_are_unchanged(clashing_docs):
    kept = exact.without_duplicates(clashing_docs)
    assert kept.columns == clashing_docs.columns
    assert len({normal(r.text) for r in kept.collect()}) == len({normal(r.text) for r in clashing_docs.collect()})


@pytest.mark.parametrize("keep_first", [exact.without_duplicates, jaccard.without_near_duplicates])
def test_copies_go_by_row_when_ids_repeat(spark, keep_first):
    same, other, clean = ("one two three four five six " + end for end in ("seven", "and one more line", "but then all of it differs"))
    docs = [(1, same, "a"), (1, same, "b"), (2, other, "a"), (3, other, "a"), (3, clean, "a"), (None, clean, "b")]
    kept = keep_first(spark.createDataFrame(docs, "doc_id bigint, text string, dropped_id string"))
    assert kept.columns == ["doc_id", "text", "dropped_id"]
    assert rows(kept, "doc_id", "text") == sorted([(1, same), (2, other), (3, clean)], key=repr)


def test_licences_are_found_in_any_layout(spark, no_docs):
    mit = licenses.MIT_TERMS.replace("\n", "\r\n  ").replace("copyright holders", "copyright owners").upper()
    texts = {
        1: (f"Copyright (c) 2020 Some One\n\n{mit}\n", "MIT", ["MIT"]),
        2: ("Prose first.\nLicenced under the  APACHE licence, version 2.0", None, ["Apache-2.0"]),
        3: (f"# Tool\n\n{licenses.ISC_TERMS}\n\nUsage follows.\nReleased under the MIT License.", None, ["ISC", "MIT"]),
        4: ("Ask for permission to copy this.", None, []),
        5: (None, None, []),
        6: ("", None, []),
    }
    docs = spark.createDataFrame([(k, t, None, None, None) for k, (t, *_) in texts.items()], SCHEMA)
    assert rows(licenses.scan(docs)) == [(k, whole, found) for k, (_, whole, found) in texts.items()]
    assert licenses.scan(no_docs).count() == 0


def test_common_licences_and_file_notices_are_known(spark):
    whole = {p.stem: p.read_text("utf-8") for p in licenses.TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "Zlib", "Unlicense"} <= set(whole)
    texts = [(name, "Copyright (c) 2021 Some One\n\n" + text.replace("\n", "\n  ")) for name, text in sorted(whole.items())]
    notice = """# Copyright 2020 Some One
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.

import os"""
    gnu = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

More text."""
    docs = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate([t for _, t in texts] + [notice, gnu])], SCHEMA)
    found = rows(licenses.scan(docs), "doc_id", "license", "notices")
    found = [r[1:] for r in sorted(found)]
    assert [license for license, _ in found] == [name for name, _ in texts] + [None, None]
    assert [notices for _, notices in found[-2:]] == [["Apache-2.0"], ["GPL-2.0-or-later"]]


def test_every_row_is_scanned(clashing_docs):
    assert licenses.scan(clashing_docs).count() == clashing_docs.count()
