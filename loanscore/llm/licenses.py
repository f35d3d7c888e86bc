"""Licence scan by canonical digest: known licence texts are found whatever their spelling and layout.

DataFrame functions only. A text is brought into one canonical form and its
digest is looked up among those of known licences.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscore.llm.shared import id_and_text, load

MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

APACHE_NOTICE = (
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at""",
    """ http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the License.""")


def gnu_notices(name: str, version: str, license: str) -> list[tuple[str, str]]:
    """The file notice of a GNU licence: its first paragraph, and all of it as one comment."""
    found = []
    for thing in ("program", "library", "file"):
        for later, suffix in ((", or (at your option) any later version.", "or-later"), (".", "only")):
            grant = (f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
                     f"published by the Free Software Foundation, either version {version} of the License{later}")
            grant = grant if suffix == "or-later" else grant.replace("either ", "")
            rest = (f" This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
                    f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have "
                    f"received a copy of the {name} along with this {thing}. If not, see <https://www.gnu.org/licenses/>.")
            found += [(f"{license}-{suffix}", t) for t in (grant, grant + rest)]
    return found


# Licence identifiers and texts or notices that state them; callers may pass a larger table.
KNOWN_LICENSES = [
    ("MIT", MIT_TERMS),
    ("MIT", "MIT License " + MIT_TERMS),
    ("MIT", "The MIT License (MIT) " + MIT_TERMS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", ISC_TERMS),
    ("ISC", "ISC License " + ISC_TERMS),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("Apache-2.0", APACHE_NOTICE[0]),
    ("Apache-2.0", "".join(APACHE_NOTICE)),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *gnu_notices("GNU General Public License", "2", "GPL-2.0"),
    *gnu_notices("GNU General Public License", "3", "GPL-3.0"),
    *gnu_notices("GNU Lesser General Public License", "2.1", "LGPL-2.1"),
    *gnu_notices("GNU Lesser General Public License", "3", "LGPL-3.0"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
]
TEXTS = Path(__file__).parent / "license_texts"  # whole licence texts, named by their identifier

# Spellings that mean the same in a licence text, each to the form used for digests.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense",
    "non infringement": "noninfringement", "merchantibility": "merchantability", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders", "organisation": "organization", "v2": "version 2", "v3": "version 3",
    "favour": "favor", "acknowledgement": "acknowledgment", "per cent": "percent", "percentage": "percent", "https": "http",
}
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\b|\(c\)|©)[^\n]*(?:\d{4}|\(c\)|©)[^\n]*$|^[^\p{L}\p{N}\n]*all rights reserved\.?\s*$"


def canonical(text):
    """Column of ``text`` in canonical form: no copyright lines, lower case, one space for all but letters and digits."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, form in EQUIVALENT.items():
        text = F.regexp_replace(text, rf"\b{spelling}\b", form)
    return text


def stating(texts: list[str]) -> str:
    """A pattern that every text with one of these canonical forms matches, so that others needn't be brought into it."""
    words, forms = ["licen[sc]e", "permission"], set(" ".join(EQUIVALENT.values()).split())
    for text in texts:
        if not re.search("|".join(words), text):
            own = [w for w in re.findall(r"(?<!\S)[a-z]+(?!\S)", text) if w not in forms]
            if not own:
                return ""
            words.append(max(own, key=len))
    return "(?i)" + "|".join(words)


def scan(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, license (of the whole text), notices (licences that single paragraphs or lines state).

    The whole text is looked up, and so is each line and each paragraph between empty
    lines, as licences mostly come as part of a file. ``known`` has columns license and
    text. ``license`` is null and ``notices`` empty where nothing matches, also for null
    and empty texts. Rows with the same id are scanned each by itself.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(
            KNOWN_LICENSES + [(p.stem, p.read_text("utf-8")) for p in sorted(TEXTS.glob("*.txt"))], "license string, text string")
    known = known.select(canonical(known["text"]).alias("text"), known["license"].alias("license")).where("text is not null")
    states_license = stating([r.text for r in known.select("text").collect()])
    known = known.select(F.sha2("text", 256).alias("digest"), "license")
    known = known.where("license is not null and digest is not null").groupBy("digest").agg(F.min("license").alias("license"))
    rows = id_and_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    parts = F.array_union(F.split("text", r"\n"), F.split("text", r"\n[ \t\r]*\n"))
    parts = F.transform(parts, lambda p: F.struct(F.lit(False).alias("whole"), p.alias("part")))
    units = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("part"))), parts)
    units = rows.select("doc_id", "row", F.explode_outer(F.filter(units, lambda u: u["part"].rlike(states_license))).alias("unit"))
    digests = units.select("doc_id", "row", "unit.whole", F.sha2(canonical(F.col("unit.part")), 256).alias("digest"))
    return digests.join(known, "digest", "left").groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set("license")).alias("notices")).drop("row")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return scan(load(spark, folder, "documents"))
