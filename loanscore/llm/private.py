"""Personal data: strict patterns, and wide generators whose candidates boosted trees accept or refuse.

E-mail and IP addresses, card and phone numbers in the strict forms always count.
Generators also propose anything that might be private in another form, such as
keys, passwords and oddly written numbers; trees judge these by format and context.
"""

from __future__ import annotations

import bisect
import hashlib
import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscore.llm.boosting import BoostedTrees, Total
from loanscore.llm.shared import id_and_text, load, map_batches, record, written

# Patterns begin where no longer match can begin, or at an at-sign from which a search goes
# back, so that the time is in proportion to the text. E-mail addresses begin before their "@".
MAILBOX = string.ascii_letters + string.digits + "._%+-"
STRICT = {
    "email": re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Candidates of the generators may overlap each other and the strict spans.
GENERATORS = {
    "contact": re.compile(r" ?[(\[]at[)\]] ?|@"),
    "number": re.compile(r"[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}"),
    "secret": re.compile(r"(?<![^\s=:\"'])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{10,}={0,2}"),
}
KINDS = [*STRICT, *GENERATORS]
BREAK, HELD = re.compile(r"[\s@<>]"), re.compile(r"[^\s@<>]+")
KEY_NAME = re.compile(r"(?i)(?:passwo?r?d|pwd|token|secret|api.?key|credential)s?[\"']?\s*(?:[=:]|is)\s*[\"']?$")
CONTACT_NAME = re.compile(r"(?i)(?:phone|tel|fax|mobile|call|mail|contact|iban|account|ssn|passport)\W*(?:no|number|is)?\W*$")
HOST = re.compile(r"(?:[A-Za-z0-9-]+(?:\.| ?[(\[]dot[)\]] ?))+[A-Za-z]{2,}\W*$")
# Numbers that are surely something else: dates and spans of years, and what is named as a price, book or version.
DATE = re.compile(r"(?:[12][0-9]{3}([-/.])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2[12][0-9]{3}|[12][0-9]{3} ?[-/] ?[12][0-9]{3})(?![0-9-])")
OTHER_NAME = re.compile(r"(?i)(?:\b(?:isbn|issn|doi|version|price|total)|[$€£])\W*$")
KNOWN_KEYS = ("AKIA", "ASIA", "ghp_", "gho_", "xoxb-", "xoxp-", "sk-", "sk_live_", "AIza")
PRECISION = 0.95
STEPS = 10_000
TASK_ROWS = 100_000  # candidates that a task reads in training
NUMBERS = 19  # that describe a candidate
NAMED = 16  # place of the match of CONTACT_NAME among the numbers that describe a candidate


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind: str, value: str) -> bool:
    """Whether a match of a strict pattern is what it looks like."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in value.split("."))
    digits = re.sub("[^0-9]", "", value)
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Where e-mail addresses begin and end: as many characters of a mailbox as stand before a match."""
    last = 0
    for m in STRICT["email"].finditer(text):
        start = last + len(text[last : m.start()].rstrip(MAILBOX))
        if start < m.start():
            yield start, m.end()
            last = m.end()
        else:
            last = m.start() + 1


def contacts(text: str) -> Iterator[tuple[int, int]]:
    """Where anything with an at-sign, also a written-out one, begins and ends."""
    last, breaks = 0, [m.end() for m in BREAK.finditer(text)]
    for m in GENERATORS["contact"].finditer(text):
        before = bisect.bisect_right(breaks, m.start())
        start = max(last, breaks[before - 1] if before else 0)
        if start < m.start() and (after := HELD.match(text, m.end())):
            yield start, after.end()
            last = after.end()


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the strict forms, by start and then kind."""
    found = [(start, end, "email") for start, end in addresses(text)]
    found += [(m.start(), m.end(), kind) for kind, pattern in STRICT.items() if kind != "email" for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[tuple[int, int, str]]:
    """What the generators propose."""
    found = [(start, end, "contact") for start, end in contacts(text)] if "@" in text or "at)" in text or "at]" in text else []
    return found + [(m.start(), m.end(), kind) for kind, pattern in GENERATORS.items() if kind != "contact" for m in pattern.finditer(text)]


def covered(text: str, spans: list[tuple[int, int, str]]) -> bytearray:
    """For each character whether a span holds it."""
    marks = bytearray(len(text))
    for start, end, _ in spans:
        marks[start:end] = b"\1" * (end - start)
    return marks


def described(text: str, span: tuple[int, int, str]) -> list[float]:
    """Format and context of a candidate as numbers."""
    start, end, kind = span
    value, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 1]
    counts, n = Counter(value), len(value)
    digits, upper, lower = (sum(map(test, value)) for test in (str.isdigit, str.isupper, str.islower))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    entropy = -sum(c / n * math.log2(c / n) for c in counts.values())
    plain = re.sub("[^0-9]", "", value)
    return [float(v) for v in (
        list(GENERATORS).index(kind), n, digits, digits / n, upper / n, lower / n, changes, entropy,
        "@" in value, value.count("."), value.count("-"), value.count("/"), value[0] == "+", len(plain) >= 14 and luhn(plain),
        before[-1:] in "=:\"'" and before != "", bool(KEY_NAME.search(before)), bool(CONTACT_NAME.search(before)), after in "\"'", len(set(value)) / n)]


def surely_private(text: str, span: tuple[int, int, str], strict: bytearray) -> bool | None:
    """Whether format and context alone show that a candidate is private; None if a number could be either.

    Private are candidates that mostly lie in strict spans (those that ``strict`` marks), keys of a known make, addresses with a host, also with the at-sign
    written out, and the values of what is named as secret, phone, account or the like.
    """
    start, end, kind = span
    before = text[max(0, start - 24) : start]
    if strict.count(1, start, end) >= 0.7 * (end - start):
        return True
    if kind == "secret":
        return text.startswith(KNOWN_KEYS, start) or bool(KEY_NAME.search(before))
    if kind == "contact":
        return bool(HOST.fullmatch(re.split(r"[(\[]at[)\]] ?|@", text[start:end])[-1]) or CONTACT_NAME.search(before))
    if before[-1:].isalnum() or text[end : end + 1].isalnum() or DATE.match(text, start) or OTHER_NAME.search(before):
        return False
    return True if CONTACT_NAME.search(before) else None


@dataclass
class Detector:
    """Boosted trees and, for each generator, the probability from which its candidates count."""

    trees: BoostedTrees
    limits: dict[str, float]

    def spans(self, text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
        """The strict spans, and all spans: of overlapping candidates the likeliest stays, strict ones always."""
        strict = strict_spans(text)
        taken = covered(text, strict)
        proposed = [c for c in candidates(text) if taken.find(1, c[0], c[1]) < 0]
        sure = [surely_private(text, c, taken) for c in proposed]
        # A secret without a known make or name may still be one.
        judged = [(c, s) for c, s in zip(proposed, sure) if s is not False or c[2] == "secret"]
        if not judged:
            return strict, strict
        proposed, sure = zip(*judged)
        p = np.where([s is True for s in sure], 1.0, self.trees.predict(np.array([described(text, c) for c in proposed])))
        added: list[tuple[int, int, str]] = []
        for k in np.argsort(-p, kind="stable").tolist():
            start, end, kind = proposed[k]
            if p[k] >= self.limits[kind] and taken.find(1, start, end) < 0:
                added.append(proposed[k])
                taken[start:end] = b"\1" * (end - start)
        return strict, sorted(strict + added, key=lambda s: (s[0], KINDS.index(s[2])))


def clear_candidates(text: str) -> Iterator[tuple[list[float], bool]]:
    """The candidates that are surely private or surely not, as numbers.

    What is named as a phone or account is also learnt without its name, so that its format counts.
    """
    strict = covered(text, strict_spans(text))
    for c in candidates(text):
        if (private := surely_private(text, c, strict)) is not None:
            row = described(text, c)
            yield row, private
            if private and row[NAMED]:
                yield row[:NAMED] + [0.0] + row[NAMED + 1 :], private


def limits_of(trees: BoostedTrees, held_out: Total) -> dict[str, float]:
    """For each generator the lowest probability from which at least PRECISION of the held-out candidates are private.

    Without any such, only near certainty counts. Probabilities are told apart in STEPS steps.
    """

    def count(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = x[:, 0].astype(np.int64) * (STEPS + 1) + (trees.predict(x) * STEPS).astype(np.int64)
        return np.array([np.bincount(at, v, len(GENERATORS) * (STEPS + 1)) for v in (np.ones(len(y)), y)])

    limits = {}
    for kind, (every, private) in zip(GENERATORS, held_out(count).reshape(2, len(GENERATORS), -1).swapaxes(0, 1)):
        above, private_above = (np.cumsum(v[::-1])[::-1] for v in (every, private))
        right = np.flatnonzero((every > 0) & (private_above >= PRECISION * above))
        limits[kind] = max(0.5, float(right[0] / STEPS)) if len(right) else 0.99
    return limits


def fit(texts: list[str]) -> Detector:
    """Fit the trees on the clear candidates of two thirds of ``texts`` and set the limits on the rest."""
    parts = []
    for begins in ((0, 1), (2,)):
        rows = [r for k in begins for text in texts[k::3] for r in clear_candidates(text)]
        parts.append((np.array([x for x, _ in rows]).reshape(-1, NUMBERS), np.array([y for _, y in rows], float)))
    trees = BoostedTrees().fit(*parts[0])
    return Detector(trees, limits_of(trees, lambda measure: measure(*parts[1])))


def trained(docs: DataFrame) -> Detector:
    """As ``fit``, on all documents; a hash of the id says which are held out.

    Their candidates stay with the workers, which only return sums over them.
    """

    def describe(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = [(*r, test) for text, test in zip(*(c.to_pylist() for c in rows.columns)) for r in clear_candidates(text)]
        return record(schema, *([r[k] for r in found] for k in range(3)))

    def total_of(rows: DataFrame) -> Total:
        def total(measure):
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                sums = measure(np.zeros((0, NUMBERS)), np.zeros(0))
                for batch in batches:
                    x = batch.column("x").flatten().to_numpy().reshape(-1, NUMBERS)
                    sums = sums + measure(x, batch.column("private").to_numpy(zero_copy_only=False).astype(float))
                yield pa.RecordBatch.from_arrays([pa.array([sums.shape]), pa.array([sums.astype(float).tobytes()])], names=["shape", "sums"])

            found = rows.mapInArrow(run, "shape array<bigint>, sums binary").collect()
            return sum(np.frombuffer(r["sums"]).reshape(r["shape"]) for r in found)

        return total

    schema = pa.schema([("x", pa.list_(pa.float64())), ("private", pa.bool_()), ("test", pa.bool_())])
    # No generator proposes anything in other texts.
    chosen = docs.where(F.col("text").rlike(r"[0-9@]|at[)\]]")).select("text", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 2).alias("test"))
    rows = written(map_batches(chosen, describe, "x array<double>, private boolean, test boolean"), "candidates")
    rows = rows.coalesce(1 + rows.count() // TASK_ROWS)
    trees, train = BoostedTrees(), rows.where("not test")
    quantiles = train.select(*(F.percentile_approx(F.col("x")[k], trees.shares().tolist()) for k in range(NUMBERS))).first()
    trees.grow([np.unique(q or [0.0]) for q in quantiles], total_of(train))
    return Detector(trees, limits_of(trees, total_of(rows.where("test"))))


def text_of(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find(docs: DataFrame, detector: Detector, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, strict spans counted by kind and digested, and all spans. Null counts as empty."""

    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        both = [detector.spans(t) for t in rows.column("text").to_pylist()]
        counts = [[sum(k == kind for *_, k in strict) for strict, _ in both] for kind in STRICT]
        digests = [hashlib.sha256(text_of(strict).encode()).hexdigest() for strict, _ in both]
        return record(schema, rows.column("doc_id"), *counts, digests, [text_of(spans) for _, spans in both])

    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in STRICT), ("base_sha256", pa.string()), ("spans", pa.string())])
    counts = ", ".join(f"n_{k} bigint" for k in STRICT)
    return map_batches(id_and_text(docs, id_col, text_col), run, f"doc_id bigint, {counts}, base_sha256 string, spans string")


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every span replaced by its kind in angle brackets."""
    parts, at = [], 0
    for start, end, kind in spans:
        if end > at:
            parts += [text[at : max(at, start)], f"<{kind}>"]
            at = end
    return "".join([*parts, text[at:]])


def redacted(docs: DataFrame, detector: Detector) -> DataFrame:
    """``docs`` with personal data replaced in ``text``, and ``n_chars`` following it; null texts stay null."""

    def clean(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = [None if t is None else redact(t, detector.spans(t)[1]) for t in rows.column("text").to_pylist()]
        changed = {"text": texts, "n_chars": [None if t is None else len(t) for t in texts]}
        columns = [pa.array(changed[f.name], f.type) if f.name in changed else c for f, c in zip(rows.schema, rows.columns)]
        return pa.RecordBatch.from_arrays(columns, schema=rows.schema)

    return map_batches(docs, clean, docs.schema)


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document."""
    docs = load(spark, folder, "documents")
    return find(docs, trained(docs))
