"""Secrets in whole texts: fixed patterns, and strings that look random.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal numbers.  In addition a window slides over every long string of
key characters.  Its Shannon entropy follows from character counts that change
by one in and one out per step, and each character class has its own threshold.
Strings on the allow-list are left out, and so is the part of a string that a
pattern has found.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import map_texts

#: Kinds in the order in which spans with the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Least entropy in bits of a window, by the characters in it. Windows with fewer than two digits are "letters", and count
#: only with so many letters of either case, which names in mixed case seldom have.
THRESHOLDS = {"hex": 3.0, "one_case": 3.5, "mixed": 3.7, "letters": 3.8}
LEAST_OF_CASE = 6
#: Public identifiers that look random, and the words and numbers of paths and names. What is around them is scanned.
ALLOWED = re.compile(
    r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])"
    r"|sha(?:256-[A-Za-z0-9+/]{43}|384-[A-Za-z0-9+/]{64}|512-[A-Za-z0-9+/]{86})={0,2}"
    r"|(?<![A-Za-z0-9])(?:[A-Za-z]?[a-z]{2,}|[A-Z]{3,}|[0-9]+)(?![A-Za-z0-9])")
#: Random-looking spans with one of these inside are placeholders themselves.
PLACEHOLDER = re.compile("example|placeholder|changeme|0123456789|abcdefgh", re.IGNORECASE)

_COUNT_BITS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the three patterns as (kind, start, end) in code points, end exclusive."""
    lower = text.lower()
    found = []
    if any(word in lower for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def random_windows(text: str) -> list[tuple[int, int]]:
    """Merged windows of one candidate string whose entropy reaches the threshold of their class."""
    counts: dict[str, int] = {}
    bits = 0.0
    digits = lower = upper = beyond_hex = 0
    spans: list[list[int]] = []
    for i, char in enumerate(text):
        for c, step in ((text[i - WINDOW], -1), (char, 1)) if i >= WINDOW else ((char, 1),):
            n = counts.get(c, 0)
            counts[c] = n + step
            bits += _COUNT_BITS[n + step] - _COUNT_BITS[n]
            digits += step * ("0" <= c <= "9")
            lower += step * ("a" <= c <= "z")
            upper += step * ("A" <= c <= "Z")
            beyond_hex += step * (c not in "0123456789abcdefABCDEF")
        if i < WINDOW - 1 or not lower + upper or digits < 2 and (lower < LEAST_OF_CASE or upper < LEAST_OF_CASE):
            continue
        kind = "letters" if digits < 2 else "hex" if not beyond_hex else "mixed" if lower and upper else "one_case"
        if log2(WINDOW) - bits / WINDOW >= THRESHOLDS[kind]:
            start = i + 1 - WINDOW
            if spans and start <= spans[-1][1]:
                spans[-1][1] = i + 1
            else:
                spans.append([start, i + 1])
    return [(a, b) for a, b in spans]


def _uncovered(start: int, end: int, covered: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of a span outside the ``covered`` ones, which are in order."""
    parts = []
    for a, b in covered:
        if a < end and start < b:
            if start < a:
                parts.append((start, a))
            start = max(start, b)
    return [*parts, (start, end)] if start < end else parts


def secret_spans_of(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text by start, then by kind in the order of :data:`KINDS`."""
    if not text:
        return []
    found = pattern_spans(text)
    covered = sorted((a, b) for _, a, b in found)
    for m in CANDIDATE.finditer(text):
        allowed = [x.span() for x in ALLOWED.finditer(m[0])]
        for first, last in _uncovered(0, len(m[0]), allowed):
            for a, b in random_windows(m[0][first:last]):
                a, b = a + first + m.start(), b + first + m.start()
                if not PLACEHOLDER.search(text, a, b):
                    found += [("entropy", x, y) for x, y in _uncovered(a, b, covered) if any(map(str.isalnum, text[x:y]))]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start, end) in code points.

    Null and empty texts have no spans.  Repeated rows are scanned each; other
    columns of ``docs`` are ignored.
    """
    def make():
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

        def apply(batch: pa.RecordBatch) -> dict:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans_of(t)]
                     for t in batch.column("text").to_pylist()]
            return {"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)}
        return apply

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_texts(rows, make, f"doc_id long, spans {SPAN_TYPE}")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the count of each pattern, a digest of the pattern spans, and all spans as text."""
    found = secret_spans(docs)

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*PATTERN_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """The text with each run of overlapping spans replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``.

    All columns stay as they are, but ``n_chars``, where there is one, follows
    the new text.  Texts without a secret, null texts too, do not change.
    """
    fields = docs.schema.fields
    counted = any(f.name == "n_chars" for f in fields)

    def make():
        def apply(batch: pa.RecordBatch) -> dict:
            columns = {f.name: batch.column(f.name) for f in fields}
            texts = batch.column("text").to_pylist()
            spans = [secret_spans_of(t) for t in texts]
            if any(spans):
                new = [redact(t, s, mark) if s else t for t, s in zip(texts, spans)]
                columns["text"] = pa.array(new, batch.column("text").type)
                if counted:
                    old = columns["n_chars"].to_pylist()
                    columns["n_chars"] = pa.array([len(t) if s else n for t, s, n in zip(new, spans, old)],
                                                  batch.column("n_chars").type)
            return columns
        return apply

    return map_texts(docs, make, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields))
