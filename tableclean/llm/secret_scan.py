"""Secret scan: assignments and key formats by pattern, other secrets by the entropy of their characters.

Patterns find ``password = ...`` assignments, access key ids and long hexadecimal strings. Beyond
them, every unbroken candidate string is read with a sliding window per character class; counts of
the characters in the window are kept as it moves, so its Shannon entropy is updated in constant
time per step. A candidate whose best window reaches the class's threshold is reported, unless the
allow list knows it as harmless.

Odd input: a null text is scanned as an empty one; whole texts are scanned whatever their length;
repeated rows are scanned alike.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Character class, its members, and the entropy in bits per character that a random string of it exceeds.
CLASSES = (
    ("hex", re.compile(r"[0-9a-fA-F]+"), 3.0),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
WINDOW = 20

# Harmless strings of high entropy: ids, dates, paths, words joined by signs, one-case words, placeholders.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9+/_=-]+"
    r"|/?(?:[A-Za-z]+[/_=+-]+)*[A-Za-z]+[/_=+-]*"
    r"|.*(?:EXAMPLE|example|xxxx|XXXX|0123456789|abcdefgh).*")


def window_entropy(text: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits per character, of any ``window`` consecutive characters."""
    window = min(window, len(text))
    if not window:
        return 0.0
    # With counts c over w characters, entropy = log2(w) - sum(c * log2(c)) / w.
    cost = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, least = 0.0, math.inf
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += cost[c + 1] - cost[c]
        if i >= window:
            gone = text[i - window]
            c = counts[gone]
            counts[gone] = c - 1
            total += cost[c - 1] - cost[c]
        if i >= window - 1:
            least = min(least, total)
    return max(0.0, math.log2(window) - least / window)


def is_random(candidate: str) -> bool:
    """Whether any run of one character class in ``candidate`` is as mixed as a random string."""
    if ALLOWED.fullmatch(candidate):
        return False
    return any(len(run) >= WINDOW and window_entropy(run) >= threshold
               for _, members, threshold in CLASSES for run in members.findall(candidate))


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) in code points, by start and kind; ``kind`` is an index of KINDS."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    # Candidates and spans both come by start, so one walk along both finds the overlaps.
    covered, seen, reach, more = sorted((s, e) for s, _, e in spans), 0, 0, []
    for m in CANDIDATE.finditer(text):
        while seen < len(covered) and covered[seen][0] < m.end():
            reach = max(reach, covered[seen][1])
            seen += 1
        if reach <= m.start() and is_random(m[0]):
            more.append((m.start(), 3, m.end()))
    return sorted(spans + more)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, counts per kind, ``spans`` and a digest of the pattern spans.

    ``spans`` lists ``kind:start:end`` by start, ends exclusive, in code points. ``base_sha256``
    covers only the spans found by pattern, so it stays the same when entropy settings change.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_secrets(text or "") for text in batch["text"]]
            base = [[s for s in spans if s[1] < 3] for spans in found]
            yield pd.DataFrame({
                "id": batch["id"],
                **{f"n_{kind}": [sum(s[1] == k for s in spans) for spans in found] for k, kind in enumerate(KINDS)},
                "base_sha256": [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base],
                "spans": [_joined(spans) for spans in found],
            })

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    return (rows.mapInPandas(scan, f"id {id_type}, {counts}, base_sha256 string, spans string")
            .withColumnRenamed("id", id_col))
