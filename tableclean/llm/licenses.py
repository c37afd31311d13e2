"""License scan: look up canonical digests of whole texts and single lines among known licenses.

Texts are brought to one form before they are compared: copyright lines are dropped, case,
punctuation and spacing are levelled, and equivalent spellings become one. The digest of the result
is joined to the digests of known license texts, so a match means equality of the entire text (or
the entire line), not resemblance. All steps are built-in column expressions.

Odd input: null and empty texts match nothing; repeated rows are reported once each; other columns
are ignored. Only matches are returned.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that license guidelines treat as equal, after punctuation has become a space.
SAME_SPELLINGS = (
    ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"),
    ("non commercial", "noncommercial"), ("copyright owner", "copyright holder"),
    ("acknowledgement", "acknowledgment"),
    ("favour", "favor"), ("organisation", "organization"), ("whilst", "while"), ("http", "https"),
)

def _known() -> tuple[tuple[str, str], ...]:
    """SPDX identifier and text of each row of the table, also under its usual titles and without an appendix."""
    found = []
    for line in resources.files("tableclean.llm").joinpath("known_licenses.jsonl").read_text("utf-8").split("\n")[:-1]:
        row = json.loads(line)
        terms, end, _ = row["text"].partition("END OF TERMS AND CONDITIONS")
        for text in (row["text"], *([terms + end, terms] if end else [])):
            found += [(row["license_id"], text), *[(row["license_id"], f"{title}\n{text}") for title in row["titles"]]]
    return tuple(found)


# Full texts and headers, then one-line statements.
KNOWN_LICENSES = _known()

COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\b(?=.*\d{4}|.*\(c\))|\(c\)|©|all rights reserved\W*$)[^\n]*$"


def canonical_text(text: Column) -> Column:
    """One form for all ways of writing the same license text."""
    out = F.regexp_replace(text, COPYRIGHT_LINE, "")
    out = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(out), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, chosen in SAME_SPELLINGS:
        out = F.replace(out, F.lit(f" {spelling} "), F.lit(f" {chosen} "))
    return F.trim(out)


def license_digests(spark: SparkSession, known: Sequence[tuple[str, str]] = KNOWN_LICENSES) -> DataFrame:
    """One row per known text: digest and license_id; of equal texts the first identifier counts."""
    rows = [(i, name, text) for i, (name, text) in enumerate(known)]
    return (spark.createDataFrame(rows, "n int, license_id string, text string")
            .groupBy(F.sha2(canonical_text(F.col("text")), 256).alias("digest"))
            .agg(F.min_by("license_id", "n").alias("license_id")))


def scan_licenses(docs: DataFrame, known: Sequence[tuple[str, str]] = KNOWN_LICENSES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses stated by documents: id, line_no (0: the whole text, else the line from 1), license_id.

    Equal digests need equal openings, so only texts and lines that open like a known license are
    brought to canonical form; the opening is compared in the first four letters after any
    "the", which no equivalent spelling changes.
    """
    openings = sorted({_opening(text) for _, text in known})

    def opens_like_known(text: Column) -> Column:
        first = F.regexp_extract(F.lower(text), r"^[^\p{L}\p{N}]*(?:the[^\p{L}\p{N}]+)?([\p{L}\p{N}]{1,4})", 1)
        return first.isin(openings)

    text = F.col(text_col)
    units = docs.select(F.col(id_col), F.posexplode(F.concat(F.array(text), F.split(text, "\n"))).alias("line_no", "unit"))
    start = F.when(F.col("line_no") == 0, F.regexp_replace(F.col("unit"), COPYRIGHT_LINE, "")).otherwise(F.col("unit"))
    digests = (units.where(opens_like_known(start))
               .select(id_col, "line_no", F.sha2(canonical_text(F.col("unit")), 256).alias("digest")))
    return (digests.join(F.broadcast(license_digests(docs.sparkSession, known)), "digest")
            .select(id_col, "line_no", "license_id"))


def _opening(text: str) -> str:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return words[words[0] == "the" and len(words) > 1][:4]
