"""Types of undescribed CSV columns, published runs, and roster merges whose first date is dropped."""

from __future__ import annotations

import os
import tempfile

import pytest

from tableclean.plans import merge
from tableclean.plans.cleaning import clean_roster_df, dedup_identities


def _file(text: str, name: str = "export.csv") -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="untyped-"), name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.mark.parametrize("bounds", [[], [2], [3], [2, 3, 4]])
def test_roster_merge_keeps_the_format_of_a_dropped_row(spark, bounds):
    # Made-up rows: the first date stands in a repeated record of F1 and is month-free of doubt.
    rows = [("F1", "Lagos", None, 1), ("F1", "Lagos", "15/01/2024", 2), ("F2", "Kano", "03/04/2024", 3), ("F3", "Kano", "2024-05-06", 4)]
    raw = spark.createDataFrame(rows, "fellow_id string, state string, enrollment_date string, src_row bigint").selectExpr(
        "*", "CAST(NULL AS STRING) AS alc_code")
    target = os.path.join(tempfile.mkdtemp(prefix="roster-"), "roster")
    merge.merge_in_ranges(spark, raw, target, bounds, merge.merge_roster_batch)
    merge.merge_roster_batch(spark, target, raw.where(f"src_row >= {bounds[-1] if bounds else 0}"), len(bounds))

    def values(df):
        return sorted((r.fellow_id, str(r.enrollment_date)) for r in df.collect())

    assert values(merge.read_roster(spark, target)) == values(clean_roster_df(raw))
