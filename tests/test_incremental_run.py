"""Runs fed only with new rows leave the tables of a full run."""

from __future__ import annotations

import os
import tempfile

import pytest

from tableclean.operators.dedup import flag_duplicates


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def test_nulls_in_other_columns_make_other_rows(spark):
    rows = [("a", None, "x", "y", 1), (None, "a", "x", "y", 2), ("a", None, "x", "y", 3), (None, None, None, None, 4), (None, None, None, None, 5)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, src_row bigint")
    assert {r.src_row for r in flag_duplicates(df).where("is_duplicate").collect()} == {3, 5}
