"""The end-to-end run: record, failures, rerun and restart after a stop."""

from __future__ import annotations

import os
import tempfile

import pytest
from tableclean.plans.audit import issue_report
from tableclean.plans.cleaning import dedup_identities


def _out() -> str:
    return tempfile.mkdtemp(prefix="run-")


def _text_file(folder, name, text):
    path = os.path.join(str(folder), name)
    with open(path, "w") as fh:
        fh.write(text)


def test_large_csv_is_split_unless_fields_hold_line_breaks(spark, tmp_path):
    from tableclean.sources.csv import read_csv

    _text_file(tmp_path, "big.csv", "a,b\n" + "12345,67890\n" * 900_000)
    df = read_csv(spark, str(tmp_path / "big.csv"))
    assert df.rdd.getNumPartitions() > 1 and df.count() == 900_000
