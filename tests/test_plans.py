"""Plan checks: native expressions only, partitioned windows, group limits before shuffles, pruned scans."""

from __future__ import annotations

import re

import pytest

from tableclean.plans import audit, cleaning, reports, steps

JOBS = [cleaning.clean_roster, cleaning.clean_weekly_log, cleaning.clean_responses, cleaning.clean_engagements,
        cleaning.dedup_identities, steps.flag_duplicate_rows, audit.issue_report, audit.change_audit,
        audit.removed_rows_audit, reports.shared_phones_report, reports.sample_removed_rows]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="simple")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_partitioned_windows(spark, sf_small, capsys, job):
    plan = _plan(job(spark, sf_small), capsys)
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    for m in re.finditer(r"\+- Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), "window without a partition key"


def test_keep_first_limits_before_the_shuffle(spark, sf_small, capsys):
    plan = _plan(cleaning.clean_responses(spark, sf_small), capsys)
    partial = plan.index("row_number(), 1, Partial")
    assert plan.index("Exchange hashpartitioning(fellow_id") < partial


def test_scans_read_only_needed_columns(spark, sf_small, capsys):
    plan = _plan(reports.hot_fellow_ids(spark, sf_small), capsys)
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "reflection" not in schema and "email" not in schema
