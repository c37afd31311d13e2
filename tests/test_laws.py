"""Laws that tie the jobs together: counts reconcile, subsets hold, rules are idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tableclean.functions import title_case
from tableclean.plans import audit, cleaning, steps
from tableclean.plans.cleaning import CleaningStages
from tableclean.sources import tables


@pytest.fixture(params=["sf_mid", "sf_odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_removed_rows_reconcile(spark, folder):
    removed = audit.removed_rows_audit(spark, folder)
    st = CleaningStages.from_dir(spark, folder)
    outs = {"fellows": st.final, "alc": st.log_clean, "survey": st.survey_clean, "employer": st.engagements_clean}
    raws = {"fellows": st.roster_raw, "alc": st.log_raw, "survey": st.survey_raw, "employer": st.engagements_raw}
    assert removed.select("table_name", "src_row").distinct().count() == removed.count()
    for t in outs:
        rows_in = raws[t].select("src_row").distinct().count()
        gone = removed.where(F.col("table_name") == t).count()
        assert rows_in - gone == outs[t].count(), t


def test_identity_laws(spark, folder):
    strict = cleaning.dedup_identities(spark, folder)
    loose = cleaning.dedup_identities_distinct_nulls(spark, folder)
    # A strict survivor can be missing from the variant only when the variant's
    # phone pass removed it for an earlier fellow without an email, whom the
    # strict email pass had already removed.
    missing = strict.join(loose.select("src_row"), "src_row", "left_anti")
    kept_only_loose = loose.where(F.col("email").isNull()).select(F.col("phone_std").alias("p"),
                                                                    F.col("src_row").alias("earlier"))
    explained = missing.join(kept_only_loose, (missing["phone_std"] == F.col("p"))
                             & (F.col("earlier") < missing["src_row"]), "left_semi")
    assert missing.count() == explained.count()
    extra = loose.join(strict.select("src_row"), "src_row", "left_anti")
    assert extra.where(F.col("email").isNotNull()).count() == 0 or missing.count() > 0
    rem = audit.identity_removals(spark, folder)
    issues = {r.rule: r.n for r in audit.issue_report(spark, folder).where("table_name = 'identity'").collect()}
    by_pass = {r["pass"]: r["count"] for r in rem.groupBy("pass").count().collect()}
    assert by_pass.get("email", 0) == (issues.get("email") or 0)
    assert by_pass.get("phone", 0) == (issues.get("phone") or 0)
    email_removed = rem.where("pass = 'email'").select(F.col("fellow_id").alias("m"))
    phone_targets = rem.where("pass = 'phone'").select(F.col("matched_fellow_id").alias("m"))
    assert phone_targets.join(email_removed, "m").count() == 0


def test_stage_counts_shrink(spark, folder):
    counts = {(r.table_name, r.stage): r.row_count for r in audit.stage_row_counts(spark, folder).collect()}
    for t in ("fellows", "alc", "survey", "employer"):
        assert counts[(t, "raw")] >= counts[(t, "clean")]
    assert counts[("fellows", "clean")] >= counts[("fellows", "final")]


def test_normalised_states_are_fixed_points(spark, folder):
    states = steps.normalise_states(spark, folder)
    again = states.select("state_clean", title_case("state_clean").alias("twice"))
    assert again.where("NOT (state_clean <=> twice)").count() == 0


def test_full_row_output_law(spark, folder):
    dup = {(r.table_name, r.rule): r.surplus for r in audit.duplicate_counts(spark, folder).collect()}
    assert steps.dedup_full_rows(spark, folder).count() == \
        tables.engagements(spark, folder).count() - dup[("employer", "full_row")]
