"""Data-quality audit of a cleaning run: counts, findings, changed cells and removed rows.

Counts are taken at the stage where each cleaning step meets the rows, as
explicit aggregates over the lazily built stages (never with ``observe``),
and come out as long-form rows ``(table_name, rule, n)`` that can be queried,
joined and reported.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableclean.functions.dates import parse_date_column
from tableclean.operators.counts import conversion_yield
from tableclean.operators.dedup import attach_first_position, data_columns
from tableclean.operators.identity import identity_removals as _identity_removals
from tableclean.plans import cleaning as _c
from tableclean.plans.cleaning import OLD_PREFIX, SENTINEL_WEEK, CleaningStages
from tableclean.plans.sqltext import column_date_sql as _date_sql

_LONG = "table_name string, rule string, n bigint"


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _rows(df: DataFrame, table: str, aggs: dict[str, Column]) -> DataFrame:
    """One aggregate pass over ``df`` turned into long rows (table, rule, n)."""
    wide = df.agg(*[a.cast("bigint").alias(k) for k, a in aggs.items()])
    return (wide.unpivot([], list(aggs), "rule", "n")
            .select(F.lit(table).alias("table_name"), "rule", "n"))


# Count groups: each is one aggregate over one stage.  Reports ask only for the
# groups they read, so e.g. duplicate counts never run the identity passes.
ALL_GROUPS = ("fellows_raw", "fellows_distinct", "fellows_clean", "alc_raw", "alc_distinct", "survey_raw",
              "survey_clean", "employer_raw", "employer_distinct", "identity")


def _distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` with null counted as one value (as grouping does)."""
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


def stage_counts(st: CleaningStages, groups=ALL_GROUPS) -> DataFrame:
    """Counts of the requested groups, as long rows (table_name, rule, n).

    Rules: ``rows_in``, ``distinct_rows``, ``codes_filled``, ``dates_unparsed``,
    ``clean_rows`` (fellows); ``rows_in``, ``distinct_rows``, ``sentinel_weeks``,
    ``codes_filled`` (alc); ``rows_in``, ``clean_rows``, ``phones_present``,
    ``phones_standardised`` (survey); ``rows_in``, ``distinct_rows``,
    ``codes_filled`` (employer); ``after_email``, ``final_rows`` (identity).

    Counts over the same stage are one aggregate.  Some are derived instead of
    planned as their own stage: the roster's clean rows are its distinct ids
    after the full-row step, and the final roster is the rows after the email
    pass minus the surplus of their non-null phones, so one audit computes
    each shuffle once.
    """
    week99 = F.coalesce(F.col("week_number").try_cast("double") == float(SENTINEL_WEEK), F.lit(False))
    one = F.count(F.lit(1))
    specs = {
        "fellows_raw": ("roster_raw", "fellows", lambda: {"rows_in": one}),
        "fellows_distinct": ("roster_distinct", "fellows", lambda: {
            "distinct_rows": one, "codes_filled": _count_if(F.col("alc_code").isNull()),
            "dates_unparsed": _count_if(parse_date_column(st.roster_distinct, "enrollment_date",
                                                          source=st.roster_raw).isNull())}),
        "fellows_clean": ("roster_distinct", "fellows", lambda: {"clean_rows": _distinct_with_null("fellow_id")}),
        "alc_raw": ("log_raw", "alc", lambda: {"rows_in": one}),
        "alc_distinct": ("log_distinct", "alc", lambda: {
            "distinct_rows": one, "sentinel_weeks": _count_if(week99),
            "codes_filled": _count_if(F.col("alc_code").isNull() & ~week99)}),
        "survey_raw": ("survey_raw", "survey", lambda: {"rows_in": one}),
        "survey_clean": ("survey_clean", "survey", lambda: {
            "clean_rows": one, "phones_present": F.count("phone_number"),
            "phones_standardised": F.count("phone_std")}),
        "employer_raw": ("engagements_raw", "employer", lambda: {"rows_in": one}),
        "employer_distinct": ("engagements_distinct", "employer", lambda: {
            "distinct_rows": one, "codes_filled": _count_if(F.col("alc_code").isNull())}),
        "identity": ("after_email", "identity", lambda: {
            "after_email": one,
            "final_rows": one - (F.count("phone_std") - F.count_distinct("phone_std"))}),
    }
    merged: dict[str, tuple[str, dict]] = {}
    for g in groups:
        stage, table, aggs = specs[g]
        merged.setdefault(stage, (table, {}))[1].update(aggs())
    parts = [_rows(getattr(st, stage), table, aggs) for stage, (table, aggs) in merged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _wide(counts: DataFrame) -> DataFrame:
    """The long counts folded into one row with one column per ``table_rule``."""
    keys = [("fellows", r) for r in ("rows_in", "distinct_rows", "codes_filled", "dates_unparsed", "clean_rows")]
    keys += [("alc", r) for r in ("rows_in", "distinct_rows", "sentinel_weeks", "codes_filled")]
    keys += [("survey", r) for r in ("rows_in", "clean_rows", "phones_present", "phones_standardised")]
    keys += [("employer", r) for r in ("rows_in", "distinct_rows", "codes_filled")]
    keys += [("identity", r) for r in ("after_email", "final_rows")]
    return counts.agg(*[
        F.max(F.when((F.col("table_name") == t) & (F.col("rule") == r), F.col("n"))).alias(f"{t}_{r}")
        for t, r in keys])


def _derived(w: DataFrame) -> DataFrame:
    c = F.col
    return w.select(
        "*",
        (c("fellows_rows_in") - c("fellows_distinct_rows")).alias("fellows_full_row"),
        (c("fellows_distinct_rows") - c("fellows_clean_rows")).alias("fellows_fellow_id"),
        (c("alc_rows_in") - c("alc_distinct_rows")).alias("alc_full_row"),
        (c("alc_distinct_rows") - c("alc_sentinel_weeks")).alias("alc_clean_rows"),
        (c("survey_rows_in") - c("survey_clean_rows")).alias("survey_fellow_week"),
        (c("survey_phones_present") - c("survey_phones_standardised")).alias("survey_phones_lost"),
        (c("employer_rows_in") - c("employer_distinct_rows")).alias("employer_full_row"),
        c("fellows_clean_rows").alias("identity_rows_before"),
        (c("fellows_clean_rows") - c("identity_after_email")).alias("identity_email"),
        (c("identity_after_email") - c("identity_final_rows")).alias("identity_phone"),
    )


def audit_summary(st: CleaningStages, groups=ALL_GROUPS) -> DataFrame:
    """One row holding the counts of ``groups``, named ``<table>_<rule>`` (others null)."""
    return _derived(_wide(stage_counts(st, groups)))


def duplicate_counts_df(st: CleaningStages) -> DataFrame:
    """Surplus duplicate rows per table and rule, at the stage each step meets them."""
    w = audit_summary(st, [g for g in ALL_GROUPS if g != "identity"])
    pairs = [("fellows", "full_row"), ("fellows", "fellow_id"), ("alc", "full_row"),
             ("survey", "fellow_week"), ("employer", "full_row")]
    return _pick(w, pairs, "surplus")


def defect_counts_df(st: CleaningStages) -> DataFrame:
    """Missing codes, sentinel weeks and unparsed dates at the stage each step meets them."""
    w = audit_summary(st, ["fellows_distinct", "alc_distinct", "employer_distinct"])
    pairs = [("fellows", "codes_filled"), ("fellows", "dates_unparsed"), ("alc", "sentinel_weeks"),
             ("alc", "codes_filled"), ("employer", "codes_filled")]
    return _pick(w, pairs, "n")


def _pick(w: DataFrame, pairs, name: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("rule"),
                             F.col(f"{t}_{r}").cast("bigint").alias(name)) for t, r in pairs])
    return w.select(F.inline(arr))


def phone_conversion_yield_df(st: CleaningStages) -> DataFrame:
    return conversion_yield(st.survey_clean, "phone_number", "phone_std")


def stage_row_counts_df(st: CleaningStages) -> DataFrame:
    w = audit_summary(st, [g for g in ALL_GROUPS if g != "fellows_distinct"])
    pairs = [("fellows", "raw", "fellows_rows_in"), ("fellows", "clean", "fellows_clean_rows"),
             ("fellows", "final", "identity_final_rows"), ("alc", "raw", "alc_rows_in"),
             ("alc", "clean", "alc_clean_rows"), ("survey", "raw", "survey_rows_in"),
             ("survey", "clean", "survey_clean_rows"), ("employer", "raw", "employer_rows_in"),
             ("employer", "clean", "employer_distinct_rows")]
    arr = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(s).alias("stage"),
                             F.col(c).cast("bigint").alias("row_count")) for t, s, c in pairs])
    return w.select(F.inline(arr))


# Findings of a run, in report order: (table, rule, count column, always
# reported, message).  The messages are the run log's wording; {n} is the
# count and the other fields name columns of the audit summary.
ISSUE_MESSAGES = [
    ("fellows", "full_row", "fellows_full_row", False, "{n} fully duplicate rows dropped"),
    ("fellows", "states_normalised", None, True, "state names normalised to title-case"),
    ("fellows", "codes_filled", "fellows_codes_filled", False, "{n} missing alc_code filled with UNKNOWN"),
    ("fellows", "dates_unparsed", "fellows_dates_unparsed", False, "{n} enrollment_date values could not be parsed"),
    ("fellows", "fellow_id", "fellows_fellow_id", False, "{n} duplicate fellow_ids — kept first occurrence"),
    ("alc", "full_row", "alc_full_row", False, "{n} duplicate rows dropped"),
    ("alc", "sentinel_weeks", "alc_sentinel_weeks", False,
     "{n} rows with week_number=99 removed (out-of-range sentinel)"),
    ("alc", "codes_filled", "alc_codes_filled", False, "{n} missing alc_code filled with UNKNOWN"),
    ("survey", "fellow_week", "survey_fellow_week", False, "{n} duplicate fellow_id+week rows — kept first response"),
    ("survey", "phone_yield", "survey_phones_standardised", True,
     "phone: {n}/{survey_phones_present} standardised to 234XXXXXXXXXX"),
    ("employer", "full_row", "employer_full_row", False, "{n} duplicate rows dropped"),
    ("employer", "codes_filled", "employer_codes_filled", False, "{n} missing alc_code filled with UNKNOWN"),
    ("identity", "email", "identity_email", False, "{n} fellows removed as email duplicates"),
    ("identity", "phone", "identity_phone", False, "{n} fellows removed as phone duplicates"),
    ("identity", "final_rows", "identity_final_rows", True, "fellows: {identity_rows_before} → {n} after full dedup"),
]

# Added to the phone finding when some phones could not be standardised.
PHONE_LOST_SUFFIX = "; {survey_phones_lost} could not be recovered (set to null)"


def _render(template: str, n_col: str | None) -> Column:
    parts: list[Column] = []
    for piece in re.split(r"(\{[a-z_]+\})", template):
        if not piece:
            continue
        if piece.startswith("{"):
            name = piece[1:-1]
            parts.append(F.col(n_col if name == "n" else name).cast("string"))
        else:
            parts.append(F.lit(piece))
    return F.concat(*parts)


def issue_report_df(st: CleaningStages) -> DataFrame:
    """The ordered findings of a run: seq, table, rule, count and the run log's message."""
    return issue_report_from_summary(audit_summary(st))


def render_issues(summary) -> list[tuple[str, str]]:
    """The findings, in order, as (table, message), from a collected audit summary row."""
    values = summary.asDict()
    values["survey_phones_lost"] = values["survey_phones_present"] - values["survey_phones_standardised"]
    out = []
    for table, rule, n_col, always, template in ISSUE_MESSAGES:
        n = values[n_col] if n_col else None
        if not always and not n:
            continue
        msg = template.format(n=n, **values)
        if rule == "phone_yield" and values["survey_phones_lost"] > 0:
            msg += PHONE_LOST_SUFFIX.format(**values)
        out.append((table, msg))
    return out


def issue_report_rules_df(st: CleaningStages) -> DataFrame:
    """Every check behind the findings with its count, reported or not."""
    rules = [F.struct(F.lit(i).cast("bigint").alias("position"), F.lit(table).alias("table_name"),
                      F.lit(rule).alias("rule"), (F.col(n_col) if n_col else F.lit(None)).cast("bigint").alias("n"),
                      (F.lit(True) if always else F.col(n_col) > 0).alias("reported"))
             for i, (table, rule, n_col, always, _) in enumerate(ISSUE_MESSAGES, start=1)]
    return audit_summary(st).select(F.inline(F.array(*rules)))


def issue_report_from_summary(w: DataFrame) -> DataFrame:
    """The ordered findings built from a one-row audit summary (see ``audit_summary``)."""
    items = []
    for table, rule, n_col, always, template in ISSUE_MESSAGES:
        msg = _render(template, n_col)
        if rule == "phone_yield":
            msg = F.concat(msg, F.when(F.col("survey_phones_lost") > 0,
                                       _render(PHONE_LOST_SUFFIX, None)).otherwise(F.lit("")))
        n = F.col(n_col).cast("bigint") if n_col and rule != "states_normalised" else F.lit(None).cast("bigint")
        keep = F.lit(True) if always else (F.col(n_col) > 0)
        items.append(F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), n.alias("n"),
                              msg.alias("message"), keep.alias("keep")))
    kept = F.filter(F.array(*items), lambda x: x["keep"])
    return (w.select(F.posexplode(kept).alias("pos", "item"))
             .select((F.col("pos") + 1).cast("bigint").alias("seq"), "item.table_name", "item.rule", "item.n",
                     "item.message"))


def change_audit_df(st: CleaningStages) -> DataFrame:
    """Every cell the cleaning changed in surviving rows: table, row, column, old and new text."""
    def rows(df: DataFrame, table: str, cells: list[tuple[str, Column, Column, Column]]) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(name).alias("column_name"), old.cast("string").alias("old_value"),
                                 new.cast("string").alias("new_value"), listed.alias("listed"))
                        for name, old, new, listed in cells])
        return (df.select(F.lit(table).alias("table_name"), "src_row", F.explode(arr).alias("c"))
                  .where("c.listed")
                  .select("table_name", "src_row", "c.column_name", "c.old_value", "c.new_value"))

    def old(c: str) -> Column:
        return F.col(f"{OLD_PREFIX}{c}")

    f_rows = rows(st.roster_clean_tracked, "fellows", [
        ("state", old("state"), F.col("state"), ~old("state").eqNullSafe(F.col("state"))),
        ("alc_code", old("alc_code"), F.col("alc_code"), old("alc_code").isNull()),
        ("enrollment_date", old("enrollment_date"), F.date_format("enrollment_date", "yyyy-MM-dd"), F.lit(True)),
    ])
    l_rows = rows(st.log_clean_tracked, "alc", [
        ("state", old("state"), F.col("state"), ~old("state").eqNullSafe(F.col("state"))),
        ("alc_code", old("alc_code"), F.col("alc_code"), old("alc_code").isNull()),
    ])
    s_rows = rows(st.survey_clean, "survey", [
        ("phone_std", F.col("phone_number"), F.col("phone_std"), F.lit(True))])
    e_rows = rows(st.engagements_distinct, "employer", [
        ("alc_code", F.col("alc_code"), F.coalesce("alc_code", F.lit("UNKNOWN")), F.col("alc_code").isNull())])
    return f_rows.unionByName(l_rows).unionByName(s_rows).unionByName(e_rows)


def _removed_after_first(df: DataFrame, keys, table: str, rule: str) -> DataFrame:
    marked = attach_first_position(df, keys, name="__first")
    return (marked.where(F.col("src_row") > F.col("__first"))
            .select(F.lit(table).alias("table_name"), "src_row", F.lit(rule).alias("rule")))


def removed_rows_audit_df(st: CleaningStages) -> DataFrame:
    """One row per input row a cleaning step removed, with the first rule that removed it."""
    parts = [
        _removed_after_first(st.roster_raw, data_columns(st.roster_raw), "fellows", "full_row"),
        _removed_after_first(st.roster_distinct, ["fellow_id"], "fellows", "fellow_id"),
    ]
    ident = _identity_removals(st.joined, st.email_nulls)
    parts.append(ident.select(F.lit("fellows").alias("table_name"), "src_row", F.col("pass").alias("rule")))
    parts.append(_removed_after_first(st.log_raw, data_columns(st.log_raw), "alc", "full_row"))
    week99 = F.col("week_number").try_cast("double") == float(SENTINEL_WEEK)
    parts.append(st.log_distinct.where(F.coalesce(week99, F.lit(False)))
                 .select(F.lit("alc").alias("table_name"), "src_row", F.lit("sentinel_week").alias("rule")))
    survey_removed = _removed_after_first(st.survey_raw.select("fellow_id", "week", "src_row"),
                                          ["fellow_id", "week"], "survey", "fellow_week").distinct()
    parts.append(survey_removed)
    parts.append(_removed_after_first(st.engagements_raw, data_columns(st.engagements_raw), "employer",
                                      "full_row"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_survivor_map_df(st: CleaningStages) -> DataFrame:
    """For each roster row the cleaning removed, the surviving row it repeated and why."""
    full = attach_first_position(st.roster_raw, data_columns(st.roster_raw), name="survivor_src_row")
    by_row = (full.where(F.col("src_row") > F.col("survivor_src_row"))
              .select("src_row", "fellow_id", F.lit("full_row").alias("reason"), "survivor_src_row"))
    ids = attach_first_position(st.roster_distinct, ["fellow_id"], name="survivor_src_row")
    by_id = (ids.where(F.col("src_row") > F.col("survivor_src_row"))
             .select("src_row", "fellow_id", F.lit("fellow_id").alias("reason"), "survivor_src_row"))
    return by_row.unionByName(by_id)


def identity_removals_df(st: CleaningStages) -> DataFrame:
    return _identity_removals(st.joined, st.email_nulls)


# Registered jobs over a folder of raw tables.

def duplicate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus repeated rows per table and rule."""
    return duplicate_counts_df(CleaningStages.from_dir(spark, base_dir))


def defect_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing centre codes, sentinel weeks and unparseable enrolment dates."""
    return defect_counts_df(CleaningStages.from_dir(spark, base_dir))


def phone_conversion_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phones present, standardised and lost in the cleaned survey."""
    return phone_conversion_yield_df(CleaningStages.from_dir(spark, base_dir))


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per table when raw, after cleaning and (roster) after identity deduplication."""
    return stage_row_counts_df(CleaningStages.from_dir(spark, base_dir))


def issue_report_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return issue_report_rules_df(CleaningStages.from_dir(spark, base_dir))


def issue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered findings of a cleaning run with the run log's messages."""
    return issue_report_df(CleaningStages.from_dir(spark, base_dir))


def change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell the cleaning changed, with old and new value."""
    return change_audit_df(CleaningStages.from_dir(spark, base_dir))


def removed_rows_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every input row a cleaning step removed, with the rule that removed it."""
    return removed_rows_audit_df(CleaningStages.from_dir(spark, base_dir))


def duplicate_survivor_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Removed roster rows with the surviving row they repeated."""
    return duplicate_survivor_map_df(CleaningStages.from_dir(spark, base_dir))


def identity_removals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fellows removed by the email or phone pass, with the earlier fellow they clashed with."""
    return identity_removals_df(CleaningStages.from_dir(spark, base_dir))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the audit results, over the raw tables as views.
# ---------------------------------------------------------------------------

AUDIT_COUNTS_SQL = f"""
WITH rd AS ({_c.ROSTER_DISTINCT_ROWS_SQL}),
     first_date AS (SELECT min_by(enrollment_date, src_row) AS v FROM fellows_cohort WHERE enrollment_date IS NOT NULL),
     ld AS ({_c.CENTRE_LOG_DISTINCT_ROWS_SQL}),
     ed AS ({_c.ENGAGEMENTS_DISTINCT_ROWS_SQL}),
     sc AS ({_c.CLEAN_RESPONSES_SQL}),
     j AS ({_c.ROSTER_CONTACT_JOIN_SQL}),
     ae AS ({_c.AFTER_EMAIL_PASS_SQL}),
     fin AS ({_c.DEDUP_IDENTITIES_SQL})
SELECT
  (SELECT count(*) FROM fellows_cohort) AS fellows_rows_in,
  (SELECT count(*) FROM rd) AS fellows_distinct_rows,
  (SELECT count(*) FROM rd WHERE alc_code IS NULL) AS fellows_codes_filled,
  (SELECT count(*) FROM rd, first_date WHERE {_date_sql('rd.enrollment_date', 'first_date.v')} IS NULL)
    AS fellows_dates_unparsed,
  (SELECT count(*) FROM (SELECT DISTINCT fellow_id FROM rd) x) AS fellows_clean_rows,
  (SELECT count(*) FROM alc_weekly_log) AS alc_rows_in,
  (SELECT count(*) FROM ld) AS alc_distinct_rows,
  (SELECT count(*) FROM ld WHERE week_number = 99) AS alc_sentinel_weeks,
  (SELECT count(*) FROM ld WHERE alc_code IS NULL AND week_number IS DISTINCT FROM 99) AS alc_codes_filled,
  (SELECT count(*) FROM reflection_survey) AS survey_rows_in,
  (SELECT count(*) FROM sc) AS survey_clean_rows,
  (SELECT count(phone_number) FROM sc) AS survey_phones_present,
  (SELECT count(phone_std) FROM sc) AS survey_phones_standardised,
  (SELECT count(*) FROM employer_engagement) AS employer_rows_in,
  (SELECT count(*) FROM ed) AS employer_distinct_rows,
  (SELECT count(*) FROM ed WHERE alc_code IS NULL) AS employer_codes_filled,
  (SELECT count(*) FROM ae) AS identity_after_email,
  (SELECT count(*) FROM fin) AS identity_final_rows
"""

AUDIT_DERIVED_SQL = f"""
SELECT *,
  fellows_rows_in - fellows_distinct_rows AS fellows_full_row,
  fellows_distinct_rows - fellows_clean_rows AS fellows_fellow_id,
  alc_rows_in - alc_distinct_rows AS alc_full_row,
  alc_distinct_rows - alc_sentinel_weeks AS alc_clean_rows,
  survey_rows_in - survey_clean_rows AS survey_fellow_week,
  survey_phones_present - survey_phones_standardised AS survey_phones_lost,
  employer_rows_in - employer_distinct_rows AS employer_full_row,
  fellows_clean_rows AS identity_rows_before,
  fellows_clean_rows - identity_after_email AS identity_email,
  identity_after_email - identity_final_rows AS identity_phone
FROM ({AUDIT_COUNTS_SQL}) c
"""

DUPLICATE_COUNTS_SQL = f"""
WITH a AS ({AUDIT_DERIVED_SQL})
SELECT 'fellows' AS table_name, 'full_row' AS rule, CAST(fellows_full_row AS BIGINT) AS surplus FROM a
UNION ALL SELECT 'fellows', 'fellow_id', CAST(fellows_fellow_id AS BIGINT) FROM a
UNION ALL SELECT 'alc', 'full_row', CAST(alc_full_row AS BIGINT) FROM a
UNION ALL SELECT 'survey', 'fellow_week', CAST(survey_fellow_week AS BIGINT) FROM a
UNION ALL SELECT 'employer', 'full_row', CAST(employer_full_row AS BIGINT) FROM a
"""

DEFECT_COUNTS_SQL = f"""
WITH a AS ({AUDIT_DERIVED_SQL})
SELECT 'fellows' AS table_name, 'codes_filled' AS rule, CAST(fellows_codes_filled AS BIGINT) AS n FROM a
UNION ALL SELECT 'fellows', 'dates_unparsed', CAST(fellows_dates_unparsed AS BIGINT) FROM a
UNION ALL SELECT 'alc', 'sentinel_weeks', CAST(alc_sentinel_weeks AS BIGINT) FROM a
UNION ALL SELECT 'alc', 'codes_filled', CAST(alc_codes_filled AS BIGINT) FROM a
UNION ALL SELECT 'employer', 'codes_filled', CAST(employer_codes_filled AS BIGINT) FROM a
"""

PHONE_CONVERSION_YIELD_SQL = f"""
SELECT CAST(count(phone_number) AS BIGINT) AS present, CAST(count(phone_std) AS BIGINT) AS standardised,
       CAST(count(phone_number) - count(phone_std) AS BIGINT) AS lost,
       CASE WHEN count(phone_number) > 0 THEN count(phone_std) / count(phone_number) END AS yield_ratio
FROM ({_c.CLEAN_RESPONSES_SQL}) s
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH a AS ({AUDIT_DERIVED_SQL})
SELECT 'fellows' AS table_name, 'raw' AS stage, CAST(fellows_rows_in AS BIGINT) AS row_count FROM a
UNION ALL SELECT 'fellows', 'clean', CAST(fellows_clean_rows AS BIGINT) FROM a
UNION ALL SELECT 'fellows', 'final', CAST(identity_final_rows AS BIGINT) FROM a
UNION ALL SELECT 'alc', 'raw', CAST(alc_rows_in AS BIGINT) FROM a
UNION ALL SELECT 'alc', 'clean', CAST(alc_clean_rows AS BIGINT) FROM a
UNION ALL SELECT 'survey', 'raw', CAST(survey_rows_in AS BIGINT) FROM a
UNION ALL SELECT 'survey', 'clean', CAST(survey_clean_rows AS BIGINT) FROM a
UNION ALL SELECT 'employer', 'raw', CAST(employer_rows_in AS BIGINT) FROM a
UNION ALL SELECT 'employer', 'clean', CAST(employer_distinct_rows AS BIGINT) FROM a
"""


def _issue_candidates_sql() -> str:
    parts = []
    for k, (table, rule, n_col, always, template) in enumerate(ISSUE_MESSAGES, start=1):
        pieces = []
        for piece in re.split(r"(\{[a-z_]+\})", template):
            if not piece:
                continue
            if piece.startswith("{"):
                name = piece[1:-1]
                pieces.append(f"CAST({n_col if name == 'n' else name} AS VARCHAR)")
            else:
                pieces.append("'" + piece.replace("'", "''") + "'")
        msg = " || ".join(pieces)
        if rule == "phone_yield":
            msg += (" || CASE WHEN survey_phones_lost > 0 THEN '; ' || CAST(survey_phones_lost AS VARCHAR)"
                    " || ' could not be recovered (set to null)' ELSE '' END")
        n_sql = "CAST(NULL AS BIGINT)" if rule == "states_normalised" else f"CAST({n_col} AS BIGINT)"
        keep = "TRUE" if always else f"{n_col} > 0"
        parts.append(f"SELECT {k} AS k, '{table}' AS table_name, '{rule}' AS rule, {n_sql} AS n, "
                     f"{msg} AS message, {keep} AS keep FROM a")
    return "\nUNION ALL ".join(parts)


ISSUE_REPORT_SQL = f"""
WITH a AS ({AUDIT_DERIVED_SQL}),
cand AS ({_issue_candidates_sql()})
SELECT CAST(row_number() OVER (ORDER BY k) AS BIGINT) AS seq, table_name, rule, n, message
FROM cand WHERE keep
"""

CHANGE_AUDIT_SQL = f"""
WITH r AS ({_c.CLEAN_ROSTER_SQL}),
     l AS ({_c.CLEAN_WEEKLY_LOG_SQL}),
     s AS ({_c.CLEAN_RESPONSES_SQL}),
     e AS ({_c.ENGAGEMENTS_DISTINCT_ROWS_SQL})
SELECT 'fellows' AS table_name, r.src_row, 'state' AS column_name, f.state AS old_value, r.state AS new_value
FROM r JOIN fellows_cohort f USING (src_row) WHERE f.state IS DISTINCT FROM r.state
UNION ALL
SELECT 'fellows', r.src_row, 'alc_code', f.alc_code, r.alc_code
FROM r JOIN fellows_cohort f USING (src_row) WHERE f.alc_code IS NULL
UNION ALL
SELECT 'fellows', r.src_row, 'enrollment_date', f.enrollment_date, strftime(r.enrollment_date, '%Y-%m-%d')
FROM r JOIN fellows_cohort f USING (src_row)
UNION ALL
SELECT 'alc', l.src_row, 'state', a.state, l.state
FROM l JOIN alc_weekly_log a USING (src_row) WHERE a.state IS DISTINCT FROM l.state
UNION ALL
SELECT 'alc', l.src_row, 'alc_code', a.alc_code, l.alc_code
FROM l JOIN alc_weekly_log a USING (src_row) WHERE a.alc_code IS NULL
UNION ALL
SELECT 'survey', src_row, 'phone_std', phone_number, phone_std FROM s
UNION ALL
SELECT 'employer', src_row, 'alc_code', alc_code, 'UNKNOWN' FROM e WHERE alc_code IS NULL
"""

IDENTITY_REMOVALS_SQL = f"""
WITH j AS ({_c.ROSTER_CONTACT_JOIN_SQL}),
     ae AS ({_c.AFTER_EMAIL_PASS_SQL}),
     ef AS (SELECT email, min(src_row) AS first_pos, arg_min_null(fellow_id, src_row) AS matched FROM j GROUP BY email),
     pf AS (SELECT phone_std, min(src_row) AS first_pos, arg_min_null(fellow_id, src_row) AS matched FROM ae
            WHERE phone_std IS NOT NULL GROUP BY phone_std)
SELECT j.fellow_id, j.src_row, 'email' AS pass, ef.matched AS matched_fellow_id, j.email IS NULL AS null_email
FROM j JOIN ef ON j.email IS NOT DISTINCT FROM ef.email WHERE j.src_row > ef.first_pos
UNION ALL
SELECT ae.fellow_id, ae.src_row, 'phone', pf.matched, FALSE
FROM ae JOIN pf ON ae.phone_std = pf.phone_std WHERE ae.src_row > pf.first_pos
"""

DUPLICATE_SURVIVOR_MAP_SQL = f"""
WITH full_first AS (
  SELECT src_row, fellow_id,
         min(src_row) OVER (PARTITION BY {_c.ROSTER_COLUMNS_SQL}) AS survivor_src_row FROM fellows_cohort),
     rd AS ({_c.ROSTER_DISTINCT_ROWS_SQL}),
     id_first AS (SELECT src_row, fellow_id, min(src_row) OVER (PARTITION BY fellow_id) AS survivor_src_row FROM rd)
SELECT src_row, fellow_id, 'full_row' AS reason, survivor_src_row FROM full_first WHERE src_row > survivor_src_row
UNION ALL
SELECT src_row, fellow_id, 'fellow_id', survivor_src_row FROM id_first WHERE src_row > survivor_src_row
"""

REMOVED_ROWS_AUDIT_SQL = f"""
WITH ident AS ({IDENTITY_REMOVALS_SQL}),
     dsm AS ({DUPLICATE_SURVIVOR_MAP_SQL}),
     ld AS ({_c.CENTRE_LOG_DISTINCT_ROWS_SQL}),
     lf AS (SELECT src_row, min(src_row) OVER (PARTITION BY alc_code, state, week_number, sessions_held,
                                                fellows_present, facilitator_note) AS f FROM alc_weekly_log),
     sf AS (SELECT DISTINCT src_row FROM (
              SELECT src_row, min(src_row) OVER (PARTITION BY fellow_id, week) AS f FROM reflection_survey) x
            WHERE src_row > f),
     ef AS (SELECT src_row, min(src_row) OVER (PARTITION BY engagement_id, employer_id, employer_name, sector,
                                                alc_code, engagement_type, fellows_engaged, engagement_date) AS f
            FROM employer_engagement)
SELECT 'fellows' AS table_name, src_row, reason AS rule FROM dsm
UNION ALL SELECT 'fellows', src_row, pass FROM ident
UNION ALL SELECT 'alc', src_row, 'full_row' FROM lf WHERE src_row > f
UNION ALL SELECT 'alc', src_row, 'sentinel_week' FROM ld WHERE week_number = 99
UNION ALL SELECT 'survey', src_row, 'fellow_week' FROM sf
UNION ALL SELECT 'employer', src_row, 'full_row' FROM ef WHERE src_row > f
"""
