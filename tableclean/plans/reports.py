"""Reports over the raw and cleaned tables: identity review, skew, centres, cohorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableclean.functions.text import strip_space
from tableclean.operators.graph import connected_components
from tableclean.plans.cleaning import CleaningStages
from tableclean.plans.audit import IDENTITY_REMOVALS_SQL, identity_removals_df, removed_rows_audit_df
from tableclean.plans.cleaning import (CLEAN_ENGAGEMENTS_SQL, CLEAN_RESPONSES_SQL, CLEAN_ROSTER_SQL,
                                       CLEAN_WEEKLY_LOG_SQL, DEDUP_IDENTITIES_SQL)
from tableclean.plans.sqltext import strip_sql
from tableclean.sources import tables


# ---------------------------------------------------------------- raw survey

def orphan_responses_df(survey_raw: DataFrame, roster_raw: DataFrame) -> DataFrame:
    per_id = (survey_raw.where(F.col("fellow_id").isNotNull()).groupBy("fellow_id")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("week").alias("n_weeks"),
                   F.min("submitted_at").alias("first_submitted"), F.max("submitted_at").alias("last_submitted")))
    known = roster_raw.where(F.col("fellow_id").isNotNull()).select("fellow_id").distinct()
    return per_id.join(known, "fellow_id", "left_anti")


def orphan_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey fellow ids that match no roster id verbatim, with their row counts and time span."""
    return orphan_responses_df(tables.survey(spark, base_dir), tables.roster(spark, base_dir))


def hot_fellow_ids_df(survey_raw: DataFrame, k: int = 10) -> DataFrame:
    counts = survey_raw.groupBy("fellow_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = survey_raw.agg(F.count(F.lit(1))).scalar()
    counts = counts.withColumn("share", F.col("n_rows") / total)
    order = [F.col("n_rows").desc(), F.col("fellow_id").isNull().asc(), F.col("fellow_id").asc()]
    top = counts.orderBy(*order).limit(k)
    arr = top.agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("n_rows")).alias("o1"), F.col("fellow_id").isNull().alias("o2"), F.col("fellow_id"),
        F.col("n_rows"), F.col("share")))).alias("a"))
    return (arr.select(F.posexplode("a").alias("pos", "s"))
            .select((F.col("pos") + 1).cast("bigint").alias("rank"), "s.fellow_id", "s.n_rows", "s.share"))


def hot_fellow_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten survey fellow ids with the most raw rows and their share of all rows."""
    return hot_fellow_ids_df(tables.survey(spark, base_dir))


def email_case_variants_df(survey_raw: DataFrame) -> DataFrame:
    rows = (survey_raw.where(F.col("email").isNotNull())
            .select(F.lower(strip_space("email")).alias("email_norm"), "email", "fellow_id"))
    pairs = rows.groupBy("email_norm", "email", "fellow_id").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy("email_norm")
            .agg(F.array_sort(F.collect_set("email")).alias("variants"),
                 F.count_distinct("fellow_id").alias("n_fellows"), F.sum("n").cast("bigint").alias("n_rows"))
            .where(F.size("variants") >= 2))


def email_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails equal up to case and outer spaces but spelled differently."""
    return email_case_variants_df(tables.survey(spark, base_dir))


def column_profile_df(named: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for name, df in named:
        cells = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in df.columns])).alias("cell")).select("cell.*")
        per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        prof = (per_value.groupBy("column_name")
                .agg(F.sum("n").cast("bigint").alias("rows"),
                     F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
                     .alias("nulls"),
                     F.count("value").alias("distinct_values"))
                .withColumnRenamed("column_name", "__column"))
        # Starting from the column names keeps the columns of an empty table, with zeros.
        columns = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, df.columns))).alias("column_name"))
        prof = (columns.join(prof, columns["column_name"] == prof["__column"], "left")
                .select(F.lit(name).alias("table_name"), "column_name",
                        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")]))
        out = prof if out is None else out.unionByName(prof)
    return out


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls and distinct values per column of the four raw tables."""
    return column_profile_df([(t, tables.read_table(spark, base_dir, t))
                              for t in (tables.ROSTER, tables.CENTRE_LOG, tables.SURVEY, tables.ENGAGEMENTS)])


def roster_conflicting_duplicates_df(roster_raw: DataFrame) -> DataFrame:
    """Ids with rows that differ outside the position, and the columns that differ.

    Only ids recorded more than once can conflict, so those are selected first
    (a pre-aggregated count) and only their rows are split into cells.
    """
    named = roster_raw.where(F.col("fellow_id").isNotNull())
    per_id = named.groupBy("fellow_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("src_row").alias("first_src_row"))
    repeated = per_id.where(F.col("n_rows") > 1)
    rows = named.join(repeated.select("fellow_id"), "fellow_id", "left_semi")
    cols = [c for c in rows.columns if c not in ("fellow_id", "src_row")]
    cells = rows.select("fellow_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
        .alias("cell")).select("fellow_id", "cell.*").distinct()
    differing = (cells.groupBy("fellow_id", "column_name").agg(F.count(F.lit(1)).alias("k"))
                 .where(F.col("k") > 1)
                 .groupBy("fellow_id").agg(F.array_sort(F.collect_list("column_name")).alias("differing_columns")))
    return repeated.join(differing, "fellow_id").select("fellow_id", "n_rows", "differing_columns", "first_src_row")


def roster_conflicting_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fellow ids recorded more than once with different values, and the columns that disagree."""
    return roster_conflicting_duplicates_df(tables.roster(spark, base_dir))


# ------------------------------------------------------------- clean survey

def _shared_report(clean: DataFrame, key: str) -> DataFrame:
    rows = clean.where(F.col(key).isNotNull() & F.col("fellow_id").isNotNull())
    pairs = rows.groupBy(key, "fellow_id").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_fellows"), F.array_sort(F.collect_list("fellow_id")).alias("fellow_ids"),
                 F.sum("n").cast("bigint").alias("n_responses"))
            .where(F.col("n_fellows") >= 2))


def shared_phones_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised phones used by more than one fellow id in the cleaned survey."""
    clean = CleaningStages.from_dir(spark, base_dir).survey_clean
    return _shared_report(clean, "phone_std").select("phone_std", "n_fellows", "fellow_ids", "n_responses")


def shared_emails_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails (verbatim) used by more than one fellow id in the cleaned survey."""
    clean = CleaningStages.from_dir(spark, base_dir).survey_clean
    return _shared_report(clean, "email").select("email", "n_fellows", "fellow_ids", "n_responses")


def top_shared_phones_df(clean: DataFrame, k: int = 20) -> DataFrame:
    rows = clean.where(F.col("phone_std").isNotNull() & F.col("fellow_id").isNotNull())
    counts = rows.select("phone_std", "fellow_id").distinct().groupBy("phone_std").agg(
        F.count(F.lit(1)).alias("n_fellows"))
    top = counts.orderBy(F.col("n_fellows").desc(), F.col("phone_std").asc()).limit(k)
    arr = top.agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("n_fellows")).alias("o1"), F.col("phone_std"), F.col("n_fellows")))).alias("a"))
    return (arr.select(F.posexplode("a").alias("pos", "s"))
            .select((F.col("pos") + 1).cast("bigint").alias("rank"), "s.phone_std", "s.n_fellows"))


def top_shared_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty standardised phones shared by the most fellow ids."""
    return top_shared_phones_df(CleaningStages.from_dir(spark, base_dir).survey_clean)


# --------------------------------------------------------- centres, cohorts

def centre_attendance_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports, sessions and head counts per centre and week from the cleaned centre log."""
    log = CleaningStages.from_dir(spark, base_dir).log_clean
    return (log.groupBy("alc_code", "week_number")
            .agg(F.count(F.lit(1)).alias("reports"), F.sum("sessions_held").alias("sessions"),
                 F.sum("fellows_present").alias("present")))


def engagements_by_centre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagements, distinct employers, fellows engaged and placements per centre."""
    eng = CleaningStages.from_dir(spark, base_dir).engagements_clean
    return (eng.groupBy("alc_code")
            .agg(F.count(F.lit(1)).alias("engagements"), F.count_distinct("employer_id").alias("employers"),
                 F.sum("fellows_engaged").alias("fellows_engaged"),
                 F.count_if(F.col("engagement_type") == "Job Placement").cast("bigint").alias("placements")))


def centre_code_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which centre codes appear in the cleaned roster, centre log and engagements."""
    st = CleaningStages.from_dir(spark, base_dir)
    r = st.roster_clean.select("alc_code", F.lit(1).alias("r"), F.lit(0).alias("l"), F.lit(0).alias("e"))
    lg = st.log_clean.select("alc_code", F.lit(0).alias("r"), F.lit(1).alias("l"), F.lit(0).alias("e"))
    e = st.engagements_clean.select("alc_code", F.lit(0).alias("r"), F.lit(0).alias("l"), F.lit(1).alias("e"))
    return (r.unionByName(lg).unionByName(e).groupBy("alc_code")
            .agg((F.max("r") == 1).alias("in_roster"), (F.max("l") == 1).alias("in_log"),
                 (F.max("e") == 1).alias("in_employer"), F.sum("r").cast("bigint").alias("roster_fellows")))


def cohort_completion_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion and certification counts per cohort and track of the final roster."""
    final = CleaningStages.from_dir(spark, base_dir).final
    return (final.groupBy("cohort_number", "track")
            .agg(F.count(F.lit(1)).alias("fellows"),
                 F.count_if(F.col("completion_status") == "Completed").cast("bigint").alias("completed"),
                 F.count_if(F.col("certification_status") == "Certified").cast("bigint").alias("certified"),
                 F.count_if(F.col("completion_status").isNull()).cast("bigint").alias("unknown_status")))


def responses_per_fellow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks answered, first and last week and mean rating per final-roster fellow."""
    st = CleaningStages.from_dir(spark, base_dir)
    per = (st.survey_clean.where(F.col("week").between(1, 16)).groupBy("fellow_id")
           .agg(F.count_distinct("week").alias("weeks_answered"), F.min("week").alias("first_week"),
                F.max("week").alias("last_week"), F.avg("rating").alias("mean_rating"))
           .withColumnRenamed("fellow_id", "__fid"))
    final = st.final.select("fellow_id")
    joined = final.join(per, final["fellow_id"].eqNullSafe(per["__fid"]), "left")
    return joined.select("fellow_id", F.coalesce("weeks_answered", F.lit(0)).alias("weeks_answered"),
                         "first_week", "last_week", "mean_rating")


def weekly_response_rate(spark: SparkSession, base_dir: str, weeks: int = 16) -> DataFrame:
    """Share of each cohort's final-roster fellows who answered in each programme week."""
    st = CleaningStages.from_dir(spark, base_dir)
    fellows = st.final.where(F.col("cohort_number").isNotNull()).select("fellow_id", "cohort_number")
    roster = fellows.groupBy("cohort_number").agg(F.count(F.lit(1)).alias("roster"))
    grid = roster.select("cohort_number", "roster", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    answered = (st.survey_clean.where(F.col("week").between(1, weeks))
                .select(F.col("fellow_id").alias("__fid"), "week").distinct())
    hits = (fellows.join(answered, fellows["fellow_id"].eqNullSafe(answered["__fid"]))
            .groupBy("cohort_number", "week").agg(F.count(F.lit(1)).alias("responded")))
    out = grid.join(hits, ["cohort_number", "week"], "left")
    return out.select("cohort_number", F.col("week").cast("bigint").alias("week"), "roster",
                      F.coalesce("responded", F.lit(0)).cast("bigint").alias("responded"),
                      (F.coalesce("responded", F.lit(0)) / F.col("roster")).alias("rate"))


def centre_scorecard(spark: SparkSession, base_dir: str, weeks: int = 16) -> DataFrame:
    """Per learning centre: fellows, completion, weeks answered, sessions and job placements.

    Each table is summed up per centre by itself, so no join multiplies another table's rows.
    """
    st = CleaningStages.from_dir(spark, base_dir)
    answered = (st.survey_clean.where(F.col("week").between(1, weeks)).groupBy(F.col("fellow_id").alias("__fid"))
                .agg(F.count_distinct("week").alias("answered")))
    fellows = (st.final.join(answered, F.col("fellow_id").eqNullSafe(F.col("__fid")), "left").groupBy("alc_code")
               .agg(F.count(F.lit(1)).alias("fellows"),
                    F.count_if(F.col("completion_status") == "Completed").alias("completed"),
                    F.sum(F.coalesce("answered", F.lit(0))).alias("answered")))
    sessions = st.log_clean.groupBy("alc_code").agg(F.sum("sessions_held").alias("sessions"))
    placements = st.engagements_clean.groupBy("alc_code").agg(
        F.count_if(F.col("engagement_type") == "Job Placement").alias("placements"))
    parts = (fellows.unionByName(sessions, allowMissingColumns=True)
             .unionByName(placements, allowMissingColumns=True))
    totals = parts.groupBy("alc_code").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("fellows", "completed", "answered", "sessions", "placements")])
    return totals.select("alc_code", "fellows", "completed",
                         F.try_divide("completed", "fellows").alias("completion_rate"),
                         F.try_divide("answered", "fellows").alias("mean_weeks_answered"), "sessions", "placements")


def fellows_without_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final-roster fellows with no valid phone: never answered, or never gave a valid phone."""
    st = CleaningStages.from_dir(spark, base_dir)
    counts = st.survey_clean.groupBy(F.col("fellow_id").alias("__fid")).agg(F.count(F.lit(1)).alias("n"))
    lost = st.final.where(F.col("phone_std").isNull()).select("fellow_id", "src_row")
    joined = lost.join(counts, lost["fellow_id"].eqNullSafe(counts["__fid"]), "left")
    return joined.select("fellow_id", "src_row",
                         F.when(F.col("n").isNull(), F.lit("no_response")).otherwise(F.lit("no_valid_phone"))
                         .alias("reason"),
                         F.coalesce("n", F.lit(0)).cast("bigint").alias("responses"))


# ---------------------------------------------------------------- identity

def identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roster fellows grouped into people linked, directly or transitively, by email or phone."""
    st = CleaningStages.from_dir(spark, base_dir)
    nodes = st.joined.where(F.col("fellow_id").isNotNull()).select("fellow_id", "email", "phone_std")
    return connected_components(nodes, "fellow_id", ["email", "phone_std"])


def responses_remap_to_survivor_df(st: CleaningStages) -> DataFrame:
    removed = identity_removals_df(st).select(F.col("fellow_id").alias("from_id"),
                                               F.col("matched_fellow_id").alias("to_id"))
    # Two hops reach a kept fellow: the match of an email clash can itself only be
    # removed by phone, and the match of a phone clash is always kept.
    again = removed.select(F.col("from_id").alias("__mid"), F.col("to_id").alias("__next"), F.lit(True).alias("__removed"))
    hops = (removed.join(again, removed["to_id"].eqNullSafe(again["__mid"]), "left")
            .select("from_id", F.when(F.col("__removed"), F.col("__next")).otherwise(F.col("to_id")).alias("to_id")))
    kept = st.final.select(F.col("fellow_id").alias("__kept"), F.lit(True).alias("__is_kept"))
    clean = st.survey_clean.select("src_row", "fellow_id", "week")
    a = clean.join(kept, clean["fellow_id"].eqNullSafe(kept["__kept"]), "left")
    b = a.join(hops, a["fellow_id"].eqNullSafe(hops["from_id"]), "left")
    return b.select("src_row", "fellow_id", "week",
                    F.when(F.col("__is_kept"), F.col("fellow_id")).otherwise(F.col("to_id"))
                    .alias("surviving_fellow_id"))


def responses_remap_to_survivor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned response with the fellow id that survived identity deduplication for its person."""
    return responses_remap_to_survivor_df(CleaningStages.from_dir(spark, base_dir))


def sample_removed_rows_df(removed: DataFrame, per_group: int = 50, seed: int = 17) -> DataFrame:
    """Up to ``per_group`` removed rows per (table, rule), drawn by a seeded hash order.

    The order key is a hash of the seed and the row, so every subset of the
    group is (pseudo-)equally likely and the same seed draws the same rows.  The
    keep-first-k window is limited per task before the shuffle, so a rule that
    removed a third of all rows costs no more than a small one.
    """
    from pyspark.sql import Window

    key = F.xxhash64(F.lit(seed), "table_name", "rule", "src_row")
    w = Window.partitionBy("table_name", "rule").orderBy(key, "src_row")
    return (removed.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= per_group)
            .select("table_name", "rule", "src_row"))


def sample_removed_rows(spark: SparkSession, base_dir: str, seed: int = 17) -> DataFrame:
    """A seeded sample of at most 50 removed rows per cleaning rule, for manual review."""
    return sample_removed_rows_df(removed_rows_audit_df(CleaningStages.from_dir(spark, base_dir)), seed=seed)


# ---------------------------------------------------------------------------
# Plain-SQL statements of the report results, over the raw tables as views.
# ---------------------------------------------------------------------------

ORPHAN_RESPONSES_SQL = """
SELECT fellow_id, count(*) AS n_rows, count(DISTINCT week) AS n_weeks,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM reflection_survey
WHERE fellow_id IS NOT NULL
  AND fellow_id NOT IN (SELECT fellow_id FROM fellows_cohort WHERE fellow_id IS NOT NULL)
GROUP BY fellow_id
"""

HOT_FELLOW_IDS_SQL = """
WITH c AS (SELECT fellow_id, count(*) AS n_rows FROM reflection_survey GROUP BY fellow_id)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, fellow_id ASC NULLS LAST) AS BIGINT) AS rank,
       fellow_id, n_rows, n_rows / (SELECT count(*) FROM reflection_survey) AS share
FROM c ORDER BY rank LIMIT 10
"""

EMAIL_CASE_VARIANTS_SQL = f"""
WITH r AS (SELECT lower({strip_sql('email')}) AS email_norm, email, fellow_id
           FROM reflection_survey WHERE email IS NOT NULL)
SELECT email_norm, list_sort(list(DISTINCT email)) AS variants, count(DISTINCT fellow_id) AS n_fellows,
       count(*) AS n_rows
FROM r GROUP BY email_norm HAVING count(DISTINCT email) >= 2
"""


def _column_profile_sql(table: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
             f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {table}"
             for c in columns]
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE_SQL = "\nUNION ALL ".join([
    _column_profile_sql("fellows_cohort", ["fellow_id", "full_name", "state", "alc_code", "cohort_number", "track",
                                           "enrollment_date", "completion_status", "certification_status",
                                           "src_row"]),
    _column_profile_sql("alc_weekly_log", ["alc_code", "state", "week_number", "sessions_held", "fellows_present",
                                           "facilitator_note", "src_row"]),
    _column_profile_sql("reflection_survey", ["fellow_id", "week", "phone_number", "email", "submitted_at",
                                              "rating", "reflection", "src_row"]),
    _column_profile_sql("employer_engagement", ["engagement_id", "employer_id", "employer_name", "sector",
                                                "alc_code", "engagement_type", "fellows_engaged",
                                                "engagement_date", "src_row"]),
])

_ROSTER_VALUE_COLUMNS = ["full_name", "state", "alc_code", "cohort_number", "track", "enrollment_date",
                         "completion_status", "certification_status"]

ROSTER_CONFLICTING_DUPLICATES_SQL = """
WITH r AS (SELECT * FROM fellows_cohort WHERE fellow_id IS NOT NULL),
cells AS (""" + "\n  UNION ALL ".join(
    f"SELECT DISTINCT fellow_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM r"
    for c in _ROSTER_VALUE_COLUMNS) + """),
diff AS (SELECT fellow_id, list_sort(list(column_name)) AS differing_columns FROM (
           SELECT fellow_id, column_name FROM cells GROUP BY fellow_id, column_name HAVING count(*) > 1) x
         GROUP BY fellow_id)
SELECT g.fellow_id, g.n_rows, diff.differing_columns, g.first_src_row
FROM (SELECT fellow_id, count(*) AS n_rows, min(src_row) AS first_src_row FROM r GROUP BY fellow_id) g
JOIN diff USING (fellow_id)
"""

SHARED_PHONES_REPORT_SQL = f"""
SELECT phone_std, count(DISTINCT fellow_id) AS n_fellows, list_sort(list(DISTINCT fellow_id)) AS fellow_ids,
       count(*) AS n_responses
FROM ({CLEAN_RESPONSES_SQL}) s WHERE phone_std IS NOT NULL AND fellow_id IS NOT NULL
GROUP BY phone_std HAVING count(DISTINCT fellow_id) >= 2
"""

SHARED_EMAILS_REPORT_SQL = f"""
SELECT email, count(DISTINCT fellow_id) AS n_fellows, list_sort(list(DISTINCT fellow_id)) AS fellow_ids,
       count(*) AS n_responses
FROM ({CLEAN_RESPONSES_SQL}) s WHERE email IS NOT NULL AND fellow_id IS NOT NULL
GROUP BY email HAVING count(DISTINCT fellow_id) >= 2
"""

TOP_SHARED_PHONES_SQL = f"""
WITH c AS (SELECT phone_std, count(DISTINCT fellow_id) AS n_fellows FROM ({CLEAN_RESPONSES_SQL}) s
           WHERE phone_std IS NOT NULL AND fellow_id IS NOT NULL GROUP BY phone_std)
SELECT CAST(row_number() OVER (ORDER BY n_fellows DESC, phone_std) AS BIGINT) AS rank, phone_std, n_fellows
FROM c ORDER BY rank LIMIT 20
"""

CENTRE_ATTENDANCE_BY_WEEK_SQL = f"""
SELECT alc_code, week_number, count(*) AS reports, CAST(sum(sessions_held) AS BIGINT) AS sessions,
       CAST(sum(fellows_present) AS BIGINT) AS present
FROM ({CLEAN_WEEKLY_LOG_SQL}) l GROUP BY alc_code, week_number
"""

ENGAGEMENTS_BY_CENTRE_SQL = f"""
SELECT alc_code, count(*) AS engagements, count(DISTINCT employer_id) AS employers,
       CAST(sum(fellows_engaged) AS BIGINT) AS fellows_engaged,
       CAST(sum(CASE WHEN engagement_type = 'Job Placement' THEN 1 ELSE 0 END) AS BIGINT) AS placements
FROM ({CLEAN_ENGAGEMENTS_SQL}) e GROUP BY alc_code
"""

CENTRE_CODE_COVERAGE_SQL = f"""
WITH u AS (SELECT alc_code, 1 AS r, 0 AS l, 0 AS e FROM ({CLEAN_ROSTER_SQL}) a
           UNION ALL SELECT alc_code, 0, 1, 0 FROM ({CLEAN_WEEKLY_LOG_SQL}) b
           UNION ALL SELECT alc_code, 0, 0, 1 FROM ({CLEAN_ENGAGEMENTS_SQL}) c)
SELECT alc_code, max(r) = 1 AS in_roster, max(l) = 1 AS in_log, max(e) = 1 AS in_employer,
       CAST(sum(r) AS BIGINT) AS roster_fellows
FROM u GROUP BY alc_code
"""

COHORT_COMPLETION_SUMMARY_SQL = f"""
SELECT cohort_number, track, count(*) AS fellows,
       CAST(sum(CASE WHEN completion_status = 'Completed' THEN 1 ELSE 0 END) AS BIGINT) AS completed,
       CAST(sum(CASE WHEN certification_status = 'Certified' THEN 1 ELSE 0 END) AS BIGINT) AS certified,
       CAST(sum(CASE WHEN completion_status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_status
FROM ({DEDUP_IDENTITIES_SQL}) f GROUP BY cohort_number, track
"""

RESPONSES_PER_FELLOW_SQL = f"""
WITH per AS (SELECT fellow_id, count(DISTINCT week) AS weeks_answered, min(week) AS first_week,
                    max(week) AS last_week, avg(rating) AS mean_rating
             FROM ({CLEAN_RESPONSES_SQL}) s WHERE week BETWEEN 1 AND 16 GROUP BY fellow_id)
SELECT f.fellow_id, coalesce(per.weeks_answered, 0) AS weeks_answered, per.first_week, per.last_week,
       per.mean_rating
FROM ({DEDUP_IDENTITIES_SQL}) f LEFT JOIN per ON f.fellow_id IS NOT DISTINCT FROM per.fellow_id
"""

WEEKLY_RESPONSE_RATE_SQL = f"""
WITH f AS (SELECT fellow_id, cohort_number FROM ({DEDUP_IDENTITIES_SQL}) d WHERE cohort_number IS NOT NULL),
     roster AS (SELECT cohort_number, count(*) AS roster FROM f GROUP BY cohort_number),
     grid AS (SELECT cohort_number, roster, CAST(w AS BIGINT) AS week FROM roster, range(1, 17) t(w)),
     ans AS (SELECT DISTINCT fellow_id, week FROM ({CLEAN_RESPONSES_SQL}) s WHERE week BETWEEN 1 AND 16),
     hits AS (SELECT f.cohort_number, ans.week, count(*) AS responded
              FROM f JOIN ans ON f.fellow_id IS NOT DISTINCT FROM ans.fellow_id GROUP BY 1, 2)
SELECT g.cohort_number, g.week, g.roster, CAST(coalesce(h.responded, 0) AS BIGINT) AS responded,
       coalesce(h.responded, 0) / g.roster AS rate
FROM grid g LEFT JOIN hits h ON g.cohort_number = h.cohort_number AND g.week = h.week
"""

FELLOWS_WITHOUT_CONTACT_SQL = f"""
WITH c AS (SELECT fellow_id, count(*) AS n FROM ({CLEAN_RESPONSES_SQL}) s GROUP BY fellow_id)
SELECT f.fellow_id, f.src_row, CASE WHEN c.n IS NULL THEN 'no_response' ELSE 'no_valid_phone' END AS reason,
       CAST(coalesce(c.n, 0) AS BIGINT) AS responses
FROM ({DEDUP_IDENTITIES_SQL}) f LEFT JOIN c ON f.fellow_id IS NOT DISTINCT FROM c.fellow_id
WHERE f.phone_std IS NULL
"""

RESPONSES_REMAP_TO_SURVIVOR_SQL = f"""
WITH rem AS ({IDENTITY_REMOVALS_SQL}),
     kept AS ({DEDUP_IDENTITIES_SQL}),
     hop AS (SELECT r1.fellow_id AS from_id, coalesce(r2.matched_fellow_id, r1.matched_fellow_id) AS to_id
             FROM rem r1 LEFT JOIN rem r2 ON r1.matched_fellow_id IS NOT DISTINCT FROM r2.fellow_id)
SELECT s.src_row, s.fellow_id, s.week,
       CASE WHEN k.src_row IS NOT NULL THEN s.fellow_id ELSE hop.to_id END AS surviving_fellow_id
FROM ({CLEAN_RESPONSES_SQL}) s
LEFT JOIN kept k ON s.fellow_id IS NOT DISTINCT FROM k.fellow_id
LEFT JOIN hop ON s.fellow_id IS NOT DISTINCT FROM hop.from_id
"""


def centre_missing_weeks(spark: SparkSession, base_dir: str, weeks: int = 16) -> DataFrame:
    """Per learning centre of the cleaned log, the programme weeks (1 to 16) it sent no report for.

    One row per centre code of the log ('UNKNOWN' included), also where no report is
    about a programme week: reported_weeks counts the distinct weeks reported and
    missing_weeks lists the others, ascending.  Week sets are bounded by the
    programme length, so collecting them per centre is cheap.
    """
    log = CleaningStages.from_dir(spark, base_dir).log_clean
    week = F.when(F.col("week_number").between(1, weeks), F.col("week_number"))
    per = log.groupBy("alc_code").agg(F.collect_set(week).alias("__weeks"))
    all_weeks = F.sequence(F.lit(1).cast("bigint"), F.lit(weeks).cast("bigint"))
    return per.select("alc_code", F.size("__weeks").cast("bigint").alias("reported_weeks"),
                      F.array_sort(F.array_except(all_weeks, F.col("__weeks"))).alias("missing_weeks"))


CENTRE_MISSING_WEEKS_SQL = f"""
WITH per AS (SELECT alc_code, coalesce(list(DISTINCT week_number) FILTER (week_number BETWEEN 1 AND 16), []) AS weeks
             FROM ({CLEAN_WEEKLY_LOG_SQL}) l GROUP BY alc_code)
SELECT alc_code, CAST(len(weeks) AS BIGINT) AS reported_weeks,
       list_sort(list_filter(range(1, 17), lambda x: NOT list_contains(weeks, x))) AS missing_weeks
FROM per
"""

# Plain-SQL statement of the centre scorecard.
CENTRE_SCORECARD_SQL = f"""
WITH f AS ({DEDUP_IDENTITIES_SQL}), s AS ({CLEAN_RESPONSES_SQL}), l AS ({CLEAN_WEEKLY_LOG_SQL}),
e AS ({CLEAN_ENGAGEMENTS_SQL}),
codes AS (SELECT alc_code FROM f UNION SELECT alc_code FROM l UNION SELECT alc_code FROM e),
w AS (SELECT f.alc_code, f.completion_status,
             (SELECT count(DISTINCT week) FROM s
              WHERE s.fellow_id IS NOT DISTINCT FROM f.fellow_id AND week BETWEEN 1 AND 16) AS weeks FROM f)
SELECT alc_code, (SELECT count(*) FROM w WHERE w.alc_code = c.alc_code) AS fellows,
       (SELECT count(*) FROM w WHERE w.alc_code = c.alc_code AND completion_status = 'Completed') AS completed,
       (SELECT avg(CASE WHEN completion_status = 'Completed' THEN 1.0 ELSE 0.0 END) FROM w
        WHERE w.alc_code = c.alc_code) AS completion_rate,
       (SELECT avg(weeks) FROM w WHERE w.alc_code = c.alc_code) AS mean_weeks_answered,
       (SELECT CAST(coalesce(sum(sessions_held), 0) AS BIGINT) FROM l WHERE l.alc_code = c.alc_code) AS sessions,
       (SELECT count(*) FROM e WHERE e.alc_code = c.alc_code AND engagement_type = 'Job Placement') AS placements
FROM codes c
"""
