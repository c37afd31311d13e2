"""Single cleaning steps run on their own over the raw tables, for review and reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableclean.functions.dates import parse_date_column
from tableclean.functions.phone import standardize_phone
from tableclean.functions.text import title_case
from tableclean.operators.dedup import attach_first_position, data_columns, dedup_non_null, dedup_rows
from tableclean.operators.filters import drop_sentinel, keep_present
from tableclean.plans import cleaning
from tableclean.plans.cleaning import CLEAN_RESPONSES_SQL, SENTINEL_WEEK, UNKNOWN_CODE
from tableclean.plans.sqltext import column_date_sql, phone_sql, title_sql
from tableclean.sources import tables


def dedup_full_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement rows without repeats: the first of every class of equal rows."""
    return dedup_rows(tables.engagements(spark, base_dir))


def drop_sentinel_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre-log rows whose week is not the sentinel 99; nulls and other values stay."""
    return drop_sentinel(tables.centre_log(spark, base_dir), "week_number", [SENTINEL_WEEK])


def fill_missing_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the three tables carrying a centre code, with null codes filled."""
    parts = []
    for name in (tables.ROSTER, tables.CENTRE_LOG, tables.ENGAGEMENTS):
        df = tables.read_table(spark, base_dir, name)
        parts.append(df.select(F.lit(name).alias("table_name"), "src_row",
                               F.coalesce("alc_code", F.lit(UNKNOWN_CODE)).alias("alc_code"),
                               F.col("alc_code").isNull().alias("filled")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def standardise_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct survey row's phone as 234 plus ten digits, or null."""
    raw = tables.survey(spark, base_dir).select("src_row", "phone_number").distinct()
    return raw.withColumn("phone_std", standardize_phone("phone_number"))


def normalise_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw state spelling of the roster and centre log, its clean form and usage counts."""
    r = tables.roster(spark, base_dir).select(F.col("state").alias("state_raw"), F.lit(1).alias("r"),
                                              F.lit(0).alias("l"))
    c = tables.centre_log(spark, base_dir).select(F.col("state").alias("state_raw"), F.lit(0).alias("r"),
                                                  F.lit(1).alias("l"))
    counts = (r.unionByName(c).groupBy("state_raw")
              .agg(F.sum("r").cast("bigint").alias("roster_rows"), F.sum("l").cast("bigint").alias("log_rows")))
    return counts.select("state_raw", title_case("state_raw").alias("state_clean"), "roster_rows", "log_rows")


def parse_enrollment_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each roster row's enrolment date parsed in the column's single format, and a flag when null."""
    raw = tables.roster(spark, base_dir)
    parsed = parse_date_column(raw, "enrollment_date")
    return raw.select("src_row", "enrollment_date", parsed.alias("enrollment_date_parsed"),
                      parsed.isNull().alias("unparsed"))


def valid_phone_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned responses that carry a valid phone, projected to the contact fields."""
    clean = cleaning.clean_responses(spark, base_dir)
    return keep_present(clean, ["phone_std"], select=["fellow_id", "week", "phone_std", "email", "src_row"])


def unrecoverable_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned responses whose phone was given but could not be standardised."""
    clean = cleaning.clean_responses(spark, base_dir)
    return (clean.where(F.col("phone_number").isNotNull() & F.col("phone_std").isNull())
            .select("fellow_id", "week", "phone_number", "src_row"))


def dedup_phone_non_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """First cleaned response per valid phone; responses without a valid phone all stay."""
    clean = cleaning.clean_responses(spark, base_dir)
    return dedup_non_null(clean, "phone_std").select("fellow_id", "week", "phone_std", "src_row")


def first_response_per_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (fellow, week): the first response's position and time, and how many copies arrived."""
    raw = tables.survey(spark, base_dir)
    return (raw.groupBy("fellow_id", "week")
            .agg(F.min("src_row").alias("src_row"),
                 F.min_by("submitted_at", "src_row").alias("submitted_at"),
                 F.count(F.lit(1)).alias("copies")))


def flag_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct survey row flagged as a full repeat and/or a fellow-week repeat; nothing dropped."""
    raw = tables.survey(spark, base_dir).distinct()
    full = attach_first_position(raw, data_columns(raw), name="__full_first")
    keyed = attach_first_position(full, ["fellow_id", "week"], name="first_src_row")
    return keyed.select("src_row", "fellow_id", "week",
                        (F.col("src_row") > F.col("__full_first")).alias("full_repeat"),
                        (F.col("src_row") > F.col("first_src_row")).alias("key_repeat"),
                        "first_src_row")


DEDUP_FULL_ROWS_SQL = cleaning.ENGAGEMENTS_DISTINCT_ROWS_SQL

DROP_SENTINEL_WEEKS_SQL = "SELECT * FROM alc_weekly_log WHERE week_number IS DISTINCT FROM 99"

FILL_MISSING_CODES_SQL = """
SELECT 'fellows_cohort' AS table_name, src_row, coalesce(alc_code, 'UNKNOWN') AS alc_code, alc_code IS NULL AS filled
FROM fellows_cohort
UNION ALL
SELECT 'alc_weekly_log', src_row, coalesce(alc_code, 'UNKNOWN'), alc_code IS NULL FROM alc_weekly_log
UNION ALL
SELECT 'employer_engagement', src_row, coalesce(alc_code, 'UNKNOWN'), alc_code IS NULL FROM employer_engagement
"""

STANDARDISE_PHONES_SQL = f"""
SELECT src_row, phone_number, {phone_sql('phone_number')} AS phone_std
FROM (SELECT DISTINCT src_row, phone_number FROM reflection_survey) s
"""

NORMALISE_STATES_SQL = f"""
SELECT state_raw, {title_sql('state_raw')} AS state_clean, roster_rows, log_rows FROM (
  SELECT state_raw, CAST(sum(r) AS BIGINT) AS roster_rows, CAST(sum(l) AS BIGINT) AS log_rows FROM (
    SELECT state AS state_raw, 1 AS r, 0 AS l FROM fellows_cohort
    UNION ALL SELECT state, 0, 1 FROM alc_weekly_log) u
  GROUP BY state_raw) g
"""

PARSE_ENROLLMENT_DATES_SQL = f"""
WITH first_date AS (SELECT min_by(enrollment_date, src_row) AS v FROM fellows_cohort
                    WHERE enrollment_date IS NOT NULL),
p AS (SELECT src_row, enrollment_date, {column_date_sql('enrollment_date', 'first_date.v')} AS enrollment_date_parsed
      FROM fellows_cohort, first_date)
SELECT src_row, enrollment_date, enrollment_date_parsed, enrollment_date_parsed IS NULL AS unparsed FROM p
"""

VALID_PHONE_CONTACTS_SQL = f"""
SELECT fellow_id, week, phone_std, email, src_row FROM ({CLEAN_RESPONSES_SQL}) c WHERE phone_std IS NOT NULL
"""

UNRECOVERABLE_PHONES_SQL = f"""
SELECT fellow_id, week, phone_number, src_row FROM ({CLEAN_RESPONSES_SQL}) c
WHERE phone_number IS NOT NULL AND phone_std IS NULL
"""

DEDUP_PHONE_NON_NULL_SQL = f"""
SELECT fellow_id, week, phone_std, src_row FROM ({CLEAN_RESPONSES_SQL}) c
QUALIFY phone_std IS NULL OR row_number() OVER (PARTITION BY phone_std ORDER BY src_row) = 1
"""

FIRST_RESPONSE_PER_WEEK_SQL = """
SELECT fellow_id, week, min(src_row) AS src_row, arg_min_null(submitted_at, src_row) AS submitted_at,
       count(*) AS copies
FROM reflection_survey GROUP BY fellow_id, week
"""

FLAG_DUPLICATE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reflection_survey)
SELECT src_row, fellow_id, week,
       src_row > min(src_row) OVER (PARTITION BY fellow_id, week, phone_number, email, submitted_at, rating,
                                                 reflection) AS full_repeat,
       src_row > min(src_row) OVER (PARTITION BY fellow_id, week) AS key_repeat,
       min(src_row) OVER (PARTITION BY fellow_id, week) AS first_src_row
FROM d
"""


# Raw phone shapes, tested in this order; the first match names the format.
PHONE_FORMATS = [
    ("international_plus", r"^\s*\+\s*234"),
    ("international_00", r"^\s*00\s*234"),
    ("country_code", r"^\s*234"),
    ("trunk_zero", r"^\s*\(?\s*0[0-9]"),
    ("float_rendering", r"^[0-9]+\.0$"),
    ("bare_digits", r"^[0-9]+$"),
    ("words", r"^[^0-9]*$"),
]


def phone_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw survey phone shapes with how many of each the phone rule recovers.

    Over distinct survey rows (copies sharing a position once): one row per
    format, with rows, rows standardised and the recovery ratio.  Shows which
    typing habits lose numbers, to target form fixes.
    """
    raw = tables.survey(spark, base_dir).select("src_row", "phone_number").distinct()
    fmt = F.lit("other")
    for name, pattern in reversed(PHONE_FORMATS):
        fmt = F.when(F.col("phone_number").rlike(pattern), F.lit(name)).otherwise(fmt)
    fmt = F.when(F.col("phone_number").isNull(), F.lit("missing")).otherwise(fmt)
    tagged = raw.select(fmt.alias("phone_format"), standardize_phone("phone_number").isNotNull().alias("ok"))
    return (tagged.groupBy("phone_format")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("ok").cast("bigint").alias("standardised"))
            .withColumn("recovery_ratio", F.col("standardised") / F.col("rows")))
