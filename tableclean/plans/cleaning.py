"""The four table-cleaning jobs and the final roster.

Each job is a ``DataFrame -> DataFrame`` chain whose step order is part of its
meaning: deduplication comes before normalisation and is not repeated, so rows
that differed only in spelling stay separate rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableclean.functions.dates import parse_dates
from tableclean.functions.phone import standardize_phone
from tableclean.functions.text import title_case
from tableclean.operators.dedup import dedup_keep_first, dedup_rows
from tableclean.operators.filters import drop_sentinel, fill_missing
from tableclean.operators import identity
from tableclean.plans.sqltext import column_date_sql, phone_sql, title_sql
from tableclean.sources import tables

UNKNOWN_CODE = "UNKNOWN"
SENTINEL_WEEK = 99


def normalise_state(df: DataFrame, column: str = "state") -> DataFrame:
    return df.withColumn(column, title_case(column))


def fill_codes(df: DataFrame, column: str = "alc_code") -> DataFrame:
    return fill_missing(df, {column: UNKNOWN_CODE})


def parse_enrollment(df: DataFrame, column: str = "enrollment_date",
                     source: DataFrame | None = None) -> DataFrame:
    """Replace the text date with a date parsed in the column's single format.

    The format is chosen from ``source`` (default ``df``): the raw table gives
    the same first value as any later stage, since the first non-null row is
    never removed, and is cheaper to scan.
    """
    return parse_dates(df, column, source=source)


def clean_roster_df(raw: DataFrame) -> DataFrame:
    """Drop repeated rows, normalise state, fill codes, parse dates, keep first row per fellow."""
    out = dedup_rows(raw)
    out = normalise_state(out)
    out = fill_codes(out)
    out = parse_enrollment(out, source=raw)
    return dedup_keep_first(out, ["fellow_id"])


def clean_weekly_log_df(raw: DataFrame) -> DataFrame:
    """Drop repeated rows, remove the week-99 sentinel, fill codes, normalise state."""
    out = dedup_rows(raw)
    out = drop_sentinel(out, "week_number", [SENTINEL_WEEK])
    out = fill_codes(out)
    return normalise_state(out)


def clean_responses_df(raw: DataFrame) -> DataFrame:
    """Keep the first response per (fellow, week), then add the standardised phone."""
    out = dedup_keep_first(raw, ["fellow_id", "week"])
    return out.withColumn("phone_std", standardize_phone("phone_number"))


def clean_engagements_df(raw: DataFrame) -> DataFrame:
    """Drop repeated rows and fill missing centre codes."""
    return fill_codes(dedup_rows(raw))


OLD_PREFIX = "__old_"


def _track(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({f"{OLD_PREFIX}{c}": F.col(c) for c in cols})


def _untrack(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(OLD_PREFIX)])


class CleaningStages:
    """Every intermediate table of one cleaning run, built lazily from the four raw tables.

    Audits count rows at the stage where a step meets them, so they need the
    stages, not only the results.  Each stage is built on first use (a report
    on one table never plans the others) and nothing runs until an action.
    Original values of the cells the cleaning rewrites ride along in
    ``OLD_PREFIX`` columns of the ``*_tracked`` stages, so the change audit
    needs no join back to the raw rows; column pruning drops them wherever
    they are not read.
    """

    def __init__(self, roster_raw: DataFrame, log_raw: DataFrame, survey_raw: DataFrame,
                 engagements_raw: DataFrame, email_nulls: str = identity.EMAIL_NULLS_EQUAL):
        self.roster_raw = roster_raw
        self.log_raw = log_raw
        self.survey_raw = survey_raw
        self.engagements_raw = engagements_raw
        self.email_nulls = email_nulls

    @cached_property
    def roster_distinct(self) -> DataFrame:
        return dedup_rows(self.roster_raw)

    @cached_property
    def roster_normalised(self) -> DataFrame:
        tracked = _track(self.roster_distinct, ["state", "alc_code", "enrollment_date"])
        return parse_enrollment(fill_codes(normalise_state(tracked)), source=self.roster_raw)

    @cached_property
    def roster_clean_tracked(self) -> DataFrame:
        return dedup_keep_first(self.roster_normalised, ["fellow_id"])

    @cached_property
    def roster_clean(self) -> DataFrame:
        return _untrack(self.roster_clean_tracked)

    @cached_property
    def log_distinct(self) -> DataFrame:
        return dedup_rows(self.log_raw)

    @cached_property
    def log_kept(self) -> DataFrame:
        return drop_sentinel(self.log_distinct, "week_number", [SENTINEL_WEEK])

    @cached_property
    def log_clean_tracked(self) -> DataFrame:
        return normalise_state(fill_codes(_track(self.log_kept, ["state", "alc_code"])))

    @cached_property
    def log_clean(self) -> DataFrame:
        return _untrack(self.log_clean_tracked)

    @cached_property
    def survey_clean(self) -> DataFrame:
        return clean_responses_df(self.survey_raw)

    @cached_property
    def engagements_distinct(self) -> DataFrame:
        return dedup_rows(self.engagements_raw)

    @cached_property
    def engagements_clean(self) -> DataFrame:
        return fill_codes(self.engagements_distinct)

    @cached_property
    def contacts(self) -> DataFrame:
        return identity.latest_contacts(self.survey_clean)

    @cached_property
    def joined(self) -> DataFrame:
        return identity.attach_contacts(self.roster_clean, self.contacts)

    @cached_property
    def after_email(self) -> DataFrame:
        return identity.email_pass(self.joined, email_nulls=self.email_nulls)

    @cached_property
    def final(self) -> DataFrame:
        return identity.phone_pass(self.after_email)

    def _shared(self) -> list[DataFrame]:
        return [self.roster_distinct, self.roster_clean, self.joined, self.after_email, self.final,
                self.log_distinct, self.survey_clean, self.engagements_distinct]

    def persist(self) -> "CleaningStages":
        """Keep the stages that several outputs and audits read (memory, spilling to disk).

        A lost cached block is recomputed from its lineage, so this only saves
        work; call ``unpersist`` when the run is done.
        """
        for df in self._shared():
            df.persist()
        return self

    def unpersist(self) -> None:
        for df in self._shared():
            df.unpersist()

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, **kw) -> "CleaningStages":
        return cls(tables.roster(spark, base_dir), tables.centre_log(spark, base_dir),
                   tables.survey(spark, base_dir), tables.engagements(spark, base_dir), **kw)


def clean_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_roster_df(tables.roster(spark, base_dir))


def clean_weekly_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_weekly_log_df(tables.centre_log(spark, base_dir))


def clean_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_responses_df(tables.survey(spark, base_dir))


def clean_engagements(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_engagements_df(tables.engagements(spark, base_dir))


def roster_contact_join_df(roster_clean: DataFrame, responses_clean: DataFrame) -> DataFrame:
    return identity.attach_contacts(roster_clean, identity.latest_contacts(responses_clean))


def roster_contact_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned roster row with its latest valid survey phone and email."""
    return roster_contact_join_df(clean_roster(spark, base_dir), clean_responses(spark, base_dir))


def dedup_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final roster: one row per person after the email and phone passes."""
    return identity.dedup_identities(clean_roster(spark, base_dir), clean_responses(spark, base_dir))


def dedup_identities_distinct_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``dedup_identities``, but fellows without an email never clash by email."""
    return identity.dedup_identities(clean_roster(spark, base_dir), clean_responses(spark, base_dir),
                                     email_nulls=identity.EMAIL_NULLS_DISTINCT)


def latest_valid_contact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each fellow's latest cleaned response with a valid phone: week, phone, email, position."""
    return identity.latest_contacts(clean_responses(spark, base_dir))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the results, over the raw tables as views.
# ---------------------------------------------------------------------------
ROSTER_COLUMNS_SQL = ("fellow_id, full_name, state, alc_code, cohort_number, track, enrollment_date, "
                      "completion_status, certification_status")

# Roster after the full-row step, before normalisation.
ROSTER_DISTINCT_ROWS_SQL = f"""
SELECT * FROM fellows_cohort
QUALIFY row_number() OVER (PARTITION BY {ROSTER_COLUMNS_SQL} ORDER BY src_row) = 1
"""

# Roster after the full-row step and normalisation, before the fellow_id step.
ROSTER_NORMALISED_SQL = f"""
WITH d AS ({ROSTER_DISTINCT_ROWS_SQL}),
first_date AS (SELECT min_by(enrollment_date, src_row) AS v FROM d WHERE enrollment_date IS NOT NULL)
SELECT fellow_id, full_name, {title_sql('state')} AS state, coalesce(alc_code, 'UNKNOWN') AS alc_code,
       cohort_number, track, {column_date_sql('enrollment_date', 'first_date.v')} AS enrollment_date,
       completion_status, certification_status, src_row
FROM d, first_date
"""

CLEAN_ROSTER_SQL = f"""
SELECT * FROM ({ROSTER_NORMALISED_SQL}) n
QUALIFY row_number() OVER (PARTITION BY fellow_id ORDER BY src_row) = 1
"""

CLEAN_RESPONSES_SQL = f"""
SELECT fellow_id, week, phone_number, email, submitted_at, rating, reflection, src_row,
       {phone_sql('phone_number')} AS phone_std
FROM reflection_survey
QUALIFY row_number() OVER (PARTITION BY fellow_id, week ORDER BY src_row) = 1
"""

CENTRE_LOG_DISTINCT_ROWS_SQL = """
SELECT * FROM alc_weekly_log
QUALIFY row_number() OVER (PARTITION BY alc_code, state, week_number, sessions_held, fellows_present,
                                        facilitator_note ORDER BY src_row) = 1
"""

CLEAN_WEEKLY_LOG_SQL = f"""
SELECT coalesce(alc_code, 'UNKNOWN') AS alc_code, {title_sql('state')} AS state, week_number, sessions_held,
       fellows_present, facilitator_note, src_row
FROM ({CENTRE_LOG_DISTINCT_ROWS_SQL}) d
WHERE week_number IS DISTINCT FROM 99
"""

ENGAGEMENTS_DISTINCT_ROWS_SQL = """
SELECT * FROM employer_engagement
QUALIFY row_number() OVER (PARTITION BY engagement_id, employer_id, employer_name, sector, alc_code,
                                        engagement_type, fellows_engaged, engagement_date ORDER BY src_row) = 1
"""

CLEAN_ENGAGEMENTS_SQL = f"""
SELECT engagement_id, employer_id, employer_name, sector, coalesce(alc_code, 'UNKNOWN') AS alc_code,
       engagement_type, fellows_engaged, engagement_date, src_row
FROM ({ENGAGEMENTS_DISTINCT_ROWS_SQL}) d
"""

LATEST_VALID_CONTACT_SQL = f"""
SELECT fellow_id, week, phone_std, email, src_row FROM ({CLEAN_RESPONSES_SQL}) r
WHERE phone_std IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fellow_id ORDER BY week DESC NULLS LAST, src_row) = 1
"""

ROSTER_CONTACT_JOIN_SQL = f"""
SELECT r.*, c.phone_std, c.email
FROM ({CLEAN_ROSTER_SQL}) r LEFT JOIN ({LATEST_VALID_CONTACT_SQL}) c
  ON r.fellow_id IS NOT DISTINCT FROM c.fellow_id
"""

AFTER_EMAIL_PASS_SQL = f"""
SELECT * FROM ({ROSTER_CONTACT_JOIN_SQL}) j
QUALIFY row_number() OVER (PARTITION BY email ORDER BY src_row) = 1
"""

DEDUP_IDENTITIES_SQL = f"""
SELECT * FROM ({AFTER_EMAIL_PASS_SQL}) e
QUALIFY phone_std IS NULL OR row_number() OVER (PARTITION BY phone_std ORDER BY src_row) = 1
"""

DEDUP_IDENTITIES_DISTINCT_NULLS_SQL = f"""
SELECT * FROM (
  SELECT * FROM ({ROSTER_CONTACT_JOIN_SQL}) j
  QUALIFY email IS NULL OR row_number() OVER (PARTITION BY email ORDER BY src_row) = 1) e
QUALIFY phone_std IS NULL OR row_number() OVER (PARTITION BY phone_std ORDER BY src_row) = 1
"""
