"""Access to the programme's raw tables stored as parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableclean.session import join_path

ROSTER = "fellows_cohort"
SURVEY = "reflection_survey"
CENTRE_LOG = "alc_weekly_log"
ENGAGEMENTS = "employer_engagement"
WORKBOOKS = "survey_workbooks"
NATIVE_WORKBOOKS = "native_workbooks"

# Short table names used in audits and run records, keyed by stored table name.
SHORT_NAMES = {ROSTER: "fellows", CENTRE_LOG: "alc", SURVEY: "survey", ENGAGEMENTS: "employer"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir/name.parquet``."""
    return spark.read.parquet(join_path(base_dir, f"{name}.parquet"))


def roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ROSTER)


def survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SURVEY)


def centre_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CENTRE_LOG)


def engagements(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ENGAGEMENTS)


def workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, WORKBOOKS)


def native_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, NATIVE_WORKBOOKS)
