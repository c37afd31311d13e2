"""Loading jobs: workbook ingest and header checks, column checks, combined survey, CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableclean.functions.phone import standardize_phone
from tableclean.functions.text import utc_text
from tableclean.operators.dedup import distinct_positions, first_per_key
from tableclean.plans.cleaning import clean_responses_df
from tableclean.session import join_path, scratch_path
from tableclean.sources import tables, xlsx
from tableclean.sources.csv import write_csv
from tableclean.sources.schema import (ROSTER_REQUIRED, SURVEY_REQUIRED, MissingColumns, column_presence,
                                       missing_columns)


def ingest_survey_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data row of every accepted survey workbook, with its file and sheet row."""
    return xlsx.read_workbooks(tables.workbooks(spark, base_dir))


def ingest_native_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of workbooks saved by a spreadsheet program, with real dates, Booleans and numbers."""
    return xlsx.read_typed_workbooks(tables.native_workbooks(spark, base_dir))


def survey_date_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submission times of survey rows from every source as one timestamp, with the form they came in."""
    rows = distinct_positions(tables.survey(spark, base_dir)).select(
        F.lit(None).cast("string").alias("path"), F.col("src_row").alias("position"),
        F.lit("table").alias("form"), "submitted_at")
    books = (tables.workbooks(spark, base_dir).select("path", "content")
             .unionByName(tables.native_workbooks(spark, base_dir).select("path", "content")))
    text, kind = F.col("cells")["submitted_at"], F.col("kinds")["submitted_at"]
    cells = xlsx.workbook_cells(books).where(F.col("sheet_row") > xlsx.HEADER_ROW).select(
        "path", F.col("sheet_row").alias("position"), F.when(kind == "date", "date_cell").otherwise("text").alias("form"),
        xlsx.submission_time(text, kind).alias("submitted_at"))
    both = rows.unionByName(cells)
    return both.withColumn("form", F.when(F.col("submitted_at").isNotNull(), F.col("form"))).select(*rows.columns)


def rejected_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks whose header lacks a required column, with the missing names."""
    books = (tables.workbooks(spark, base_dir).select("path", "content")
             .unionByName(tables.native_workbooks(spark, base_dir).select("path", "content")))
    return (xlsx.workbook_headers(books)
            .where(~F.col("accepted")).select("path", "missing_columns"))


def workbook_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook: missing required header names, extra header names, and acceptance."""
    return xlsx.workbook_headers(tables.workbooks(spark, base_dir))


def require_columns_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which required roster and survey columns are present; fails naming any that are missing."""
    roster = tables.roster(spark, base_dir)
    survey = tables.survey(spark, base_dir)
    checks = [(tables.ROSTER, roster, ROSTER_REQUIRED), (tables.SURVEY, survey, SURVEY_REQUIRED)]
    for name, df, required in checks:
        missing = missing_columns(df, required)
        if missing:
            raise MissingColumns(f"{name} is missing columns: {missing}")
    return column_presence(spark, checks)


def survey_all_sources_df(survey_raw: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Table rows and workbook rows cleaned together: first per (fellow, week), then phones.

    Table rows come first (by position), then workbook rows by file and sheet row.
    """
    table_rows = survey_raw.select(
        "fellow_id", "week", "phone_number", "email",
        utc_text("submitted_at", seconds_only=True).alias("submitted_at"),
        "rating", F.lit("table").alias("source"), F.lit(None).cast("string").alias("path"),
        F.col("src_row").alias("position"), F.lit(0).alias("__src"))
    book_rows = workbook_rows.select(
        "fellow_id", "week", "phone_number", "email", "submitted_at", "rating",
        F.lit("workbook").alias("source"), "path", F.col("sheet_row").alias("position"), F.lit(1).alias("__src"))
    both = table_rows.unionByName(book_rows)
    first = first_per_key(both, ["fellow_id", "week"], [F.col("__src"), F.col("path"), F.col("position")])
    return first.select("fellow_id", "week", "phone_number", "email", "submitted_at", "rating",
                        standardize_phone("phone_number").alias("phone_std"), "source", "path", "position")


def survey_all_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tabulated survey and the raw workbooks combined and cleaned as one survey."""
    return survey_all_sources_df(tables.survey(spark, base_dir), ingest_survey_workbooks(spark, base_dir))


def export_clean_responses(spark: SparkSession, base_dir: str, output_dir: str) -> DataFrame:
    """Write the cleaned survey as headed CSV in source order, then read it back as text.

    Timestamps are written as ISO text in UTC.  The read-back treats empty
    fields as null, as spreadsheet readers do.
    """
    clean = clean_responses_df(tables.survey(spark, base_dir))
    out = clean.withColumn("submitted_at", utc_text("submitted_at"))
    write_csv(out, output_dir, order_by="src_row")
    back = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("inferSchema", False).csv(output_dir))
    return back.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in back.columns})


def export_clean_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned survey exported to a fresh folder under the shared folder and read back."""
    return export_clean_responses(spark, base_dir, join_path(scratch_path(spark, "export"), "survey_clean"))


# Plain-SQL statement of the column check, over the raw tables as views.
REQUIRE_COLUMNS_SQL = """
WITH req(table_name, column_name) AS (VALUES
  ('fellows_cohort', 'fellow_id'), ('fellows_cohort', 'state'), ('fellows_cohort', 'alc_code'),
  ('fellows_cohort', 'cohort_number'), ('fellows_cohort', 'track'), ('fellows_cohort', 'enrollment_date'),
  ('fellows_cohort', 'completion_status'), ('fellows_cohort', 'certification_status'),
  ('reflection_survey', 'fellow_id'), ('reflection_survey', 'week'), ('reflection_survey', 'phone_number'),
  ('reflection_survey', 'email'))
SELECT req.table_name, req.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = req.table_name AND c.column_name = req.column_name) AS present
FROM req
"""
