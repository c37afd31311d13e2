"""How long employers take from first contact to first job placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableclean.functions.dates import parse_dated
from tableclean.plans.cleaning import CLEAN_ENGAGEMENTS_SQL, clean_engagements

PLACEMENT = "Job Placement"


def time_to_placement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employer: first contact, first job placement, and the days and engagements between them.

    Dates are read in every notation of ``parse_dated``; other values count as undated.
    """
    dated = clean_engagements(spark, base_dir).select("employer_id", "engagement_type", parse_dated("engagement_date").alias("day"))
    # One row per employer and day leaves few rows to look at twice, however busy an employer is.
    days = dated.groupBy("employer_id", "day").agg(F.count(F.lit(1)).alias("n"),
                                                   F.count_if(F.col("engagement_type") == PLACEMENT).alias("placed"))
    first = F.min(F.when(F.col("placed") > 0, F.col("day")))
    firsts = days.groupBy("employer_id").agg(
        F.sum("n").alias("engagements"), F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n"))), F.lit(0)).alias("undated"),
        F.min("day").alias("first_contact"), first.alias("first_placement"))
    own = days.select(F.col("employer_id").alias("_employer"), "day", "n")
    before = (firsts.join(own, firsts["employer_id"].eqNullSafe(own["_employer"]) & (own["day"] < firsts["first_placement"]), "left")
              .groupBy(*firsts.columns).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("_before")))
    placed = F.col("first_placement").isNotNull()
    return before.select("employer_id", "engagements", "undated", "first_contact", "first_placement",
                         F.datediff("first_placement", "first_contact").cast("bigint").alias("days_to_placement"),
                         F.when(placed, F.col("_before")).alias("engaged_before"))


# Plain-SQL statement of the same report.
TIME_TO_PLACEMENT_SQL = f"""
WITH split AS (SELECT *, regexp_extract(engagement_date, '^(.*?)( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$', 1, 's') AS day_text
               FROM ({CLEAN_ENGAGEMENTS_SQL}) c),
     d AS (SELECT employer_id, engagement_type, CAST(CASE
             WHEN regexp_full_match(day_text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(day_text, '%Y-%m-%d')
             WHEN regexp_full_match(day_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(day_text, '%d/%m/%Y')
           END AS DATE) AS day FROM split),
     f AS (SELECT employer_id, count(*) AS engagements, count(*) - count(day) AS undated, min(day) AS first_contact,
                  min(day) FILTER (engagement_type = '{PLACEMENT}') AS first_placement FROM d GROUP BY employer_id)
SELECT employer_id, engagements, undated, first_contact, first_placement,
       CAST(date_diff('day', first_contact, first_placement) AS BIGINT) AS days_to_placement,
       CASE WHEN first_placement IS NOT NULL THEN
         (SELECT count(*) FROM d WHERE d.employer_id IS NOT DISTINCT FROM f.employer_id AND d.day < f.first_placement) END AS engaged_before
FROM f
"""
