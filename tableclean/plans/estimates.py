"""Cheap estimates for every load: distinct counts, skew quantiles, heavy hitters, duplicate share.

Each estimate is one pass with a bounded-memory aggregate or a pre-aggregated
``groupBy``, so it can run on every load of the raw tables.  Distinct counts
use HyperLogLog sketches (``hll_sketch_agg``): each task builds a sketch of a
fixed size, sketches merge in one small final step, and the error depends only
on the sketch size (about 1.04 / sqrt(2^lg_k) relative), not on skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableclean.functions.text import strip_space
from tableclean.plans.cleaning import CleaningStages
from tableclean.sources import tables


def _distinct_estimate(c, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_distinct_emails(spark: SparkSession, base_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct survey emails, verbatim and after trimming and lower-casing."""
    s = tables.survey(spark, base_dir).where(F.col("email").isNotNull())
    return s.agg(_distinct_estimate(F.col("email"), lg_k).alias("emails_verbatim_est"),
                 _distinct_estimate(F.lower(strip_space("email")), lg_k).alias("emails_normalised_est"))


def approx_distinct_fellows_by_state(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct survey respondents per normalised roster state."""
    st = CleaningStages.from_dir(spark, base_dir)
    roster = st.roster_clean.where(F.col("fellow_id").isNotNull()).select("fellow_id", "state")
    # One row per answering id (pre-aggregated per task), so a hot id costs nothing extra.
    answering = tables.survey(spark, base_dir).where(F.col("fellow_id").isNotNull()).select("fellow_id").distinct()
    joined = answering.join(roster, "fellow_id")
    return joined.groupBy("state").agg(_distinct_estimate(F.col("fellow_id"), lg_k).alias("respondents_est"))


def approx_response_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99) and the exact maximum of raw rows per fellow id."""
    per_id = (tables.survey(spark, base_dir).where(F.col("fellow_id").isNotNull())
              .groupBy("fellow_id").agg(F.count(F.lit(1)).alias("n")))
    qs = [0.5, 0.9, 0.99]
    stats = per_id.agg(F.percentile_approx("n", qs, accuracy).alias("p"), F.max("n").alias("mx"))
    arr = F.array(*[F.struct(F.lit(q).alias("q"), F.col("p")[i].alias("value_est")) for i, q in enumerate(qs)],
                  F.struct(F.lit(1.0).alias("q"), F.col("mx").alias("value_est")))
    return stats.select(F.inline(arr)).select(F.col("q").cast("double"), F.col("value_est").cast("bigint"))


def approx_heavy_phones(spark: SparkSession, base_dir: str, share: float = 0.001) -> DataFrame:
    """Standardised phones in more than ``share`` of cleaned responses with a phone.

    A sketch of fixed size counts the most frequent phones. It tracks ten phones for each that the share
    allows, which keeps every count within a quarter of the threshold, and never too low.
    """
    clean = CleaningStages.from_dir(spark, base_dir).survey_clean.where(F.col("phone_std").isNotNull())
    top = F.expr(f"approx_top_k(phone_std, {math.ceil(2 / share)}, {math.ceil(10 / share)})")
    found = clean.agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    return (found.select("total", F.inline("top").alias("phone_std", "count_est"))
            .where(F.col("count_est") > F.col("total") * share).select("phone_std", "count_est"))


def approx_duplicate_share(spark: SparkSession, base_dir: str, lg_k: int = 18) -> DataFrame:
    """Exact raw row count and the estimated share of rows repeating an earlier fellow-week.

    The share is (rows - distinct keys) / rows with the distinct (fellow, week)
    keys estimated by a sketch of their 64-bit hash; the error of the share is
    at most the sketch's relative error (about 0.2% at lg_k = 18), however the
    repeats are spread over keys.
    """
    s = tables.survey(spark, base_dir)
    agg = s.agg(F.count(F.lit(1)).alias("rows_in"),
                _distinct_estimate(F.xxhash64("fellow_id", "week"), lg_k).alias("__keys"))
    share = F.when(F.col("rows_in") > 0, F.greatest(F.lit(0.0), 1.0 - F.col("__keys") / F.col("rows_in")))
    return agg.select("rows_in", share.cast("double").alias("share_est"))
