"""Completion model: which deduplicated fellows are likely to complete the programme.

Features come from the fellow's cleaned survey activity (responses, weeks
answered, first and last week, ratings, reflection length, share of valid
phones, share of late answers) and the roster's cohort.  Roster categories
(track, state) were tried and left out: one-hot columns overfit small cohorts
without improving held-out ranking.  A regularised logistic regression from
Spark ML is trained on fellows with a known outcome outside the hold-out group
and scores every fellow.  Fellows whose id ends in 0 or 5 are held out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableclean.plans.cleaning import CleaningStages
from tableclean.session import scratch_path

NUMERIC_FEATURES = ["responses", "weeks_answered", "first_week", "last_week", "mean_rating",
                    "min_rating", "mean_words", "valid_phone_share", "late_share", "has_contact",
                    "cohort"]


def activity_features(responses: DataFrame) -> DataFrame:
    """Per fellow id: survey activity aggregated from cleaned responses."""
    words = F.size(F.split(F.coalesce(F.col("reflection"), F.lit("")), r"\s+"))
    in_range = F.col("week").between(1, 16)
    return responses.groupBy(F.col("fellow_id").alias("__fid")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct(F.when(in_range, F.col("week"))).alias("weeks_answered"),
        F.min(F.when(in_range, F.col("week"))).alias("first_week"),
        F.max(F.when(in_range, F.col("week"))).alias("last_week"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.avg(F.when(F.col("reflection").isNotNull(), words)).alias("mean_words"),
        F.avg(F.col("phone_std").isNotNull().cast("double")).alias("valid_phone_share"),
        F.avg((F.col("submitted_at") > F.lit("2024-01-08").cast("timestamp")
               + F.make_dt_interval(F.col("week") * 7 + 7)).cast("double")).alias("late_share"))


def examples(st: CleaningStages) -> DataFrame:
    """One row per final-roster fellow with features, label and hold-out flag."""
    act = activity_features(st.survey_clean)
    fellows = st.final.select("fellow_id", "cohort_number", "phone_std", "completion_status")
    df = fellows.join(act, fellows["fellow_id"].eqNullSafe(act["__fid"]), "left").drop("__fid")
    last_digit = F.substring(F.col("fellow_id"), -1, 1)
    return df.select(
        "fellow_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in
          ["responses", "weeks_answered", "first_week", "last_week", "mean_rating", "min_rating",
           "mean_words", "valid_phone_share", "late_share"]],
        F.col("phone_std").isNotNull().cast("double").alias("has_contact"),
        F.coalesce(F.col("cohort_number").cast("double"), F.lit(0.0)).alias("cohort"),
        F.when(F.col("completion_status").isNull(), F.lit(None).cast("double"))
         .otherwise((F.col("completion_status") == "Completed").cast("double")).alias("label"),
        F.coalesce(last_digit.isin("0", "5"), F.lit(False)).alias("in_holdout"))


def completion_estimator(reg_param: float = 0.5) -> Pipeline:
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg_param,
                            elasticNetParam=0.0)
    return Pipeline(stages=[assembler, scaler, lr])


def completion_model_df(st: CleaningStages) -> DataFrame:
    data = examples(st)
    # Training passes over the examples several times; the cleaning behind them should run once.
    path = scratch_path(data.sparkSession, "completion-examples")
    data.write.parquet(path)
    data = data.sparkSession.read.schema(data.schema).parquet(path)
    train = data.where(~F.col("in_holdout") & F.col("label").isNotNull())
    if train.select("label").distinct().limit(2).count() < 2:
        # Without both outcomes among the training fellows there is nothing to
        # learn; every fellow gets the uninformative probability 0.5.
        return data.select("fellow_id", F.lit(0.5).alias("completion_probability"), "in_holdout")
    model = completion_estimator().fit(train)
    scored = model.transform(data)
    return scored.select("fellow_id", vector_to_array("probability")[1].alias("completion_probability"),
                         "in_holdout")


def completion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion probability for every deduplicated fellow, with the hold-out flag."""
    return completion_model_df(CleaningStages.from_dir(spark, base_dir))
