"""Estimates within their stated error of exact counts; the completion model on held-out fellows."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tableclean.plans import estimates, model
from tableclean.plans.cleaning import CleaningStages
from tableclean.sources import tables


def test_distinct_emails(spark, sf_mid):
    s = tables.survey(spark, sf_mid).where(F.col("email").isNotNull())
    exact_v = s.select("email").distinct().count()
    exact_n = s.select(F.lower(F.trim("email"))).distinct().count()
    est = estimates.approx_distinct_emails(spark, sf_mid).first()
    assert abs(est.emails_verbatim_est - exact_v) <= 0.03 * exact_v
    assert abs(est.emails_normalised_est - exact_n) <= 0.03 * exact_n


def test_fellows_by_state(spark, sf_mid):
    st = CleaningStages.from_dir(spark, sf_mid)
    ids = tables.survey(spark, sf_mid).select("fellow_id").distinct()
    exact = {r.state: r["count"] for r in st.roster_clean.join(ids, "fellow_id").groupBy("state").count().collect()}
    est = {r.state: r.respondents_est for r in estimates.approx_distinct_fellows_by_state(spark, sf_mid).collect()}
    assert set(exact) <= set(est)
    for k, v in exact.items():
        assert abs(est[k] - v) <= (2 if v < 40 else 0.05 * v)


def test_response_quantiles(spark, sf_mid):
    per = (tables.survey(spark, sf_mid).where(F.col("fellow_id").isNotNull()).groupBy("fellow_id").count()
           .select("count").collect())
    ns = sorted(r["count"] for r in per)
    est = {r.q: r.value_est for r in estimates.approx_response_quantiles(spark, sf_mid).collect()}
    assert est[1.0] == ns[-1]
    for q in (0.5, 0.9, 0.99):
        rank = math.ceil(q * len(ns))
        lo, hi = ns.index(est[q]) + 1, len(ns) - ns[::-1].index(est[q])
        assert lo - 0.01 * len(ns) <= rank <= hi + 0.01 * len(ns)


def test_heavy_phones(spark, sf_mid):
    clean = CleaningStages.from_dir(spark, sf_mid).survey_clean.where(F.col("phone_std").isNotNull())
    n = clean.count()
    exact = {r.phone_std: r["count"] for r in clean.groupBy("phone_std").count().collect()}
    est = {r.phone_std: r.count_est for r in estimates.approx_heavy_phones(spark, sf_mid).collect()}
    for p, c in exact.items():
        if c > 0.001 * n:
            assert p in est
    for p, c in est.items():
        assert exact[p] > 0.0005 * n and abs(c - exact[p]) <= 0.0005 * n


def test_duplicate_share(spark, sf_mid):
    s = tables.survey(spark, sf_mid)
    rows = s.count()
    exact = (rows - s.select("fellow_id", "week").distinct().count()) / rows
    est = estimates.approx_duplicate_share(spark, sf_mid).first()
    assert est.rows_in == rows and abs(est.share_est - exact) <= 0.01
    coarse = estimates.approx_duplicate_share(spark, sf_mid, lg_k=12).first()
    assert abs(coarse.share_est - exact) <= 0.01


def test_completion_model_holdout_auc(spark, sf_mid):
    st = CleaningStages.from_dir(spark, sf_mid)
    scored = model.completion_model_df(st)
    labels = model.examples(st).select("fellow_id", "label")
    assert scored.count() == st.final.count()
    held = scored.join(labels, "fellow_id").where("in_holdout AND label IS NOT NULL")
    assert held.where((F.col("completion_probability") < 0) | (F.col("completion_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="completion_probability", labelCol="label").evaluate(held)
    assert auc >= 0.65


def test_completion_model_builds_its_examples_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def count(i):
        seen.add(1)
        return float(i % 7)

    # Made-up fellows, every other of whom completed.
    data = spark.range(40).select(
        F.format_string("F%d", "id").alias("fellow_id"), F.udf(count, "double").asNondeterministic()("id").alias("responses"),
        *[(F.col("id") % (k + 2)).cast("double").alias(c) for k, c in enumerate(model.NUMERIC_FEATURES[1:])],
        (F.col("id") % 2).cast("double").alias("label"), (F.col("id") % 5 == 0).alias("in_holdout"))
    monkeypatch.setattr(model, "examples", lambda st: data)
    assert model.completion_model_df(None).count() == 40
    assert seen.value == 40
