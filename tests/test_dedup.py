"""Order-aware deduplication against a brute-force pandas version, under different partitionings."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tableclean.operators.dedup import (dedup_keep_first, dedup_non_null, dedup_rows, flag_duplicates,
                                        latest_per_key)
from tableclean.operators.identity import dedup_identities

rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None]),
                                   st.sampled_from(["x", "X", None])), min_size=1, max_size=30)


def _df(spark, rows, parts):
    data = [(k, w, v, i) for i, (k, w, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, w long, v string, src_row long").repartition(parts)


def _pdf(rows):
    return pd.DataFrame([(k, w, v, i) for i, (k, w, v) in enumerate(rows)], columns=["k", "w", "v", "src_row"])


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.sampled_from([1, 3, 7]))
def test_keep_first_and_rows(spark, rows, parts):
    df, pdf = _df(spark, rows, parts), _pdf(rows)
    got = sorted(r.src_row for r in dedup_keep_first(df, ["k", "w"]).collect())
    want = sorted(pdf.drop_duplicates(["k", "w"], keep="first")["src_row"].tolist())
    assert got == want
    got = sorted(r.src_row for r in dedup_rows(df).collect())
    want = sorted(pdf.drop_duplicates(["k", "w", "v"], keep="first")["src_row"].tolist())
    assert got == want
    flagged = {r.src_row: r.is_duplicate for r in flag_duplicates(df, ["k"]).collect()}
    want = dict(zip(pdf["src_row"], pdf.duplicated(["k"], keep="first")))
    assert flagged == want


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.sampled_from([1, 4]))
def test_non_null_and_latest(spark, rows, parts):
    df, pdf = _df(spark, rows, parts), _pdf(rows)
    got = sorted(r.src_row for r in dedup_non_null(df, "k").collect())
    mask = pdf["k"].notna() & pdf.duplicated(["k"], keep="first")
    assert got == sorted(pdf[~mask]["src_row"].tolist())
    got = sorted(r.src_row for r in latest_per_key(df, ["k"], by="w").collect())
    want = (pdf.sort_values(["w", "src_row"], ascending=[False, True], na_position="last", kind="stable")
            .drop_duplicates(["k"])["src_row"].tolist())
    assert got == sorted(want)


def test_identity_passes_are_sequential(spark):
    # Made-up roster and responses: A and B share an email, B and C share a phone.
    roster = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3), ("D", 4), ("E", 5)], "fellow_id string, src_row long")
    responses = spark.createDataFrame([
        ("A", 1, "2348030000001", "e1", 10), ("B", 1, "2348030000002", "e1", 11),
        ("C", 1, "2348030000002", "e2", 12), ("D", 1, None, "e3", 13), ("E", 1, None, None, 14),
    ], "fellow_id string, week long, phone_std string, email string, src_row long")
    got = sorted(r.fellow_id for r in dedup_identities(roster, responses).collect())
    assert got == ["A", "C", "D"]
    got = sorted(r.fellow_id for r in dedup_identities(roster, responses, email_nulls="distinct").collect())
    assert got == ["A", "C", "D", "E"]


def test_counting_operators(spark):
    from pyspark.sql import functions as F

    from tableclean.operators.counts import conversion_yield, defect_counts, duplicate_surplus, row_counts

    # Made-up rows with a repeated key, a null key and a repeated null key.
    df = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", None), (None, "2"), (None, "2"), ("b", "x")],
                               "k string, p string")
    assert duplicate_surplus(df).first().surplus == 2
    assert duplicate_surplus(df, ["k"]).first().surplus == 3
    assert duplicate_surplus(df, ["k"], null_keys=False).first().surplus == 2
    got = {r.rule: r.n for r in defect_counts(df, {"no_key": F.col("k").isNull(), "x": F.col("p") == "x"}).collect()}
    assert got == {"no_key": 2, "x": 1}
    y = conversion_yield(df.withColumn("q", F.when(F.col("p") != "x", F.col("p"))), "p", "q").first()
    assert (y.present, y.standardised, y.lost) == (5, 4, 1)
    assert {r.stage: r.row_count for r in row_counts({"all": df, "a": df.where("k = 'a'")}).collect()} == \
        {"all": 6, "a": 3}


def test_enrich_left_matches_null_keys_and_rejects_clashes(spark):
    import pytest

    from tableclean.operators.join import enrich_left

    left = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, src_row long")
    right = spark.createDataFrame([("a", "x"), (None, "n")], "k string, email string")
    got = sorted((r.src_row, r.email) for r in enrich_left(left, right, "k", ["email"]).collect())
    assert got == [(1, "x"), (2, "n"), (3, None)]
    with pytest.raises(ValueError, match="already present"):
        enrich_left(left.withColumn("email", left["k"]), right, "k", ["email"])
