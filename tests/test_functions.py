"""Column expressions: phone numbers, state names and dates, against hand vectors and Python."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableclean.functions import parse_date_column, standardize_phone, title_case

PHONES = [
    ("08031234567", "2348031234567"), ("+234 803 123 4567", "2348031234567"),
    ("002348031234567", "2348031234567"), ("+002348031234567", "2348031234567"),
    ("(0803) 123-45.67", "2348031234567"), ("8031234567", "2348031234567"),
    ("008031234567", "2348031234567"), ("0008031234567", "2348031234567"),
    ("1234567890", "2341234567890"), ("80312345", None), ("2341234567", None),
    ("+234 (0) 803 123 4567", None), ("++2348031234567", None), ("0803/123/4567", None),
    ("8031234567.0", None), ("803123456.0", "2348031234560"), ("+1 (743) 555-3824", None),
    ("", None), (None, None), ("nil", None), (" 0803 1234567\t", "2348031234567"),
    ("080312345678", None), ("٠٨٠٣١٢٣٤٥٦٧", None),
]


def test_phone_vectors(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PHONES)], "i int, p string")
    got = {r.i: r.s for r in df.select("i", standardize_phone("p").alias("s")).collect()}
    assert [got[i] for i in range(len(PHONES))] == [e for _, e in PHONES]


def test_phone_rule_is_idempotent(spark):
    df = spark.createDataFrame([(p,) for p, _ in PHONES], "p string")
    once = df.select(standardize_phone("p").alias("a"))
    twice = once.select("a", standardize_phone("a").alias("b"))
    assert twice.where("NOT (a <=> b)").count() == 0


STATES = [" lagos ", "FCT", "cross  river", "akwa-ibom", "o'neil", "f.c.t", "nation_1a", "\tKANO\n",
          "ọyọ", "ògùn", "lagos ", " Lagos State ", "", " ", "1a", "ǆemal"]


def test_title_case_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in STATES] + [(None,)], "s string")
    rows = df.select("s", title_case("s").alias("t")).collect()
    for r in rows:
        assert r.t == (None if r.s is None else r.s.strip().title()), r.s


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aBcZ -'._1\tọÒé ǅ"), max_size=12), min_size=1, max_size=8))
def test_title_case_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select("s", title_case("s").alias("t")).collect():
        assert r.t == r.s.strip().title()
        assert r.t == r.t.strip().title()


def test_date_column_uses_first_value_format(spark):
    rows = [(1, "2024-01-15"), (2, "2024-1-5"), (3, "15/01/2024"), (4, "2024-02-30"),
            (5, "2024-01-15 10:00:00"), (6, "not a date"), (7, None), (8, "2024"), (0, None)]
    df = spark.createDataFrame(rows, "src_row long, d string")
    got = {r.src_row: r.p for r in df.select("src_row", parse_date_column(df, "d").alias("p")).collect()}
    assert got == {1: dt.date(2024, 1, 15), 2: dt.date(2024, 1, 5), 3: None, 4: None, 5: None, 6: None,
                   7: None, 8: None, 0: None}


@pytest.mark.parametrize("first,value,expected", [
    ("03/04/2024", "12/31/2024", dt.date(2024, 12, 31)),
    ("03/04/2024", "31/12/2024", None),
    ("31/12/2024", "03/04/2024", dt.date(2024, 4, 3)),
    ("junk", "31/12/2024", dt.date(2024, 12, 31)),
])
def test_date_format_choice(spark, first, value, expected):
    df = spark.createDataFrame([(1, first), (2, value)], "src_row long, d string")
    got = {r.src_row: r.p for r in df.select("src_row", parse_date_column(df, "d").alias("p")).collect()}
    assert got[2] == expected


def test_phone_format_profile_adds_up(spark, sf_mid):
    from pyspark.sql import functions as F

    from tableclean.plans.steps import phone_format_profile, standardise_phones

    prof = phone_format_profile(spark, sf_mid)
    rows = {r.phone_format: r for r in prof.collect()}
    per_row = standardise_phones(spark, sf_mid)
    assert sum(r.rows for r in rows.values()) == per_row.count()
    assert sum(r.standardised for r in rows.values()) == per_row.where(F.col("phone_std").isNotNull()).count()
    assert rows["missing"].standardised == 0
    assert rows["float_rendering"].standardised < rows["float_rendering"].rows
