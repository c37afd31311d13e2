"""Workbook decoding, header checks and CSV round trips on inputs the tests build."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tableclean.sources import xlsx
from tableclean.sources.csv import read_csv, write_csv
from tests.xlsx_builder import build_workbook

HEADER = ["fellow_id", "week", "phone_number", "email", "submitted_at", "rating"]


def _binary(spark, books):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in books], "path string, content binary")


def test_workbooks_decode_by_header_name(spark):
    # Made-up survey rows; phones typed as numbers lose their leading zero.
    book_a = build_workbook([
        ["Weekly reflection export"], HEADER,
        ["FEL000000001", 1, "08031234567", "a@example.org", "2024-01-08 10:00:00", 4],
        ["FEL000000002", 2, 8031234568, None, "2024-01-09 11:00:00", None],
        [None, None, None, None, None, None],
        ["FEL000000003", 3, 8031234569.0, "c@example.org", "2024-01-10 12:00:00", 5.0],
    ])
    reordered = ["email", "week", "fellow_id", "rating", "phone_number", "submitted_at"]
    book_b = build_workbook([["title"], reordered, ["b@example.org", 4, "FEL000000004", 2, "+234 803 000 0004",
                                                     "2024-02-01 09:00:00"]], sheets_before=1, shared=False)
    book_c = build_workbook([["title"], ["fellow_id", "Week", "phone_number", "Email Address"],
                             ["FEL000000005", 1, "0803", "x@example.org"]])
    book_d = build_workbook([["title"], HEADER, ["FEL000000006", 5, True, "d@example.org", None, 3]])
    df = xlsx.read_workbooks(_binary(spark, [("a.xlsx", book_a), ("b.xlsx", book_b), ("c.xlsx", book_c),
                                             ("d.xlsx", book_d)]))
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        ("a.xlsx", 3, "FEL000000001", 1, "08031234567", "a@example.org", "2024-01-08 10:00:00", 4),
        ("a.xlsx", 4, "FEL000000002", 2, "8031234568", None, "2024-01-09 11:00:00", None),
        ("a.xlsx", 6, "FEL000000003", 3, "8031234569", "c@example.org", "2024-01-10 12:00:00", 5),
        ("b.xlsx", 3, "FEL000000004", 4, "+234 803 000 0004", "b@example.org", "2024-02-01 09:00:00", 2),
        ("d.xlsx", 3, "FEL000000006", 5, "TRUE", "d@example.org", None, 3),
    ]
    heads = {r.path: r for r in xlsx.workbook_headers(
        _binary(spark, [("a.xlsx", book_a), ("c.xlsx", book_c)])).collect()}
    assert heads["a.xlsx"].accepted and heads["a.xlsx"].missing_columns == []
    assert heads["a.xlsx"].extra_columns == ["rating", "submitted_at"]
    assert not heads["c.xlsx"].accepted
    assert heads["c.xlsx"].missing_columns == ["email", "week"]
    assert heads["c.xlsx"].extra_columns == ["Email Address", "Week"]


def test_workbooks_match_stored_survey_rows(spark, sf_mid):
    from tableclean.plans.ingest import ingest_survey_workbooks

    rows = ingest_survey_workbooks(spark, sf_mid)
    assert rows.count() > 0
    assert rows.where(F.col("sheet_row") < 3).count() == 0
    # Row 42 holds the number 9025685797.0 as a numeric cell; row 8 the text "8112258257.0".
    phones = {r.sheet_row: r.phone_number for r in rows.where(F.col("sheet_row").isin(8, 42)).collect()}
    assert phones == {8: "8112258257.0", 42: "9025685797"}


def test_csv_round_trip_keeps_text(spark):
    # Made-up values with quotes, commas, line breaks, padding and leading zeros.
    rows = [(0, "FEL001", ' say "hi", ok ', "0803", "N/A"), (1, "FEL002", "two\nlines", "007", ""),
            (2, None, "\tKANO\n", None, "NULL"), (3, "FEL004", "", "  ", "x")]
    df = spark.createDataFrame(rows, "src_row long, fellow_id string, state string, phone string, note string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "roster.csv")
    write_csv(df, path, single_file=True)
    back = read_csv(spark, path, types={"src_row": "bigint"}).orderBy("src_row").collect()
    assert [tuple(r) for r in back] == [
        (0, "FEL001", ' say "hi", ok ', "0803", None), (1, "FEL002", "two\nlines", "007", None),
        (2, None, "\tKANO\n", None, None), (3, "FEL004", None, "  ", "x")]


def test_csv_missing_path_is_named(spark):
    import pytest

    from tableclean.sources.csv import MissingInput

    with pytest.raises(MissingInput, match="fellows file not found: /nonexistent/roster.csv"):
        read_csv(spark, "/nonexistent/roster.csv", label="fellows")


def test_date_cells_follow_their_number_format(spark):
    import io
    import zipfile

    # A made-up workbook; its styles are a date, a number with quoted letters, a built-in date and a colour.
    book = build_workbook([["title"], [*HEADER, "hours"],
                           ["F1", 1, "0803", "a@x.org", 45299.4166666667, 4, 2.5],
                           ["F2", 1, "0803", "N/A", "2024-01-08 10:00", 4, 2.5]])
    styles = ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><numFmts>'
              '<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/><numFmt numFmtId="165" formatCode="0.0&quot; hrs&quot;"/>'
              '<numFmt numFmtId="166" formatCode="[Red]0.0"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/>'
              '<xf numFmtId="165"/><xf numFmtId="22"/><xf numFmtId="166"/></cellXfs></styleSheet>')
    rows = {}
    for style in range(5):
        out = io.BytesIO()
        with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w") as new:
            for name in old.namelist():
                text = old.read(name).decode()
                new.writestr(name, text.replace('<c r="E3"', f'<c r="E3" s="{style}"'))
            new.writestr("xl/styles.xml", styles)
        df = xlsx.read_typed_workbooks(_binary(spark, [("a.xlsx", out.getvalue())]), HEADER + ["hours"])
        first, second = df.withColumn("submitted_at", F.col("submitted_at").cast("string")).orderBy("sheet_row").collect()
        rows[style] = first.submitted_at
        assert first.hours == 2.5 and second.email is None and second.submitted_at is None
    assert rows == {0: None, 1: "2024-01-08 10:00:00", 2: None, 3: "2024-01-08 10:00:00", 4: None}
