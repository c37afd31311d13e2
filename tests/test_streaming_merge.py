"""Streaming jobs and incremental merges end equal to the batch jobs, across stops and reruns."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from tableclean.plans import merge
from tableclean.plans.cleaning import clean_responses, clean_roster, latest_valid_contact
from tableclean.sources import tables
from tableclean.streaming import survey as ss
from tableclean.streaming import workbooks as ws


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(spark, base, parts=4):
    """Split the survey into position ranges landed as files with increasing file times."""
    staging, landing = os.path.join(base, "staging"), os.path.join(base, "landing")
    tables.survey(spark, os.environ["_SF"]).repartitionByRange(parts, "src_row").write.parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    os.makedirs(landing)
    return files, landing


def _release(files, landing, start, stop):
    base = dt.datetime(2024, 1, 1).timestamp()
    for i in range(start, stop):
        target = os.path.join(landing, f"arrival_{i:04d}.parquet")
        shutil.copyfile(files[i], target)
        os.utime(target, (base + 60 * i, base + 60 * i))


@pytest.fixture()
def sf(sf_small, monkeypatch):
    monkeypatch.setenv("_SF", sf_small)
    return sf_small


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_stream_equals_batch_and_survives_a_stop(spark, sf):
    base = tempfile.mkdtemp(prefix="stream-")
    files, landing = _land(spark, base)
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    schema = tables.survey(spark, sf).schema

    class FailOnce(ss.SurveyBatchWriter):
        failed = False

        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)
            if batch_id == 1 and not FailOnce.failed:
                FailOnce.failed = True
                raise RuntimeError("stop after writing")

    _release(files, landing, 0, 2)
    q = ss.start_survey_cleaning(spark, landing, out, ckpt, schema, writer=FailOnce(out))
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()
    _run(ss.start_survey_cleaning(spark, landing, out, ckpt, schema))
    _release(files, landing, 2, len(files))
    _run(ss.start_survey_cleaning(spark, landing, out, ckpt, schema))
    kept = ss.read_kept(spark, out)
    assert _rows(kept) == _rows(clean_responses(spark, sf))
    assert _rows(ss.read_contacts(spark, out).select("fellow_id", "week", "phone_std", "email", "src_row")) == \
        _rows(latest_valid_contact(spark, sf))
    counters = ss.read_counters(spark, out).first()
    raw = tables.survey(spark, sf)
    assert counters.rows_in == raw.count()
    assert counters.kept == kept.count()
    assert counters.phones_standardised == kept.where(F.col("phone_std").isNotNull()).count()


def test_daily_submissions(spark, sf):
    base = tempfile.mkdtemp(prefix="daily-")
    files, landing = _land(spark, base)
    _release(files, landing, 0, len(files))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    for q in ss.start_daily_submissions(spark, landing, out, ckpt, tables.survey(spark, sf).schema):
        _run(q)
    raw = tables.survey(spark, sf).withColumn("day", F.to_date(F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), F.col("submitted_at").cast("timestamp_ntz"))))
    want = raw.groupBy("day").agg(F.count_distinct("src_row").alias("submissions"),
                                  F.count_distinct("fellow_id").alias("fellows"))
    assert _rows(ss.read_daily_submissions(spark, out)) == _rows(want.select("day", "submissions", "fellows"))


def test_daily_submissions_take_all_new_files_at_once(spark, sf, tmp_path):
    files, landing = _land(spark, str(tmp_path))
    for start, stop in ((0, 3), (3, len(files))):
        _release(files, landing, start, stop)
        for q in ss.start_daily_submissions(spark, landing, str(tmp_path / "out"), str(tmp_path / "ckpt"), tables.survey(spark, sf).schema):
            _run(q)
    for name in ("submissions", "fellows"):
        assert len([f for f in os.listdir(tmp_path / "ckpt" / name / "commits") if f.isdigit()]) == 2


def test_workbook_pickup_loads_each_file_once(spark, sf_small):
    from tests.xlsx_builder import build_workbook

    base = tempfile.mkdtemp(prefix="books-")
    landing = os.path.join(base, "landing", "exports")
    os.makedirs(landing)
    header = ["fellow_id", "week", "phone_number", "email"]
    # Made-up responses in three workbooks, one with a header the job must reject.
    books = {"w1.xlsx": [["t"], header, ["F1", 1, "0803", "a@x"]],
             "w2.xlsx": [["t"], header, ["F2", 2, 8030000002, None], ["F3", 3, None, "c@x"]],
             "bad.xlsx": [["t"], ["fellow_id", "Week"], ["F9", 1]]}
    for name, rows in books.items():
        with open(os.path.join(landing, name), "wb") as fh:
            fh.write(build_workbook(rows))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    root = os.path.join(base, "landing")
    _run(ws.start_workbook_ingest(spark, root, out, ckpt))
    _run(ws.start_workbook_ingest(spark, root, out, ckpt))
    got = sorted((r.path, r.sheet_row, r.fellow_id) for r in ws.read_ingested(spark, out).collect())
    assert got == [("exports/w1.xlsx", 3, "F1"), ("exports/w2.xlsx", 3, "F2"), ("exports/w2.xlsx", 4, "F3")]
    rejected = {r.path: list(r.missing_columns) for r in ws.read_rejected(spark, out).collect()}
    assert rejected == {"exports/bad.xlsx": ["email", "phone_number", "week"]}


@pytest.mark.parametrize("bounds", [[200], [100, 300, 450], [1, 2, 3]])
def test_survey_merge_any_boundaries(spark, sf_small, bounds):
    raw = tables.survey(spark, sf_small)
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    merge.merge_in_ranges(spark, raw, target, bounds, merge.merge_survey_batch)
    before = _rows(merge.read_cleaned(spark, target))
    merge.merge_survey_batch(spark, target, raw.where(F.col("src_row") < bounds[0]), 0)
    assert _rows(merge.read_cleaned(spark, target)) == before
    assert before == _rows(clean_responses(spark, sf_small))


def test_merge_replaces_when_a_lower_position_arrives_late(spark, sf_small):
    raw = tables.survey(spark, sf_small)
    target = os.path.join(tempfile.mkdtemp(prefix="late-"), "t")
    merge.merge_survey_batch(spark, target, raw.where(F.col("src_row") >= 300), 0)
    merge.merge_survey_batch(spark, target, raw.where(F.col("src_row") < 300), 1)
    assert _rows(merge.read_cleaned(spark, target)) == _rows(clean_responses(spark, sf_small))


def test_roster_merge(spark, sf_small):
    raw = tables.roster(spark, sf_small)
    target = os.path.join(tempfile.mkdtemp(prefix="roster-"), "t")
    merge.merge_in_ranges(spark, raw, target, [20, 40], merge.merge_roster_batch)
    merge.merge_roster_batch(spark, target, raw.where(F.col("src_row") >= 40), 2)
    got = merge.read_roster(spark, target).select(*raw.columns)
    assert _rows(got) == _rows(clean_roster(spark, sf_small))


def test_a_file_older_than_those_seen_is_still_read(spark, tmp_path):
    landing, out, state = (str(tmp_path / name) for name in ("landing", "out", "state"))
    for number, age_days in ((1, 0), (2, 40)):
        spark.range(number).coalesce(1).write.mode("append").parquet(landing)
        newest = max((p for p in (tmp_path / "landing").glob("part-*")), key=os.path.getmtime)
        then = os.path.getmtime(newest) - age_days * 86_400
        os.utime(newest, (then, then))
        stream = ss.survey_source(spark, landing, spark.range(1).schema)
        stream.writeStream.option("checkpointLocation", state).trigger(availableNow=True).start(
            out, format="parquet").awaitTermination()
    assert spark.read.parquet(out).count() == 3


def test_unreadable_history_is_an_error(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("not a parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        merge.live_rows(spark, str(tmp_path)).count()
    assert merge.live_rows(spark, str(tmp_path / "missing")) is None
