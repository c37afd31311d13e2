"""The weekly run on new rows only: each run gets one batch and what earlier runs stored.

Under the run's folder, ``state`` holds the rows that survive deduplication, per table and batch: the first
row of every fellow, of every fellow's week, and of every class of equal log and engagement rows. A run
merges its batch into them and writes the four cleaned tables anew from there. They equal those of a full run
on all rows received so far: a new response can change a fellow's contact, and with it who counts as the
same person. Running the latest batch again replaces its own part of the state and changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableclean.operators import identity
from tableclean.operators.dedup import data_columns, row_fingerprint
from tableclean.plans import merge
from tableclean.plans.cleaning import clean_engagements_df, clean_weekly_log_df
from tableclean.plans.run import OUTPUT_TABLES, write_table
from tableclean.session import join_path

_ROW = "_row_hash"


def _merge_distinct(spark: SparkSession, target: str, batch: DataFrame, batch_id: int) -> None:
    """Merge rows that count once however often they are repeated; equal rows are found by fingerprint."""
    merge.merge_first_per_key(spark, target, batch.withColumn(_ROW, row_fingerprint(data_columns(batch))), batch_id, [_ROW])


_MERGES = {"fellows": merge.merge_roster_batch, "survey": merge.merge_survey_batch,
           "alc": _merge_distinct, "employer": _merge_distinct}


def run_batch(spark: SparkSession, root: str, batch: Mapping[str, DataFrame], batch_id: int,
              output_format: str = "parquet") -> None:
    """Merge ``batch`` (raw rows by input key, all four of them, any of them empty) and write the cleaned tables."""
    for key, merged in _MERGES.items():
        merged(spark, join_path(root, "state", key), batch[key], batch_id)
    for key, df in cleaned_tables(spark, root).items():
        write_table(df, join_path(root, OUTPUT_TABLES[key]), output_format)


def cleaned_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four cleaned tables of all batches merged under ``root``."""
    state = {key: join_path(root, "state", key) for key in _MERGES}
    responses = merge.read_cleaned(spark, state["survey"])
    return {"fellows": identity.dedup_identities(merge.read_roster(spark, state["fellows"]), responses),
            "alc": clean_weekly_log_df(merge.read_cleaned(spark, state["alc"]).drop(_ROW)),
            "survey": responses,
            "employer": clean_engagements_df(merge.read_cleaned(spark, state["employer"]).drop(_ROW))}


def read_roster(spark: SparkSession, root: str) -> DataFrame:
    """The final roster as the last run wrote it."""
    return spark.read.parquet(join_path(root, OUTPUT_TABLES["fellows"])).orderBy(F.col("src_row"))
