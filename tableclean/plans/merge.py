"""Incremental merges: new batches folded into a cleaned table, keeping the first row per key.

The target is a parquet folder partitioned by ``batch_id``.  Merging batch
``n`` keeps the first row (lowest position) of each key inside the batch and
compares it with the live rows of the other batches:

* a key the target does not hold yet is inserted;
* a key whose stored row has a higher position (a batch merged out of order)
  is inserted too, and the stored row's position is written to the tombstone
  folder ``_superseded/batch_id=n``;
* otherwise the incoming row is dropped.

Each merge writes only the two partitions of its own batch, replacing them, so
rerunning a batch gives the same table and nothing else is ever rewritten.
Readers see the live rows: all partitions minus the tombstoned positions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tableclean.functions.dates import parse_date_column
from tableclean.functions.phone import standardize_phone
from tableclean.operators.dedup import first_per_key
from tableclean.plans.cleaning import fill_codes, normalise_state
from tableclean.session import join_path
from tableclean.sources.csv import is_missing_path

BATCH_COL = "batch_id"
TOMBSTONES = "_superseded"
FIRST_DATES = "_first_dates"


def _partition_path(base: str, batch_id: int) -> str:
    return join_path(base, f"{BATCH_COL}={batch_id}")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return None


def live_rows(spark: SparkSession, target: str, order_by: str = "src_row",
              except_batch: int | None = None) -> DataFrame | None:
    """Rows of the target not superseded, optionally ignoring one batch's writes."""
    rows = _read(spark, target)
    if rows is None:
        return None
    dead = _read(spark, join_path(target, TOMBSTONES))
    if except_batch is not None:
        rows = rows.where(F.col(BATCH_COL) != except_batch)
        if dead is not None:
            dead = dead.where(F.col(BATCH_COL) != except_batch)
    if dead is not None:
        rows = rows.join(dead.select(order_by).distinct(), order_by, "left_anti").select(*rows.columns)
    return rows


def _key_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[f"__t_{k}"])
        cond = term if cond is None else cond & term
    return cond


def merge_first_per_key(spark: SparkSession, target: str, batch: DataFrame, batch_id: int,
                        keys: Sequence[str], order_by: str = "src_row") -> None:
    """Merge ``batch`` into the target folder as partition ``batch_id`` (see module docs)."""
    incoming = first_per_key(batch, keys, order_by)
    current = live_rows(spark, target, order_by, except_batch=batch_id)
    tombstones = spark.createDataFrame([], f"{order_by} bigint")
    if current is None:
        inserts = incoming
    else:
        stored = current.select(*[F.col(k).alias(f"__t_{k}") for k in keys], F.col(order_by).alias("__t_pos"))
        matched = incoming.join(stored, _key_cond(incoming, stored, keys), "left")
        wins = F.col("__t_pos").isNull() | (F.col(order_by) < F.col("__t_pos"))
        inserts = matched.where(wins).select(*incoming.columns)
        tombstones = matched.where(F.col("__t_pos").isNotNull() & (F.col(order_by) < F.col("__t_pos"))).select(
            F.col("__t_pos").cast("bigint").alias(order_by))
    inserts.write.mode("overwrite").parquet(_partition_path(target, batch_id))
    tombstones.write.mode("overwrite").parquet(_partition_path(join_path(target, TOMBSTONES), batch_id))


def merge_survey_batch(spark: SparkSession, target: str, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of raw survey rows into the cleaned survey table by (fellow_id, week)."""
    cleaned = batch.withColumn("phone_std", standardize_phone("phone_number"))
    merge_first_per_key(spark, target, cleaned, batch_id, ["fellow_id", "week"])


def read_cleaned(spark: SparkSession, target: str) -> DataFrame:
    """The merged table (live rows) without its batch column."""
    return live_rows(spark, target).drop(BATCH_COL)


def merge_roster_batch(spark: SparkSession, target: str, batch: DataFrame, batch_id: int) -> None:
    """Merge a range of raw roster rows into the cleaned roster by fellow_id.

    State and centre code are normalised on the way in; the enrolment date is stored as text. Which
    format the dates have follows from the first date of all rows, and that row may be dropped as a
    repeat. So each batch also stores its first date and its position, in a partition of its own.
    """
    normalised = fill_codes(normalise_state(batch))
    merge_first_per_key(spark, target, normalised, batch_id, ["fellow_id"])
    date = F.min_by("enrollment_date", "src_row").alias("enrollment_date")
    (batch.where("enrollment_date IS NOT NULL").agg(date, F.min("src_row").alias("src_row"))
     .write.mode("overwrite").parquet(_partition_path(join_path(target, FIRST_DATES), batch_id)))


def read_roster(spark: SparkSession, target: str) -> DataFrame:
    """The merged roster with enrolment dates parsed in the format of the first date ever merged."""
    df = read_cleaned(spark, target)
    firsts = spark.read.parquet(join_path(target, FIRST_DATES))
    return df.withColumn("enrollment_date", parse_date_column(df, "enrollment_date", source=firsts))


def merge_in_ranges(spark: SparkSession, source: DataFrame, target: str, bounds: Sequence[int],
                    merge: Callable[[SparkSession, str, DataFrame, int], None],
                    order_by: str = "src_row") -> None:
    """Merge ``source`` into ``target`` as consecutive position ranges split at ``bounds``."""
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_by) >= lo)
        if hi is not None:
            cond = cond & (F.col(order_by) < hi)
        merge(spark, target, source.where(cond), i)
