"""Survey responses cleaned continuously as export files land.

``start_survey_cleaning`` reads new parquet files of raw responses as a
stream and hands each micro-batch to ``SurveyBatchWriter``.  The writer keeps
the first response per (fellow_id, week) within the batch, drops keys kept by
earlier batches, and appends the rest to the cleaned table as the partition
``batch_id=<id>``; it also writes the batch's quality counters and its
contact upserts (best valid response per fellow in the batch).  Every write replaces exactly
the partitions of its own batch id, so when a batch is replayed after a stop
its outputs are rewritten, not duplicated: with the query's checkpoint this
gives exactly-once results.

Exports arrive in ascending position order (each new one holds later rows), so
the first row kept for a key is the one with the lowest position; a row
arriving later never replaces it, however old its ``submitted_at``.  By default each
file is an export of its own.  Where an export consists of several files, in any order,
set ``files_per_trigger`` to ``ALL_FILES``: all files that are new form one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tableclean.functions.phone import standardize_phone
from tableclean.functions.text import utc_date
from tableclean.operators.dedup import first_per_key, latest_per_key
from tableclean.session import join_path
from tableclean.sources.csv import is_missing_path

KEYS = ("fellow_id", "week")
BATCH_COL = "batch_id"
# A file may land long after newer ones; Spark skips files older than this, measured from the newest seen.
ANY_AGE = "36500d"
ALL_FILES = 1_000_000


def _read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    try:
        return spark.read.parquet(path).where(F.col(BATCH_COL) < batch_id)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return None


class SurveyBatchWriter:
    """``foreachBatch`` function writing kept rows, counters and contact snapshots under ``out_dir``."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir
        self.kept_dir = join_path(out_dir, "kept")
        self.counters_dir = join_path(out_dir, "counters")
        self.contacts_dir = join_path(out_dir, "contacts")

    def _part(self, base: str, batch_id: int) -> str:
        return join_path(base, f"{BATCH_COL}={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        incoming = first_per_key(batch, list(KEYS)).withColumn("phone_std", standardize_phone("phone_number"))
        earlier = _read_before(spark, self.kept_dir, batch_id)
        if earlier is not None:
            seen = earlier.select(*[F.col(k).alias(f"__s_{k}") for k in KEYS]).distinct()
            cond = None
            for k in KEYS:
                term = incoming[k].eqNullSafe(seen[f"__s_{k}"])
                cond = term if cond is None else cond & term
            incoming = incoming.join(seen, cond, "left_anti")
        kept = incoming.persist()
        kept.write.mode("overwrite").parquet(self._part(self.kept_dir, batch_id))

        rows_in = batch.count()
        counts = kept.agg(F.lit(rows_in).cast("bigint").alias("rows_in"), F.count(F.lit(1)).alias("kept"),
                          F.count("phone_number").alias("phones_present"),
                          F.count("phone_std").alias("phones_standardised"))
        counts.write.mode("overwrite").parquet(self._part(self.counters_dir, batch_id))

        # Contact upserts: the batch's best valid response per fellow.  The
        # latest contact is order-independent (highest week, then lowest
        # position), so readers resolve it over all batches' upserts and a
        # batch never rewrites earlier ones.
        candidates = kept.where(F.col("phone_std").isNotNull()).select("fellow_id", "week", "phone_std", "email",
                                                                        "src_row")
        latest_per_key(candidates, ["fellow_id"], by="week").write.mode("overwrite").parquet(
            self._part(self.contacts_dir, batch_id))
        kept.unpersist()
        batch.unpersist()


def survey_source(spark: SparkSession, source_dir: str, schema: StructType,
                  files_per_trigger: int = 1) -> DataFrame:
    """Raw survey files in ``source_dir`` as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("maxFileAge", ANY_AGE).parquet(source_dir))


def start_survey_cleaning(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          schema: StructType, files_per_trigger: int = 1, available_now: bool = True,
                          writer: SurveyBatchWriter | None = None) -> StreamingQuery:
    """Start the continuous survey cleaning; progress is kept in ``checkpoint_dir``."""
    writer = writer or SurveyBatchWriter(out_dir)
    stream = survey_source(spark, source_dir, schema, files_per_trigger)
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_kept(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned survey built so far."""
    return spark.read.parquet(join_path(out_dir, "kept")).drop(BATCH_COL)


def read_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running quality counters over every batch so far, as one row."""
    c = spark.read.parquet(join_path(out_dir, "counters"))
    s = c.agg(*[F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(x)
                for x in ("rows_in", "kept", "phones_present", "phones_standardised")])
    return s.select("rows_in", (F.col("rows_in") - F.col("kept")).alias("fellow_week_repeats"), "kept",
                    "phones_present", "phones_standardised")


def read_contacts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each fellow's latest valid contact over every batch's upserts."""
    upserts = spark.read.parquet(join_path(out_dir, "contacts")).drop(BATCH_COL)
    return latest_per_key(upserts, ["fellow_id"], by="week")


class _ReplaceTable:
    """``foreachBatch`` sink replacing a small result table with each trigger's complete result."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.path)


def start_daily_submissions(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                            schema: StructType, files_per_trigger: int = ALL_FILES,
                            available_now: bool = True) -> list[StreamingQuery]:
    """Per UTC day of submission: distinct submissions and distinct fellows, kept up to date.

    Two stateful streaming queries deduplicate (day, position) and (day, fellow)
    in the state store and count per day; no watermark is set, so a row counts
    however late it arrives.  The order of files doesn't matter either, so a trigger
    takes all new ones, and replaces a small per-day table.
    """
    queries = []
    stream = survey_source(spark, source_dir, schema, files_per_trigger).withColumn(
        "day", utc_date("submitted_at"))
    subs = stream.select("day", "src_row").dropDuplicates(["day", "src_row"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("submissions"))
    fellows = (stream.where(F.col("fellow_id").isNotNull()).select("day", "fellow_id")
               .dropDuplicates(["day", "fellow_id"]).groupBy("day").agg(F.count(F.lit(1)).alias("fellows")))
    for name, df in (("submissions", subs), ("fellows", fellows)):
        w = (df.writeStream.outputMode("complete").foreachBatch(_ReplaceTable(join_path(out_dir, name)))
             .option("checkpointLocation", join_path(checkpoint_dir, name)))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries


def read_daily_submissions(spark: SparkSession, out_dir: str) -> DataFrame:
    subs = spark.read.parquet(join_path(out_dir, "submissions"))
    fellows = spark.read.parquet(join_path(out_dir, "fellows"))
    return (subs.join(fellows, "day", "left")
            .select("day", "submissions", F.coalesce("fellows", F.lit(0)).cast("bigint").alias("fellows")))
