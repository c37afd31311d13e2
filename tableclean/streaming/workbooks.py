"""Survey workbooks picked up as they land in an export folder, each loaded once.

The binary-file stream source remembers, in the query checkpoint, which files
it has handed out, so a restart neither reloads nor skips files.  Each
micro-batch decodes its workbooks on the executors and writes their rows and
any rejections as the partition of its batch id; rows of a path already
loaded by an earlier batch are skipped, so a file landing again under the same
path is not loaded twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tableclean.session import join_path
from tableclean.sources import xlsx
from tableclean.sources.csv import is_missing_path
from tableclean.streaming.survey import ANY_AGE

BATCH_COL = "batch_id"

# Columns of Spark's binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class WorkbookBatchWriter:
    """``foreachBatch`` function writing decoded rows and rejections under ``out_dir``.

    With ``relative_to`` set, file paths are recorded relative to that folder.
    """

    def __init__(self, out_dir: str, relative_to: str | None = None):
        self.rows_dir = join_path(out_dir, "rows")
        self.rejected_dir = join_path(out_dir, "rejected")
        self.relative_to = relative_to

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = F.col("path")
        if self.relative_to:
            prefix = re.escape(self.relative_to.rstrip("/")) + "/"
            path = F.regexp_replace(path, "^.*?" + prefix, "")
        files = batch.select(path.alias("path"), "content")
        try:
            loaded = (spark.read.parquet(self.rows_dir).where(F.col(BATCH_COL) < batch_id)
                      .select("path").distinct())
            files = files.join(loaded, "path", "left_anti")
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
        files = files.persist()
        xlsx.read_workbooks(files).write.mode("overwrite").parquet(
            join_path(self.rows_dir, f"{BATCH_COL}={batch_id}"))
        (xlsx.workbook_headers(files).where(~F.col("accepted")).select("path", "missing_columns")
         .write.mode("overwrite").parquet(join_path(self.rejected_dir, f"{BATCH_COL}={batch_id}")))
        files.unpersist()


def start_workbook_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_trigger: int = 1, available_now: bool = True,
                          relative_paths: bool = True, stored: bool = False) -> StreamingQuery:
    """Start picking up ``*.xlsx`` files under ``landing_dir`` (oldest first).

    With ``stored``, the folder holds parquet files of workbooks (``path``, ``content``) instead.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", ANY_AGE)
    if stored:
        stream = reader.schema("path string, content binary").parquet(landing_dir)
    else:
        stream = (reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.xlsx")
                  .option("recursiveFileLookup", "true").load(landing_dir))
    writer = WorkbookBatchWriter(out_dir, relative_to=landing_dir if relative_paths and not stored else None)
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of every workbook loaded so far (empty, with the row schema, before the first file)."""
    try:
        return spark.read.parquet(join_path(out_dir, "rows")).drop(BATCH_COL)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return xlsx.read_workbooks(spark.createDataFrame([], "path string, content binary"))


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(join_path(out_dir, "rejected")).drop(BATCH_COL)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], "path string, missing_columns array<string>")
