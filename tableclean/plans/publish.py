"""Publishing runs: readers always find the four cleaned tables of one finished run.

Each run writes its tables into a folder of its own. Only when all of them are there is the run entered in
the list of published ones, by writing a single file. Readers look up the latest entry first and open all
tables in that run's folder, so they never see tables of two runs, nor of one that stopped midway. A
stopped run is repaired by running it again under the same number.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tableclean.plans.run import OUTPUT_TABLES, RunResult, run_cleaning
from tableclean.session import join_path
from tableclean.sources.csv import is_missing_path

ENTRIES = "published"


def run_and_publish(spark: SparkSession, inputs: Mapping[str, str], root: str, run: int, **options) -> RunResult:
    """Run the cleaning as number ``run`` under ``root`` and, once it has finished, show its tables to readers.

    ``options`` are those of ``run_cleaning``. A higher number is a later run.
    """
    folder = f"run_{run}"
    result = run_cleaning(spark, inputs, join_path(root, folder), output_format="parquet", **options)
    entry = spark.createDataFrame([(run, folder)], "run bigint, folder string")
    entry.coalesce(1).write.mode("overwrite").json(join_path(root, ENTRIES, f"entry={run}"))
    return result


def latest_run(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the last published run, or None before the first."""
    try:
        entries = spark.read.schema("run bigint, folder string").json(join_path(root, ENTRIES))
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return None
    last = entries.orderBy(F.desc("run")).first()
    return (last["run"], join_path(root, last["folder"])) if last else None


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The cleaned tables of the last published run, by input key, each with its ``run``."""
    found = latest_run(spark, root)
    if found is None:
        raise FileNotFoundError(f"no run has been published in {root}")
    run, folder = found
    return {key: spark.read.parquet(join_path(folder, table)).withColumn("run", F.lit(run).cast("bigint"))
            for key, table in OUTPUT_TABLES.items()}
