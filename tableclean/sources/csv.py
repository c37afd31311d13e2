"""Headed CSV exports in and out, with spreadsheet-style missing values.

Reading keeps every field as text first, so leading zeros, outer spaces and
quotes survive; then the usual spreadsheet missing-value tokens become null
and only the columns named in ``types`` are cast.  Writing orders rows by
their source position and quotes the way spreadsheet tools expect (quotes
doubled, nothing trimmed).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Field values read as missing, as spreadsheet exports and pandas write them.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
               "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")


class MissingInput(FileNotFoundError):
    """An input path that names no file."""


def is_missing_path(err: AnalysisException) -> bool:
    """Whether a read failed because the path doesn't exist."""
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def _reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("escape", '"').option("multiLine", multiline)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def csv_columns(spark: SparkSession, path: str, label: str | None = None) -> list[str]:
    """Header names of a CSV; a missing path raises ``MissingInput`` naming ``label``."""
    try:
        return _reader(spark, True).csv(path).columns
    except AnalysisException as err:
        if is_missing_path(err):
            raise MissingInput(f"{label or 'input'} file not found: {path}") from err
        raise


def has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some quoted field holds a line break: only then has a line an odd number of quotes."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, types: Mapping[str, str] | None = None,
             multiline: bool | None = None, position_col: str | None = None,
             label: str | None = None) -> DataFrame:
    """Read a headed CSV (a file, folder or glob) as text, null the missing tokens, cast ``types``.

    Rows shorter than the header end in nulls; a row with more fields than the
    header fails the read.  Quoted line breaks need ``multiline``, which reads
    each file in one task; by default one pass over the text finds out, so
    files without them are split.  ``position_col`` appends a sortable source
    position (file, block, row) for exports without their own.  A missing path
    raises ``MissingInput`` naming ``label``.
    """
    columns = csv_columns(spark, path, label)
    if multiline is None:
        multiline = has_quoted_breaks(spark, path)
    odd = "_odd_row"
    df = (_reader(spark, multiline).option("mode", "PERMISSIVE").option("columnPruning", False)
          .option("columnNameOfCorruptRecord", odd)
          .schema(T.StructType([T.StructField(c, T.StringType()) for c in [*columns, odd]])).csv(path))
    # Spark sets aside the text of rows whose length is not the header's; read with one more
    # column, only the too long ones have a value in it.
    fields = F.from_csv(F.col(odd), ", ".join(f"c{i} string" for i in range(len(columns) + 1)),
                        {"escape": '"', "multiLine": "true"})
    too_long = F.concat(F.lit("CSV row with more fields than the header, starting with: "),
                        F.coalesce(F.col(f"`{columns[0]}`"), F.lit("")))
    df = df.where(F.when(F.col(odd).isNull() | fields[f"c{len(columns)}"].isNull(), True)
                  .otherwise(F.raise_error(too_long).cast("boolean")))
    tokens = list(NULL_TOKENS)
    out = df.withColumns({c: F.when(~F.col(c).isin(tokens), F.col(c)) for c in columns}).drop(odd)
    if types:
        out = out.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in out.columns})
    if position_col:
        out = out.withColumn(position_col, F.struct(
            F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
            F.monotonically_increasing_id().alias("row")))
    return out


def write_csv(df: DataFrame, path: str, order_by: str | None = "src_row", single_file: bool = False,
              drop: tuple[str, ...] = ()) -> None:
    """Write ``df`` as headed CSV in ``order_by`` order, replacing earlier output.

    Values are written verbatim: quotes are doubled, outer spaces kept, nulls
    are empty fields and empty strings are a quoted empty field.  Timestamps
    are written as ISO text.  With ``single_file`` the rows go to one part file
    (for small tables); otherwise part files follow the order of ``order_by``.
    """
    out = df
    if order_by:
        out = out.repartition(1).sortWithinPartitions(order_by) if single_file else out.orderBy(order_by)
    elif single_file:
        out = out.coalesce(1)
    if drop:
        out = out.drop(*drop)
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
        .option("quoteAll", False).option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path))
