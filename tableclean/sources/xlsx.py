"""XLSX survey workbooks decoded on the executors.

Spark has no XLSX source, so workbooks are read as binary rows (the stored
``survey_workbooks`` table, or ``binaryFile`` over an export folder) and each
workbook is decoded inside a ``mapInPandas`` task with the standard library's
zip and XML readers.  Work is parallel across workbooks; no workbook passes
through the driver.

Layout handled: the first sheet listed in the workbook; row 1 a title, row 2
the header, data from row 3.  Cells may be shared strings, inline strings,
numbers, dates, Booleans, cached formula results or errors (null); absent
cells are null.  Whole numbers are rendered without a trailing '.0', dates as
'yyyy-MM-dd HH:mm:ss[.SSS]'.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableclean.sources.csv import NULL_TOKENS

# The decoder runs inside Python tasks; shipping this module with the task
# means executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

SURVEY_REQUIRED = ("fellow_id", "week", "phone_number", "email")
SURVEY_COLUMNS = ("fellow_id", "week", "phone_number", "email", "submitted_at", "rating")
SURVEY_LONG_COLUMNS = ("week", "rating")

# Types of the survey's columns in workbooks that keep dates, Booleans and numbers as such; others are text.
SURVEY_TYPES = {"week": "bigint", "rating": "bigint", "submitted_at": "timestamp", "consent": "boolean",
                "hours": "double", "next_session": "date"}
NATIVE_COLUMNS = ("fellow_id", "week", "phone_number", "email", "submitted_at", "rating", "reflection",
                  "consent", "hours", "next_session")

HEADER_ROW = 2

_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")

# Number formats built into spreadsheet programs that show a date or a time.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a number format that are shown as they are or only set its look: quoted text, escaped,
# padding and fill characters, colours and locales (but not elapsed hours, minutes or seconds).
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    """Concatenated text of an <si> or <is> element (plain or rich-text runs)."""
    return "".join(t.text or "" for t in elem.iter(f"{NS_MAIN}t"))


def _number_text(raw: str) -> str:
    try:
        d = Decimal(raw)
    except InvalidOperation:
        return raw
    if d == d.to_integral_value():
        return str(int(d))
    return format(d.normalize(), "f")


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = next(wb.iter(f"{NS_MAIN}sheet"))
    rid = sheet.get(f"{NS_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{NS_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet has no relationship target")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{NS_MAIN}si")]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Cell styles whose number format is a date or time format."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter(f"{NS_MAIN}numFmt")}
    styles = root.find(f"{NS_MAIN}cellXfs")
    dates = set()
    for i, style in enumerate(styles if styles is not None else ()):
        fmt = int(style.get("numFmtId", "0"))
        shown = _FORMAT_LITERALS.sub("", custom[fmt]) if fmt in custom else ""
        if re.search("[ymdhs]", shown.split(";")[0], re.IGNORECASE) or (fmt not in custom and fmt in _DATE_FORMAT_IDS):
            dates.add(i)
    return dates


def _date_text(raw: str) -> str | None:
    """A day number of the 1900 date system as date and time, rounded to the millisecond."""
    try:
        days = Decimal(raw)
        # Day 60 is 29 February 1900, which never was; earlier days count from one day later.
        start = dt.datetime(1899, 12, 30) if days >= 60 else dt.datetime(1899, 12, 31)
        moment = start + dt.timedelta(milliseconds=int((days * 86_400_000).to_integral_value()))
    except (InvalidOperation, OverflowError, ValueError):
        return None
    return moment.isoformat(sep=" ", timespec="milliseconds" if moment.microsecond else "seconds")


def iter_sheet_rows(content: bytes, max_row: int | None = None) -> Iterator[tuple[int, dict[int, tuple]]]:
    """Yield (1-based row number, {column index: (kind, text)}) for the first sheet's rows with cells.

    Kinds are 'text', 'number', 'date', 'boolean' and 'error'.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(z)
    dates = _date_styles(z)
    with z.open(_first_sheet_path(z)) as fh:
        next_row = 1
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag != f"{NS_MAIN}row":
                continue
            r = elem.get("r")
            row_no = int(r) if r else next_row
            next_row = row_no + 1
            if max_row is not None and row_no > max_row:
                break
            cells: dict[int, tuple] = {}
            next_col = 0
            for c in elem.iter(f"{NS_MAIN}c"):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = _column_index(m.group(1)) if m else next_col
                next_col = col + 1
                kind = c.get("t", "n")
                v = c.find(f"{NS_MAIN}v")
                if kind == "inlineStr":
                    is_ = c.find(f"{NS_MAIN}is")
                    if is_ is None:
                        continue
                    cells[col] = ("text", _text_of(is_))
                elif v is None or v.text is None:
                    continue
                elif kind == "s":
                    cells[col] = ("text", shared[int(v.text)])
                elif kind in ("str", "d"):
                    cells[col] = ("text", v.text)
                elif kind == "b":
                    cells[col] = ("boolean", "TRUE" if v.text.strip() == "1" else "FALSE")
                elif kind == "e":
                    cells[col] = ("error", None)
                elif int(c.get("s", "0")) in dates:
                    cells[col] = ("date", _date_text(v.text))
                else:
                    cells[col] = ("number", _number_text(v.text))
            elem.clear()
            if cells:
                yield row_no, cells


def _header(cells: dict[int, tuple]) -> dict[str, int]:
    """Column index of each header name, the first one if a name repeats."""
    names: dict[str, int] = {}
    for k in sorted(cells):
        if cells[k][1] is not None:
            names.setdefault(cells[k][1], k)
    return names


def read_header(content: bytes) -> dict[str, int]:
    """Header names of the first sheet with their column indexes."""
    for row_no, cells in iter_sheet_rows(content, max_row=HEADER_ROW):
        if row_no == HEADER_ROW:
            return _header(cells)
    return {}


CELLS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("sheet_row", T.LongType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
    T.StructField("kinds", T.MapType(T.StringType(), T.StringType()))])


def workbook_cells(binary: DataFrame, required: Sequence[str] = SURVEY_REQUIRED) -> DataFrame:
    """Decode binary workbook rows (``path``, ``content``): ``cells`` and their ``kinds`` by header name.

    Row 2 of each workbook stands for its header (``cells`` holds the column indexes) and comes even
    where there is none.  Data rows follow only where the header has every ``required`` column.
    Workbook contents reach the decoder in Arrow batches; bound them with
    ``spark.sql.execution.arrow.maxBytesPerBatch`` (set by ``get_session``).
    """
    required = set(required)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                content = bytes(content)
                header = read_header(content)
                out = [(path, HEADER_ROW, {name: str(k) for name, k in header.items()}, {})]
                if required <= header.keys():
                    for row_no, cells in iter_sheet_rows(content):
                        if row_no > HEADER_ROW:
                            named = {name: cells[k] for name, k in header.items() if k in cells}
                            out.append((path, row_no, {n: text for n, (_, text) in named.items()},
                                        {n: kind for n, (kind, _) in named.items()}))
                yield pd.DataFrame(out, columns=CELLS_SCHEMA.fieldNames())

    return binary.select("path", "content").mapInPandas(decode, CELLS_SCHEMA)


def read_workbooks(binary: DataFrame, columns: Sequence[str] = SURVEY_COLUMNS,
                   required: Sequence[str] = SURVEY_REQUIRED,
                   long_columns: Sequence[str] = SURVEY_LONG_COLUMNS) -> DataFrame:
    """One row per data row: ``path``, ``sheet_row`` and ``columns`` as text.

    ``long_columns`` become bigint (null when not a whole number).  Workbooks
    whose header lacks a ``required`` column give no rows.
    """
    cells = workbook_cells(binary, required).where(F.col("sheet_row") > HEADER_ROW)
    return cells.select("path", "sheet_row", *[
        (F.col("cells")[c].try_cast("bigint") if c in long_columns else F.col("cells")[c]).alias(c)
        for c in columns])


def submission_time(text: Column, kind: Column) -> Column:
    """Time of a date cell, or of text of the exact form 'yyyy-MM-dd HH:mm:ss', in UTC; all else is null."""
    exact = (kind == "text") & text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when((kind == "date") | exact, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def typed_columns(columns: Sequence[str], types: Mapping[str, str] = SURVEY_TYPES) -> list[Column]:
    """``columns`` of decoded cells by ``types``: dates from date cells, Booleans from Boolean cells.

    Other columns are text, null where the text is a missing-value token.
    """
    out = []
    for name in columns:
        text, kind, to = F.col("cells")[name], F.col("kinds")[name], types.get(name)
        if to == "timestamp":
            value = submission_time(text, kind)
        elif to == "date":
            value = F.when(kind == "date", F.substring(text, 1, 10).try_cast("date"))
        elif to == "boolean":
            value = F.when(kind == "boolean", text == "TRUE")
        elif to == "double":
            value = F.when(kind == "number", text.try_cast("double"))
        elif to:
            value = text.try_cast(to)
        else:
            value = F.when(~text.isin(list(NULL_TOKENS)), text)
        out.append(value.alias(name))
    return out


def read_typed_workbooks(binary: DataFrame, columns: Sequence[str] = NATIVE_COLUMNS) -> DataFrame:
    """One row per data row of each accepted workbook: ``path``, ``sheet_row`` and typed ``columns``."""
    return (workbook_cells(binary).where(F.col("sheet_row") > HEADER_ROW)
            .select("path", "sheet_row", *typed_columns(columns)))


def workbook_headers(binary: DataFrame, required: Sequence[str] = SURVEY_REQUIRED) -> DataFrame:
    """Per workbook: required header names it lacks, extra header names, and acceptance."""
    schema = T.StructType([T.StructField("path", T.StringType()),
                           T.StructField("header", T.ArrayType(T.StringType()))])

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"path": pdf["path"],
                                "header": [list(read_header(bytes(c))) for c in pdf["content"]]})

    h = binary.select("path", "content").mapInPandas(headers, schema)
    return check_headers(h, required)


def check_headers(headers: DataFrame, required: Sequence[str] = SURVEY_REQUIRED) -> DataFrame:
    """Per workbook (``path``, ``header`` names): missing and extra names, and acceptance."""
    req = F.array(*[F.lit(r) for r in required])
    return headers.select(
        "path",
        F.array_sort(F.array_except(req, F.col("header"))).alias("missing_columns"),
        F.array_sort(F.array_except(F.col("header"), req)).alias("extra_columns"),
    ).withColumn("accepted", F.size("missing_columns") == 0)


def binary_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbook files under ``folder`` as binary rows (path, modificationTime, length, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder))
