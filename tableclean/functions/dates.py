"""Date parsing with one format for the whole column.

A column of dates typed by hand is parsed with a single format, chosen from the
value with the lowest row position, so that ``03/04/2024`` means the same day
in every row.  Values that do not match that format completely, or that name an
impossible day, become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate formats, tried in this order: ISO year-month-day, then month-first,
# then day-first.  Single-letter fields accept one or two digits.
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "d/M/yyyy")

# The complete shape each format accepts: four-digit year, one- or two-digit
# month and day, nothing before or after.
DATE_SHAPES = {
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}


def try_parse_date(c, fmt: str) -> Column:
    """The date ``c`` names in format ``fmt``, or null when it does not match completely."""
    value = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_date(value, fmt)
    shape = DATE_SHAPES.get(fmt)
    return F.when(value.rlike(shape), parsed) if shape else parsed


def format_choice(source: DataFrame, column: str, order_by: str = "src_row",
                  formats=DATE_FORMATS) -> Column:
    """1-based position in ``formats`` of the first format that parses the first non-null value.

    The first value is the non-null one with the lowest ``order_by`` in
    ``source``.  ``len(formats) + 1`` means no format parses it.  The choice is
    one global aggregate that Spark runs once as a scalar subquery.
    """
    first = F.col("first_value")
    k = F.lit(len(formats) + 1)
    for i in reversed(range(len(formats))):
        k = F.when(try_parse_date(first, formats[i]).isNotNull(), F.lit(i + 1)).otherwise(k)
    return (source.where(F.col(column).isNotNull())
            .agg(F.min_by(F.col(column), F.col(order_by)).alias("first_value"))
            .select(k.alias("choice")).scalar())


def parse_date_column(df: DataFrame, column: str, order_by: str = "src_row",
                      formats=DATE_FORMATS, explicit: bool = False,
                      source: DataFrame | None = None) -> Column:
    """Parsed date for ``column`` with a format fixed for the whole column.

    With ``explicit=False`` the format is the first of ``formats`` that parses
    the first non-null value (by ``order_by``) of ``source`` (default ``df``);
    when none does, each value is tried against every format in order.  With
    ``explicit=True`` every value is tried against ``formats`` in order.
    """
    attempts = [try_parse_date(column, f) for f in formats]
    fallback = F.coalesce(*attempts)
    if explicit:
        return fallback
    choice = format_choice(source if source is not None else df, column, order_by, formats)
    return F.element_at(F.array(*attempts, fallback), choice)


def parse_dates(df: DataFrame, column: str, formats=None, order_by: str = "src_row",
                source: DataFrame | None = None) -> DataFrame:
    """``df`` with ``column`` replaced by its parsed date.

    Without ``formats`` the column's single format is chosen from the first
    non-null value (see ``parse_date_column``); with ``formats`` every value is
    tried against them in order.  Failures become null and the row stays.
    """
    if formats is None:
        parsed = parse_date_column(df, column, order_by=order_by, source=source)
    else:
        parsed = parse_date_column(df, column, order_by=order_by, formats=tuple(formats), explicit=True)
    return df.withColumn(column, parsed)


# Notations of hand-typed dates where each value is read by itself: year first, or day first with slashes.
DATED_FORMATS = ("yyyy-M-d", "d/M/yyyy")
_TIME = r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def parse_dated(column: str, formats=DATED_FORMATS) -> Column:
    """The day that each value names in any of ``formats``, alone or followed by a space and a time of day.

    The time is ignored but must be a real one (HH:mm:ss). Values in any other form are null.
    """
    day = F.regexp_replace(F.col(column), _TIME, "")
    return F.coalesce(*[try_parse_date(day, f) for f in formats])
