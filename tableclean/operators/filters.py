"""Row filters and value fills."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sentinel(column: str, values: Iterable) -> Column:
    """True where ``column`` equals one of ``values``; false (not null) for null.

    Compared numerically when possible, so a text column holding '99' matches
    99 and a non-numeric text never raises under ANSI mode.
    """
    num = F.col(column).try_cast("double")
    cond = F.lit(False)
    for v in values:
        cond = cond | num.eqNullSafe(F.lit(float(v)))
    return cond


def drop_sentinel(df: DataFrame, column: str, values: Sequence = (99,)) -> DataFrame:
    """Remove rows whose ``column`` is exactly one of ``values``; nulls stay."""
    return df.where(~is_sentinel(column, values))


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls of each named column with its value; other values stay.

    Unlike ``DataFrame.fillna`` this never skips a column whose type differs
    from the value's: the column is rendered as text first when needed.
    """
    out = {}
    for name, value in values.items():
        col = F.col(name)
        if isinstance(value, str) and dict(df.dtypes)[name] != "string":
            col = col.cast("string")
        out[name] = F.coalesce(col, F.lit(value))
    return df.withColumns(out)


def keep_present(df: DataFrame, cols: Sequence[str], select: Sequence[str] | None = None) -> DataFrame:
    """Keep rows where every one of ``cols`` is non-null, optionally projected to ``select``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    out = df.where(cond)
    return out.select(*select) if select else out
