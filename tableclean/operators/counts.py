"""Generic counting operators for audits: stage sizes, duplicate surplus, rule violations, conversion yield.

Each returns a small DataFrame computed by Spark; none collects table rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per named stage: one row (stage, row_count) per entry, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_surplus(df: DataFrame, keys: Sequence[str] | None = None, null_keys: bool = True) -> DataFrame:
    """Rows minus distinct values of ``keys`` (all columns when None), as one row ``surplus``.

    Nulls are equal to nulls; with ``null_keys=False`` rows with any null key
    are left out.  The per-key counts are combined on the map side, so a hot key
    costs one partial count per task.
    """
    keys = list(keys) if keys else list(df.columns)
    src = df
    if not null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    per_key = src.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("surplus"))


def defect_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """How many rows meet each rule's predicate: rows (rule, n), all rules in one pass."""
    wide = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).cast("bigint").alias(name)
                    for name, pred in rules.items()])
    return wide.unpivot([], list(rules), "rule", "n")


def conversion_yield(df: DataFrame, before: str, after: str) -> DataFrame:
    """Values present in ``before``, converted in ``after``, lost, and the converted share."""
    counts = df.agg(F.count(before).alias("present"), F.count(after).alias("standardised"))
    return counts.select("present", "standardised", (F.col("present") - F.col("standardised")).alias("lost"),
                         F.when(F.col("present") > 0, F.col("standardised") / F.col("present"))
                         .alias("yield_ratio"))
