"""Many-to-one enrichment joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_left(left: DataFrame, right: DataFrame, on: str, columns: Sequence[str]) -> DataFrame:
    """Left join that appends ``columns`` of ``right`` to ``left`` on ``on``.

    ``right`` must hold at most one row per key.  A null key matches a null key.
    The right side is not forced into a broadcast: its size follows the left
    side's key count, so Spark (and adaptive execution, which measures it) picks
    the join strategy.  Columns already present on the left are rejected rather
    than silently renamed.
    """
    clash = sorted(set(columns) & set(left.columns))
    if clash:
        raise ValueError(f"columns already present on the left side: {clash}")
    r = right.select(F.col(on).alias("__join_key"), *columns)
    joined = left.join(r, left[on].eqNullSafe(r["__join_key"]), "left")
    return joined.select(*[left[c] for c in left.columns], *[r[c] for c in columns])
