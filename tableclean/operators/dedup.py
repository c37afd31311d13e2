"""Order-aware deduplication.

"First" always means lowest position in the source export (``order_by``,
``src_row`` by default), never whatever row a shuffle happens to deliver first.

Keep-first operators are written as ``row_number() == 1`` over a window
partitioned by the key.  Spark plans that filter as a group limit that runs
before the shuffle as well as after it, so each map task forwards at most one
row per key: a key holding a third of all rows costs no more than any other.
Operators that must keep every row (flags, survivor maps) use a pre-aggregated
``groupBy`` per key joined back on the key, never a window over a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_COL = "src_row"
WIDE_KEY = 3


def _order_cols(order_by) -> list[Column]:
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def data_columns(df: DataFrame, exclude: Sequence[str] = (ORDER_COL,)) -> list[str]:
    """Every column except the position column(s): what row equality compares."""
    return [c for c in df.columns if c not in set(exclude)]


def first_per_key(df: DataFrame, keys: Sequence, order_by=ORDER_COL) -> DataFrame:
    """Keep the first row per key; null keys are equal to each other.

    ``keys`` are column names or expressions; ``order_by`` is a column name,
    expression or list of them (ascending unless given as an expression).
    """
    part = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(*part).orderBy(*_order_cols(order_by))
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1)
              .drop("__rn"))


def dedup_rows(df: DataFrame, order_by: str = ORDER_COL,
               exclude: Sequence[str] = (ORDER_COL,)) -> DataFrame:
    """Drop rows equal to an earlier row in every column but the position column.

    Nulls are equal to nulls and text is compared verbatim.  The survivor of each
    class of equal rows is the one with the lowest ``order_by``.
    """
    return first_per_key(df, data_columns(df, exclude), order_by)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: str = ORDER_COL) -> DataFrame:
    """Keep the first row per single or composite key; null keys form one group."""
    return first_per_key(df, list(keys), order_by)


def dedup_non_null(df: DataFrame, key: str, order_by: str = ORDER_COL) -> DataFrame:
    """Keep the first row per non-null ``key``; every row with a null key stays.

    Null keys get their own position as an extra partition key, so they are
    spread across tasks instead of forming one large group.
    """
    spread = F.when(F.col(key).isNull(), F.col(order_by))
    return first_per_key(df, [F.col(key), spread], order_by)


def latest_per_key(df: DataFrame, keys: Sequence[str], by: str,
                   order_by: str = ORDER_COL) -> DataFrame:
    """The row with the highest ``by`` per key (nulls lowest), then lowest ``order_by``."""
    return first_per_key(df, list(keys), [F.col(by).desc_nulls_last(), F.col(order_by).asc()])


def distinct_positions(df: DataFrame, order_by: str = ORDER_COL) -> DataFrame:
    """One row per position value, for tables where rows sharing a position are copies."""
    return first_per_key(df, [order_by], order_by)


def first_position_per_key(df: DataFrame, keys: Sequence[str], order_by: str = ORDER_COL,
                           name: str = "first_src_row", count_name: str | None = None) -> DataFrame:
    """Per key (null equal to null), the lowest position and optionally the row count.

    A plain ``groupBy`` that Spark pre-aggregates on the map side, so hot keys
    are cheap.
    """
    aggs = [F.min(order_by).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def null_safe_join_cond(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        right_keys: Sequence[str] | None = None) -> Column:
    """Join condition on ``keys`` with null equal to null."""
    right_keys = list(right_keys or keys)
    cond = None
    for lk, rk in zip(keys, right_keys):
        term = left[lk].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return cond


def row_fingerprint(columns: Sequence[str]) -> Column:
    """A 128-bit hash of ``columns`` that is equal for equal values, null being equal to null only.

    Grouping and joining whole rows by it moves 16 bytes a row instead of all texts.
    """
    # The hash functions skip nulls, so where the nulls are is hashed too.
    values = [F.col(c) for c in columns]
    nulls = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return F.struct(F.xxhash64(nulls, *values).alias("h1"), F.xxhash64(F.lit(1), nulls, *values).alias("h2"))


def attach_first_position(df: DataFrame, keys: Sequence[str], order_by: str = ORDER_COL,
                          name: str = "first_src_row") -> DataFrame:
    """Append the lowest position of each row's key, keeping every row.

    The per-key minimum is pre-aggregated and joined back on the key with null
    equal to null; adaptive execution splits a hot key's partition on the large
    side of that join.  Keys of more than ``WIDE_KEY`` columns, such as whole rows,
    are grouped and joined by their fingerprint.
    """
    if len(keys) > WIDE_KEY:
        row, key = "__row", "__row_key"
        hashed = df.withColumn(row, row_fingerprint(keys))
        firsts = hashed.groupBy(F.col(row).alias(key)).agg(F.min(order_by).alias(name))
        return hashed.join(firsts, hashed[row] == firsts[key], "left").drop(row, key)
    firsts = first_position_per_key(df, keys, order_by, name)
    right_keys = [f"__k{i}" for i in range(len(keys))]
    renamed = firsts.select(*[F.col(k).alias(r) for k, r in zip(keys, right_keys)], name)
    cond = null_safe_join_cond(df, renamed, keys, right_keys)
    return df.join(renamed, cond, "left").drop(*right_keys)


def flag_duplicates(df: DataFrame, keys: Sequence[str] | None = None, order_by: str = ORDER_COL,
                    flag: str = "is_duplicate") -> DataFrame:
    """Mark every row after the first of its key (whole row when ``keys`` is None).

    Nothing is dropped.  Rows sharing the first position are not flagged.
    """
    keys = list(keys) if keys else data_columns(df, (order_by,))
    tmp = "__first_pos"
    return (attach_first_position(df, keys, order_by, tmp)
            .withColumn(flag, F.col(order_by) > F.col(tmp))
            .drop(tmp))
