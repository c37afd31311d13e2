"""Helpers for steps between shuffles: stored intermediate tables, and batches that hold groups whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tableclean.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to the shared folder and read again.

    A checkpoint keeps the size estimate of its plan, which grows with every join of a loop until planning
    itself takes minutes. A written table has its real size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, sorted by ``keys``, in frames that hold each group whole."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        begins = int(np.argmax((batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()))
        if waiting and (begins or not (waiting[-1][keys].iloc[-1] == batch[keys].iloc[0]).all()):
            yield pd.concat([*waiting, batch.iloc[:begins]])
            waiting = []
        elif begins:
            yield batch.iloc[:begins]
        waiting.append(batch.iloc[begins:])
    if waiting:
        yield pd.concat(waiting)


def group_starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Where each group of ``rows`` begins, and the end of the last."""
    return np.append(np.flatnonzero((rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()), len(rows))
