"""Mixing sources to target weights: rake token counts to target shares, then repeat or sample documents.

Targets name the share of tokens that each source, language and topic should have in the training
mix. Documents are counted into cells, one per combination of the named values. Iterative
proportional fitting scales the cells' token weights to one set of shares after the other until all
hold at once. The ratio of fitted to present weight is a cell's rate: how many copies of each of its
documents the mix holds. Rates are scaled so that the smallest is 1. Every document is then in the mix,
and those of scarce cells are repeated. Only where that would take more than ``most`` times the tokens
of the documents is the mix held to this size, and cells that exceed their share by far are sampled.

Only cells take part in the fitting. Their number is the product of the targets' lengths, however
many documents or different values there are, so they are fitted in the driver's memory and their rates
are broadcast. All steps over documents are built-in column expressions.

Odd input: values without a target, nulls included, belong to ``OTHER``; where ``OTHER`` has no
target, it keeps its present share of the tokens. Only a target of 0 leaves documents out. Shares of values that no document has are spread over the
others in proportion. Null and empty texts count 0 tokens and share their cell's rate. The
draw depends on the doc_id alone (on the text where it is null), so repeated rows get equally many
copies and a rerun draws the same mix. Other columns pass through.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tableclean.session import shared_dir

OTHER = "(other)"
Targets = Mapping[str, Mapping[str, float]]

# Weights sum to 1; a sweep that moves none of them by this much has come to rest.
UNCHANGED = 1e-12

# Words that mark a document's topic; the first topic that fits counts.
TOPICS = (("software", ("icense", "password", "token", "api_key")), ("contact", ("@", "http://", "https://")))


def add_topic(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``topic`` read from marker words anywhere in the text."""
    topic = F.lit(OTHER)
    for name, markers in reversed(TOPICS):
        found = F.lit(False)
        for marker in markers:
            found = found | F.col("text").contains(marker)
        topic = F.when(found, name).otherwise(topic)
    return docs.withColumn("topic", topic)


def _cell(name: str, shares: Mapping[str, float]) -> Column:
    value = F.col(name).cast("string")
    return F.when(value.isin([v for v in shares if v != OTHER]), value).otherwise(OTHER).alias(f"_{name}")


def rake(cells: DataFrame, targets: Targets, tolerance: float = 1e-6) -> DataFrame:
    """Fit ``weight`` of ``cells`` (columns _name for each target, tokens) to all target shares.

    Sweeps over the targets until every share is met within ``tolerance``. Where targets contradict
    each other, it ends when the weights no longer change, with a warning that names the shares that
    are off. Cells without tokens keep weight 0.
    """
    rows = cells.collect()
    weight = np.array([row["tokens"] for row in rows], dtype=float)
    weight /= weight.sum() or 1.0
    sides = []
    for name, shares in targets.items():
        values = sorted({row[f"_{name}"] for row in rows})
        place = {value: i for i, value in enumerate(values)}
        at = np.array([place[row[f"_{name}"]] for row in rows], dtype=int)
        has = np.bincount(at, weight, len(values))
        wanted = np.array([shares.get(value, 0.0) for value in values]) * (has > 0)
        wanted /= wanted.sum() or 1.0
        if OTHER in place and OTHER not in shares:
            present = has[place[OTHER]]
            wanted *= 1 - present
            wanted[place[OTHER]] = present
        sides.append((name, values, at, wanted / (wanted.sum() or 1.0)))
    while True:
        before = weight
        for _, values, at, wanted in sides:
            has = np.bincount(at, weight, len(values))
            weight = weight * np.divide(wanted, has, out=np.zeros(len(values)), where=has > 0)[at]
        off = [(name, value, got, share) for name, values, at, wanted in sides
               for value, got, share in zip(values, np.bincount(at, weight, len(values)), wanted, strict=True)
               if abs(got - share) >= tolerance]
        if off and np.abs(weight - before).max() < UNCHANGED:
            said = ", ".join(f"{name} {value}: {got:.4f} instead of {share:.4f}" for name, value, got, share in off)
            warnings.warn(f"the documents cannot meet all target shares at once; off are {said}", stacklevel=2)
            off = []
        if not off:
            fitted = [(*row, float(w)) for row, w in zip(rows, weight, strict=True)]
            return cells.sparkSession.createDataFrame(fitted, StructType([*cells.schema, StructField("weight", DoubleType())]))


def sample_to_mix(docs: DataFrame, targets: Targets, seed: int = 1, most: float = 4.0) -> DataFrame:
    """``docs`` with n_tokens, rate and copies; each row taken ``copies`` times gives the target mix.

    ``rate`` is the expected number of copies. The mix has at most ``most`` times the tokens of ``docs``.
    """
    shared_dir(docs.sparkSession)
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    counted = docs.drop("n_tokens", "rate", "copies").withColumn("n_tokens", tokens)
    keys = [f"_{name}" for name in targets]
    placed = counted.select("*", *[_cell(name, shares) for name, shares in targets.items()])
    cells = placed.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens"))
    everything = Window.partitionBy()
    ratio = F.when((F.col("tokens") > 0) & (F.col("weight") > 0), F.col("weight") / F.col("tokens"))
    rates = (rake(cells, targets).withColumn("_ratio", ratio)
             .withColumn("_unit", F.greatest(F.min("_ratio").over(everything),
                                             F.sum("weight").over(everything) / F.sum("tokens").over(everything) / most))
             .select(*keys, F.coalesce(F.col("_ratio") / F.col("_unit"), F.lit(0.0)).alias("rate")))
    draw = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), "text"))
    uniform = F.pmod(draw, F.lit(1 << 52)) / float(1 << 52)
    whole = F.floor("rate")
    return (placed.join(F.broadcast(rates), keys, "left").drop(*keys)
            .withColumn("copies", whole + (uniform < F.col("rate") - whole).cast("long")))
