"""Spelling variants: words of a corpus that are one edit away from a much more frequent word.

Words are maximal runs of letters, A-Z lower-cased, with at least ``MIN_LETTERS`` code points and
``MIN_COUNT`` occurrences in all documents. Two words are near if one inserted, deleted or replaced
code point turns one into the other. A word's form is its most frequent near word (ties: the smallest in
code-point order), if that is at least ``RATIO`` times as frequent; its root is where the forms lead.

Near words are found by dense comparison of padded code-point matrices: with the longer word m long, a
pair is near exactly if its common prefix and common suffix add up to m - 1 or more. One of the two is
then at least m // 2 long, so only words that share such a half are laid into the same tile. Half a
word may be shared by any number of words: such a group is cut into blocks, and every pair of blocks is a
tile of its own. A tile reports one row per word, never its pairs.

Odd input: null and empty texts hold no words; repeated rows count each time; other columns, doc_id
included, are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableclean.llm.batches import group_starts, whole_groups
from tableclean.session import shared_dir

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5
TILE_CELLS = 1 << 15  # code points in one block: bounds a tile's memory, however long its words are

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TILE = ["m", "side", "half", "low", "high"]


def count_words(docs: DataFrame) -> DataFrame:
    """The frequent long words of all texts: word, n."""
    # A greedy match of at least MIN_LETTERS letters is always a whole run of letters.
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"({LETTERS}{{{MIN_LETTERS},}})"), F.lit(1))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def tiles(words: DataFrame) -> DataFrame:
    """Every word once in each tile that may hold near words: _TILE, block, word, n.

    ``m`` is the length of the longer word of the pairs sought, ``side`` says which half is shared.
    """
    length = F.length("word")
    halves = (words.select("word", "n", F.explode(F.array(length, length + 1)).alias("m"))
              .select("word", "n", "m", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
              .withColumn("half", F.when(F.col("side") == 0, F.substring("word", F.lit(1), F.floor(F.col("m") / 2).cast("int")))
                          .otherwise(F.expr("right(word, int(m / 2))"))))
    sizes = halves.groupBy("m", "side", "half").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    per_block = F.greatest(F.floor(F.lit(TILE_CELLS) / F.col("m")), F.lit(1))
    blocks = F.ceil(F.col("size") / per_block).cast("int")
    placed = (halves.join(sizes, ["m", "side", "half"])
              .withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return placed.select("m", "side", "half", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "word", "n")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns each row of ``a`` shares with each row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    total = np.zeros(same.shape, np.int32)
    for x, y in zip(a.T, b.T):
        same &= x[:, None] == y[None, :]
        if not same.any():
            break
        total += same
    return total


def near_in_tile(a: np.ndarray, b: np.ndarray, m: int, side: int) -> np.ndarray:
    """Which words of ``a`` and ``b`` are near, as a matrix; each pair is found in one tile only.

    Both are arrays of two columns, the words and the words written backwards.
    """
    def matrix(words: np.ndarray) -> np.ndarray:
        return words.astype(f"U{m}").view(np.uint32).reshape(len(words), m)

    left, right = matrix(a[:, 0]), matrix(b[:, 0])
    prefix = _common(left, right)
    near = prefix + _common(matrix(a[:, 1]), matrix(b[:, 1])) >= m - 1
    near &= (left[:, -1:] != 0) | (right[:, -1] != 0)  # one of the two is m long
    near &= prefix < m  # a word isn't near itself
    # Pairs that share both halves lie in two tiles; the one of the prefix counts them.
    near &= (prefix >= m // 2) == (side == 0)
    return near


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words within each tile of ``rows``, sorted by tile.

    A tile's rows come by falling n, then word, so the first near word is the best.
    """
    starts = group_starts(rows, _TILE)
    m, side, low, high, block, counts = (rows[c].to_numpy() for c in ("m", "side", "low", "high", "block", "n"))
    words = np.array([(w, w[::-1]) for w in rows["word"]], dtype=object)
    own, near_counts, best = [], [], []
    for s, e in zip(starts, starts[1:]):
        here = np.arange(s, e)
        a, b = here, here
        if low[s] != high[s]:
            a, b = here[block[s:e] == low[s]], here[block[s:e] != low[s]]
            if not (len(a) and len(b)):
                continue
        near = near_in_tile(words[a], words[b], int(m[s]), side[s])
        if not near.any():
            continue
        for x, y, matrix in ((a, b, near),) if low[s] == high[s] else ((a, b, near), (b, a, near.T)):
            hit = np.flatnonzero(matrix.any(axis=1))
            own.append(x[hit])
            near_counts.append(matrix[hit].sum(axis=1))
            best.append(y[matrix[hit].argmax(axis=1)])
    none = [np.empty(0, int)]
    own, best = np.concatenate(own or none), np.concatenate(best or none)
    return pd.DataFrame({"word": words[own, 0], "n_near": np.concatenate(near_counts or none),
                         "form_n": counts[best], "form": words[best, 0]}).astype({"word": object, "form": object})


def _compare_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield from map(_compare, whole_groups(batches, _TILE))


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: word, n_near, and the most frequent of them as form and form_n."""
    laid = tiles(words).repartition(*_TILE).sortWithinPartitions(*_TILE, F.desc("n"), "word")
    compared = laid.mapInPandas(_compare_all, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def group_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of ``docs`` with its form and root: word, form, root, n, n_near, form_n."""
    shared_dir(docs.sparkSession)
    words = count_words(docs).checkpoint()
    led = F.col("form_n") >= F.col("n") * RATIO
    known = (words.join(near_words(words), "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     F.when(led, F.col("form")).alias("form"), F.when(led, F.col("form_n")).alias("form_n"))
             .checkpoint())
    # Every step leads to a word at least RATIO times as frequent, so few steps lead to the root. Each
    # round doubles the steps taken.
    steps = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = (steps.join(further, "root", "left")
                 .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint())
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return (known.join(steps, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
