"""Benchmark decontamination: find every passage of a benchmark item inside documents.

An item is cut into windows of ``WINDOW`` consecutive words (a shorter item is one window). A
document contains a window only if it contains all its words, so a set join needs to look up just
one of them: the prefix of the window when its words are ordered by rarity. Rarity is counted over
all documents. Each document word is probed against these prefix words; where one is found, length
and position bounds say whether the window fits there, and an exact comparison of the words decides.

The index of windows is joined by broadcast, in parts of at most ``MAX_INDEX_ROWS`` rows, so it has
a fixed size per part however large the benchmark is; and a document's text never leaves the task
that read it. All steps are built-in column expressions.

Odd input: null texts have no words; documents without words are clean; repeated items count by
their id; items without id hit words but aren't listed. Rows that share a doc_id are one document:
the longest text's words are counted, hits are pooled by position. Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableclean.llm.url_filter import LOWER, UPPER

WINDOW = 10
MAX_INDEX_ROWS = 300_000
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Lower-cased words between two empty strings: ``["", word, ..., word, ""]``."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.split(F.concat(F.lit(" "), lowered, F.lit(" ")), GAPS)


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct (item_id, window) of all items, ``window`` being an array of words."""
    words = F.filter(split_words(F.col("text")), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("window"))
            .distinct())


def _spread_words(docs: DataFrame) -> DataFrame:
    # The outer form keeps Spark from testing the array for emptiness first, which would split each text twice.
    return (docs.select("doc_id", split_words(F.col("text")).alias("words"))
            .select("doc_id", "words", F.posexplode_outer("words").alias("pos", "word")))


def prefix_index(docs: DataFrame, windows: DataFrame, fits_broadcast: bool) -> DataFrame:
    """Each window under its rarest word in ``docs``: word, offset of the word, item_id, window."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = (_spread_words(docs).select("word")
              .join(F.broadcast(vocabulary) if fits_broadcast else vocabulary, "word")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    tokens = windows.select("item_id", "window", F.posexplode("window").alias("offset", "word"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word"))
    return (tokens.join(counts, "word", "left").groupBy("item_id", "window").agg(rarest.alias("first"))
            .select("first.word", "first.offset", "item_id", "window"))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, item_ids (sorted strings).

    ``docs`` has doc_id and text, ``items`` item_id and text. A word is hit when it lies inside any
    occurrence of an item's window.
    """
    windows = item_windows(items, window)
    n_parts = max(1, -(-windows.count() // MAX_INDEX_ROWS))
    index = prefix_index(docs, windows, n_parts == 1)
    # Every word list starts with an empty string; this entry finds it, so that each document
    # passes the join and its words are counted without reading the texts once more.
    header = docs.sparkSession.range(1).select(
        F.lit("").alias("word"), F.lit(0).alias("offset"), F.lit(None).cast("string").alias("item_id"),
        F.array(F.lit("")).alias("window"))
    if n_parts > 1:
        index = index.withColumn("_part", F.pmod(F.xxhash64("item_id", "window"), F.lit(n_parts))).checkpoint()

    def occurrences(part: DataFrame) -> DataFrame:
        spread, start = _spread_words(docs), F.col("pos") - F.col("offset")
        fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        return (spread.join(F.broadcast(part), (spread["word"] == part["word"]) & fits & same)
                .select("doc_id", (F.size("words") - 2).cast("long").alias("n_words"), "item_id",
                        F.when(spread["word"] != "", F.struct(
                            start.alias("start"), (start + F.size("window")).alias("end"))).alias("span")))

    parts = [index] if n_parts == 1 else [index.where(F.col("_part") == i).drop("_part") for i in range(n_parts)]
    parts[0] = parts[0].unionByName(header)
    hits = reduce(DataFrame.unionByName, [occurrences(part) for part in parts])
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(F.greatest(done["end"], s["end"]).alias("end"),
                                 (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))
                                  ).cast("long").alias("n")),
        lambda done: done["n"])
    return (hits.groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
                 F.array_sort(F.collect_set("item_id")).alias("item_ids"))
            .select("doc_id", "n_words", covered.alias("n_hit"), "item_ids"))
