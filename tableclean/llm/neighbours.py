"""Approximate nearest neighbours by inner product: an inverted-file index with adaptive dimension scan.

Vectors are grouped into lists around centres found by k-means. A query visits the lists with the
nearest centres. Inside a list, vectors are rotated at random and read in blocks of columns: after
each block the partial distance, scaled to all dimensions, is tested against the query's current
k-th best distance, and candidates that are worse with near certainty are abandoned. What survives
is scored exactly, in double precision on the original vectors.

Inner products become distances by one extra coordinate that brings all vectors to the largest norm,
so the nearest vector is the one with the largest inner product.

Equal vectors are searched once and expanded afterwards, so a vector held by a third of all rows
costs as much as one. Lists are split into cells of bounded size, and so are the queries that visit
them. Centres and the number of lists to visit are fitted on a bounded sample, on which recall is
measured against brute force; every vector is indexed.

Odd input: null and zero vectors, vectors with null or non-finite components and rows without id
take no part; neither do vectors of another length than most. Ties go to the smaller id. Repeated
rows count once. Fewer candidates than ``k`` give fewer rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableclean.session import shared_dir

SAMPLE = 8192
LIST = 8192
CELL = 16384
QUERY_CELL = 512
BLOCK = 16
SURENESS = 2.1  # how many standard errors a partial distance must exceed the bound by
TARGET_RECALL = 0.97


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (array<double>) of the vectors that take part."""
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where("vec_id IS NOT NULL AND size(embedding) > 0"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(~bad & F.exists("embedding", lambda x: x != 0)).distinct()
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common["n"] if common else 0))


class Index:
    """Rotation, centres and the number of lists to visit, fitted on a sample."""

    def __init__(self, sample: np.ndarray, longest: float, n_rows: int, k: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
        points = self.lift(sample)
        n_lists = int(np.clip(n_rows // LIST, 1, min(1024, len(points))))
        self.centres = points[rng.choice(len(points), n_lists, replace=False)]
        for _ in range(10):
            near = self.lists(points, 1)[:, 0]
            for c in np.unique(near):
                self.centres[c] = points[near == c].mean(0)
        # Visit as many lists as the sample's own queries need to find their neighbours.
        queries = rng.choice(len(points), min(256, len(points)), replace=False)
        best = np.argsort(-(sample[queries] @ sample.T), axis=1)[:, 1:k + 1]
        order = self.lists(self.lift(sample[queries], query=True), n_lists)
        ranks = np.argsort(order, axis=1)
        needed = np.take_along_axis(ranks, self.lists(points, 1)[:, 0][best], 1) if best.size else np.zeros(1)
        self.visits = int(np.quantile(needed, TARGET_RECALL)) + 1

    def lift(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Rotated vectors with the extra coordinate; queries have none and are scaled to the same norm."""
        norms = np.linalg.norm(x, axis=1)
        if query:
            x, extra = x * (self.longest / norms)[:, None], np.zeros(len(x))
        else:
            extra = np.sqrt(np.maximum(self.longest ** 2 - norms ** 2, 0))
        return np.column_stack([x, extra]) @ self.rotation

    def lists(self, points: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` lists with the nearest centres, nearest first."""
        far = (self.centres ** 2).sum(1) - 2 * points @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :n] if n > 1 else far.argmin(1)[:, None]


def scan_cell(queries: np.ndarray, points: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each query the positions of points that may be among its ``k`` nearest in this cell."""
    size = points.shape[1]
    squares = np.add.reduceat(points ** 2, range(0, size, BLOCK), axis=1)
    for query in queries:
        start = np.arange(min(k, len(points)))
        bound = ((points[start] - query) ** 2).sum(1).max() if len(points) >= k else np.inf
        alive, partial = np.arange(len(points)), np.zeros(len(points))
        for block, first in enumerate(range(0, size, BLOCK)):
            part = query[first:first + BLOCK]
            partial += squares[alive, block] - 2 * points[alive, first:first + BLOCK] @ part + part @ part
            seen = min(first + BLOCK, size)
            slack = 1 if seen == size else (1 + SURENESS / np.sqrt(seen)) ** 2
            stay = partial * (size / seen) <= bound * slack + 1e-9
            if seen < size and stay.sum() >= k:
                # The most promising candidates so far tighten the bound for the rest.
                lead = alive[np.argpartition(partial, k - 1)[:k]]
                bound = min(bound, ((points[lead] - query) ** 2).sum(1).max())
            alive, partial = alive[stay], partial[stay]
        yield alive


def search(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of every row marked by ``is_query``: query_id, rank, vec_id, score."""
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = _usable(vectors)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    merged = (rows.withColumn("_n", F.row_number().over(smallest)).where(F.col("_n") <= k + 1)
              .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
              .select(F.col("ids")[0].alias("point"), "embedding", "ids").checkpoint())
    asked = rows.where(is_query).join(merged.select("embedding", "point"), "embedding").select("vec_id", "point").checkpoint()
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    stats = merged.agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest")).first()
    if not stats["n"]:
        return asked.limit(0).selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score")
    sample = merged.orderBy(F.xxhash64("point"), "point").limit(SAMPLE).select("embedding").toPandas()
    index = Index(np.array(sample["embedding"].tolist()), stats["longest"], stats["n"], k)
    shared = spark.sparkContext.broadcast(index)

    def place(query: bool):
        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    lifted = shared.value.lift(np.array(batch["embedding"].tolist()), query)
                    found = shared.value.lists(lifted, shared.value.visits if query else 1)
                    yield pd.DataFrame({"point": batch["point"], "embedding": batch["embedding"], "lists": list(found)})
        return assign

    shape = "point long, embedding array<double>, lists array<long>"
    placed = merged.select("point", "embedding").mapInPandas(place(False), shape).select(
        "point", "embedding", F.col("lists")[0].alias("list")).checkpoint()
    queries = (merged.join(asked.select("point").distinct(), "point", "left_semi").select("point", "embedding")
               .mapInPandas(place(True), shape).select("point", "embedding", F.explode("lists").alias("list")).checkpoint())
    # Large lists, and the queries that visit them, are cut into cells; every pair of cells meets once.
    cuts = (placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("cells"))
            .join(queries.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERY_CELL).alias("groups")), "list"))

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("point"), F.col(own)).alias(own[:-1])
        return side.join(cuts, "list").select("point", "embedding", "list", mine, F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other[:-1]))

    def scan(key, asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query": [], "found": [], "score": []})
        if not len(asking) or not len(held):
            return empty
        q, x = np.array(asking["embedding"].tolist()), np.array(held["embedding"].tolist())
        ids, out = held["point"].to_numpy(), []
        order = np.argsort(ids)
        x, ids = x[order], ids[order]
        lifted = shared.value.lift(x)
        for own, vector, alive in zip(asking["point"], q, scan_cell(shared.value.lift(q, True), lifted, k + 1)):
            score = (x[alive] * vector).sum(1)
            top = np.lexsort((ids[alive], -score))[:k + 1]
            out.append(pd.DataFrame({"query": own, "found": ids[alive][top], "score": score[top]}))
        return pd.concat(out)

    cell = ["list", "cell", "group"]
    hits = (spread(queries, "groups", "cells").groupBy(*cell).cogroup(spread(placed, "cells", "groups").groupBy(*cell))
            .applyInPandas(scan, "query long, found long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    nearest = hits.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).drop("_n")
    # Back from distinct vectors to rows; a row is not its own neighbour.
    members = nearest.join(merged.select(F.col("point").alias("found"), "ids"), "found")
    matches = (asked.withColumnRenamed("vec_id", "query_id").join(members, F.col("point") == F.col("query"))
               .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id"))
    ranked = matches.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
