"""MinHash near-duplicate detection with tensored banding, verified on full shingle sets.

A document is the set of its distinct five-word shingles (words are separated by white space, A-Z
lower-cased; a document of fewer words is one shingle). Documents are linked when their Jaccard
similarity is at least 75 %.

A table of a banding index usually needs minhashes of its own. Here every document gets two small
collections of bands, and table (i, j) is keyed by band i of the first and band j of the second:
``SIDE * SIDE`` tables out of ``2 * SIDE`` bands, so minhash work is about the square root of what
independent tables need. A pair at the threshold shares a table with probability above 0.9998.

Groups of candidates are not expanded into all pairs. Equal sets are merged first. Bands that only one document
has are dropped. Then every document is compared with one earlier document that shares a band with it, which connects
most copies. Only documents still apart are candidates after that, and their tables are never written out: documents
meet where they share a band of the first collection, and stay a pair if they share one of the second as well, which is
to share a table. Of each document's candidates in another component the closest is compared first, and the others only
if that is no link.

A comparison starts with parity sketches: every shingle that only one of two sets holds flips one bit, so sketches that
differ in too many bits prove a pair too different, and its texts are never fetched. Links are decided on full sets,
which are made from the texts of a pair where it is compared, since texts take less room than their sets. Components
settle by passing on the smallest id. Every round is checkpointed to the shared folder.

Odd input: null, empty and blank texts have no shingles and are linked with nothing; rows with a
null doc_id are left out; rows that share a doc_id are one document, linked by any of their texts.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableclean.llm.word_hashes import mix, shingle_sets, spaced_words
from tableclean.session import shared_dir

SHINGLE = 5
PERCENT = 75
SIDE = 12
BAND = 2
MAX_BROADCAST_ROWS = 2_000_000
SKETCH = 8  # 64-bit words of a parity sketch


def signatures(docs: DataFrame) -> DataFrame:
    """Per document row: doc_id, n_shingles, digest and sketch of the set, and its bands."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = spaced_words()
        rng = np.random.default_rng(20)
        seeds = rng.integers(1, 1 << 63, 2 * SIDE * BAND, dtype=np.uint64)
        for batch in batches:
            sizes, digests, bands, sketches = [], [], [], []
            for tokens in shingle_sets(batch["text"].tolist(), hasher, SHINGLE):
                sizes.append(len(tokens))
                odd = np.bincount((tokens % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) % 2
                sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
                if not len(tokens):
                    digests.append(None)
                    bands.append(np.empty(0, np.int64))
                    continue
                with np.errstate(over="ignore"):
                    twice = (mix(tokens).sum(dtype=np.uint64), mix(tokens ^ seeds[0]).sum(dtype=np.uint64))
                    # One multiplication and a shift per permutation spread already mixed tokens well enough.
                    least = np.array([((tokens ^ s) * (s | np.uint64(1))).min() for s in seeds]).reshape(-1, BAND)
                    keys = mix(least[:, 0] + mix(least[:, 1]))
                digests.append(b"".join(x.tobytes() for x in twice))
                bands.append(keys.view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests, "sketch": sketches,
                                "bands": bands})

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, digest binary, sketch array<long>, bands array<long>")


def fitted(rows: DataFrame) -> DataFrame:
    """``rows``, broadcast in joins if they are few enough."""
    return F.broadcast(rows) if rows.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS else rows


def shared_bands(signed: DataFrame) -> DataFrame:
    """The bands that several documents have: doc_id, i, band and its smallest doc_id, the leader; ``signed`` has one row per distinct set."""
    spread = signed.select("doc_id", F.posexplode("bands").alias("i", "band"))
    leaders = (spread.groupBy("i", "band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
               .where("leader != last").drop("last").checkpoint())
    return spread.join(fitted(leaders), ["i", "band"]).checkpoint()


def candidate_tables(bands: DataFrame) -> DataFrame:
    """The documents that may share a table with another component's, from ``bands`` (doc_id, component, i, band).

    One row per document: doc_id, component, and its bands of either collection that other components have too.
    """
    shared = bands.groupBy("i", "band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    left, right = F.when(F.col("i") < SIDE, F.struct("i", "band")), F.when(F.col("i") >= SIDE, F.col("band"))
    return (bands.join(shared, ["i", "band"], "left_semi").groupBy("doc_id", "component")
            .agg(F.collect_list(left).alias("left"), F.collect_list(right).alias("right"))
            .where((F.size("left") > 0) & (F.size("right") > 0)))


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits the sketches of two sets differ: at most the number of shingles that only one of them has."""
    return sum(F.bit_count(a["sketch"][k].bitwiseXOR(b["sketch"][k])) for k in range(SKETCH))


def may_link(a: Column, b: Column) -> Column:
    """False only for sets (n_shingles, sketch) that provably differ in too many shingles to be linked."""
    return differing_bits(a, b) * (100 + PERCENT) <= (a["n_shingles"] + b["n_shingles"]) * (100 - PERCENT)


def near_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) that may be linked; ``sketches`` holds doc_id and set, the struct that ``may_link`` compares."""
    return (pairs.join(sketches.select(F.col("doc_id").alias("a"), F.col("set").alias("x")), "a")
            .join(sketches.select(F.col("doc_id").alias("b"), F.col("set").alias("y")), "b")
            .where(may_link(F.col("x"), F.col("y"))).select("a", "b"))


def leading_pairs(bands: DataFrame, sketches: DataFrame) -> DataFrame:
    """For each document the smallest one (a) that leads a band of it (b) and may be linked with it."""
    pairs = bands.where((F.col("i") < SIDE) & (F.col("leader") != F.col("doc_id"))).select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    return near_pairs(pairs.distinct(), sketches).groupBy("b").agg(F.min("a").alias("a")).select("a", "b")


def verify_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = spaced_words()
        for batch in batches:
            linked = []
            for x, y in zip(*(shingle_sets(batch[text].tolist(), hasher, SHINGLE) for text in ("x", "y"))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(both > 0 and 100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.loc[linked, ["a", "b"]]

    pairs = pairs.checkpoint()
    # The text of b goes to where a is, so that no text moves more than once for a pair.
    firsts = docs.join(fitted(pairs.select(F.col("a").alias("doc_id")).distinct()), "doc_id", "left_semi")
    joined = (docs.select(F.col("doc_id").alias("b"), F.col("text").alias("y")).join(fitted(pairs), "b")
              .join(firsts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a"))
    return joined.select("a", "b", "x", "y").mapInPandas(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable over ``links`` (a, b): doc_id, component_id for every linked id."""
    edges = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.first("a"), F.min("b")).alias("component_id")).checkpoint()
    while True:
        offers = (edges.join(labels, edges["b"] == labels["doc_id"]).groupBy("a").agg(F.min("component_id").alias("offer")))
        stepped = labels.join(offers, labels["doc_id"] == offers["a"]).select(
            "doc_id", F.col("component_id").alias("old"), F.least("component_id", "offer").alias("near"))
        # A label is itself a linked id; taking over its label halves long chains.
        jump = labels.select(F.col("doc_id").alias("near"), F.col("component_id").alias("far"))
        moved = stepped.join(jump, "near").select("doc_id", "old", F.least("near", "far").alias("component_id")).checkpoint()
        labels = moved.select("doc_id", "component_id")
        if moved.where("component_id != old").isEmpty():
            return labels


def link_candidates(tables: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar documents of different components that share a table."""
    entries = tables.join(sketches, "doc_id").select("doc_id", "component", "set", "right", F.explode("left").alias("band"))
    a, b = entries.alias("a"), entries.alias("b")
    pairs = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.component") < F.col("b.component"))
                    & may_link(F.col("a.set"), F.col("b.set")) & F.arrays_overlap("a.right", "b.right"))
             .groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
             .agg(F.first("a.component").alias("component"), F.first(differing_bits(F.col("a.set"), F.col("b.set"))).alias("apart"))
             .checkpoint())
    # One link connects a document with a whole component.
    closest = pairs.groupBy("b", "component").agg(F.min(F.struct("apart", "a")).alias("closest")).select("b", "component", "closest.a").checkpoint()
    found = verify_pairs(closest.select("a", "b"), docs).checkpoint()
    connected = closest.join(found, ["a", "b"], "left_semi")
    rest = pairs.join(closest, ["a", "b"], "left_anti").join(connected, ["b", "component"], "left_anti").select("a", "b")
    return found.unionByName(verify_pairs(rest, docs))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Per doc_id: n_shingles, component_id (smallest linked id) and kept (it is the smallest)."""
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signed = signatures(docs).checkpoint()
    repeated = (signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n").checkpoint())
    marked = signed.where("digest IS NOT NULL").join(fitted(repeated), "digest", "left")
    copies = marked.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    distinct = marked.where("first IS NULL OR doc_id = first")
    bands = shared_bands(distinct)
    sketches = (distinct.join(fitted(bands.select("doc_id").distinct()), "doc_id", "left_semi")
                .select("doc_id", F.struct("n_shingles", "sketch").alias("set")).checkpoint())

    first = verify_pairs(leading_pairs(bands, sketches), docs).checkpoint()
    labelled = bands.join(components(first), "doc_id", "left").withColumn("component", F.coalesce("component_id", "doc_id"))
    tables = candidate_tables(labelled.select("doc_id", "component", "i", "band")).checkpoint()
    links = first.unionByName(link_candidates(tables, docs, sketches)).unionByName(copies)
    joined = components(links)
    sizes = signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    smallest = F.coalesce("component_id", "doc_id")
    return (sizes.join(joined, "doc_id", "left")
            .select("doc_id", "n_shingles", smallest.alias("component_id"), (smallest == F.col("doc_id")).alias("kept")))
