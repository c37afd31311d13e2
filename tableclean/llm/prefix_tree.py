"""N-gram Jaccard join: groups of documents that share nearly all of their three-word shingles.

Two documents are linked when their shingle sets have a Jaccard similarity of at least 90 %. All links
are found, and every document gets the smallest id that it is connected to. Words are separated by white
space, A-Z lower-cased; a document of fewer than three words is one shingle.

The sets of a group of documents are kept in a prefix tree, their shingles in one order, frequent ones
first, so that similar sets share a path. A set is compared with all others by one walk through the
tree: overlaps are counted once per shared path, and a branch is left as soon as the shingles that
remain in it, or in the set itself, can't bring the overlap up to what the similarity asks for, or when
all documents in it are already connected to this one.

Which documents meet in a tree follows from a second order, rare shingles first: a linked pair shares one
of the first tenth of its shingles. Frequencies in this order are exact counts over all documents in a
fixed number of buckets. Where many documents share such a shingle, each of them first visits one tree of a
large group, split into blocks, which connects most copies of a text without comparing every pair.
Pairs that are still apart are sorted out by length and by parity sketches, which prove most of them too
different, and the rest meets in small trees. Texts travel, not shingle sets, which are larger.

Odd input: null, empty and blank texts have no shingles and are linked with nothing; rows with a null
doc_id are left out; rows that share a doc_id are one document, linked by any of their texts. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableclean.llm.batches import group_starts, stored, whole_groups
from tableclean.llm.near_duplicates import components
from tableclean.llm.word_hashes import mix, shingle_sets, spaced_words
from tableclean.session import shared_dir

SHINGLE = 3
PERCENT = 90
BUCKETS = 1 << 16
SKETCH = 8  # 64-bit words of the parity sketch of a small set; larger sets have at least one bit a shingle
LARGE = 32  # groups beyond this size are first connected in trees of their own
TREE_SHINGLES = 1 << 21  # of all documents in one tree


def similar(both: int, a: int, b: int) -> bool:
    return 100 * both >= PERCENT * (a + b - both)


class _Node:
    """A stretch of shingles that all sets below it share."""

    __slots__ = ("tokens", "children", "ends", "smallest", "largest", "below", "member", "connected")

    def __init__(self, tokens: np.ndarray, size: int, member: int):
        self.tokens, self.children, self.ends = tokens, {}, []
        self.smallest = self.largest = size
        self.below = 0  # the most shingles on any path under this node
        self.member, self.connected = member, True  # one document in this branch; whether all are connected


class PrefixTree:
    """Sets of shingle ranks; ``insert`` links every new set to all similar ones that it isn't connected to."""

    def __init__(self, n_ranks: int, labels: list[int]):
        self.root = _Node(np.empty(0, int), 1 << 62, -1)
        self.root.largest = 0
        self.holds = np.zeros(n_ranks, bool)
        first: dict[int, int] = {}
        self.parent = [first.setdefault(label, i) for i, label in enumerate(labels)]
        self.sizes: dict[int, int] = {}
        self.links: list[tuple[int, int]] = []

    def group(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def insert(self, member: int, ranks: np.ndarray, size: int) -> None:
        """Add a set of ``size`` shingles, of which those in ``ranks`` (ascending) occur in other sets too."""
        if len(ranks) * 100 < PERCENT * size:
            return
        self.holds[ranks] = True
        self._search(member, ranks, size)
        self.holds[ranks] = False
        self._add(member, ranks, size)

    def _search(self, member: int, ranks: np.ndarray, size: int) -> None:
        stack = [(self.root, 0)]
        while stack:
            node, overlap = stack.pop()
            if node.smallest * PERCENT > 100 * size or node.largest * 100 < PERCENT * size:
                continue
            if node.connected and node.member >= 0 and self.group(node.member) == self.group(member):
                continue
            left = len(ranks)
            if len(node.tokens):
                overlap += int(np.count_nonzero(self.holds[node.tokens]))
                left -= int(np.searchsorted(ranks, node.tokens[-1], side="right"))
            if not similar(overlap + min(left, node.below), size, max(node.smallest, -(-PERCENT * size // 100))):
                continue
            for other in node.ends:
                if similar(overlap, size, self.sizes[other]) and self.group(other) != self.group(member):
                    self.links.append((member, other))
                    self.parent[self.group(member)] = self.group(other)
            # The branch that this set would follow comes first: it most likely holds a similar one.
            own = int(ranks[len(ranks) - left]) if left else -1
            stack += [(child, overlap) for token, child in node.children.items() if token != own]
            if own in node.children:
                stack.append((node.children[own], overlap))

    def _add(self, member: int, ranks: np.ndarray, size: int) -> None:
        self.sizes[member] = size
        node, at = self.root, 0
        while True:
            node.smallest, node.largest = min(node.smallest, size), max(node.largest, size)
            node.below = max(node.below, len(ranks) - at)
            if node.member < 0:
                node.member = member
            elif node.connected:
                node.connected = self.group(node.member) == self.group(member)
            if at == len(ranks):
                node.ends.append(member)
                return
            child = node.children.get(int(ranks[at]))
            if child is None:
                child = node.children[int(ranks[at])] = _Node(ranks[at:], size, member)
                child.ends.append(member)
                return
            common = min(len(child.tokens), len(ranks) - at)
            differ = np.flatnonzero(child.tokens[:common] != ranks[at:at + common])
            common = int(differ[0]) if len(differ) else common
            if common < len(child.tokens):
                upper = _Node(child.tokens[:common], child.smallest, child.member)
                upper.largest, upper.connected = child.largest, child.connected
                upper.below = child.below + len(child.tokens) - common
                child.tokens = child.tokens[common:]
                upper.children[int(child.tokens[0])] = child
                node.children[int(ranks[at])] = child = upper
            node, at = child, at + common


def link_sets(sets: list[np.ndarray], labels: list[int]) -> list[tuple[int, int]]:
    """Links that connect all similar sets, by position; sets of equal label are connected already."""
    if len(sets) < 2:
        return []
    tokens, rank, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(tokens), int)
    order[np.argsort(-times, kind="stable")] = np.arange(len(tokens))
    shared = int(np.count_nonzero(times > 1))
    tree = PrefixTree(shared, labels)
    for i, ranks in enumerate(np.split(order[rank], np.cumsum([len(s) for s in sets])[:-1])):
        if len(ranks):
            tree.insert(i, np.sort(ranks[ranks < shared]), len(ranks))
    return tree.links


def count_shingles(docs: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each bucket occur."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, total = spaced_words(), np.zeros(BUCKETS, int)
        for batch in batches:
            for rows in np.array_split(batch["text"].to_numpy(), len(batch) // 100 + 1):
                tokens = np.concatenate([np.empty(0, np.uint64), *shingle_sets(rows.tolist(), hasher, SHINGLE)])
                total += np.bincount((tokens % np.uint64(BUCKETS)).astype(int), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    counts = np.zeros(BUCKETS, int)
    rows = docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def sign(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per row: doc_id, n_shingles, digest and sketch of the set, and its rarest shingles as prefix."""
    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = spaced_words()
        for batch in batches:
            sizes, digests, sketches, prefixes = [], [], [], []
            for tokens in shingle_sets(batch["text"].tolist(), hasher, SHINGLE):
                n, bits = len(tokens), 64 * SKETCH
                while bits < n:
                    bits *= 2
                odd = np.bincount((mix(tokens) % np.uint64(bits)).astype(int), minlength=bits) % 2
                sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
                sizes.append(n)
                digests.append(mix(tokens).sum(dtype=np.uint64).tobytes() + mix(~tokens).sum(dtype=np.uint64).tobytes() if n else None)
                rare = np.argsort(counts[(tokens % np.uint64(BUCKETS)).astype(int)], kind="stable")
                prefixes.append(tokens[rare[:n - -(-PERCENT * n // 100) + 1 if n else 0]].view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests, "sketch": sketches, "prefix": prefixes})

    return docs.mapInPandas(signed, "doc_id long, n_shingles long, digest binary, sketch array<long>, prefix array<long>")


def _may_link(a: str, b: str) -> Column:
    """False only for sets that provably differ in too many shingles: each of them flips one bit of a sketch."""
    x, y = F.col(f"{a}.sketch"), F.col(f"{b}.sketch")
    words = F.least(F.size(x), F.size(y))

    def folded(sketch: Column, i: Column) -> Column:
        """Word ``i`` of the sketch if it had the other one's size, half of its own at least."""
        return F.when(F.size(sketch) > words, F.get(sketch, i).bitwiseXOR(F.get(sketch, i + words))).otherwise(F.get(sketch, i))

    flipped = F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0),
                          lambda total, i: total + F.bit_count(folded(x, i).bitwiseXOR(folded(y, i))))
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (small * 100 >= large * PERCENT) & (flipped * (100 + PERCENT) <= (small + large) * (100 - PERCENT))


def _meet(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar documents of each tree; ``members`` holds tree, block, doc_id, component."""
    keys = ["tree", "block"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = spaced_words()
        for rows in whole_groups(batches, keys):
            starts, ids, labels = group_starts(rows, keys), rows["doc_id"].tolist(), rows["component"].tolist()
            sets = list(shingle_sets(rows["text"].tolist(), hasher, SHINGLE))
            found = [(ids[s + i], ids[s + j]) for s, e in zip(starts, starts[1:]) for i, j in link_sets(sets[s:e], labels[s:e])]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (docs.join(members, "doc_id").repartition(*keys).sortWithinPartitions(*keys, "doc_id")
            .select(*keys, "doc_id", "component", "text").mapInPandas(link, "a long, b long"))


def join_similar(docs: DataFrame) -> DataFrame:
    """Per doc_id: n_shingles and component_id, the smallest doc_id that it is connected to."""
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signed = stored(sign(docs, count_shingles(docs)), "signed")
    same = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"))
    joined = signed.join(same, "digest")
    links = joined.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a != b")
    links = stored(links, "links")

    # One document stands for all with the same set. Only shingles that others have too can connect it.
    spread = joined.where("doc_id = first").select("doc_id", F.explode("prefix").alias("token"))
    company = spread.groupBy("token").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    entries = stored(spread.join(company.select("token"), "token", "left_semi").withColumn("component", F.col("doc_id")), "entries")
    sizes = signed.select("doc_id", "n_shingles", "sketch")
    turn, few = 0, False
    while True:
        groups = (entries.groupBy("token").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low != high").select("token", "size"))
        apart = stored(entries.join(groups, "token"), "apart")
        large = apart.where(F.col("size") > LARGE)
        n_large = large.select("doc_id").distinct().count()
        if few or not n_large:
            break
        # Copies of a text choose the same group: first the largest, later on any that they share.
        order = F.col("size") if turn == 0 else F.xxhash64(F.lit(turn), "token")
        home = (large.groupBy("doc_id", "component").agg(F.max(F.struct(order, "token")).alias("home"))
                .select("doc_id", "component", F.col("home.token").alias("tree")))
        sized = home.join(sizes.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id")
        blocks = sized.groupBy("tree").agg(F.ceil(F.sum("n") / TREE_SHINGLES).alias("blocks"))
        members = sized.join(blocks, "tree").select("tree", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), "doc_id", "component")
        found = stored(_meet(docs, members), "links")
        links, turn = links.unionByName(found), turn + 1
        few = found.count() * 10 < n_large  # what is still apart is then left to the pairs
        entries = (apart.select("token", "doc_id").join(components(links), "doc_id", "left")
                   .select("token", "doc_id", F.coalesce("component_id", "doc_id").alias("component")))

    known = apart.join(sizes, "doc_id").select("token", "doc_id", "component", "n_shingles", "sketch")
    a, b = known.alias("a"), known.alias("b")
    pairs = (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.doc_id") < F.col("b.doc_id"))
                    & (F.col("a.component") != F.col("b.component")) & _may_link("a", "b"))
             .select(F.col("a.doc_id").alias("tree"), F.struct("a.doc_id", "a.component").alias("a"),
                     F.struct("b.doc_id", "b.component").alias("b")).distinct())
    pairs = stored(pairs, "pairs")
    # Each document meets its partners in a tree of its own, or in several if it has many.
    partners = pairs.groupBy("tree").agg(F.ceil(F.count(F.lit(1)) / LARGE).alias("blocks"))
    members = (pairs.join(partners, "tree")
               .select("tree", F.pmod(F.xxhash64("b.doc_id"), "blocks").alias("block"), F.explode(F.array("a", "b")).alias("m"))
               .select("tree", "block", "m.doc_id", "m.component").distinct())
    found = components(links.unionByName(stored(_meet(docs, members), "links")))
    return (signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")).join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
