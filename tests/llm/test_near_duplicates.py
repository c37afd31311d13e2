"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from tableclean.llm import near_duplicates
from tableclean.session import shared_dir
from tests.llm.odd_rows import made_up_docs, made_up_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def brute(texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def chained_texts():
    """Made-up documents where only neighbours in a chain are similar, and copies around a centre."""
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[i * 6:i * 6 + 80]) for i in range(12)]
    centre = [f"c{i}" for i in range(90)]
    star = []
    for _ in range(25):
        copy = list(centre)
        for k in rng.choice(90, 2, replace=False):
            copy[k] = f"x{rng.integers(1 << 30)}"
        star.append(" ".join(copy))
    return [*star[:12], *reversed(chain), " ".join(centre), *star[12:]]


def check(spark, texts):
    got = near_duplicates.find_near_duplicates(made_up_docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute(texts)


def test_odd_texts(spark):
    check(spark, made_up_texts() + ["a\0b c", "a\0B C", "A\x1fb", "one\ttwo", "one\xa0two", "same", "SAME "])


def test_chain_and_star(spark):
    check(spark, chained_texts())


def test_words_of_any_length_are_one_word(spark):
    long = "ab" * 600_000
    texts = [f"a b c {long} d e f", f"{long}{long}x {long}{long}", f"{long}{long}x\n{long}{long} ", "a b c d e f", f"{long} " * 3 + "x y"]
    check(spark, texts)


def test_empty_and_null_ids(spark):
    docs = made_up_docs(spark, ["a b c", "a b c"])
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0
    nulls = docs.selectExpr("CAST(NULL AS LONG) AS doc_id", "text")
    assert near_duplicates.find_near_duplicates(nulls).count() == 0


def test_sketches_keep_every_similar_pair(spark):
    texts = chained_texts()
    sets = near_duplicates.signatures(made_up_docs(spark, texts)).select("doc_id", F.struct("n_shingles", "sketch").alias("set"))
    a, b = sets.alias("a"), sets.alias("b")
    rows = (a.join(b, F.col("a.doc_id") < F.col("b.doc_id"))
            .select("a.doc_id", "b.doc_id", near_duplicates.may_link(F.col("a.set"), F.col("b.set"))).collect())
    kept = {(i, j) for i, j, near in rows if near}
    full = [shingles(t) for t in texts]
    similar = {(i, j) for i, j, _ in rows if 100 * len(full[i] & full[j]) >= 75 * len(full[i] | full[j])}
    assert similar and similar <= kept and len(kept) < len(rows)


def test_connected_copies_fill_no_tables(spark, monkeypatch):
    # Made-up text with 300 copies that differ in one word each: all are similar to the first.
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[:i % 190], f"x{i}", *words[i % 190 + 1:]]) for i in range(300)]
    entries, tables = [], near_duplicates.candidate_tables

    def watched(signed):
        out = tables(signed).checkpoint()
        entries.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "candidate_tables", watched)
    found = near_duplicates.find_near_duplicates(made_up_docs(spark, texts)).collect()
    assert len(found) == 300 and {r.component_id for r in found} == {0}
    assert sum(entries) < 300


def test_one_stranger_to_a_large_group_makes_few_entries(spark, monkeypatch):
    # Made-up text with 200 copies that differ in one word each, and some that share a good part of it but are no copies.
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*words[:i % 190], f"x{i}", *words[i % 190 + 1:]]) for i in range(200)]
    texts += [" ".join([*words[:130], *(f"y{i}z{k}" for k in range(30))]) for i in range(5)]
    entries, tables = [], near_duplicates.candidate_tables

    def watched(bands):
        out = tables(bands).checkpoint()
        entries.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "candidate_tables", watched)
    check(spark, texts)
    assert 0 < sum(entries) <= len(texts)


def test_comparing_documents_stores_less_than_their_text(spark):
    # Made-up documents of one-letter words, each followed by one that shares most of it, but not enough to be a copy.
    rng = np.random.default_rng(11)
    texts = []
    for _ in range(30):
        words = list(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 4720))
        texts += [" ".join(words[:4000]), " ".join(words[720:])]
    folder = Path(shared_dir(spark))
    before = set(folder.rglob("part-*"))
    assert near_duplicates.find_near_duplicates(made_up_docs(spark, texts)).where("kept").count() == len(texts)
    written = sum(p.stat().st_size for p in set(folder.rglob("part-*")) - before)
    assert written < sum(map(len, texts))
