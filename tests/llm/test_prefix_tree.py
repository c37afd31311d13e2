"""The prefix-tree join against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tableclean.llm import prefix_tree
from tests.llm.odd_rows import made_up_docs, made_up_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()


def brute(sets):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def copies(seed: int, n_groups: int = 6, size: int = 40) -> list[str]:
    """Made-up texts with a few words changed, so that some pairs are just similar enough and some just not."""
    rng = np.random.default_rng(seed)
    texts = []
    for g in range(n_groups):
        base = [f"w{x}" for x in rng.integers(0, 3000, 60 + 60 * g)]
        for _ in range(size):
            words = list(base)
            for k in rng.choice(len(words), rng.integers(0, 2 + g), replace=False):
                words[k] = f"x{rng.integers(1 << 30)}"
            texts.append(" ".join(words[rng.integers(0, 4):]))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", range(5))
def test_tree_connects_all_similar_sets(seed):
    sets = [shingles(t) for t in copies(seed)]
    number = {s: i for i, s in enumerate(sorted(set().union(*sets)))}
    known = list(range(len(sets)))
    known[7] = known[3]
    links = prefix_tree.link_sets([np.array(sorted(number[x] for x in s), np.uint64) for s in sets], known)
    label = list(range(len(sets)))
    for i, j in links:
        assert 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])
    for i, j in [*links, (7, 3)]:
        low, high = sorted((label[i], label[j]))
        label = [low if x == high else x for x in label]
    want = brute(sets)
    low, high = sorted((want[3], want[7]))
    assert label == [low if x == high else x for x in want] and len(set(label)) < len(label)


def check(spark, texts):
    got = prefix_tree.join_similar(made_up_docs(spark, texts)).collect()
    sets = [shingles(t) for t in texts]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, brute(sets)))}


def test_odd_texts(spark):
    check(spark, made_up_texts() + ["a\0b c", "a\0B C", "A\x1fb", "one\ttwo", "ONE two", "one\xa0two", "same", "SAME "])


def test_long_texts_of_unequal_sketches(spark):
    words = [f"w{i}" for i in range(1100)]
    texts = [" ".join(words[:n]) for n in (1024, 1026, 1027, 1090, 500, 515)] + [" ".join(reversed(words))]
    check(spark, texts)


def test_large_groups(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "LARGE", 5)
    monkeypatch.setattr(prefix_tree, "TREE_SHINGLES", 2000)
    check(spark, copies(8))


def test_empty_and_null_ids(spark):
    docs = made_up_docs(spark, ["a b c d", "a b c d"])
    assert prefix_tree.join_similar(docs.limit(0)).count() == 0
    assert prefix_tree.join_similar(docs.selectExpr("CAST(NULL AS LONG) AS doc_id", "text")).count() == 0
