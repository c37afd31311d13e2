"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tableclean.llm import periodic_runs
from tests.llm.odd_rows import made_up_docs, made_up_texts


def brute(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, found = len(w), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            if w[i] != w[i + q]:
                i += 1
                continue
            start = i
            while i < n - q and w[i] == w[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                found.setdefault((start, i + q - start), q)
    runs = sorted((s, length, q) for (s, length), q in found.items())
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return runs, " ".join(x for i, x in enumerate(w) if i not in gone)


def looped_texts(seed: int, n: int = 80) -> list[str]:
    """Texts made up for the test: loops of all lengths, nested, interrupted and side by side."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        letters = "ab" if rng.random() < 0.4 else "abcdefghij"
        text: list[str] = []
        while len(text) < rng.choice((30, 200, 500)):
            part = [rng.choice(letters) for _ in range(rng.choice((1, 2, 3, 7, 8, 9, 20, 45)))]
            if rng.random() < 0.4:
                part = part * rng.randint(2, 5) + part[:1]
            text += part * rng.choice((1, 1, 2, 3, 4, 9)) + part[:rng.randrange(len(part))]
        texts.append(" ".join(text))
    return texts


def odd_texts():
    thue = "a"
    for _ in range(12):
        thue += thue.translate(str.maketrans("ab", "ba"))
    return ["x " * 5000, "x " * 23, "x " * 24, " ".join("abcdefgh" * 3), " ".join("abcdefgh" * 3 + "a"), " ".join(thue),
            " ".join(thue[:600] * 3), "a\x1fb " * 30, "é \t" * 30, "X x " * 20, None, "", " \n", *made_up_texts()]


@pytest.mark.parametrize("seed", range(4))
def test_every_period(seed):
    texts = looped_texts(seed) + (odd_texts() if seed == 0 else [])
    for text, (n, runs, collapsed) in zip(texts, periodic_runs.find_in_texts(texts), strict=True):
        want, left = brute(text) if len(text or "") < 20_000 else (None, None)
        if want is not None:
            assert [tuple(r) for r in runs.tolist()] == want and collapsed == left
    assert any(len(brute(t)[0]) > 1 for t in looped_texts(seed))


def test_few_loops_among_many_words():
    texts = [" ".join(f"w{i}" for i in range(2000)), *looped_texts(12, 10), "one two three " * 30]
    for text, (_, runs, _) in zip(texts, periodic_runs.find_in_texts(texts), strict=True):
        assert [tuple(r) for r in runs.tolist()] == brute(text)[0]


def test_few_texts_at_once(monkeypatch):
    texts = looped_texts(9, 20)
    whole = [(n, r.tolist(), c) for n, r, c in periodic_runs.find_in_texts(texts)]
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 100)
    monkeypatch.setattr(periodic_runs, "PERIODS_AT_ONCE", 50)
    assert whole == [(n, r.tolist(), c) for n, r, c in periodic_runs.find_in_texts(texts)]


def test_every_run_lies_in_recurring_stretches():
    for text in looped_texts(11):
        words = np.unique(text.split(), return_inverse=True)[1]
        first, last = periodic_runs.recurring_stretches(words, np.array([0]))
        for start, length, _ in brute(text)[0]:
            assert ((first <= start) & (start + length <= last)).any()


def test_summary(spark):
    texts = ["a b c " * 10 + "z " + "q " * 40, "nothing here", None]
    found = {r.doc_id: r for r in periodic_runs.summarize_runs(periodic_runs.find_runs(made_up_docs(spark, texts))).collect()}
    assert (found[0].n_runs, found[0].start, found[0].length, found[0].period, found[0].exponent_milli) == (2, 31, 40, 1, 40000)
    assert found[0].runs_sha256 == hashlib.sha256(b"0,30,3\n31,40,1\n").hexdigest()
    assert found[0].collapsed_sha256 == hashlib.sha256(b"a b c z q").hexdigest()
    assert found[1].n_runs == 0 and found[1].start is None and found[1].exponent_milli is None
    assert found[2].runs_sha256 == found[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.find_runs(made_up_docs(spark, texts).limit(0)).count() == 0
