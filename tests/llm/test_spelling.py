"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from tableclean.llm import spelling
from tests.llm.odd_rows import made_up_docs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(texts):
    found = Counter(w for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: c for w, c in found.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_words(seed: int = 4) -> list[str | None]:
    """Misspellings made up for the test: chains of ever rarer variants, ties, accents and long words."""
    rng = random.Random(seed)
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randint(6, 9))) for _ in range(60)]
    stems += ["aaaaaaa", "aaaaaaaa", "aaaaaaab", "abcabc", "abcabcabc", "straße", "STRASSE", "naïveté" * 40, "naïveté" * 40 + "s"]
    said = []
    for i, stem in enumerate(stems):
        for word, times in ((stem, 150), (stem[1:], 30), (stem[1:-1] + "x", 6), (stem[:3] + "z" + stem[3:], 5), (stem.upper(), i % 7)):
            said += [word] * times
    rng.shuffle(said)
    return [" ".join(said[i:i + 500]) for i in range(0, len(said), 500)] + [None, "", "12 34", "seldom-seen"]


def check(spark, texts):
    got = spelling.group_variants(made_up_docs(spark, texts)).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == brute(texts)
    assert len(got) == len({r.word for r in got})


def test_all_pairs(spark):
    check(spark, made_up_words())


def test_groups_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE_CELLS", 40)
    check(spark, made_up_words(5))


def test_no_words(spark):
    check(spark, [None, "", "one two"])
    assert spelling.group_variants(made_up_docs(spark, ["abcdef"]).limit(0)).count() == 0
