"""Documents made up for the tests: ordinary, empty, missing, very long, repeated and clashing rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, at string"


def made_up_texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Random prose over a small vocabulary, near copies of it, and odd texts."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "nu", "re", "É") for b in ("ta", "so", "vi", "no", "du", "pe", "X")]
    prose = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice((3, 8, 30, 60)))) for _ in range(n)]
    texts: list[str | None] = []
    for i, line in enumerate(prose):
        other = prose[rng.randrange(n)].split()
        other[rng.randrange(len(other))] = "edited"
        texts.append(line if i % 3 else line + "\n" + " ".join(other) + ".\n" + prose[0])
    return [*texts, texts[0], texts[5], None, "", " \n\t ", "one", "five words are one shingle",
            " ".join(rng.choice(vocabulary) for _ in range(20_000))]


def made_up_docs(spark, texts=None):
    texts = made_up_texts() if texts is None else texts
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"src{i % 3}", None, "clash", "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
