"""Toxicity by held-out accuracy and gradients, neighbours by recall, the mix by its shares."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableclean.llm import jobs, mixing, neighbours, toxicity
from tests.llm.odd_rows import made_up_docs


def test_toxicity_gradients():
    rng = np.random.default_rng(5)
    network = toxicity.Network(1)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    x, truth = rng.normal(size=(toxicity.WINDOW, 6, toxicity.INPUTS)), rng.integers(0, 2, 6)
    mask = rng.random((toxicity.WINDOW, 6)) < 0.8
    mask[0] = True
    x = x * mask[:, :, None]

    def loss():
        p = 1 / (1 + np.exp(-network.forward(x, mask)))
        return -np.mean(np.log(np.where(truth, p, 1 - p)))

    for name, grad in network.gradients(x, mask, truth).items():
        at = tuple(rng.integers(0, n) for n in grad.shape)
        before, values = network.p[name][at], []
        for step in (1e-3, -1e-3):
            network.p[name][at] = before + step
            values.append(loss())
        network.p[name][at] = before
        assert abs((values[0] - values[1]) / 2e-3 - grad[at]) < 1e-4, name


def test_toxicity_held_out(spark, sf_mid):
    # Insults made up for the test, placed anywhere in longer texts.
    rng = np.random.default_rng(2)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ta", "so", "vi", "no", "du")]
    texts = []
    for i in range(400):
        words = list(rng.choice(plain, rng.integers(5, 200)))
        if i % 4 == 0:
            words.insert(rng.integers(len(words)), f"grumbl{rng.choice(list('abcdefgh'))}{i % 9}")
        texts.append(" ".join(words))
    labels = np.arange(400) % 4 == 0
    model = toxicity.train_toxicity(texts[:300], labels[:300])
    assert ((model.score(texts[300:]) >= 0.3) == labels[300:]).mean() >= 0.95
    odd = [None, "", "!!", "x" * 3_000_000, texts[0], texts[0]]
    scores = model.score(odd)
    assert np.isfinite(scores).all() and scores[4] == scores[5] and ((scores >= 0) & (scores <= 1)).all()
    assert np.allclose(model.score(texts), np.concatenate([model.score([t]) for t in texts]), atol=1e-5)
    docs = made_up_docs(spark)
    unlabelled = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score_toxicity(docs, unlabelled).collect()} == {0.0}


def brute_neighbours(rows, queries, k):
    out = {}
    for q, v in queries:
        near = sorted((-float(np.dot(v, x)), i) for i, x in rows if i != q)[:k]
        out[q] = [i for _, i in near]
    return out


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    x[200:700] = x[3]  # one vector held by a third of all rows
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] + [1.0] * 11), (2003, [None] + [1.0] * 11), (None, rows[0][1]),
           (2005, [float("inf")] * 12), (2006, [1.0, 2.0]), (2007, []), rows[5]]
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows + odd], "vec_id long, embedding array<double>, point string, rank int")
    got: dict = {}
    for r in neighbours.search(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - float(np.dot(x[r.query_id], x[r.vec_id]))) < 1e-9
    want = brute_neighbours(list(enumerate(x)), [(i, x[i]) for i in range(0, 1500, 20)], 10)
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9
    few = neighbours.search(table.where("vec_id < 3"), F.col("vec_id") == 0, k=10)
    assert few.count() == 2 and neighbours.search(table.limit(0), F.lit(True)).count() == 0


def test_mix(spark):
    rows = [(i, "some words " * (1 + i % 5), "en" if i % 3 else "de", f"src{i % 4}", None, "clash", "clash") for i in range(20_000)]
    docs = spark.createDataFrame(rows, made_up_docs(spark, []).schema)
    targets = {"source": {"src0": 0.4, mixing.OTHER: 0.6}, "lang": {"en": 0.5, "de": 0.4, "fr": 0.1}}
    mixed = mixing.sample_to_mix(docs, targets).cache()
    total = mixed.agg(F.sum(F.col("n_tokens") * F.col("rate"))).first()[0]
    expected = F.sum(F.col("n_tokens") * F.col("rate")) / total
    shares = {r[0]: r[1] for r in mixed.groupBy("lang").agg(expected).collect()}
    assert abs(shares["en"] - 5 / 9) < 1e-4 and abs(shares["de"] - 4 / 9) < 1e-4
    assert abs({r[0]: r[1] for r in mixed.groupBy("source").agg(expected).collect()}["src0"] - 0.4) < 1e-4
    drawn = mixed.agg(F.sum(F.col("n_tokens") * F.col("copies"))).first()[0]
    assert abs(drawn / total - 1) < 0.05
    odd = mixing.sample_to_mix(mixing.add_topic(made_up_docs(spark)), jobs.MIX)
    assert odd.count() == made_up_docs(spark).count() and odd.where("rate IS NULL OR copies IS NULL").count() == 0
    assert mixing.sample_to_mix(docs.limit(0), targets).count() == 0


def test_mix_repeats_scarce_documents_and_keeps_the_others(spark):
    rows = [(i, "some words", "en", "src0" if i % 50 == 0 else "src1", None, "clash", "clash") for i in range(5_000)]
    docs = spark.createDataFrame(rows, made_up_docs(spark, []).schema)
    targets = {"source": {"src0": 0.3, mixing.OTHER: 0.7}}
    mixed = mixing.sample_to_mix(docs, targets).cache()
    assert mixed.where("copies < 1").count() == 0
    copies = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum("copies")).collect()}
    assert copies["src1"] == 4_900 and abs(copies["src0"] / 2_100 - 1) < 0.05
    small = mixing.sample_to_mix(docs, targets, most=1.0).agg(F.sum("copies")).first()[0]
    assert abs(small / 5_000 - 1) < 0.05


def shares_of(fitted, name):
    return {r[0]: r[1] for r in fitted.groupBy(f"_{name}").agg(F.sum("weight")).collect()}


def test_rake_goes_on_while_it_converges(spark):
    cells = spark.createDataFrame([("src0", "en", 99_900), ("src0", "de", 100), (mixing.OTHER, "en", 200), (mixing.OTHER, "de", 99_800)],
                                  "_source string, _lang string, tokens long")
    fitted = mixing.rake(cells, {"source": {"src0": 0.3, mixing.OTHER: 0.7}, "lang": {"en": 0.35, "de": 0.65}})
    assert abs(shares_of(fitted, "source")["src0"] - 0.3) < 2e-6 and abs(shares_of(fitted, "lang")["en"] - 0.35) < 2e-6


def test_rake_reports_shares_that_contradict_each_other(spark):
    cells = spark.createDataFrame([("src0", "en", 10), (mixing.OTHER, "de", 10)], "_source string, _lang string, tokens long")
    with pytest.warns(UserWarning, match="source src0: 0.6000 instead of 0.3000"):
        mixing.rake(cells, {"source": {"src0": 0.3, mixing.OTHER: 0.7}, "lang": {"en": 0.6, "de": 0.4}})


def test_values_without_a_target_keep_their_share(spark):
    cells = spark.createDataFrame([("en", 60), ("de", 30), (mixing.OTHER, 10)], "_lang string, tokens long")
    fitted = shares_of(mixing.rake(cells, {"lang": {"en": 0.5, "de": 0.5}}), "lang")
    assert fitted == pytest.approx({"en": 0.45, "de": 0.45, mixing.OTHER: 0.1})


def test_mix_job_keeps_documents_without_language_and_levels_sources(spark, sf_odd):
    mixed = jobs.mix_documents(spark, sf_odd).cache()
    unknown = mixed.where("lang IS NULL AND n_tokens > 0")
    assert unknown.where("copies > 0").count() > 0 and unknown.where("rate = 0").count() == 0
    tokens = [r[0] for r in mixed.where("source LIKE 'src%' AND source != 'src0'").groupBy("source")
              .agg(F.sum(F.col("n_tokens") * F.col("rate"))).select("sum((n_tokens * rate))").collect()]
    assert len(tokens) == 19 and max(tokens) < 1.001 * min(tokens)


def test_toxicity_is_not_trained_on_the_driver(spark, monkeypatch):
    # Made-up documents of two kinds.
    docs = spark.createDataFrame([(i, "you are awful" if i % 2 else "a fine day") for i in range(20)], "doc_id long, text string")
    driver, train = os.getpid(), toxicity.train_toxicity

    def elsewhere(texts, labels):
        assert os.getpid() != driver
        return train(texts, labels)

    monkeypatch.setattr(toxicity, "train_toxicity", elsewhere)
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS toxic"))
    assert model.score(["you are awful"])[0] > model.score(["a fine day"])[0]
