"""Toxicity: a small recurrent network reads every passage of a document; the worst passage counts.

Words enter as a handful of numbers: how much more often the word itself, and the characters it
begins with, occur in toxic documents than in others. Character inputs recognise unseen forms of
known words. A bidirectional gated recurrent network with attention pooling turns each window of
``WINDOW`` words into one logit; windows overlap by half, so no phrase is always cut. A document's
score is the calibrated logit of its highest window.

The network is trained in numpy, in one task, on a bounded sample of labelled documents (``max_docs`` of
each class, none longer than ``max_chars``), so that only the finished model reaches the driver; scoring reads whole texts of any length, in chunks.

Odd input: null and empty texts get the score of a window without words; repeated rows score alike;
other columns pass through, an existing ``score`` column is replaced. Without labels of both kinds
every document scores the share of toxic labels (0.0 without labels).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableclean.llm.word_hashes import WordHasher, separators

WINDOW, STEP = 24, 12
HEADS = (3, 4, 5, 7)
INPUTS = len(HEADS) + 1
SLOTS = 1 << 18
HIDDEN = 8
CHUNK = 1 << 20


def _hasher() -> WordHasher:
    is_word = np.arange(256) >= 128
    is_word[48:58] = is_word[65:91] = is_word[97:123] = True
    return WordHasher(separators(is_word))


def word_slots(texts: list[str | None], hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Text index and table slots (words x INPUTS) of all words of ``texts``."""
    found = [(owners, np.stack([h & np.uint64(SLOTS - 1) for h in hashes], 1).astype(np.int32))
             for owners, hashes in hasher.batches(texts, HEADS)]
    return np.concatenate([o for o, _ in found]), np.concatenate([s for _, s in found])


def windows_of(owners: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first word and end of the text for every window; a text without words has one window."""
    sizes = np.bincount(owners, minlength=n_texts)
    ends = np.cumsum(sizes)
    counts = np.maximum(-(-(sizes - WINDOW) // STEP), 0) + 1
    owner = np.repeat(np.arange(n_texts), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return owner, (ends - sizes)[owner] + number * STEP, ends[owner]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Two gated recurrent layers, one per reading direction, and attention over their states."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.p = {}
        for d in "fb":
            self.p[f"W{d}"] = rng.normal(0, 0.4, (INPUTS, 3 * HIDDEN))
            self.p[f"U{d}"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            self.p[f"c{d}"] = np.zeros(3 * HIDDEN)
        self.p |= {"v": rng.normal(0, 0.3, 2 * HIDDEN), "u": rng.normal(0, 0.3, 2 * HIDDEN), "b": np.zeros(1)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Logits of windows ``x`` (WINDOW, n, INPUTS); with ``keep`` also what ``gradients`` needs."""
        n, h3 = x.shape[1], HIDDEN
        states, steps = np.empty((WINDOW, n, 2 * h3), np.float32), {"f": {}, "b": {}}
        for k, d in enumerate("fb"):
            given = x @ self.p[f"W{d}"] + self.p[f"c{d}"]
            h = np.zeros((n, h3), np.float32)
            for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
                past = h @ self.p[f"U{d}"]
                gates = _sigmoid(given[t, :, :2 * h3] + past[:, :2 * h3])
                z, r = gates[:, :h3], gates[:, h3:]
                new = np.tanh(given[t, :, 2 * h3:] + r * past[:, 2 * h3:])
                if keep:
                    steps[d][t] = (h, z, r, new, past[:, 2 * h3:])
                h = new + z * (h - new)
                states[t, :, k * h3:(k + 1) * h3] = h
        weight = np.where(mask, states @ self.p["v"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        logits = pooled @ self.p["u"] + self.p["b"]
        return (logits, (states, steps, weight, pooled)) if keep else logits

    def gradients(self, x: np.ndarray, mask: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        logits, (states, steps, weight, pooled) = self.forward(x, mask, keep=True)
        error = (_sigmoid(logits) - truth) / len(truth)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["u"], g["b"] = error @ pooled, error.sum(keepdims=True)
        to_pool = error[:, None] * self.p["u"]
        share = np.einsum("tnh,nh->tn", states, to_pool)
        share = weight * (share - (weight * share).sum(0))
        g["v"] = np.einsum("tn,tnh->h", share, states)
        to_states = weight[:, :, None] * to_pool + share[:, :, None] * self.p["v"]
        for k, d in enumerate("fb"):
            carried = np.zeros_like(steps[d][0][0])
            for t in range(WINDOW - 1, -1, -1) if d == "f" else range(WINDOW):
                h, z, r, new, past = steps[d][t]
                total = carried + to_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                d_new = total * (1 - z) * (1 - new * new)
                d_gates = np.concatenate([total * (h - new) * z * (1 - z), d_new * past * r * (1 - r)], 1)
                d_past = np.concatenate([d_gates, d_new * r], 1)
                d_given = np.concatenate([d_gates, d_new], 1)
                g[f"W{d}"] += x[t].T @ d_given
                g[f"c{d}"] += d_given.sum(0)
                g[f"U{d}"] += h.T @ d_past
                carried = total * z + d_past @ self.p[f"U{d}"].T
        return g


def _gather(inputs: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows as (WINDOW, n, INPUTS) and which places hold words; the first place always counts."""
    at = start + np.arange(WINDOW)[:, None]
    inside = at < end
    padded = np.concatenate([inputs, np.zeros((1, INPUTS), np.float32)])
    x = padded[np.where(inside, at, len(inputs))]
    inside[0] = True
    return x, inside


class ToxicityModel:
    """Input tables, the network and the calibration from a document's highest logit to its score."""

    def __init__(self, tables: np.ndarray | None, network: Network | None, scale: tuple[float, float]):
        self.tables, self.network, self.scale = tables, network, scale

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.scale[0])
        hasher, out, first, size = _hasher(), [], 0, 0
        for i, text in enumerate(texts):
            if size and size + len(text or "") > CHUNK:
                out.append(self._highest(texts[first:i], hasher))
                first, size = i, 0
            size += len(text or "")
        if first < len(texts):
            out.append(self._highest(texts[first:], hasher))
        slope, shift = self.scale
        return _sigmoid(slope * np.concatenate(out) + shift) if out else np.empty(0)

    def _highest(self, texts: list[str | None], hasher: WordHasher) -> np.ndarray:
        owners, slots = word_slots(texts, hasher)
        inputs = np.stack([self.tables[k][slots[:, k]] for k in range(INPUTS)], 1)
        owner, start, end = windows_of(owners, len(texts))
        highest = np.full(len(texts), -np.inf)
        for i in range(0, len(owner), 8192):
            part = slice(i, i + 8192)
            np.maximum.at(highest, owner[part], self.network.forward(*_gather(inputs, start[part], end[part])))
        return highest


def train_toxicity(texts: list[str], labels: np.ndarray, epochs: int = 12, seed: int = 0) -> ToxicityModel:
    """Fit on texts and 0/1 labels of whole documents.

    Only some windows of a toxic document are toxic, so each epoch trains on the window that the
    network itself finds worst in every document, plus random windows of clean documents.
    """
    labels = np.asarray(labels, np.float32)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(None, None, (float(labels.mean()) if len(labels) else 0.0, 0.0))
    rng = np.random.default_rng(seed)
    owners, slots = word_slots(texts, _hasher())
    prior = labels.mean()
    tables, inputs = np.zeros((INPUTS, SLOTS), np.float32), np.empty(slots.shape, np.float32)
    for k in range(INPUTS):
        pairs = np.unique(owners.astype(np.int64) * SLOTS + slots[:, k])
        seen, bad = np.bincount(pairs % SLOTS, minlength=SLOTS), np.bincount(
            pairs % SLOTS, weights=labels[pairs // SLOTS], minlength=SLOTS)

        def lean(bad_docs, all_docs):
            """Log-odds of toxicity beyond the prior, in units that suit the network."""
            return (np.log((bad_docs + prior) / (all_docs - bad_docs + 1 - prior)) - np.log(prior / (1 - prior))) / 2

        tables[k] = lean(bad, seen)
        # A training document must not vote on its own words.
        inputs[:, k] = lean(bad[slots[:, k]] - labels[owners], seen[slots[:, k]] - 1)
    owner, start, end = windows_of(owners, len(texts))

    def logits() -> np.ndarray:
        return np.concatenate([network.forward(*_gather(inputs, start[i:i + 8192], end[i:i + 8192]))
                               for i in range(0, len(owner), 8192)])

    def worst(value: np.ndarray) -> np.ndarray:
        order = np.lexsort((value, owner))
        return order[np.r_[owner[order][1:] != owner[order][:-1], True]]

    network = Network(seed)
    padded = np.concatenate([inputs.max(1), np.full(1, -9, np.float32)])
    value = np.array([padded[np.where(a < end, a, len(inputs))] for a in start + np.arange(WINDOW)[:, None]]).max(0)
    first, second, step = ({k: np.zeros_like(v) for k, v in network.p.items()} for _ in range(3))
    count = 0
    for _ in range(epochs):
        chosen = np.r_[worst(value), rng.choice(np.flatnonzero(labels[owner] == 0), len(texts) // 2)]
        rng.shuffle(chosen)
        for i in range(0, len(chosen), 32):
            part = chosen[i:i + 32]
            grads = network.gradients(*_gather(inputs, start[part], end[part]), labels[owner[part]])
            count += 1
            for k, g in grads.items():  # Adam
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                step[k] = first[k] / (1 - 0.9 ** count) / (np.sqrt(second[k] / (1 - 0.99 ** count)) + 1e-8)
                network.p[k] -= (0.01 * step[k]).astype(np.float32)
        value = logits()
    highest = np.full(len(texts), -np.inf)
    np.maximum.at(highest, owner, value)
    slope, shift = 1.0, 0.0
    for _ in range(500):
        error = _sigmoid(slope * highest + shift) - labels
        slope, shift = slope - 0.1 * float((error * highest).mean()), shift - 0.5 * float(error.mean())
    return ToxicityModel(tables, network, (max(slope, 0.1), shift))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 1500, max_chars: int = 20_000) -> ToxicityModel:
    """Train on labelled documents: ``labels`` has doc_id and toxic (0 or 1)."""
    chosen = None
    for kind in (0, 1):
        part = (labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
                .limit(max_docs))
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(F.broadcast(chosen), "doc_id")
            .repartition(1).sortWithinPartitions("doc_id", "text").select("text", "toxic"))

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if parts := list(batches):
            sample = pd.concat(parts)
            yield pd.DataFrame({"model": [pickle.dumps(train_toxicity(sample["text"].tolist(), sample["toxic"].to_numpy()))]})

    trained = rows.mapInPandas(train, "model binary").collect()
    return pickle.loads(trained[0]["model"]) if trained else train_toxicity([], np.empty(0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a document is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    return docs.withColumn("score", score("text"))
