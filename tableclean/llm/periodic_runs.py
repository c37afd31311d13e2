"""Periodic runs: stretches of a document whose words repeat with a period, such as looped output.

A run is a stretch of consecutive words in which words q apart are identical, q being the smallest such
period, that is at least ``MIN_LENGTH`` words and ``MIN_REPEATS`` periods long and can't be extended on
either side. Words are separated by white space and compared as they are.

Runs are found on a grammar of the words. Re-Pair replaces frequent pairs of neighbouring symbols by new
symbols until no pair recurs; what is left of each stretch is then paired up in halves. So every symbol is
a rule of two symbols, and every run crosses the boundary of the smallest symbol that contains it. The
runs across a boundary are computed once per rule, however often its text occurs, then translated to all
places that the grammar derives the rule at. Of runs with the same period that lie in each other only
the widest is kept, and that is the whole run.

Within a run every ``WINDOW`` consecutive words occur at least twice in the document. Only stretches with
that property go into the grammar, which loses no run and spares ordinary prose the work.

Odd input: null, empty and blank texts have no words and no runs; texts are read whole whatever their
length; every row is judged by itself, so repeated rows and ids give repeated results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableclean.llm.word_hashes import mix

MIN_LENGTH = 24
MIN_REPEATS = 3
WINDOW = 8
WORDS_AT_ONCE = 1 << 19  # texts are read together up to this many words
PERIODS_AT_ONCE = 1 << 20

_PRIMES = (2147483647, 2147483629)


def _ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: each element's group, and its number within the group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _windows(words: np.ndarray) -> np.ndarray:
    """A hash of the ``WINDOW`` words from each position on; the last ones run over the end."""
    h = mix(np.concatenate([words.astype(np.uint64), np.zeros(WINDOW, np.uint64)]))
    step = 1
    while step < WINDOW:
        h = mix(h[:-step] * np.uint64(3) + h[step:])
        step *= 2
    return h[:len(words)]


def recurring_stretches(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all stretches of ``MIN_LENGTH`` or more words whose windows all recur in their text.

    ``words`` holds the word numbers of all texts, which begin at ``starts``.
    """
    if len(words) < MIN_LENGTH:
        return np.empty(0, int), np.empty(0, int)
    sizes = np.diff(np.append(starts, len(words)))
    text, at = _ragged(sizes)
    inside = np.flatnonzero(at <= sizes[text] - WINDOW)
    keys = mix(_windows(words)[inside] + text[inside].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    recurs = np.zeros(len(words) + 2, np.int8)
    recurs[1 + inside[order[same[1:] | same[:-1]]]] = 1
    # The last windows of a text run over its end and never count, so no stretch leaves its text.
    edges = np.flatnonzero(np.diff(recurs))
    first, last = edges[::2], edges[1::2] + WINDOW - 1
    long = last - first >= MIN_LENGTH
    return first[long], last[long]


class Grammar:
    """Rules of two symbols each that derive all stretches of ``words``, given by their lengths."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        self.n_words = int(words.max()) + 1 if len(words) else 0
        self.left, self.right, self.first, self.length, self.half = ([np.empty(0, int)] for _ in range(5))
        self.symbols, self.at, self.size = words.astype(int), np.arange(len(words)), np.ones(len(words), int)
        self.stretch = np.repeat(np.arange(len(lengths)), lengths)
        self.n_rules = 0
        while self._replace(self._frequent()):
            pass
        while self._replace(self._neighbours()):
            pass
        self.left, self.right, self.first, self.length, self.half = (
            np.concatenate(x) for x in (self.left, self.right, self.first, self.length, self.half))

    def _frequent(self) -> np.ndarray:
        """Places of recurring pairs that no more frequent pair overlaps.

        Frequencies are compared by order of magnitude and ties broken by a hash, so that one pass
        replaces many pairs.
        """
        s = self.symbols
        pairs = np.flatnonzero(self.stretch[1:] == self.stretch[:-1])
        if not len(pairs):
            return pairs
        _, pair, times = np.unique(s[pairs] * (self.n_words + self.n_rules) + s[pairs + 1], return_inverse=True, return_counts=True)
        tie = mix(np.arange(len(times), dtype=np.uint64)) >> np.uint64(8)
        weight = np.full(len(s) + 1, -1, int)
        weight[pairs + 1] = np.where(times > 1, np.log2(times).astype(int) << 56, -1)[pair] | tie[pair].astype(int)
        weight[pairs[times[pair] < 2] + 1] = -1
        # Equal neighbours are the same pair over and over, as in a word said many times: take every other one.
        edge = np.flatnonzero(np.diff(weight, prepend=-2))
        group, nth = _ragged(np.diff(np.append(edge, len(weight))))
        value = weight[edge]
        top = (value > np.append(-1, value[:-1])) & (value > np.append(value[1:], -1))
        return np.flatnonzero(top[group] & (nth % 2 == 0)) - 1

    def _neighbours(self) -> np.ndarray:
        """Every other place of each stretch that isn't a single symbol yet."""
        _, counts = np.unique(self.stretch, return_counts=True)
        group, nth = _ragged(counts)
        return np.flatnonzero((nth % 2 == 0) & (nth + 1 < counts[group]))

    def _replace(self, places: np.ndarray) -> bool:
        """Make a rule of every pair that begins at ``places`` and put its symbol there."""
        if not len(places):
            return False
        s, base = self.symbols, self.n_words + self.n_rules
        _, one, rule = np.unique(s[places] * base + s[places + 1], return_index=True, return_inverse=True)
        one = places[one]
        self.left.append(s[one])
        self.right.append(s[one + 1])
        self.first.append(self.at[one])
        self.half.append(self.size[one])
        self.length.append(self.size[one] + self.size[one + 1])
        self.n_rules += len(one)
        s[places] = base + rule
        self.size[places] += self.size[places + 1]
        self.symbols, self.at, self.size, self.stretch = (
            np.delete(x, places + 1) for x in (self.symbols, self.at, self.size, self.stretch))
        return True

    def derive(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places in the words where the ``wanted`` rules occur: rule, place."""
        if not wanted.any():
            return np.empty(0, int), np.empty(0, int)
        leads = wanted.copy()
        for rule in range(self.n_rules):  # a rule comes after the rules in it
            left, right = self.left[rule] - self.n_words, self.right[rule] - self.n_words
            leads[rule] |= (left >= 0 and leads[left]) or (right >= 0 and leads[right])
        rules, places = self.symbols - self.n_words, self.at
        found = []
        while len(rules):
            on = np.flatnonzero(rules >= 0)
            on = on[leads[rules[on]]]
            rules, places = rules[on], places[on]
            found.append((rules[wanted[rules]], places[wanted[rules]]))
            rules, places = (np.concatenate([self.left[rules], self.right[rules]]) - self.n_words,
                             np.concatenate([places, places + self.half[rules]]))
        return np.concatenate([r for r, _ in found]), np.concatenate([p for _, p in found])


class _Matches:
    """How far equality of words that are a period apart reaches, by hashes of all prefixes."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for k, prime in enumerate(_PRIMES):
            powers = np.ones(len(words) + 1, int)
            known, base = 1, 1_000_003 + k
            while known < len(powers):
                step = pow(base, known, prime)
                powers[known:2 * known] = powers[:len(powers) - known][:known] * step % prime
                known *= 2
            values = (mix(words.astype(np.uint64) + np.uint64(k)) % np.uint64(prime)).astype(int)
            self.sums.append(np.append(0, np.cumsum(values * powers[:-1] % prime) % prime))
            self.powers.append(powers)

    def _equal(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        same = np.ones(len(start), bool)
        for sums, powers, prime in zip(self.sums, self.powers, _PRIMES):
            here, there = (sums[end] - sums[start]) % prime, (sums[end + period] - sums[start + period]) % prime
            same &= here * powers[period] % prime == there
        return same

    def reach(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``at`` on, or before it, equal the word a period later; at most ``most``."""
        low, high = np.zeros(len(at), int), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            start, end = (at, at + middle) if forward else (at - middle, at)
            same = self._equal(start, end, period)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _crossing(grammar: Grammar, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across the boundaries of all rules, within each rule's text: rule, start in it, length, period."""
    matches, windows = _Matches(words), np.append(_windows(words), np.zeros(WINDOW, np.uint64))
    rules = np.flatnonzero(grammar.length >= MIN_LENGTH)
    cuts = np.searchsorted(np.cumsum(grammar.length[rules] // MIN_REPEATS), np.arange(0, grammar.length[rules].sum(), PERIODS_AT_ONCE))
    found = []
    for part in np.split(rules, np.unique(cuts[cuts > 0])):
        group, period = _ragged(grammar.length[part] // MIN_REPEATS)
        rule, period = part[group], period + 1
        low = grammar.first[rule]
        high, boundary = low + grammar.length[rule], low + grammar.half[rule]
        # In a run across the boundary, words equal those a period later from the word before the boundary
        # on, or from one period before the boundary on; and they do so for two windows of words at least.
        for at in (boundary - 1, boundary - period):
            fits = (at >= low) & (at + period < high)
            a = np.where(fits, at, 0)
            b = np.minimum(a + period, len(words))
            early = np.maximum(a - WINDOW + 1, 0)
            like = (windows[a] == windows[b]) | (windows[early] == windows[np.minimum(early + period, len(words))])
            k = np.flatnonzero(fits & like)
            q, p = period[k], at[k]
            ahead = matches.reach(p, q, high[k] - q - p, forward=True)
            behind = matches.reach(p, q, p - low[k], forward=False)
            length = ahead + behind + q
            start = p - behind
            keep = ((ahead > 0) & (length >= np.maximum(MIN_LENGTH, MIN_REPEATS * q))
                    & (start < boundary[k]) & (start + length > boundary[k]))
            found.append(np.stack([rule[k], start - low[k], length, q])[:, keep])
    return tuple(np.concatenate(found, axis=1)) if found else tuple(np.empty((4, 0), int))


def runs_of(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs in stretches of the given lengths: rows (start, length, period) by start, then period."""
    grammar = Grammar(words, lengths)
    rule, offset, length, period = _crossing(grammar, words)
    wanted = np.zeros(grammar.n_rules, bool)
    wanted[rule] = True
    at_rule, place = grammar.derive(wanted)
    by_rule = np.argsort(rule, kind="stable")
    low = np.searchsorted(rule[by_rule], at_rule)
    group, nth = _ragged(np.searchsorted(rule[by_rule], at_rule, side="right") - low)
    run = by_rule[low[group] + nth]
    start, length, period = place[group] + offset[run], length[run], period[run]
    # Parts of a run that were found in smaller rules lie inside it.
    order = np.lexsort([-length, start, period])
    start, length, period = start[order], length[order], period[order]
    reach = period * (len(words) + 1) + start + length
    widest = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1]) if len(reach) else np.empty(0, bool)
    runs = np.stack([start, length, period], axis=1)[widest]
    # A run also repeats with every multiple of its period; the smallest counts.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)) if len(runs) else np.empty(0, bool)
    runs = runs[new]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def find_in_texts(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, str]]:
    """Per text: number of words, runs, and the text without the repeats, words joined by one space."""
    waiting: list[list[bytes]] = []
    size = 0
    for text in texts:
        # Without an argument, bytes are split at exactly the ASCII white space.
        waiting.append((text or "").encode("utf-8", "surrogatepass").split())
        size += len(waiting[-1])
        if size >= WORDS_AT_ONCE:
            yield from _find(waiting)
            waiting, size = [], 0
    yield from _find(waiting)


def _find(texts: list[list[bytes]]) -> Iterator[tuple[int, np.ndarray, str]]:
    number = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts], int)
    words = np.fromiter((number[w] for t in texts for w in t), np.int64, sizes.sum())
    starts = np.cumsum(sizes) - sizes
    first, last = recurring_stretches(words, starts)
    runs = np.empty((0, 3), int)
    if len(first):
        stretch, nth = _ragged(last - first)
        runs = runs_of(words[first[stretch] + nth], last - first)
        runs[:, 0] = (first[stretch] + nth)[runs[:, 0]]
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    for i, said in enumerate(texts):
        low, high = np.searchsorted(owner, [i, i + 1])
        own = runs[low:high] - [starts[i], 0, 0]
        if len(own):
            change = np.zeros(len(said) + 1, int)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            said = [w for w, repeats in zip(said, np.cumsum(change)) if not repeats]
        yield int(sizes[i]), own, b" ".join(said).decode("utf-8", "surrogatepass")


def find_runs(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_words, runs (start, length, period; by start, then period) and collapsed.

    ``collapsed`` is the text with only the first period of each run, its words joined by one space.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(find_in_texts(batch["text"].tolist()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [n for n, _, _ in found],
                                "runs": [[dict(zip(("start", "length", "period"), r)) for r in runs.tolist()] for _, runs, _ in found],
                                "collapsed": [text for _, _, text in found]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        find, f"doc_id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per document: its number of runs, the most repetitive one, and digests of all runs and the collapsed text."""
    # Fractions are compared by cross products, which are exact.
    best = F.array_sort("runs", lambda a, b: F.when(a["length"] * b["period"] > b["length"] * a["period"], -1)
                        .when(a["length"] * b["period"] < b["length"] * a["period"], 1)
                        .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                        .when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0))[0]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (found.withColumn("best", F.when(F.size("runs") > 0, best))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
