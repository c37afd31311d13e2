"""Hashes of all words of many texts at once, computed on arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Any odd multiplier has an inverse modulo 2^64, which lets a prefix sum give every word's hash.
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Splits bytes into words at given separator bytes and hashes every word.

    ``table`` maps each byte value before hashing; bytes mapped to 0 separate words.
    """

    def __init__(self, table: np.ndarray):
        self.table = table.astype(np.uint8)
        self.powers, self.inverses = _powers(_BASE, _PIECE + 1), _powers(_INVERSE, _PIECE + 1)

    def _pieces(self, text: bytes) -> Iterator[bytes]:
        """Cut a long text between words; a word longer than a piece makes a longer piece."""
        start = 0
        while len(text) - start > _PIECE:
            cut, seen = 0, start
            while not cut and seen < len(text):
                gaps = np.flatnonzero(self.table[np.frombuffer(text[seen:seen + _PIECE], np.uint8)] == 0)
                # The last gap of the first window, or the first one after a word that fills it.
                cut = seen + int(gaps[-1 if seen == start else 0]) + 1 if len(gaps) else 0
                seen += _PIECE
            cut = cut or len(text)
            yield text[start:cut]
            start = cut
        yield text[start:]

    def _hash(self, joined: bytes, heads: tuple[int, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
        chars = self.table[np.frombuffer(joined, np.uint8)]
        if len(chars) >= len(self.powers):
            self.powers, self.inverses = _powers(_BASE, len(chars) + 1), _powers(_INVERSE, len(chars) + 1)
        inside = np.zeros(len(chars) + 2, np.int8)
        inside[1:-1] = chars != 0
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(chars * self.powers[:len(chars)], out=sums[1:])
        found = []
        for head in (0, *heads):
            stops = np.minimum(starts + head, ends) if head else ends
            found.append(mix((sums[stops] - sums[starts]) * self.inverses[starts] + np.uint64(head)))
        return starts, found

    def batches(self, texts: list[str | None], heads: tuple[int, ...] = ()) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield (text index per word, [word hashes, hashes of the first ``heads`` bytes...]) in text order.

        Texts are processed together up to a fixed number of bytes, so memory doesn't grow with them.
        """
        waiting, owners, size = [], [], 0
        for i, text in enumerate(texts):
            for piece in self._pieces((text or "").encode("utf-8", "surrogatepass")):
                if size + len(piece) + 1 > _PIECE and waiting:
                    yield self._flush(waiting, owners, heads)
                    waiting, owners, size = [], [], 0
                waiting.append(piece)
                owners.append(i)
                size += len(piece) + 1
        if waiting:
            yield self._flush(waiting, owners, heads)

    def _flush(self, pieces: list[bytes], owners: list[int], heads: tuple[int, ...]):
        starts, found = self._hash(b"\n".join(pieces), heads)
        offsets = np.cumsum([0, *(len(p) + 1 for p in pieces[:-1])])
        return np.asarray(owners)[np.searchsorted(offsets, starts, side="right") - 1], found


def separators(is_word: np.ndarray) -> np.ndarray:
    """Byte table that lower-cases A-Z and turns every byte outside ``is_word`` into a separator."""
    table = np.arange(256)
    table[65:91] += 32
    return np.where(is_word, table, 0)


def spaced_words() -> WordHasher:
    """A hasher of words separated by white space, A-Z lower-cased."""
    is_word = np.ones(256, bool)
    is_word[[0x20, *range(0x09, 0x0E)]] = False
    table = separators(is_word)
    # Byte 0 is a word character here, but 0 marks separators; 255 is free, as UTF-8 never uses it.
    table[0] = 255
    return WordHasher(table)


def shingle_sets(texts: list[str | None], hasher: WordHasher, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``shingle`` words, or of all its words if it has fewer."""
    words: list[list[np.ndarray]] = [[] for _ in texts]
    for owners, (hashes,) in hasher.batches(texts):
        cuts = np.flatnonzero(np.diff(owners)) + 1
        for first, part in zip(owners[np.r_[0, cuts]] if len(owners) else [], np.split(hashes, cuts)):
            words[first].append(part)
    for parts in words:
        w = np.concatenate(parts) if parts else np.empty(0, np.uint64)
        size = min(shingle, len(w))
        if not size:
            yield w
            continue
        total = np.full(len(w) - size + 1, size, np.uint64)
        for k in range(size):
            total = mix(total + w[k:len(w) - size + 1 + k])
        yield np.unique(total)
