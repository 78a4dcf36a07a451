"""Words of a text and hashes of word windows, for the operators that compare documents.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# Words whose hash a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
# Odd multipliers of the window polynomial and of the finishing mix (SplitMix64's).
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class WordHashes(dict):
    """Word (bytes) to its 64-bit hash, computed on first use."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of all texts in one array, and the number of words per text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        hashes, counts = [np.empty(0, np.uint64)], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            words = (text.lower() if lower else text).split() if text else []
            counts[i] = len(words)
            if words:
                hashes.append(np.fromiter(map(self.__getitem__, words), np.uint64, len(words)))
        return np.concatenate(hashes), counts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * MIX[0]
    values = (values ^ (values >> np.uint64(27))) * MIX[1]
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words (empty when there are fewer)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * STEP + words[i : i + n]
    return mixed(total)


def positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of the given lengths laid end to end: each item's row, and its place in the row."""
    row = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return row, np.arange(len(row)) - first[row]


def shingle_sets(texts: pa.Array, hashes: WordHashes, width: int, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Distinct window hashes of each text: (row, hash) sorted by both.

    A text with fewer words than ``width`` has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words, counts = hashes.of(texts, lower)
    row, place = positions(counts)
    windows = window_hashes(words, width)
    inside = place[: len(windows)] + width <= counts[row[: len(windows)]]
    rows, values = [row[: len(windows)][inside]], [windows[inside]]
    ends = np.cumsum(counts)
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        rows.append(np.array([i]))
        values.append(window_hashes(words[ends[i] - counts[i] : ends[i]], int(counts[i])))
    row, value = np.concatenate(rows), np.concatenate(values)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]
