"""Sequences compressed into a shared grammar: the commonest pair of neighbours becomes a new symbol, again and again."""

from __future__ import annotations

import numpy as np

LEAST_SHARED = 4  # occurrences from which a pair gets a rule of its own


def pair_places(codes: np.ndarray, code: int) -> np.ndarray:
    """Places of a pair, leaving out those that overlap the one before (``aaa`` holds ``aa`` once)."""
    places = np.flatnonzero(codes == code)
    new_run = np.r_[True, np.diff(places) > 1]
    start = np.maximum.accumulate(np.where(new_run, np.arange(len(places)), 0))
    return places[(np.arange(len(places)) - start) % 2 == 0]


def compress(symbols: np.ndarray, counts: np.ndarray, terminals: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """One symbol for each sequence, and the rules behind it.

    ``symbols`` (below ``terminals``) holds the sequences end to end,
    ``counts`` their lengths, all at least 1.  Rules come in batches of (left,
    right) pairs; rule ``i`` over all batches is symbol ``terminals + i`` and
    refers to symbols of earlier batches only.
    """
    symbols, owner = symbols.astype(np.int64), np.repeat(np.arange(len(counts)), counts)
    rules, known = [], terminals

    def replace(places: np.ndarray, names: np.ndarray) -> None:
        nonlocal symbols, owner
        symbols[places] = names
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        symbols, owner = symbols[keep], owner[keep]

    while len(symbols) > len(counts):
        codes = np.where(owner[1:] == owner[:-1], symbols[:-1] * known + symbols[1:], -1)
        pairs, times = np.unique(codes[codes >= 0], return_counts=True)
        common = int(np.argmax(times))
        if times[common] < LEAST_SHARED:
            break
        rules.append(np.array([divmod(int(pairs[common]), known)]))
        replace(pair_places(codes, pairs[common]), known)
        known += 1
    # What is left has few repeats: neighbours are joined two by two, in every sequence at once.
    while len(symbols) > len(counts):
        first = np.r_[True, owner[1:] != owner[:-1]]
        place = np.arange(len(symbols)) - np.maximum.accumulate(np.where(first, np.arange(len(symbols)), 0))
        left = np.flatnonzero((place[:-1] % 2 == 0) & (owner[1:] == owner[:-1]))
        pairs, names = np.unique(np.stack([symbols[left], symbols[left + 1]], axis=1), axis=0, return_inverse=True)
        rules.append(pairs)
        replace(left, known + names.ravel())
        known += len(pairs)
    return symbols, rules
