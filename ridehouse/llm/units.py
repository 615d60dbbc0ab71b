"""Ids of recurring units of text, looked up by sorted arrays instead of one by one.

A tokenizer treats some stretches of a text (*units*, such as a word with the
space before it) alike wherever they stand.  Each worker process keeps the ids
of the units it met.  Units are hashed, made distinct and looked up a batch at a
time in sorted order, which touches memory in sequence; only new ones reach
the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ridehouse.llm import words as W

#: Units that a worker process keeps; it starts afresh beyond that.
KEPT = 1_000_000

Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class UnitIds:
    """``encode`` gives the ids of new units, one after the other, and how many each has."""

    def __init__(self, encode: Encoder):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.begins, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.store, self.used = np.empty(1 << 20, np.uint32), 0

    def _learn(self, keys: np.ndarray, units: list[str]) -> None:
        ids, counts = self.encode(units)
        if self.used + len(ids) > len(self.store):
            self.store = np.append(self.store[: self.used], np.empty(self.used + len(ids), np.uint32))
        self.store[self.used : self.used + len(ids)] = ids
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.begins = np.insert(self.begins, at, self.used + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.used += len(ids)

    def ids_of(self, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts that begin at ``offsets``, and where each text's ids begin (one entry more).

        ``cuts`` marks the bytes where a unit begins, besides the first of each text.
        """
        cuts[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes, first, which = np.unique(W.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > KEPT:
            self._clear()
        at = np.searchsorted(self.keys, hashes)
        new = at == len(self.keys)
        new[~new] = self.keys[at[~new]] != hashes[~new]
        if new.any():
            body, fresh = data.tobytes(), first[new]
            units = [body[a:b].decode() for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist())]
            self._learn(hashes[new], units)
            at = np.searchsorted(self.keys, hashes)
        counts = self.counts[at]
        ids = self.store[W.ranges(self.begins[at], counts)]
        begins, counts = (np.cumsum(counts) - counts)[which], counts[which]
        total = np.concatenate(([0], np.cumsum(counts)))
        return ids[W.ranges(begins, counts)], total[np.searchsorted(starts, offsets)]


def with_ends(ids: np.ndarray, bounds: np.ndarray, before: list[int], after: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Put the same ids before and after those of each text."""
    extra = len(before) + len(after)
    texts = np.arange(len(bounds))
    wider = bounds + texts * extra
    out = np.empty(len(ids) + extra * (len(bounds) - 1), np.uint32)
    out[np.arange(len(ids)) + np.repeat(texts[:-1] * extra + len(before), np.diff(bounds))] = ids
    for k, i in enumerate(before):
        out[wider[:-1] + k] = i
    for k, i in enumerate(after):
        out[wider[1:] - len(after) + k] = i
    return out, wider
