"""Encoding of many texts with a byte-level BPE tokenizer file.

The tokenizer first splits a text into letters, digits, other signs and white
space, each with at most one space before it, and never joins tokens across
these borders.  ``unit_starts`` marks those borders that are easy to see in the
bytes; between two of them, a text has the same ids wherever it stands.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ridehouse.llm import words as W
from ridehouse.llm.units import UnitIds

# classes of bytes, for the borders between units
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_AFTER_SPACE = _VISIBLE.copy()
_AFTER_SPACE[128:] = True
_AFTER_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = False  # some characters with these first bytes are white space
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,!?;:")] = True
_ACCENTED = np.zeros(256, bool)
_ACCENTED[0x80:0xC0] = True
_ACCENTED[[0x97, 0xB7]] = False  # the signs for times and divided by


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Mask of bytes before which the tokenizer always splits."""
    starts = np.zeros(len(data), bool)
    if len(data) < 3:
        return starts
    a, b, c = data[:-2], data[1:-1], data[2:]
    # a space before something visible; a stop behind a letter; a letter that begins a line
    starts[1:-1] = (b == 0x20) & _AFTER_SPACE[c]
    starts[2:] |= _STOP[c] & (_LETTER[b] | ((a == 0xC3) & _ACCENTED[b]))
    starts[2:] |= _LETTER[c] & (b == 0x0A) & _VISIBLE[a]
    return starts


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class ByteBpe:
    """A tokenizer file and the ids of the units seen so far."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.units = UnitIds(self._encode_units)

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words take the short way, straight to the merges; the rest is encoded in full."""
        tokenize, letters = self.tokenizer.model.tokenize, self.letters
        word = [u.isalpha() or (u[0] == " " and u[1:].isalpha()) for u in units]
        rest = iter(
            self.tokenizer.encode_batch_fast([u for u, w in zip(units, word) if not w], add_special_tokens=False)
        )
        found = [
            [t.id for t in tokenize(u.encode().decode("latin-1").translate(letters))] if w else next(rest).ids
            for u, w in zip(units, word)
        ]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for x in found for i in x), np.uint32, int(counts.sum())), counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array, and where each text begins in it (one entry more).

        A null text counts as empty.
        """
        data, offsets = W.text_bytes(texts)
        return self.units.ids_of(data, offsets, unit_starts(data))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The worker process's copy of a tokenizer."""
    return ByteBpe(path)
