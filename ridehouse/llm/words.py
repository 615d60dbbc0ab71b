"""Words and word sequences of many texts at once, as flat NumPy arrays.

A word is a maximal run of bytes other than the six ASCII white-space bytes
(0x20 and 0x09-0x0D); in UTF-8 these bytes never occur inside a longer
character, so byte positions cut texts exactly where characters do.  A null
text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: ASCII capitals to small letters, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Two odd multipliers, for two independent polynomial hashes modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """Words of a column: bytes of all texts, word bounds in them, first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than texts


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each text begins (one entry more)."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize)
    begin, end = int(offsets[0]), int(offsets[-1])
    flat = np.frombuffer(data, np.uint8, end - begin, begin) if end > begin else np.empty(0, np.uint8)
    return flat, offsets.astype(np.int64) - begin


def split_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> Words:
    """Word bounds in the texts that begin at ``offsets``; ``between`` marks the bytes that belong to no word."""
    gap = between[data]
    inside = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens, closes = ~gap, ~gap
    opens[1:] &= gap[:-1]
    opens[inside] = ~gap[inside]
    closes[:-1] &= gap[1:]
    last = inside[1:] - 1
    closes[last] = ~gap[last]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def words_of(texts: pa.Array) -> Words:
    """Words of a text column."""
    return split_words(*text_bytes(texts))


def _power_table(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, for at least ``n`` positions."""
    found = _powers.get(base)
    if found is None or len(found[0]) < n:
        size = max(n, (1 << 20) + 1)
        found = tuple(
            np.cumprod(np.append(np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)), dtype=np.uint64)
            for x in (base, pow(base, -1, 1 << 64))
        )
        if size <= 1 << 23:  # tables for a rare giant text are not kept
            _powers[base] = found
    return found


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``; equal spans hash alike."""
    up, down = _power_table(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths * np.uint64(BASES[1]))


def run_hashes(values: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive values."""
    starts = np.arange(max(0, len(values) - length + 1))
    return span_hashes(values, starts, starts + length, base)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def spaced(words: Words) -> Words:
    """The same words with one space after each and nothing else between them."""
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1) - 1
    data = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
    starts = ends - lengths
    data[ranges(starts, lengths)] = words.data[ranges(words.starts, lengths)]
    return Words(data, starts, ends, words.first)


def byte_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of ``data`` as a binary column; spans may overlap."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    body = data[ranges(starts, lengths)]
    wide = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(body)]
    )
    return wide.cast(pa.binary())
