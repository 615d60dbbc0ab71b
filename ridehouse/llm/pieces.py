"""SentencePiece encoding by merge rounds over flat arrays.

A BPE piece model joins, again and again, the neighbouring pair whose joined
piece scores best, the leftmost first.  Here this happens for all new units of
a batch at once.  Their characters lie in one flat array, cut into segments that
no piece can cross.  Each round finds the best pair of every segment, joins it,
and closes the gaps; segments without a pair that can be joined leave.

Where no longer piece could overtake the best pair, all its occurrences in a
segment join in the same round; else only the leftmost does.  The result is the
library's, token by token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ridehouse.llm import words as W
from ridehouse.llm.units import UnitIds, with_ends

SPACE = "▁"  # how the model writes a space
NEVER = np.iinfo(np.int32).max


class PieceModel:
    """The merge table of a model file, and the ids of the units seen so far."""

    def __init__(self, path: str):
        self.library = library = SentencePieceProcessor(model_file=path)
        usual = [
            i
            for i in range(library.get_piece_size())
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
        ]
        names = [library.id_to_piece(i) for i in usual]
        if library.normalize("a  Ａ") != f"{SPACE}a{SPACE}{SPACE}Ａ" or any(
            SPACE in x.lstrip(SPACE) for x in names
        ):
            raise ValueError("only models that keep texts as they are and put spaces first are supported")
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32)

        # symbols: pieces by their id, then characters that are no piece themselves, then unknown ones
        symbols = dict(zip(names, usual))
        letters = sorted({c for x in names for c in x} - symbols.keys())
        symbols |= {c: library.get_piece_size() + k for k, c in enumerate(letters)}
        self.unknown = library.get_piece_size() + len(letters)
        self.symbol_of = np.full(0x110000, self.unknown, np.int32)
        for c, k in symbols.items():
            if len(c) == 1:
                self.symbol_of[ord(c)] = k

        _, ranks = np.unique([-library.get_score(i) for i in usual], return_inverse=True)
        rank_of = dict(zip(names, ranks.tolist()))
        pairs = sorted(
            (symbols[x[:k]] << 32 | symbols[x[k:]], rank_of[x], symbols[x])
            for x in names
            for k in range(1, len(x))
            if x[:k] in symbols and x[k:] in symbols
        )
        keys, ranks, joined = (np.array(x, np.int64) for x in zip(*pairs))
        self.keys = np.append(keys, NEVER << 32)
        self.ranks = np.append(ranks, NEVER).astype(np.int32)
        self.joined = np.append(joined, 0).astype(np.int32)
        # a rank is steady if what it makes joins further only at worse ranks
        own = np.full(self.unknown + 1, -1)
        own[usual] = [rank_of[x] for x in names]
        self.steady = np.ones(int(ranks.max()) + 1, bool)
        for side in (keys >> 32, keys & 0xFFFFFFFF):
            late = ranks <= own[side]
            self.steady[own[side[late]]] = False
        inner = {ord(a) << 32 | ord(b) for x in names for a, b in zip(x, x[1:])}
        self.inner = np.array(sorted(inner), np.int64)
        # neighbouring ASCII characters that no piece holds, with a space for its sign
        self.apart = np.zeros((256, 256), bool)
        self.apart[:128, :128] = True
        for a, b in {(a, b) for x in names for a, b in zip(x.replace(SPACE, " "), x.replace(SPACE, " ")[1:])}:
            if ord(a) < 128 and ord(b) < 128:
                self.apart[ord(a), ord(b)] = False
        self.units = UnitIds(self._encode_units)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rows of the merge table for neighbouring symbols; the last row means none."""
        wanted = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[found] == wanted, found, len(self.keys) - 1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in one array, and where each word's ids begin (one entry more)."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        bounds = np.cumsum([0, *map(len, words)])
        new = np.ones(len(codes), bool)  # segments begin where no piece holds both neighbours
        new[1:] = ~np.isin(codes[:-1] << 32 | codes[1:], self.inner)
        new[bounds[:-1][bounds[:-1] < bounds[1:]]] = True

        result = self.symbol_of[codes]  # symbols stay at the position of their first character
        gone = np.zeros(len(codes), bool)
        at, segment = np.arange(len(codes)), np.cumsum(new) - 1
        row = np.full(len(at), len(self.keys) - 1)
        row[:-1] = np.where(new[1:], row[:-1], self._look_up(result[:-1], result[1:]))
        while len(at):
            rank = self.ranks[row]
            begins = np.flatnonzero(np.diff(segment, prepend=-1))
            sizes = np.diff(np.append(begins, len(at)))
            least = np.minimum.reduceat(rank, begins)
            live = np.repeat(least < NEVER, sizes)
            if not live.all():
                at, segment, row, rank = at[live], segment[live], row[live], rank[live]
                sizes, least = sizes[least < NEVER], least[least < NEVER]
                if not len(at):
                    break
            best = np.flatnonzero(rank == np.repeat(least, sizes))
            first = np.diff(segment[best], prepend=-1) != 0
            run = np.maximum.accumulate(np.where(first | (np.diff(best, prepend=-2) != 1), np.arange(len(best)), 0))
            best = best[((np.arange(len(best)) - run) % 2 == 0) & (first | self.steady[rank[best]])]
            result[at[best]] = self.joined[row[best]]
            gone[at[best + 1]] = True
            keep = np.ones(len(at), bool)
            keep[best + 1] = False
            moved = np.cumsum(keep) - 1
            best = moved[best]
            at, segment, row = at[keep], segment[keep], row[keep]
            for left in (best[best > 0] - 1, best):
                left = left[left + 1 < len(at)]
                same = segment[left] == segment[left + 1]
                row[left] = np.where(same, self._look_up(result[at[left]], result[at[left + 1]]), len(self.keys) - 1)
            if len(best) and best[-1] == len(at) - 1:
                row[-1] = len(self.keys) - 1

        stay = np.flatnonzero(~gone)
        ids, counts = result[stay].astype(np.uint32), np.ones(len(stay), np.int64)
        rare = np.flatnonzero(ids >= self.library.get_piece_size())  # written byte by byte
        if len(rare):
            spelled = [chr(c).encode("utf-8", "replace") for c in codes[stay[rare]].tolist()]
            counts[rare] = [len(x) for x in spelled]
            ids = np.repeat(ids, counts)
            firsts = np.cumsum(counts) - counts
            ids[W.ranges(firsts[rare], counts[rare])] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        total = np.concatenate(([0], np.cumsum(counts)))
        return ids, total[np.searchsorted(stay, bounds)]

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = self.merge([u.replace(" ", SPACE) for u in units])
        return ids, np.diff(bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array, and where each text begins in it (one entry more).

        A null text counts as empty.
        """
        texts = pc.fill_null(texts, "")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))
        data, offsets = W.text_bytes(pc.if_else(pc.equal(texts, ""), texts, spaced))
        starts = np.zeros(len(data), bool)
        starts[1:] = self.apart[data[:-1], data[1:]]
        return self.units.ids_of(data, offsets, starts)


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The worker process's copy of a model."""
    return PieceModel(path)


def _encode(model: str):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        begin, end = [pieces.library.bos_id()], [pieces.library.eos_id()]
        for batch in W.small_batches(batches):
            ids, bounds = with_ends(*pieces.encode(batch.column("text")), begin, end)
            body = W.byte_strings(ids.astype("<u4").view(np.uint8), bounds[:-1] * 4, bounds[1:] * 4)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), body], names=["doc_id", "ids"])

    return rows


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Ids of each text of ``docs`` (``doc_id``, ``text``), with begin and end ids.

    ``model`` is the path of a BPE model file that the workers can read.
    Returns ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.  A
    null or empty text has only the two outer ids; null and repeated document
    ids pass through.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(model), "doc_id long, ids binary")


def _decode(model: str):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_model(model).library
        for batch in W.small_batches(batches, "ids"):
            ids = [np.frombuffer(x or b"", "<u4").tolist() for x in batch.column("ids").to_pylist()]
            texts = pa.array([library.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "ids", "text"])

    return rows


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, the decoded ``ids``, to what ``encode_pieces`` returned; null ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(model), "doc_id long, ids binary, text string")
