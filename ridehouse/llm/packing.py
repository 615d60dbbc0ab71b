"""Packing of tokenised documents into training sequences, in their order.

The token stream of a task is cut into sequences of at most ``size`` tokens.
Where to cut is chosen by dynamic programming over the allowed borders: the ends
of documents (free), the ends of sentences (a small penalty, as the document
is split) and, in long stretches without either, some other tokens (a larger
one).  The cost of a sequence is its padding plus the penalty of its end:

    best[j] = min over i with pos[j] - pos[i] <= size of
              best[i] + size - (pos[j] - pos[i]) + penalty[j]

The smallest ``best[i] + pos[i]`` in reach is the head of a monotone queue, so
each border is looked at twice, however long the sequences are.

Each task packs its own rows and keeps about one batch of tokens in memory; only
the last sequence of a task may be far from full.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridehouse.llm import words as W
from ridehouse.llm.byte_bpe import byte_bpe
from ridehouse.llm.units import with_ends

#: Cost, in padding tokens, of ending a sequence at a sentence end or inside a sentence.
SENTENCE_CUT, OTHER_CUT = 12, 64
#: Longest stretch without a border.
STRETCH = 128

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def choose_cuts(positions: list[int], penalties: list[int], size: int) -> list[int]:
    """Ends of the sequences of least cost.

    ``positions`` are the allowed borders in ascending order, from 0 to the end
    of the stream, at most ``size`` apart.
    """
    came_from = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])  # best + position, position, index
    for j in range(1, len(positions)):
        at = positions[j]
        while queue[0][1] < at - size:
            queue.popleft()
        least, _, came_from[j] = queue[0]
        key = least + size + penalties[j]  # the position cancels out
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, at, j))
    cuts, j = [], len(positions) - 1
    while j:
        cuts.append(positions[j])
        j = came_from[j]
    return cuts[::-1]


class _Stream:
    """Tokens that wait to be packed, with the documents they belong to."""

    def __init__(self, size: int, sentence_end: np.ndarray):
        self.size, self.sentence_end = size, sentence_end
        self.ids = np.empty(0, np.uint32)
        self.docs = np.empty(0, np.int64)  # document ids
        self.bounds = np.zeros(1, np.int64)  # where the documents begin in ids, and the end
        self.before = np.empty(0, np.int64)  # tokens of each document already packed
        self.totals = np.empty(0, np.int64)
        self.sequence = TaskContext.get().partitionId() << 32

    def add(self, docs: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> None:
        lengths = np.diff(bounds)
        self.ids = np.concatenate((self.ids, ids))
        self.docs = np.concatenate((self.docs, docs))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(lengths)))
        self.before = np.concatenate((self.before, np.zeros(len(docs), np.int64)))
        self.totals = np.concatenate((self.totals, lengths))

    def _borders(self) -> tuple[np.ndarray, np.ndarray]:
        """Allowed borders and their penalties."""
        penalty = np.where(self.sentence_end[self.ids], SENTENCE_CUT, -1)
        penalty[self.bounds[1:] - 1] = 0
        at = np.flatnonzero(penalty >= 0) + 1
        gaps = np.diff(at, prepend=0)
        more = (gaps - 1) // STRETCH
        extra = W.ranges(np.zeros(len(at), np.int64), more) + 1
        extra = np.repeat(at - gaps, more) + extra * STRETCH
        penalty[extra - 1] = OTHER_CUT
        at = np.flatnonzero(penalty >= 0) + 1
        return np.append(0, at), np.append(0, penalty[at - 1])

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pieces of the finished sequences; the open one stays unless it is the ``last``."""
        positions, penalties = self._borders()
        cuts = np.array([0, *choose_cuts(positions.tolist(), penalties.tolist(), self.size)])
        if not last:
            cuts = cuts[:-1]
        end = cuts[-1]
        begins = np.union1d(cuts[:-1], self.bounds[:-1][self.bounds[:-1] < end])
        lengths = np.diff(np.append(begins, end))
        doc = np.searchsorted(self.bounds, begins, side="right") - 1
        window = np.searchsorted(cuts, begins, side="right") - 1
        body = self.ids.astype("<u4").view(np.uint8)
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array(self.docs[doc]),
                pa.array(begins - self.bounds[doc] + self.before[doc]),
                pa.array(lengths),
                W.byte_strings(body, begins * 4, (begins + lengths) * 4),
                pa.array(self.totals[doc]),
                pa.array(window + self.sequence),
                pa.array(begins - cuts[window]),
            ],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        self.sequence += len(cuts) - 1
        rest = int(np.searchsorted(self.bounds, end, side="right")) - 1  # the document cut at the end
        self.before = self.before[rest:].copy()
        if len(self.before):
            self.before[0] += end - self.bounds[rest]
        self.docs, self.totals = self.docs[rest:], self.totals[rest:]
        self.bounds = np.maximum(self.bounds[rest:] - end, 0)
        self.ids = self.ids[end:]
        return batch


def _pack(tokenizer: str, end_id: int, size: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer)
        vocabulary = encoder.tokenizer.get_vocab()
        sentence_end = np.zeros(max(*vocabulary.values(), end_id) + 1, bool)
        # "Ċ" stands for a line feed in the vocabulary
        sentence_end[[i for token, i in vocabulary.items() if token[-1:] in (".", "!", "?", "Ċ")]] = True
        stream = _Stream(size, sentence_end)
        for batch in W.small_batches(batches):
            ids = with_ends(*encoder.encode(batch.column("text")), [], [end_id])
            stream.add(batch.column("doc_id").to_numpy(), *ids)
            yield stream.pack(last=False)
        if len(stream.ids):
            yield stream.pack(last=True)

    return rows


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file that the workers can
    read; ``end_id`` follows each document.  One row per piece of a document:
    ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.

    A null or empty text is its end id alone.  Rows without an id are left out;
    rows that repeat an id are packed one by one.
    """
    if size < STRETCH:
        raise ValueError(f"size must be at least {STRETCH}")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return docs.mapInArrow(_pack(tokenizer, end_id, size), PIECES)
