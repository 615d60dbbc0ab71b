"""Removal of word passages that already occur earlier in a corpus.

A window is ``width`` consecutive words of one text.  A word goes when some
window that covers it also starts earlier: in a text with a smaller id, or
before it in the same text.  Texts are judged as they came in.

How it works.  The *minimiser* of a window is the smallest hash among its
short word runs; consecutive windows that share it form one *super-k-mer*.

1. Minimisers are counted over the corpus, by the positions where they lie.
   A window whose minimiser lies at one position only cannot repeat.
2. The other windows travel, packed as one string per super-k-mer, to the
   bucket of their minimiser.  Equal strings are combined before and after
   the shuffle, so many copies of a passage arrive as one string with its
   first position.
3. Each bucket sorts its windows and reports where every distinct one
   starts first.  All other suspected windows are repeats.

Both reports go to the one text they concern, so no message and no join key
grows with the number of copies of a passage.

Texts that are null, empty or shorter than a window lose nothing.  Rows
without an id are left out.  Rows that repeat an id hold the same positions, so
none of them is earlier than another.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridehouse.llm import words as W

#: Words in the runs whose smallest hash is a window's minimiser.
RUN = 4
#: Bytes of packed strings that a bucket task sorts at once (whole buckets).
SORT_BYTES = 16 << 20

RESULT = "doc_id long, n_words long, n_removed long, kept binary"


class _Windows:
    """Runs, windows and minimisers of the texts of one batch."""

    def __init__(self, texts: pa.Array, width: int):
        self.words = W.words_of(texts)
        self.hashes = W.span_hashes(self.words.data, self.words.starts, self.words.ends)
        first, n = self.words.first, len(self.hashes)
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.runs = W.run_hashes(self.hashes, RUN) | np.uint64(1)
        reach = width - RUN + 1
        self.least = W.sliding(self.runs, reach, np.minimum)
        starts = np.arange(len(self.least))
        self.whole = starts + width <= first[1:][self.text[: len(starts)]] if n >= width else np.zeros(0, bool)
        self.width, self.reach = width, reach

    def anchors(self) -> np.ndarray:
        """Positions of the runs that are the minimiser of some window."""
        most = np.where(self.whole, self.least, np.uint64(0))
        pad = np.zeros(self.reach - 1, np.uint64)
        around = W.sliding(np.concatenate((pad, most, pad)), self.reach, np.maximum)
        return np.flatnonzero(around == self.runs) if len(most) else np.zeros(0, np.int64)

    def suspects(self, unique: np.ndarray) -> np.ndarray:
        """Mask of the whole windows whose minimiser is not among the ``unique`` ones."""
        return self.whole & ~np.isin(self.least, unique)


def _anchor_rows(width: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            x = _Windows(batch.column("text"), width)
            at = x.anchors()
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.runs[at].view(np.int64)), pa.array(ids[x.text[at]])], names=["anchor", "doc_id"]
            )

    return rows


def _flat(column: pa.Array) -> np.ndarray:
    """All values of a list column, as unsigned numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _super_kmers(width: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            x = _Windows(batch.column("text"), width)
            at = np.flatnonzero(x.suspects(_flat(batch.column("unique_anchors"))))
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) > 1) | (x.least[at][1:] != x.least[at][:-1]) | (x.text[at][1:] != x.text[at][:-1])
            begin = at[new]
            end = at[np.append(new[1:], True)] + width - 1  # the last word
            even = W.spaced(x.words)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(x.least[begin].view(np.int64)),
                    W.byte_strings(even.data, even.starts[begin], even.ends[end]),
                    pa.array(ids[x.text[begin]]),
                    pa.array(begin - x.words.first[x.text[begin]]),
                ],
                names=["anchor", "packed", "doc_id", "start"],
            )

    return rows


def _whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Gather rows, sorted by anchor, into tables that end where an anchor does."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        if size >= SORT_BYTES:
            last = held[-1].column("anchor")[-1].as_py()
            cut = int(np.searchsorted(anchors, last, side="right"))
            if cut < len(anchors):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _first_windows(width: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            table = table.combine_chunks()
            packed = W.words_of(table.column("packed").chunk(0))
            hashes = W.span_hashes(packed.data, packed.starts, packed.ends)
            others = W.span_hashes(packed.data, packed.starts, packed.ends, W.BASES[1])
            counts = np.diff(packed.first) - width + 1
            at = W.ranges(packed.first[:-1], counts)
            one, two = W.run_hashes(hashes, width)[at], W.run_hashes(others, width, W.BASES[1])[at]
            ids = np.repeat(table.column("doc_id").to_numpy(), counts)
            starts = W.ranges(table.column("start").to_numpy(), counts)
            order = np.lexsort((starts, ids, two, one))
            one, two = one[order], two[order]
            new = np.ones(len(order), bool)
            new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
            firsts = order[new]
            firsts = firsts[np.lexsort((starts[firsts], ids[firsts]))]
            ids, starts = ids[firsts], starts[firsts]
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)
            begin = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[begin]), pa.array(starts[begin]), pa.array(np.diff(np.append(begin, len(ids))))],
                names=["doc_id", "start", "windows"],
            )

    return rows


def _cut(width: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            x = _Windows(batch.column("text"), width)
            first = x.words.first
            repeated = np.zeros(len(x.hashes), bool)
            repeated[: len(x.whole)] = x.suspects(_flat(batch.column("unique_anchors")))
            starts, lengths = batch.column("first_starts"), batch.column("first_windows")
            text = np.repeat(np.arange(batch.num_rows), np.diff(_list_bounds(starts)))
            spans = starts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            sizes = lengths.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            told = W.ranges(first[text] + spans, sizes)
            repeated[told[told < np.repeat(first[text + 1], sizes)]] = False
            edges = np.zeros(len(x.hashes) + 1, np.int64)
            at = np.flatnonzero(repeated)
            edges[at] += 1
            edges[at + width] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            removed = np.concatenate(([0], np.cumsum(gone)))
            removed = removed[first[1:]] - removed[first[:-1]]
            words = x.words
            kept = W.spaced(
                W.Words(words.data, words.starts[~gone], words.ends[~gone], first - np.concatenate(([0], np.cumsum(removed))))
            )
            bounds = np.append(kept.starts, len(kept.data))[kept.first]
            ends = np.maximum(bounds[1:] - 1, bounds[:-1])  # without the last space
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(first)),
                    pa.array(removed),
                    W.byte_strings(kept.data, bounds[:-1], ends),
                ],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return rows


def _list_bounds(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)


def _collected(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy("doc_id").agg(*(F.collect_list(c).alias(c) for c in columns))


def remove_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Cut repeated passages out of ``docs`` (``doc_id``, ``text``).

    Returns one row per text: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by one space, as UTF-8 bytes.
    """
    if width < RUN:
        raise ValueError(f"width must be at least {RUN}")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    anchors = docs.mapInArrow(_anchor_rows(width), "anchor long, doc_id long")
    once = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
        .where("n = 1")
        .select("doc_id", F.col("anchor").alias("unique_anchors"))
    )
    none = F.array().cast("array<long>")
    known = docs.join(_collected(once, "unique_anchors"), "doc_id", "left").withColumn(
        "unique_anchors", F.coalesce("unique_anchors", none)
    )
    packed = (
        known.mapInArrow(_super_kmers(width), "anchor long, packed binary, doc_id long, start long")
        .groupBy("anchor", "packed")
        .agg(F.min(F.struct("doc_id", "start")).alias("at"))
        .select("anchor", "packed", "at.*")
    )
    firsts = (
        packed.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_first_windows(width), "doc_id long, start long, windows long")
        .select("doc_id", F.struct("start", "windows").alias("first"))
    )
    told = _collected(firsts, "first").select(
        "doc_id", F.col("first.start").alias("first_starts"), F.col("first.windows").alias("first_windows")
    )
    return (
        known.join(told, "doc_id", "left")
        .withColumns({c: F.coalesce(c, none) for c in ("first_starts", "first_windows")})
        .mapInArrow(_cut(width), RESULT)
    )
