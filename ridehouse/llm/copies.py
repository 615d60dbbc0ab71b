"""Exact duplicates, found by exchanging compressed fingerprints.

Texts are equal when they are the same bytes after A-Z became a-z.

1. Each task fingerprints its texts and writes the fingerprints to a table in
   the shared folder, one row per *sheet* of texts.
2. A sheet sends each owner of a fingerprint range its sorted fingerprints,
   Golomb-coded: the gaps between sorted random numbers take little more
   than the logarithm of the mean gap.
3. An owner answers each sheet with a bitmap of the fingerprints it has seen
   more than once.
4. Only texts with such a fingerprint are suspects.  Their texts are compared
   in full by grouping on them; copies are combined before the shuffle.

Null texts count as empty.  Rows without an id are left out; rows that repeat
an id are judged like any others.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridehouse.llm import words as W
from ridehouse.plans.refresh import scratch_root

#: Bits of a fingerprint.  A chance match only makes a suspect, never a copy.
BITS = 48
#: Texts in a sheet at most.
SHEET = 1 << 17

SHEETS = "sheet string, ids array<long>, prints array<long>, digests array<binary>"


def golomb_encode(values: np.ndarray, shift: int) -> bytes:
    """Sorted numbers as gaps, each a unary quotient and ``shift`` low bits."""
    gaps = np.diff(values, prepend=values.dtype.type(0)).astype(np.int64)
    quotients = gaps >> shift
    ends = np.cumsum(quotients + 1 + shift)
    bits = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    bits[ends - shift - 1] = 1
    for k in range(shift):
        bits[ends - 1 - k] = (gaps >> k) & 1
    return np.packbits(bits).tobytes()


def golomb_decode(coded: bytes, n: int, shift: int) -> np.ndarray:
    """The ``n`` numbers that ``golomb_encode`` was given."""
    bits = np.unpackbits(np.frombuffer(coded, np.uint8))
    ones = np.flatnonzero(bits).tolist()
    stops = np.empty(n, np.int64)
    at, k = 0, 0
    for i in range(n):
        while ones[k] < at:
            k += 1
        stops[i] = ones[k]
        at = ones[k] + 1 + shift
    starts = np.concatenate(([0], stops[:-1] + 1 + shift))
    gaps = stops - starts
    for k in range(shift):
        gaps = (gaps << 1) | bits[stops + 1 + k]
    return np.cumsum(gaps)


def _sheets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints and digests of the texts of one task, in sheets sorted by fingerprint."""
    ids: list[np.ndarray] = []
    digests: list[bytes] = []

    def sheet() -> pa.RecordBatch:
        prints = np.frombuffer(b"".join(digests), ">u8").reshape(-1, 4)[:, 0] >> np.uint64(64 - BITS)
        order = np.argsort(prints, kind="stable")
        columns = (
            pa.array(np.concatenate(ids)[order]),
            pa.array(prints[order].astype(np.int64)),
            pa.array([digests[i] for i in order], pa.binary()),
        )
        row = [pa.array([uuid.uuid4().hex])]
        row += [pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), x) for x in columns]
        return pa.RecordBatch.from_arrays(row, names=["sheet", "ids", "prints", "digests"])

    for batch in W.small_batches(batches):
        data, offsets = W.text_bytes(batch.column("text"))
        view, bounds = memoryview(W.LOWER[data]), offsets.tolist()
        digests += [hashlib.sha256(view[a:b]).digest() for a, b in zip(bounds, bounds[1:])]
        ids.append(batch.column("doc_id").to_numpy())
        if len(digests) >= SHEET:
            yield sheet()
            ids.clear()
            digests.clear()
    if digests:
        yield sheet()


def _shift(n: int, owners: int) -> int:
    """Low bits that suit ``n`` fingerprints of one owner's range."""
    return max(0, ((1 << BITS) // (owners * n)).bit_length() - 1)


def _letters(owners: int):
    """To each owner of a fingerprint range, what a sheet has in it."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.array([(1 << BITS) * k // owners for k in range(owners + 1)], np.int64)
        for batch in batches:
            for sheet, prints in zip(batch.column("sheet").to_pylist(), batch.column("prints")):
                prints = prints.values.to_numpy()
                cuts = np.searchsorted(prints, borders)
                full = np.flatnonzero(np.diff(cuts)).tolist()
                parts = [prints[cuts[k] : cuts[k + 1]] - borders[k] for k in full]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(full, pa.int32()),
                        pa.array([sheet] * len(full), pa.string()),
                        pa.array([len(x) for x in parts], pa.int32()),
                        pa.array([golomb_encode(x, _shift(len(x), owners)) for x in parts], pa.binary()),
                    ],
                    names=["owner", "sheet", "n", "coded"],
                )

    return rows


def _answers(owners: int):
    """An owner's bitmaps: which fingerprints of each sheet it has more than once."""

    def answer(letters: pa.Table) -> pa.Table:
        sizes = letters.column("n").to_pylist()
        coded = letters.column("coded").to_pylist()
        prints = np.concatenate([golomb_decode(c, n, _shift(n, owners)) for c, n in zip(coded, sizes)])
        _, which, counts = np.unique(prints, return_inverse=True, return_counts=True)
        parts = np.split(counts[which] > 1, np.cumsum(sizes)[:-1])
        return pa.table(
            {
                "sheet": letters.column("sheet"),
                "owner": letters.column("owner"),
                "n": letters.column("n"),
                "repeated": pa.array([np.packbits(x).tobytes() for x in parts], pa.binary()),
            }
        )

    return answer


def _opened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sheets and their answers as one row per text."""
    for batch in batches:
        for ids, digests, answers in zip(*(batch.column(c) for c in ("ids", "digests", "answers"))):
            marks = [
                np.unpackbits(np.frombuffer(x["repeated"], np.uint8), count=x["n"]) for x in answers.as_py()
            ]  # in the order of owners, which is that of fingerprints
            yield pa.RecordBatch.from_arrays(
                [ids.values, digests.values, pa.array(np.concatenate(marks).astype(bool))],
                names=["doc_id", "digest", "suspect"],
            )


def mark_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), the group of equal texts it is in.

    Returns ``doc_id``, ``keep_id`` (the largest id among equal texts),
    ``group_size``, ``kept`` (this row is the one to keep) and ``text_sha256``
    of the lower-cased text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.where("doc_id is not null")
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_root(spark, "fingerprints")
    docs.mapInArrow(_sheets, SHEETS).write.parquet(path)
    sheets = spark.read.schema(SHEETS).parquet(path)

    answers = (
        sheets.select("sheet", "prints")
        .mapInArrow(_letters(owners), "owner int, sheet string, n int, coded binary")
        .groupBy("owner")
        .applyInArrow(_answers(owners), "sheet string, owner int, n int, repeated binary")
        .groupBy("sheet")
        .agg(F.sort_array(F.collect_list(F.struct("owner", "n", "repeated"))).alias("answers"))
    )
    marked = (
        sheets.select("sheet", "ids", "digests")
        .join(answers, "sheet")
        .select("ids", "digests", "answers")
        .mapInArrow(_opened, "doc_id long, digest binary, suspect boolean")
    )
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    groups = (
        docs.join(marked.where("suspect").select("doc_id"), "doc_id", "left_semi")
        .groupBy(small.alias("text"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), "keep_id", "group_size")
    )
    keep = F.coalesce("keep_id", "doc_id")
    return marked.join(groups, "digest", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
