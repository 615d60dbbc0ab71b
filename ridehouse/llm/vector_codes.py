"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Components become integers, ``floor(4096 * x)``, and vectors are cut into equal parts.  The
codebook of each part position starts with the parts of the smallest ids.  In each round
every part goes to the nearest entry (of equally near ones, the first), and
then each entry moves to the mean of its parts.

Most parts soon stay where they are, and bounds show it without measuring.  For each
part the table of a round keeps its entry with an upper bound of the distance, the
``b`` next closest entries with a lower bound each, and one *outer* bound for all
others.  When entries move, the bounds give way by the length of the moves.  A part
is certain to stay if its upper bound is below all others; only for the rest are exact
integer distances taken, to the listed entries if the outer bound holds, and else to all.
``b`` adapts: it falls to what nearly all uncertain parts of the last round needed.

Every round is written to the shared folder.  The driver holds the codebooks and sums of one
row per entry and component; a round sums only parts that changed their entry.

Vectors that are null or hold null or non-finite components are left out, as are those of
another length than the one with the smallest id.  Components beyond +-65536 count as that, so that
all sums fit 64 bits.  With fewer vectors than entries, codebooks are as long as there
are vectors.  Rows that repeat an id count each; rows without an id start no codebook.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridehouse.llm import words as W
from ridehouse.plans.refresh import scratch_root
from ridehouse.sources.storage import remove_scratch_folder

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE, LIMIT = 4096, 1 << 28
#: Room for rounding in bounds, which are distances as double precision numbers.
SLACK = 1e-6
#: Share of uncertain parts that the listed entries should serve.
SERVED = 0.95

STATE = "body binary, code binary, before binary, near binary, bounds binary, depths binary"


class Codebooks(NamedTuple):
    """``entries`` by part position, entry and component; codes are stored beside ``rows``."""

    entries: np.ndarray
    rows: DataFrame


def _integers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as ``body``, 32-bit integers."""
    for batch in batches:
        vectors = batch.column("vector")
        sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        bad = np.concatenate(([0], np.cumsum(~np.isfinite(flat))))
        good = np.flatnonzero((sizes > 0) & (bad[bounds[1:]] == bad[bounds[:-1]]))
        whole = np.clip(np.floor(np.nan_to_num(flat) * SCALE), -LIMIT, LIMIT).astype(np.int32)
        body = W.byte_strings(whole.view(np.uint8), bounds[good] * 4, bounds[good + 1] * 4)
        kept = batch.drop_columns(["vector"]).take(pa.array(good))
        yield kept.append_column("body", body)


def _table(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return W.text_bytes(column)[0].view(kind).reshape(len(column), *shape)


def _binary(values: np.ndarray) -> pa.Array:
    body = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    at = np.arange(len(values) + 1) * (len(body) // max(1, len(values)))
    return W.byte_strings(body, at[:-1], at[1:])


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of ``parts`` to their ``entries``, along the last axis."""
    apart = parts - entries
    return np.einsum("...i,...i->...", apart, apart)


class Bounds(NamedTuple):
    """Bounds of many parts of one position.

    ``near`` has the own entry first, then the next closest; ``low`` has the upper bound of
    the first, lower bounds of the others, and the outer bound last.
    """

    near: np.ndarray
    low: np.ndarray


def measured(parts: np.ndarray, entries: np.ndarray, b: int) -> Bounds:
    """Bounds from the distances to all entries."""
    far = distances(parts[:, None, :], entries[None, :, :])
    order = np.argsort(far, axis=1, kind="stable")
    low = np.sqrt(np.take_along_axis(far, order[:, : b + 2], axis=1))
    if len(entries) < b + 2:
        low = np.append(low, np.full((len(parts), 1), np.inf), axis=1)
    return Bounds(order[:, : b + 1].astype(np.uint8), low)


def reassigned(parts: np.ndarray, entries: np.ndarray, moves: np.ndarray, old: Bounds) -> tuple[Bounds, np.ndarray]:
    """Bounds after the entries moved by ``moves``, and how many listed entries each uncertain part needed.

    Certain parts need 0.  A part that the listed entries cannot serve counts as needing all.
    """
    near, low = old.near.copy(), old.low.copy()
    low[:, 0] += moves[near[:, 0]]
    low[:, 1:-1] -= moves[near[:, 1:]]
    low[:, -1] -= moves.max()
    need = np.zeros(len(parts), np.int64)
    unsure = np.flatnonzero(low[:, 0] + SLACK >= low[:, 1:].min(axis=1))
    low[unsure, 0] = np.sqrt(distances(parts[unsure], entries[near[unsure, 0]]))
    unsure = unsure[low[unsure, 0] + SLACK >= low[unsure, 1:].min(axis=1)]

    listed = low[unsure, 0] + SLACK < low[unsure, -1]
    some, rest = unsure[listed], unsure[~listed]
    if len(some):
        need[some] = (low[some, 1:-1] <= low[some, :1] + SLACK).sum(axis=1)
        far = distances(parts[some, None, :], entries[near[some]])
        order = np.lexsort((near[some], far), axis=1)
        near[some] = np.take_along_axis(near[some], order, axis=1)
        low[some, :-1] = np.sqrt(np.take_along_axis(far, order, axis=1))
    if len(rest):
        need[rest] = len(entries)
        near[rest], low[rest] = measured(parts[rest], entries, near.shape[1] - 1)
    return Bounds(near, low), need


def narrowed(old: Bounds, b: int) -> Bounds:
    """The same bounds with ``b`` listed entries at most; the outer bound covers those left out."""
    if b + 1 >= old.near.shape[1]:
        return old
    order = np.argsort(old.low[:, 1:-1], axis=1, kind="stable") + 1
    order = np.insert(order, 0, 0, axis=1)
    near, low = (np.take_along_axis(x, order, axis=1) for x in (old.near, old.low[:, :-1]))
    outer = np.minimum(old.low[:, -1], low[:, b + 1])
    return Bounds(near[:, : b + 1], np.append(low[:, : b + 1], outer[:, None], axis=1))


def _assign(entries: np.ndarray, moves: np.ndarray | None, listed: int, b: int):
    """Assign all parts; ``moves`` is None in the first round, and ``listed`` the width of stored bounds."""
    positions, size, width = entries.shape

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _table(batch.column("body"), np.int32, positions, width).astype(np.int64)
            n = len(parts)
            near = np.empty((n, positions, b + 1), np.uint8)
            low = np.empty((n, positions, b + 2))
            depths = np.zeros((n, positions), np.uint8)
            before = np.full((n, positions), 255, np.uint8)
            if moves is not None:
                old_near = _table(batch.column("near"), np.uint8, positions, listed + 1)
                old_low = _table(batch.column("bounds"), np.float64, positions, listed + 2)
                before = old_near[:, :, 0]
            for p in range(positions):
                if moves is None:
                    found = measured(parts[:, p], entries[p], b)
                else:
                    old = Bounds(old_near[:, p], old_low[:, p])
                    found, depths[:, p] = reassigned(parts[:, p], entries[p], moves[p], old)
                    found = narrowed(found, b)
                near[:, p], low[:, p] = found
            state = [batch.column("body"), *map(_binary, (near[:, :, 0], before, near, low, depths))]
            names = ["body", "code", "before", "near", "bounds", "depths"]
            known = [c for c in batch.schema.names if c not in names]
            yield pa.RecordBatch.from_arrays([*map(batch.column, known), *state], names=[*known, *names])

    return rows


def _changes(positions: int, size: int, width: int):
    """Per task: what the parts that changed their entry add to counts and sums, and the depths needed."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((positions, size, width + 1), np.int64)
        depths = np.zeros(256, np.int64)
        for batch in batches:
            parts = _table(batch.column("body"), np.int32, positions, width)
            new, old, needed = (_table(batch.column(c), np.uint8, positions) for c in ("code", "before", "depths"))
            depths += np.bincount(needed.reshape(-1), minlength=256)
            for p in range(positions):
                for codes, sign in ((new[:, p], 1), (old[:, p], -1)):
                    moved = np.flatnonzero((new[:, p] != old[:, p]) & (codes < size))
                    order = moved[np.argsort(codes[moved], kind="stable")]
                    entries, begins = np.unique(codes[order], return_index=True)
                    if len(entries):
                        values = np.insert(parts[order, p].astype(np.int64), 0, 1, axis=1)
                        total[p, entries] += sign * np.add.reduceat(values, begins, axis=0)
        cells = np.concatenate((total.reshape(-1), depths))
        filled = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(cells[filled])], names=["cell", "value"])

    return rows


def _errors(entries: np.ndarray):
    positions, _, width = entries.shape

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _table(batch.column("body"), np.int32, positions, width).astype(np.int64)
            code = _table(batch.column("code"), np.uint8, positions)
            error = distances(parts, entries[np.arange(positions), code]).sum(axis=1)
            kept = batch.drop_columns(["body"])
            yield kept.append_column("error", pa.array(error, pa.int64()))

    return rows


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks:
    """Codebooks of ``vectors`` (``id``, ``vector``, ``label``), and ``code`` and ``error`` of each row.

    ``code`` has one byte for each part; ``error`` is the squared distance between the
    integer vector and the one that the code stands for.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("id").cast("long").alias("id"), "label", F.col("vector").cast("array<double>").alias("vector"))
    label = vectors.schema["label"].dataType.simpleString()
    whole = vectors.mapInArrow(_integers, f"id long, label {label}, body binary")
    first = [r.body for r in whole.where("id is not null").orderBy("id", "body").limit(entries).collect()]
    length = len(first[0]) // 4 if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    first = [np.frombuffer(body, np.int32) for body in first if len(body) == length * 4]
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    size, width = books.shape[1:]
    if not size:
        return Codebooks(books, whole.where("false").select("id", "label", F.col("body").alias("code"), F.lit(0).cast("long").alias("error")))

    state = whole.where(F.octet_length("body") == length * 4)
    schema = f"id long, label {label}, {STATE}"
    totals = np.zeros((parts, size, width + 1), np.int64)
    moves, path = None, None
    listed = b = min(size - 1, max(1, size // 2))
    for turn in range(rounds + 1):
        last, path = path, scratch_root(spark, "codes")
        state.mapInArrow(_assign(books, moves, listed, b), schema).write.parquet(path)
        state = spark.read.schema(schema).parquet(path)
        if last:
            remove_scratch_folder(spark, last)
        if turn == rounds:
            break
        cells = state.select("body", "code", "before", "depths").mapInArrow(
            _changes(parts, size, width), "cell long, value long"
        )
        found = np.zeros(totals.size + 256, np.int64)
        for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
            found[cell] = value
        totals += found[: totals.size].reshape(totals.shape)
        count = totals[:, :, :1]
        moved = np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), books)
        moves = np.sqrt(distances(moved, books).astype(np.float64))
        books, listed = moved, b
        needed = np.cumsum(found[totals.size + 1 :])
        if needed[-1]:
            b = min(b, max(1, int(np.searchsorted(needed, SERVED * needed[-1])) + 1))
    rows = state.select("id", "label", "body", "code").mapInArrow(
        _errors(books), f"id long, label {label}, code binary, error long"
    )
    return Codebooks(books, rows)


def with_label_errors(rows: DataFrame, salts: int = 64) -> DataFrame:
    """Add ``label_error``, the summed ``error`` of all rows with the same ``label``; null is a label too.

    Rows of a frequent label are spread over ``salts`` join keys.
    """
    sums = rows.groupBy(F.col("label").alias("its_label")).agg(F.sum("error").alias("label_error"))
    sums = sums.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("its_salt"))
    salt = F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int")
    return (
        rows.withColumn("salt", salt)
        .join(sums, F.col("label").eqNullSafe(F.col("its_label")) & (F.col("salt") == F.col("its_salt")))
        .drop("salt", "its_label", "its_salt")
    )
