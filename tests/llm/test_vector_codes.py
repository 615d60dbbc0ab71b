"""Vector codes against plain integer arithmetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from ridehouse.llm import vector_codes
from ridehouse.llm.vector_codes import compress, with_label_errors

SCHEMA = "id long, vector array<float>, label int, code string, error double, salt int"


def expected(rows: list[tuple], parts: int, entries: int, rounds: int):
    kept = [
        (i, [math.floor(4096 * float(np.float32(x))) for x in v], label)
        for i, v, label in rows
        if v and all(x is not None and math.isfinite(x) for x in v)
    ]
    width = len(kept[0][1]) // parts if kept else 0

    def part(v, p):
        return v[p * width : (p + 1) * width]

    books = [[part(v, p) for _, v, _ in sorted(kept)[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = defaultdict(list)
            for _, v, _ in kept:
                held[nearest(part(v, p), book)[1]].append(part(v, p))
            books[p] = [[sum(c) // len(held[k]) for c in zip(*held[k])] if held[k] else e for k, e in enumerate(book)]
    out, by_label = [], defaultdict(int)
    for i, v, label in kept:
        found = [nearest(part(v, p), book) for p, book in enumerate(books)]
        error = sum(d for d, _ in found)
        by_label[label] += error
        out.append((i, bytes(k for _, k in found), error, label))
    return books, sorted((i, code, error, by_label[label]) for i, code, error, label in out)


def compare(spark, rows, parts=2, entries=16, rounds=6):
    table = spark.createDataFrame([(*r, "x", 1.0, 2) for r in rows], SCHEMA).repartition(3)
    found = compress(table, parts, entries, rounds)
    books, codes = expected(rows, parts, entries, rounds)
    assert found.entries.tolist() == books
    got = sorted((r.id, bytes(r.code), r.error, r.label_error) for r in with_label_errors(found.rows).collect())
    assert got == codes


def test_codes_match_plain_arithmetic(spark):
    pick = random.Random(6)
    centres = [[pick.uniform(-1, 1) for _ in range(6)] for _ in range(20)]
    rows = []
    for i in range(500):
        near = pick.choice(centres)
        rows.append((i * 7 % 1000, [x + pick.gauss(0, 0.1) for x in near], pick.choice([1, 1, 1, 2, None])))
    rows += [(1000 + k, [0.5] * 6, 3) for k in range(200)] + [rows[5], rows[5]]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [0.0] * 6]
    compare(spark, rows + [(2000 + k, v, 4) for k, v in enumerate(odd)])
    compare(spark, rows, 3, 5, 2)
    steps = [(k, [pick.randint(0, 3) / 4096 for _ in range(4)], 1) for k in range(300)]  # many ties
    compare(spark, steps)


def test_codes_of_few_vectors(spark):
    compare(spark, [(1, [0.1, 0.2], 1), (2, [0.3, 0.4], None)])
    compare(spark, [(1, [0.1, 0.2], 1)])
    assert compress(spark.createDataFrame([], SCHEMA)).rows.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress(spark.createDataFrame([(1, [0.1, 0.2, 0.3], 1, "", 1.0, 1)], SCHEMA), 2)


def test_bounds_hold_as_entries_move():
    pick = np.random.default_rng(2)
    parts = pick.integers(-4000, 4000, (400, 3))
    entries = pick.integers(-4000, 4000, (16, 3))
    bounds, measured_again = vector_codes.measured(parts, entries, 6), 0
    for b in (6, 4, 4, 2, 1):
        moved = entries + pick.integers(-150, 150, entries.shape)
        moves = np.sqrt(vector_codes.distances(moved, entries))
        bounds, need = vector_codes.reassigned(parts, moved, moves, bounds)
        bounds, entries = vector_codes.narrowed(bounds, b), moved
        far = np.sqrt(vector_codes.distances(parts[:, None], entries[None]))
        assert (bounds.near[:, 0] == far.argmin(axis=1)).all()
        assert (bounds.low[:, 0] + 1e-6 >= far.min(axis=1)).all()
        listed = np.take_along_axis(far, bounds.near[:, 1:].astype(int), axis=1)
        assert (bounds.low[:, 1:-1] <= listed + 1e-6).all()
        others = far.copy()
        np.put_along_axis(others, bounds.near.astype(int), np.inf, axis=1)
        assert (bounds.low[:, -1] <= others.min(axis=1) + 1e-6).all()
        measured_again += (need > 0).sum()
    assert 0 < measured_again < 5 * 400
