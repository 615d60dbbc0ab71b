"""Comparison of the words of sources with plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ridehouse.llm.divergence import skyband, source_divergence
from tests.llm.texts import lowered

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, total int"


def expected(rows: list[tuple], least_docs: int, ranks: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = TERM.findall(lowered(text))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang, in_docs in docs.items():
        terms = [t for t, n in in_docs.items() if n >= least_docs]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        groups[None] = sum(groups.values(), Counter())
        share = {}
        for source, c in groups.items():
            below = sum(c[t] for t in terms) + 2 * len(terms)
            share[source] = {t: 1 + 10**9 * (c[t] + 2) // below for t in terms}

        def differ(a, b, t):
            p, q = share[a][t], share[b][t]
            return (p - q) ** 2 // (p + q)

        for a in groups.keys() - {None}:
            pairs = [(-sum(differ(a, b, t) for t in terms), b.encode(), b) for b in groups if b not in (a, None)]
            more = [t for t in terms if groups[a][t] and share[a][t] > share[None][t]]
            best = sorted((-differ(a, None, t), t.encode(), t) for t in more)[:ranks]
            for part, items in (("pair", sorted(pairs)), ("term", best)):
                out |= {(lang, a, part, item, -value, k) for k, (value, _, item) in enumerate(items, 1)}
    return out


def compare(spark, rows, least_docs, ranks):
    docs = spark.createDataFrame([(k, *r, "x", 1, 2) for k, r in enumerate(rows)], SCHEMA).repartition(5)
    found = [tuple(r) for r in source_divergence(docs, least_docs, ranks).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, least_docs, ranks)


def test_source_divergence_matches_plain_counts(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdefÉéZ", k=pick.randint(1, 4))) for _ in range(150)]
    rows = []
    for _ in range(300):
        source = pick.choice(["a", "b", "b", "b", "é", None, ""])
        some = words[:90] if source == "b" else words[40:]
        text = pick.choice([" ", "9", "\x7f"]).join(pick.choices(some, k=pick.randint(0, 40)))
        rows.append((text, pick.choice(["en", "en", "de", None]), source))
    rows += [(None, "en", "no terms"), ("rare words only", "fr", "x"), ("", "fr", "y"), ("Z" * 200_000, "en", "b")]
    rows += [("same words every time", "en", "a")] * 30
    compare(spark, rows, 10, 10)
    compare(spark, rows, 2, 3)
    compare(spark, [], 1, 3)


def test_skyband_keeps_the_undominated():
    pick = np.random.default_rng(4)
    n, total = pick.integers(1, 12, 900), pick.integers(1, 30, 900)
    place = pick.permutation(900)
    for k in (1, 4):
        ahead = (n >= n[:, None]) & (total <= total[:, None]) & (place < place[:, None])
        assert set(skyband(n, total, place, k)) == set(np.flatnonzero(ahead.sum(axis=1) < k))
