"""Repeated passages, equal texts and similar texts against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from glob import glob

import numpy as np
import pytest

from ridehouse.llm import copies, repeats, similar
from tests.llm.texts import WORDS, lowered, made_up_rows, table


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


def test_repeated_passages_go_but_for_their_first_place(spark, rows):
    seen, expected = set(), {}
    for doc, text in sorted(rows):
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = repeats.remove_repeats(table(spark, rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in found} == expected
    assert any(n for _, n, _ in expected.values())


def test_equal_texts(spark, rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[lowered(text)].append(doc)
    expected = {
        doc: (max(same), len(same), doc == max(same), hashlib.sha256(text.encode()).hexdigest())
        for text, same in groups.items()
        for doc in same
    }
    found = copies.mark_copies(table(spark, rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected


@pytest.mark.parametrize("n, shift", [(1, 40), (3, 0), (500, 30)])
def test_golomb_code_round_trip(n, shift):
    values = np.sort(np.random.default_rng(n).integers(0, 1 << (12 if shift == 0 else 44), n))
    assert (copies.golomb_decode(copies.golomb_encode(values, shift), n, shift) == values).all()


def test_similar_texts(spark, rows, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 4)  # so that pools are dealt out in blocks
    grams, first = {}, {}
    for doc, text in sorted(rows):
        words = WORDS.findall(lowered(text))
        grams[doc] = frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else None
        if words:
            first.setdefault(grams[doc], doc)
    links = {
        (a, b)
        for s, a in first.items()
        for t, b in first.items()
        if a != b and len(s & t) >= 0.8 * len(s | t)
    }
    group = {doc: first.get(grams[doc], doc) for doc, _ in rows}
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    expected = {}
    for doc, _ in rows:
        own = first.get(grams[doc], doc)
        expected[doc] = (own, sum(a == own for a, _ in links), group[own])
    found = similar.similar_texts(table(spark, rows)).collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.group_id) for r in found} == expected
    assert links


def test_near_copies_are_found_among_quotations(spark):
    """Pairs of short texts that are mostly a licence, which thousands of longer, unlike texts quote in full."""
    pick = random.Random(8)

    def text(n: int) -> list[str]:
        return [f"w{pick.randrange(5000)}" for _ in range(n)]

    rows, links = [], set()
    for _ in range(4):
        licence = text(120)
        rows += [" ".join(text(60 + pick.randrange(90)) + licence + text(60)) for _ in range(700)]
        for _ in range(25):  # unlike the other pairs by the words around the licence
            one = text(15) + licence + text(15)
            other = list(one)
            for k in (30, 70, 110):
                other[k + pick.randrange(20)] = "changed"
            links.add((len(rows), len(rows) + 1))
            rows += [" ".join(one), " ".join(other)]
    found = similar.similar_texts(table(spark, list(enumerate(rows)))).collect()
    groups = {r.doc_id: r.group_id for r in found}
    grams = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in map(str.split, rows)]
    assert all(len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]) for a, b in links)
    assert {(g, doc) for doc, g in groups.items() if g != doc} == links


def test_each_text_of_a_crowded_bucket_is_dealt_out_once_for_each_block(spark, monkeypatch):
    """Unlike texts in one bucket: the rows grow with their number, not with that of their pairs."""
    monkeypatch.setattr(similar, "BLOCK", 100)
    sketches = np.random.default_rng(3).integers(0, 1 << 16, (300, similar.VALUES), np.uint16)
    sketches[299] = sketches[7]
    values = spark.createDataFrame([(k, bytearray(v.tobytes())) for k, v in enumerate(sketches)], "doc_id long, values binary")
    places = spark.range(300).selectExpr("id as doc_id", "5L as bucket", "50 as size", "0 as before")
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(glob(f"{folder}/dealt-*"))
    found = similar._pairs_by_rarest_grams(places, values, 0.8).collect()
    assert [(r.a, r.b) for r in found] == [(7, 299)]
    (dealt,) = set(glob(f"{folder}/dealt-*")) - before
    assert spark.read.parquet(dealt).count() == 3 * 300


def test_fewest_matches_follow_the_posterior():
    assert similar.least_matches(128, 0.6) < 128 * 0.6
    assert similar.least_matches(16, 0.6) <= similar.least_matches(32, 0.6)


def test_empty_tables(spark):
    empty = table(spark, [])
    assert repeats.remove_repeats(empty).count() == 0
    assert copies.mark_copies(empty).count() == 0
    assert similar.similar_texts(empty).count() == 0


def test_rows_without_an_id_and_repeated_rows(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = table(spark, [(None, text), (7, text), (7, text), (7, "short"), (9, text)])
    removed = sorted((r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert removed == [(7, 0), (7, 0), (7, 0), (9, 30)]
    assert sorted(r.group_size for r in copies.mark_copies(docs).collect()) == [1, 3, 3, 3]
