"""Passages of benchmark items against plain Python."""

from __future__ import annotations

import random
import re

from ridehouse.llm.contamination import find_passages
from tests.llm.texts import ODD, lowered, made_up_rows, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text: str | None, items: list[tuple]) -> tuple:
    words = WORD.findall(lowered(text))
    hit, names = set(), set()
    for item, body in items:
        its = WORD.findall(lowered(body))
        n = min(10, len(its))
        windows = {tuple(its[k : k + n]) for k in range(len(its) - n + 1)} if n else set()
        starts = [k for k in range(len(words) - n + 1) if tuple(words[k : k + n]) in windows]
        hit |= {k + j for k in starts for j in range(n)}
        if starts:
            names.add("" if item is None else str(item))
    return len(words), hit, sorted(names)


def compare(spark, rows: list[tuple], items: list[tuple]) -> None:
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' as hash", "1 as span")
    found = find_passages(table(spark, rows), benchmark).collect()
    got = sorted((r.doc_id, r.n_words, sorted(w for a, b in r.passages for w in range(a, b)), r["items"]) for r in found)
    wanted = []
    for doc, text in rows:
        n, hit, names = expected(text, items)
        wanted.append((doc, n, sorted(hit), names))
    assert got == sorted(wanted)


def test_passages_match_plain_search(spark):
    pick = random.Random(8)
    rows = made_up_rows()
    texts = [t for _, t in rows if t and len(t) > 200]
    items = []
    for k in range(40):
        words = pick.choice(texts).split()
        at, n = pick.randrange(len(words)), pick.choice([3, 9, 10, 11, 14, 30])
        items.append((k, "So: " * pick.randint(0, 1) + ", ".join(words[at : at + n]).upper() + " then?"))
    preamble = "Pick the one right answer to the question that now follows: "
    items += [(100 + k, preamble + pick.choice(texts)[:60]) for k in range(20)]
    rows += [(2000 + k, f"{preamble * (k % 3)}{pick.choice(texts)}") for k in range(9)]
    rows += [rows[0], (rows[1][0], "another text with the same id"), (5000, "word " * 30_000 + preamble)]
    compare(spark, rows, items)
    short = [(None, "one"), (None, "naïve CAFÉ"), (7, None), (8, " ?! "), (9, "a b c d"), (9, "same same same")]
    compare(spark, rows, [*items, *short, *enumerate(ODD, 200)])


def test_passages_without_documents_or_items(spark):
    compare(spark, [], [(1, "a b c")])
    compare(spark, [(1, "a b c"), (2, None)], [])
