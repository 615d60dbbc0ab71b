"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "Ünïcode — “quotes”, naïve café.\r\nNew line", "it's 'tis ''s 3.5% x²", "a  b \n c  d"]


def made_up_rows(seed: int = 5) -> list[tuple[int, str | None]]:
    """Ids and texts: random sentences, copies, near copies, shared passages and one long text."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 7))) for _ in range(300)]

    def sentence(n: int) -> str:
        return " ".join(pick.choices(vocabulary, k=n)).capitalize() + "."

    texts = [" ".join(sentence(pick.randint(3, 15)) for _ in range(pick.randint(1, 12))) for _ in range(40)]
    passage = sentence(45)
    texts += [f"{sentence(9)}\n{passage}\n{sentence(8)}" for _ in range(12)]
    texts += [texts[3]] * 4 + [texts[4].upper(), "same same " * 40]
    longest = max(texts[:40], key=len).split()
    for k in range(6):
        changed = list(longest)
        changed[7 * k + 3] = "changed"
        texts.append(" ".join(changed))
    texts.append(" ".join(sentence(12) for _ in range(900)))
    texts += ODD
    ids = pick.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def table(spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string") -> DataFrame:
    """Rows as a table with further columns whose names operators use themselves."""
    docs = spark.createDataFrame(rows, schema).repartition(3)
    return docs.selectExpr("*", "'x' as start", "1 as n", "2.5 as key", "'y' as digest", "0 as good", "'z' as ids")


def lowered(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
