"""Selection of good texts by importance resampling.

Two generative models give the chance of each hashed n-gram: one of *target*
texts, which people marked as good, one of *raw* texts as they come.  A text whose
n-grams are likelier under the first has a large weight, the ratio of the two.
Texts are then sampled without replacement in proportion to their weights: each
logarithm gets a random number from the Gumbel distribution, and the k largest
sums stay.

Each word gives three n-grams: itself, itself with the word before (A-Z
lower-cased), and the looks of both.  A look is a word's shape (kinds of its
first, second and last byte, and its length) and whether its pair of words came
before in the text.  So the models know bad texts by what they say, and junk of any
language by its look and its repetition.  Logarithms are brought to the length of ``LENGTH`` n-grams, as
long texts would win or lose by their length alone.

By default k is the number of texts whose weight is beyond the border that
best parts good from bad among labelled texts that the models have not seen.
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

BUCKETS = 1 << 16
#: N-grams of each word.
KINDS = 3
LENGTH = 100
#: Labelled texts that the models are fitted on and tested with, at most.
SAMPLE = 20_000

_shape = np.arange(256, dtype=np.uint8)
_shape[[*range(97, 123), *range(128, 256)]] = ord("a")
_shape[65:91] = ord("A")
_shape[48:58] = ord("0")


class QualityModel(NamedTuple):
    ratio: np.ndarray  # log of target chance over raw chance, by bucket
    border: float  # weight from which a text counts as good


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each text, and where each text begins (one entry more)."""
    words = W.words_of(texts)
    hashes = W.span_hashes(words.data, words.starts, words.ends)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)).astype(np.uint64)
    kinds = _shape[words.data]
    look = np.minimum(words.ends - words.starts, 15).astype(np.uint64) >> np.uint64(2)
    for at in (words.starts, np.minimum(words.starts + 1, words.ends - 1), words.ends - 1):
        look = look << np.uint64(8) | kinds[at]
    before = np.roll(hashes, 1)
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    pairs = W.mix(W.mix(hashes) + before) + text * np.uint64(W.BASES[1])
    _, first, which = np.unique(pairs, return_index=True, return_inverse=True)
    look = W.mix(look << np.uint64(1) | (first[which] < np.arange(len(which))))
    previous = np.roll(look, 1)
    previous[words.first[:-1][np.diff(words.first) > 0]] = 0
    looks = W.mix(look + previous * np.uint64(W.BASES[0]))
    small = W.span_hashes(W.LOWER[words.data], words.starts, words.ends)
    previous = np.roll(small, 1)
    previous[words.first[:-1][np.diff(words.first) > 0]] = 0
    both = W.mix(small + W.mix(previous) * np.uint64(W.BASES[1]))
    half = np.uint64(BUCKETS // 2)  # looks have the lower half to themselves
    found = np.stack([looks % half, half + small % half, half + both % half], axis=1)
    return found.reshape(-1).astype(np.int64), words.first * KINDS


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in W.small_batches(batches):
        counts += np.bincount(ngrams(batch.column("text"))[0], minlength=BUCKETS)
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["bucket", "n"])


def _count(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in ``texts`` (``text``)."""
    counts = np.zeros(BUCKETS)
    rows = texts.select("text").mapInArrow(_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def _weights(ratio: np.ndarray):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            found, first = ngrams(batch.column("text"))
            total = np.concatenate(([0], np.cumsum(ratio[found])))
            weight = LENGTH * (total[first[1:]] - total[first[:-1]]) / np.maximum(1, np.diff(first))
            yield batch.drop_columns("text").append_column("log_weight", pa.array(weight))

    return rows


def best_border(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that puts the fewest texts on the wrong side, in the widest gap that does."""
    if not len(good) or not len(bad):
        return -np.inf
    scores = np.concatenate((good, bad))
    order = np.argsort(scores)
    scores, right = scores[order], (order < len(good))
    wrong = np.cumsum(right)[:-1] + np.cumsum(~right[::-1])[::-1][1:]
    gaps = np.diff(scores)
    best = np.lexsort((-gaps, wrong))[0]
    return float((scores[best] + scores[best + 1]) / 2)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit the models on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The raw model counts all of ``docs``.  At most ``sample`` labelled ids are used,
    chosen by a hash: half of them for the target model, half to find the border.  Without good or without bad ones every text is good.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select(F.col("doc_id").cast("long"), (F.col("quality") > 0).alias("good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample)
    )
    marked = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    target, raw = _count(marked.where((half == 0) & F.col("good"))), _count(docs)
    expected = raw * (target.sum() / max(1, raw.sum()))
    ratio = np.log((target + 1) / (expected + 1))  # near zero for what is too rare to tell
    tested = (
        marked.where(half == 1)
        .select("text", "good")
        .mapInArrow(_weights(ratio), "good boolean, log_weight double")
        .collect()  # no more rows than the sample
    )
    good, bad = (np.array([w for g, w in tested if g == side]) for side in (True, False))
    return QualityModel(ratio, best_border(good, bad))


def _kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key``, by counting in ever narrower ranges of equal steps."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    steps = 4096
    while True:
        width = (high - low) / steps
        if low + width <= low:
            return low
        inside = keys.where(F.col("key").between(low, high))
        step = F.least(F.floor((F.col("key") - low) / width), F.lit(steps - 1))
        bins = inside.groupBy(step.alias("step")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
        )
        for row in sorted(bins.collect(), reverse=True):  # at most one row per step
            if row.n >= k:
                break
            k -= row.n
        low, high = row.low, row.high
        if k == row.n:
            return low
        if k == 1:
            return high


def resample(docs: DataFrame, model: QualityModel, k: int | None = None, seed: int = 1) -> DataFrame:
    """Sample ``k`` of ``docs`` (``doc_id``, ``text``) by importance.

    Returns ``doc_id``, ``log_weight``, ``key`` (with its random part) and ``kept``.  The
    random part depends only on ``seed`` and the id, so a lost task gives the same
    result again.  A null or empty text has weight one; rows with the same id
    and text share their fate.
    """
    spark = docs.sparkSession
    weights = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _weights(model.ratio), "doc_id long, log_weight double"
    )
    even = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = weights.withColumn("key", F.col("log_weight") - F.log(-F.log(even)))
    path = scratch_root(spark, "weights")
    keyed.write.parquet(path)
    keyed = spark.read.schema(keyed.schema).parquet(path)
    if k is None:
        k = keyed.where(F.col("log_weight") >= model.border).count()
    least = _kth_largest(keyed, k) if 0 < k < keyed.count() else (np.inf if k <= 0 else -np.inf)
    return keyed.withColumn("kept", F.col("key") >= F.lit(float(least)))
