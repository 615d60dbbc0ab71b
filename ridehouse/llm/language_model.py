"""An interpolated modified Kneser-Ney bigram model of a corpus, and text scores from it.

Tokens are the words of a text with A-Z lower-cased, then one end.  A word's
probability after another is its discounted share of what followed that word,
plus the discounted mass times the share of different words it followed, plus
the mass left there times an equal share for every word and the unknown one.

1. Tasks count the pairs in their texts and send them, sorted and packed, to the
   shard of their first word.
2. Each shard adds them up and stores sorted arrays in the shared folder: hashed
   words with their counts, and hashed pairs with theirs.  It passes on how many
   different words each second word followed, which other shards add up.
3. Scoring tasks map the arrays into memory and look up the distinct words and
   pairs of a few million tokens at a time, in sorted order.

Nothing is collected but a handful of totals, and a shard's memory is set by
``spark.sql.shuffle.partitions``.  Null texts count as empty and have only their
end.  Rows without an id are left out; rows that repeat an id are scored and
counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridehouse.llm import shared_arrays as A
from ridehouse.llm import words as W
from ridehouse.plans.refresh import scratch_root

#: Tokens that a task counts or scores at a time.
TOKENS = 1 << 19
BEGIN, END = np.uint64(1), np.uint64(2)
#: Bits that tell the second words of one first word apart.
SECOND = 40
#: Pair counts are stored in a byte; from here on, in a table of their own.
MANY = 255

PACKED = "shard int, body binary"
MERGED = "shard int, body binary, totals array<long>"


class Tokens(NamedTuple):
    """Hashed tokens of some texts, each with a begin before and an end behind it."""

    rows: pa.Table
    hashes: np.ndarray
    first: np.ndarray  # where each text begins; one more entry than texts


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    """Gather texts until they hold about ``TOKENS`` tokens."""
    rows: list[pa.RecordBatch] = []
    hashes: list[np.ndarray] = []
    sizes: list[np.ndarray] = []
    held = 0

    def gathered() -> Tokens:
        return Tokens(pa.Table.from_batches(rows), np.concatenate(hashes), np.cumsum([0, *np.concatenate(sizes)]))

    for batch in W.small_batches(batches):
        data, offsets = W.text_bytes(batch.column("text"))
        words = W.split_words(W.LOWER[data], offsets)
        size = np.diff(words.first)
        flat = np.full(len(words.starts) + 2 * len(size), BEGIN)
        texts = np.arange(len(size))
        flat[np.arange(len(words.starts)) + np.repeat(2 * texts + 1, size)] = W.span_hashes(
            words.data, words.starts, words.ends
        )
        flat[np.cumsum(size + 2) - 1] = END
        rows.append(batch.drop_columns("text"))
        hashes.append(flat)
        sizes.append(size + 2)
        held += len(flat)
        if held >= TOKENS:
            yield gathered()
            rows.clear(), hashes.clear(), sizes.clear()
            held = 0
    if rows:
        yield gathered()


def _pack(*arrays: np.ndarray) -> bytes:
    return b"".join([len(arrays[0]).to_bytes(8, "little"), *(x.tobytes() for x in arrays)])


def _second(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - SECOND)


def _five_bytes(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : SECOND // 8])


def _from_five(body: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(body) // 5, 8), np.uint8)
    wide[:, :5] = body.reshape(-1, 5)
    return wide.view("<u8")[:, 0]


def _shard_cuts(keys: np.ndarray, bits: int, shards: int) -> np.ndarray:
    """Where each shard's part of sorted keys of so many bits begins (one entry more)."""
    borders = [((1 << bits) * k + shards - 1) // shards for k in range(1, shards)]
    return np.concatenate(([0], np.searchsorted(keys, np.array(borders, np.uint64)), [len(keys)]))


def _count_pairs(shards: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches):
            words, which = np.unique(tokens.hashes, return_inverse=True)
            inner = np.ones(len(which) - 1, bool)
            inner[tokens.first[1:-1] - 1] = False  # from one text to the next
            pairs, counts = np.unique((which[:-1][inner] << 32) | which[1:][inner], return_counts=True)
            first, second = pairs >> 32, _second(words[pairs & 0xFFFFFFFF])
            heads, begins = np.unique(first, return_index=True)
            begins = np.append(begins, len(pairs))
            cuts = _shard_cuts(words[heads], 64, shards)
            bodies, full = [], np.flatnonzero(np.diff(cuts)).tolist()
            for k in full:
                a, b = cuts[k], cuts[k + 1]
                part = slice(begins[a], begins[b])
                small = np.minimum(counts[part], MANY).astype(np.uint8)
                bodies.append(
                    _pack(words[heads[a:b]], np.diff(begins[a : b + 1]).astype(np.uint32))
                    + _pack(small, _five_bytes(second[part]), counts[part][small == MANY].astype(np.uint64))
                )
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(bodies, pa.binary())], names=["shard", "body"])

    return rows


def _opened_pairs(body: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words, second words and counts of packed pairs."""
    n = int.from_bytes(body[:8], "little")
    heads = np.frombuffer(body, np.uint64, n, 8)
    sizes = np.frombuffer(body, np.uint32, n, 8 + 8 * n)
    at = 8 + 12 * n
    m = int.from_bytes(body[at : at + 8], "little")
    counts = np.frombuffer(body, np.uint8, m, at + 8).astype(np.int64)
    second = _from_five(np.frombuffer(body, np.uint8, 5 * m, at + 8 + m))
    many = counts == MANY
    counts[many] = np.frombuffer(body, np.uint64, int(many.sum()), at + 8 + 6 * m)
    return np.repeat(heads, sizes), second, counts


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs that sort like the upper bits of their first words."""
    return (first & np.uint64(0xFFFF << 48)) | (W.mix(first * np.uint64(W.BASES[1]) + second) >> np.uint64(16))


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    begins = np.flatnonzero(np.diff(keys, prepend=keys[:1] - np.uint64(1)))
    return keys[begins], np.add.reduceat(counts, begins)


def _merge_pairs(folder: str, shards: int):
    def merge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        first, second, counts = (
            np.concatenate(x) for x in zip(*map(_opened_pairs, rows.column("body").to_pylist()))
        )
        heads, which = np.unique(first, return_inverse=True)
        pairs, counts = _add_up(which.astype(np.uint64) << np.uint64(SECOND) | second, counts)
        which, second = (pairs >> np.uint64(SECOND)).astype(np.int64), pairs & np.uint64((1 << SECOND) - 1)
        # per first word: its count, and how many words followed it once, twice and more often
        stats = np.zeros((len(heads), 4), np.int64)
        stats[:, 0] = np.bincount(which, counts, len(heads)).astype(np.int64)
        kinds = np.bincount(which * 3 + np.minimum(counts, 3) - 1, minlength=3 * len(heads))
        stats[:, 1:] = kinds.reshape(-1, 3)
        A.save(folder, f"words-{shard}.npy", heads)
        A.save(folder, f"stats-{shard}.npy", stats)
        keys = _pair_keys(heads[which], second)
        order = np.argsort(keys)
        keys, sizes = keys[order], counts[order]
        A.save(folder, f"pairs-{shard}.npy", keys)
        A.save(folder, f"counts-{shard}.npy", np.minimum(sizes, MANY).astype(np.uint8))
        A.save(folder, f"many-{shard}.npy", np.stack([keys[sizes >= MANY], sizes[sizes >= MANY].astype(np.uint64)]))

        followed, times = np.unique(second, return_counts=True)
        cuts = _shard_cuts(followed, SECOND, shards)
        full = np.flatnonzero(np.diff(cuts)).tolist()
        bodies = [_pack(followed[cuts[k] : cuts[k + 1]], times[cuts[k] : cuts[k + 1]].astype(np.uint64)) for k in full]
        known = len(heads) - int((heads == BEGIN).sum())
        totals = [int(stats[:, 0].sum()), known, *_count_of_counts(counts)]
        return pa.table(
            {
                "shard": pa.array([-1, *full], pa.int32()),
                "body": pa.array([None, *bodies], pa.binary()),
                "totals": pa.array([totals] + [None] * len(full), pa.list_(pa.int64())),
            }
        )

    return merge


def _merge_seconds(folder: str):
    def merge(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64, offset=8).reshape(2, -1) for x in rows.column("body").to_pylist()]
        keys, times = _add_up(*np.concatenate(parts, axis=1))
        A.save(folder, f"seconds-{key[0].as_py()}.npy", np.stack([keys, times]))
        totals = [int(times.sum()), len(keys), *_count_of_counts(times.astype(np.int64))]
        return pa.table({"totals": pa.array([totals], pa.list_(pa.int64()))})

    return merge


def discounts(counts: list[int]) -> list[float]:
    """What is taken off counts of one, two and more, from how many counts are 1, 2, 3 and 4."""
    one, two, three, four = counts
    if not (one and two and three):
        return [0.5, 0.75, 1.0]
    y = one / (one + 2 * two)
    found = [1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three]
    return [min(max(d, 0.01), k + 0.99) for k, d in enumerate(found)]


class Model(NamedTuple):
    """Where a model's arrays lie, and its totals."""

    folder: str
    shards: int
    tokens: int
    known: int  # different tokens
    pair_discounts: list[float]
    followed: int  # different pairs
    second_discounts: list[float]
    left: float  # mass for every word alike


def train(docs: DataFrame) -> Model:
    """Count the texts of ``docs`` (``text``) and store their model in the shared folder."""
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_root(spark, "language-model")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    arrays = f"{folder}/arrays"
    merged = stored(
        docs.select("text")
        .mapInArrow(_count_pairs(shards), PACKED)
        .groupBy("shard")
        .applyInArrow(_merge_pairs(arrays, shards), MERGED),
        "merged",
    )
    seconds = stored(
        merged.where("shard >= 0")
        .select("shard", "body")
        .groupBy("shard")
        .applyInArrow(_merge_seconds(arrays), "totals array<long>"),
        "seconds",
    )

    def summed(rows: DataFrame, n: int) -> list[int]:
        row = rows.where("totals is not null").agg(*(F.coalesce(F.sum(F.col("totals")[k]), F.lit(0)) for k in range(n)))
        return list(row.first())

    tokens, known, *pair_counts = summed(merged, 6)
    followed, different, *second_counts = summed(seconds, 6)
    off = discounts(second_counts)
    more = different - second_counts[0] - second_counts[1]
    mass = off[0] * second_counts[0] + off[1] * second_counts[1] + off[2] * more
    return Model(
        arrays, shards, tokens, known + 1 if tokens else 0, discounts(pair_counts), followed, off,
        mass / followed if followed else 1.0,
    )


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _scores(model: Model):
    def look_up(name: str, values: str | None, wanted: np.ndarray, bits: int, columns: int) -> np.ndarray:
        """Stored values of sorted keys, zero where there are none."""
        out = np.zeros((len(wanted), columns), np.int64)
        cuts = _shard_cuts(wanted, bits, model.shards)
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            try:
                keys = A.load(model.folder, f"{name}-{k}.npy")
            except FileNotFoundError:  # nothing was counted there
                continue
            stored = A.load(model.folder, f"{values}-{k}.npy") if values else keys[1]
            keys = keys if values else keys[0]
            part = slice(cuts[k], cuts[k + 1])
            at, hit = _found(keys, wanted[part])
            out[part][hit] = stored[at[hit]].reshape(-1, columns)
        return out

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two, more = model.pair_discounts
        off = np.array([0, *model.pair_discounts])
        second_off = np.array([0, *model.second_discounts])
        for tokens in _tokens(batches):
            words, which = np.unique(tokens.hashes, return_inverse=True)
            stats = look_up("words", "stats", words, 64, 4)
            texts = stats[words == BEGIN, 0].sum()  # the texts counted, and so the ends
            counts = np.where(words == END, texts, stats[:, 0])
            times = look_up("seconds", None, _second(words), SECOND, 1)[:, 0]
            alike = model.left / (model.known + 1)
            lower = (times - second_off[np.minimum(times, 3)]) / max(1, model.followed) + alike
            total = np.maximum(1, stats[:, 0])
            rest = np.where(stats[:, 0] > 0, stats[:, 1:] @ np.array([one, two, more]) / total, 1.0)

            before, after = which[:-1], which[1:]
            pairs, pair = np.unique(before << 32 | after, return_inverse=True)
            u, w = pairs >> 32, pairs & 0xFFFFFFFF
            keys = _pair_keys(words[u], _second(words[w]))
            order = np.argsort(keys)
            seen = np.zeros(len(keys), np.int64)
            seen[order] = _pair_counts(model, keys[order], words[u][order])
            chance = (seen - off[np.minimum(seen, 3)]) / total[u] + rest[u] * lower[w]

            token = np.ones(len(which), bool)
            token[tokens.first[:-1]] = False  # a begin is no token
            base = np.where(token, np.log10((counts[which] + 1) / (model.tokens + model.known + 1)), 0)
            score = np.where(token, np.append(0, np.log10(chance)[pair]), 0)
            begins = tokens.first[:-1]
            known = np.add.reduceat(token & (counts[which] > 0), begins, dtype=np.int64)
            yield from tokens.rows.append_column("n_tokens", pa.array(np.diff(tokens.first) - 1)).append_column(
                "n_known", pa.array(known)
            ).append_column("base_score", pa.array(np.add.reduceat(base, begins))).append_column(
                "score", pa.array(np.add.reduceat(score, begins))
            ).combine_chunks().to_batches()

    return rows


def _pair_counts(model: Model, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Stored counts of sorted pair keys; a pair lies in the shard of its first word."""
    out = np.zeros(len(keys), np.int64)
    borders = np.array(
        [((1 << 64) * k + model.shards - 1) // model.shards for k in range(1, model.shards)], np.uint64
    )
    shard = np.searchsorted(borders, first, side="right")
    by_shard = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[by_shard], np.arange(model.shards + 1))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        part = by_shard[cuts[k] : cuts[k + 1]]
        try:
            stored = A.load(model.folder, f"pairs-{k}.npy")
        except FileNotFoundError:  # nothing was counted there
            continue
        at, hit = _found(stored, keys[part])
        found = np.where(hit, A.load(model.folder, f"counts-{k}.npy")[at], 0).astype(np.int64)
        many = np.flatnonzero(found == MANY)
        if len(many):
            large = A.load(model.folder, f"many-{k}.npy")
            found[many] = large[1][np.searchsorted(large[0], keys[part][many])]
        out[part] = found
    return out


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Scores of ``docs`` (``doc_id``, ``text``) under a model.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the model's corpus
    has), ``base_score`` (log10 probability by add-one word counts) and ``score``
    (the model's log10 probability of the text).  The perplexity of a text is
    ``10 ** (-score / n_tokens)``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return docs.mapInArrow(
        _scores(model), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
