"""Similarity join on word n-grams: which texts share at least 80 % of them.

The similarity of two texts is the Jaccard index of their sets of ``n``
consecutive words, A-Z lower-cased; a shorter text counts as one n-gram.

1. Texts with the same set are one *class*; only its smallest id goes on.
2. Every class gets MinHash values.  Classes that agree in all values of a band
   share a bucket; each is paired with one leader per bucket, another one in
   each band, so a bucket of any size gives no more pairs than members.
3. The MinHash values of a pair are compared a few at a time.  From the matches
   so far follows the posterior probability that the pair reaches a similarity;
   below ``TOLERANCE`` the pair is dropped.  The similarity asked for here is
   lower than the threshold, as two texts at distance d from each other lie at
   most d further from any leader.
4. Members that are not near their leader may still be near each other, and all buckets that two of
   them share may be crowded by texts unlike both, such as those that quote the same licence.
   These texts meet again by their rarest n-grams: of two similar texts, each has one of the other's
   n-grams among the ``1 - threshold`` of its own that come first in any fixed order, and a
   passage that many texts hold comes last.  All members of such a bucket are compared with each other,
   dealt out in blocks, and a task returns no more pairs than it has members.
5. Connected candidates form a pool, and all pairs inside a pool are verified
   exactly, with large pools dealt out in blocks.  Links are counted where they
   are found and never written out pair by pair.

Null texts count as empty, and texts without words are never linked.  Rows without
an id are left out; rows that repeat an id should not occur, and count as the
text with that id that a task meets first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridehouse.llm import words as W
from ridehouse.llm.groups import connected_groups, join_labels, with_listed_ids
from ridehouse.plans.refresh import scratch_root

VALUES, BAND = 128, 4
#: MinHash values compared before each look at the posterior probability.
STEP = 16
#: Least posterior probability with which a pair stays.
TOLERANCE = 1e-4
#: Texts of a large pool that one task compares with as many others.
BLOCK = 512

SKETCHES = "doc_id long, class_key binary, values binary"
#: Buckets in which a member met its leader.
PLACES = "array<struct<doc_id:long,bucket:long>>"
COMPARED = f"a long, b long, places {PLACES}, near boolean, close boolean"
#: A text in the bucket of one of its rarest n-grams: how many n-grams it has, and how many come before this one.
GRAM_PLACES = "doc_id long, bucket long, size int, before int"
#: Rows of gram buckets that one task call compares, and pairs that it holds at a time.
CALL_ROWS, CALL_PAIRS = 20_000, 1 << 20
#: Counters of n-grams by hash, for their order only.
COUNTER_BITS = 18
_multipliers = np.random.default_rng(7).integers(1, 1 << 32, VALUES, dtype=np.uint32) | np.uint32(1)


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word n-grams of each text, and where each text begins (one entry more)."""
    data, offsets = W.text_bytes(texts)
    words = W.split_words(W.LOWER[data], offsets)
    hashes = W.span_hashes(words.data, words.starts, words.ends)
    sizes = np.diff(words.first)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    starts = W.ranges(words.first[:-1], counts)
    found = W.span_hashes(hashes, starts, starts + np.repeat(np.minimum(sizes, n), counts))
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _sketch(n: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            grams, bounds = shingles(batch.column("text"), n)
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            begins = bounds[full]
            keys = np.stack([np.add.reduceat(grams, begins), np.add.reduceat(W.mix(grams), begins)], axis=1)
            short = (W.mix(grams) >> np.uint64(32)).astype(np.uint32)
            values = np.empty((len(full), VALUES), np.uint16)
            for k, factor in enumerate(_multipliers):
                least = np.minimum.reduceat((short ^ (short >> np.uint32(15))) * factor, begins)
                values[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(full)),
                    _rows(keys),
                    _rows(values),
                ],
                names=["doc_id", "class_key", "values"],
            )

    return rows


def _rows(table: np.ndarray) -> pa.Array:
    """The rows of a matrix as a binary column."""
    body = np.ascontiguousarray(table).view(np.uint8).reshape(-1)
    at = np.arange(len(table) + 1) * (len(body) // max(1, len(table)))
    return W.byte_strings(body, at[:-1], at[1:])


def least_matches(compared: int, similarity: float, tolerance: float = TOLERANCE) -> int:
    """Fewest matches among ``compared`` values that leave a pair in the race.

    With every similarity equally likely beforehand, the posterior probability
    of at least ``similarity`` after m matches is that of at most m successes
    in ``compared + 1`` trials of that chance.
    """
    n, total = compared + 1, 0.0
    for m in range(n):
        total += comb(n, m) * similarity**m * (1 - similarity) ** (n - m)
        if total >= tolerance:
            return m
    return n


def _compare(similarity: float, threshold: float):
    """Mark pairs that may reach ``similarity`` as near, and those that seem to reach ``threshold`` as close."""
    needed = [least_matches(k, similarity) for k in range(STEP, VALUES + 1, STEP)]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                W.text_bytes(batch.column(c))[0].view(np.uint16).reshape(-1, VALUES) for c in ("values_a", "values_b")
            )
            live, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for k, least in enumerate(needed):
                part = slice(k * STEP, (k + 1) * STEP)
                matches[live] += (left[live, part] == right[live, part]).sum(axis=1)
                live = live[matches[live] >= least]
            near = np.zeros(len(left), bool)
            near[live] = True
            close = near & (matches >= threshold * VALUES)
            yield batch.select(["a", "b", "places"]).append_column("near", pa.array(near)).append_column(
                "close", pa.array(close)
            )

    return rows


def _meet(members: DataFrame, values: DataFrame, threshold: float) -> DataFrame:
    """Compare ``members`` (``doc_id``, ``bucket``) with one leader of their bucket.

    Returns the pairs ``a``, ``b`` with ``near`` and ``close``, and in ``places`` where they met.
    """
    spark = members.sparkSession
    chosen = (
        members.groupBy("bucket")
        .agg(F.min(F.struct(F.xxhash64("bucket", "doc_id"), "doc_id"))["doc_id"].alias("leader"), F.count("*").alias("n"))
        .where("n > 1")
        .select("bucket", "leader")
    )
    pairs = (
        members.join(chosen.hint("merge"), "bucket")
        .where("doc_id <> leader")
        .select("doc_id", "leader", F.struct("doc_id", "bucket").alias("place"))
        .groupBy(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
        .agg(F.collect_set("place").alias("places"))
    )
    for side in "ab":
        sketch = values.select(F.col("doc_id").alias(side), F.col("values").alias(f"values_{side}"))
        pairs = pairs.join(sketch.hint("merge"), side)
    found = pairs.select("a", "b", "places", "values_a", "values_b").mapInArrow(
        _compare(2 * threshold - 1, threshold), COMPARED
    )
    path = scratch_root(spark, "compared")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def _left_over(found: DataFrame) -> DataFrame:
    """Texts that were not close to their leader in a bucket where another member was not even near."""
    places = found.select("near", "close", F.inline("places"))
    crowded = places.groupBy("bucket").agg(F.bool_and("near").alias("near")).where("not near").select("bucket")
    return places.where("not close").join(crowded.hint("merge"), "bucket", "left_semi").select("doc_id").distinct()


def _count_grams(n: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in W.small_batches(batches):
            grams, _ = shingles(batch.column("text"), n)
            counts += np.bincount(grams >> np.uint64(64 - COUNTER_BITS), minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])

    return rows


def _rarest_grams(n: int, threshold: float, counts: np.ndarray):
    """The first n-grams of each text, rare ones before frequent ones; similar texts share one of them."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            grams, bounds = shingles(batch.column("text"), n)
            sizes = np.diff(bounds)
            text = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((grams, counts[grams >> np.uint64(64 - COUNTER_BITS)], text))
            first = sizes - np.ceil(threshold * sizes - 1e-9).astype(np.int64) + (sizes > 0)
            kept = W.ranges(bounds[:-1], first)
            owner = text[order[kept]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owner)),
                    pa.array(grams[order[kept]].view(np.int64)),
                    pa.array(sizes[owner].astype(np.int32)),
                    pa.array((kept - bounds[owner]).astype(np.int32)),
                ],
                names=["doc_id", "bucket", "size", "before"],
            )

    return rows


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Deal out the ``rows`` of a group with ``blocks`` and ``block``, so that every two blocks meet in one task.

    Adds ``first`` and ``second``, the two blocks; a row is there once for each block of its group.
    """
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.least(k, "block").alias("first"), F.greatest(k, "block").alias("second")),
    )
    kept = [c for c in rows.columns if c not in (group, "blocks")]
    return rows.select(group, *kept, F.inline(others))


def _near_in_bucket(similarity: float, threshold: float):
    """Connect the members of each part of a bucket that may reach ``similarity``.

    Two texts that reach ``threshold`` have enough n-grams left from the first one that they share,
    so pairs with fewer left are passed over; they meet in another bucket if they are similar.
    """
    needed = [least_matches(k, similarity) for k in range(STEP, VALUES + 1, STEP)]
    share = threshold / (1 + threshold)

    def connect(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("bucket", "first", "second", "doc_id")]).combine_chunks()
        part = np.stack([rows.column(c).to_numpy() for c in ("bucket", "first", "second")])
        ids, size, before, block = (rows.column(c).to_numpy() for c in ("doc_id", "size", "before", "block"))
        values = W.text_bytes(rows.column("values").chunk(0))[0].view(np.uint16).reshape(-1, VALUES)
        inside = part[1] == part[2]
        ends = np.flatnonzero(np.append((part[:, 1:] != part[:, :-1]).any(axis=0), True)) + 1
        later = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(ids)) - 1
        label, total = np.arange(len(ids)), np.cumsum(later)
        begin = 0
        while begin < len(ids):
            end = max(begin + 1, int(np.searchsorted(total, total[begin] - later[begin] + CALL_PAIRS)))
            a = np.repeat(np.arange(begin, end), later[begin:end])
            b = W.ranges(np.arange(begin, end) + 1, later[begin:end])
            begin = end
            enough = np.minimum(size[a] - before[a], size[b] - before[b]) >= share * (size[a] + size[b]) - 1e-6
            live = enough & (inside[a] | (block[a] != block[b]))
            a, b = a[live], b[live]
            matches = np.zeros(len(a), np.int64)
            for k, least in enumerate(needed):
                step = slice(k * STEP, (k + 1) * STEP)
                matches += (values[a, step] == values[b, step]).sum(axis=1)
                live = matches >= least
                a, b, matches = a[live], b[live], matches[live]
            label = join_labels(label, a, b)
        linked = ids != ids[label]
        return pa.table({"a": ids[label[linked]], "b": ids[linked]})

    return connect


def _pairs_by_rarest_grams(places: DataFrame, values: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` that connect similar texts which share a bucket of ``places`` (see ``GRAM_PLACES``)."""
    spark = places.sparkSession
    path = scratch_root(spark, "grams")
    places.write.parquet(path)
    places = spark.read.schema(GRAM_PLACES).parquet(path)
    # The shorter of two similar texts has the first n-gram that they share this early.
    early = F.col("size") - F.col("before") >= 2 * threshold / (1 + threshold) * F.col("size") - 1e-6
    buckets = (
        places.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.max(early).alias("early"))
        .where("n > 1 and early")
        .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    dealt = _in_blocks(
        places.join(buckets.hint("merge"), "bucket").withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
        ),
        "bucket",
    )
    path = scratch_root(spark, "dealt")
    dealt.write.parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)
    calls = dealt.count() // CALL_ROWS + 1
    return (
        dealt.join(values.hint("merge"), "doc_id")
        .groupBy(F.pmod(F.xxhash64("bucket", "first", "second"), F.lit(calls)).alias("call"))
        .applyInArrow(_near_in_bucket((3 * threshold - 1) / 2, threshold), "a long, b long")
    )


def candidate_pairs(docs: DataFrame, values: DataFrame, n: int, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all texts of ``values`` (``doc_id``, ``values``) similar enough."""
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(VALUES // BAND - 1)),
        lambda k: F.xxhash64(k, F.substring("values", k * 2 * BAND + 1, F.lit(2 * BAND))),
    )
    found = _meet(values.select("doc_id", F.explode(bands).alias("bucket")), values, threshold)
    near = found.where("near").select("a", "b")
    path = scratch_root(docs.sparkSession, "crowded")
    _left_over(found).write.parquet(path)
    crowded = docs.sparkSession.read.schema("doc_id long").parquet(path)
    if crowded.isEmpty():
        return near

    docs = with_listed_ids(docs, crowded)
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for cell, count in docs.mapInArrow(_count_grams(n), "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = count
    places = docs.mapInArrow(_rarest_grams(n, threshold, counts), GRAM_PLACES)
    places = places.join(crowded.hint("merge"), "doc_id", "left_semi")
    return near.union(_pairs_by_rarest_grams(places, values, threshold))


def _shingle_rows(n: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            grams, bounds = shingles(batch.column("text"), n)
            packed = W.byte_strings(grams.view(np.uint8), bounds[:-1] * 8, bounds[1:] * 8)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("pool", "blocks", "block", "doc_id")), packed],
                names=["pool", "blocks", "block", "doc_id", "grams"],
            )

    return rows


def _common(grams: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams each two of ``n`` texts share, as a matrix."""
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    shared = counts[which] > 1
    _, which = np.unique(which[shared], return_inverse=True)
    text = text[shared]
    order = np.argsort(which, kind="stable")
    which, text = which[order], text[order]
    common = np.zeros((n, n), np.float32)
    width = 2048
    for begin in range(0, int(which[-1]) + 1 if len(which) else 0, width):
        part = slice(*np.searchsorted(which, (begin, begin + width)))
        holds = np.zeros((n, width), np.float32)
        holds[text[part], which[part] - begin] = 1
        common += holds @ holds.T
    return common


def _verify(threshold: float):
    def count(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        first, second = key[1].as_py(), key[2].as_py()
        rows = rows.combine_chunks().sort_by("doc_id")
        ids, block = rows.column("doc_id").to_numpy(), rows.column("block").to_numpy()
        body, bounds = W.text_bytes(rows.column("grams").chunk(0))
        sizes = np.diff(bounds) // 8
        common = _common(body.view(np.uint64), np.repeat(np.arange(len(ids)), sizes), len(ids))
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        np.fill_diagonal(linked, False)
        if first != second:  # pairs inside a block belong to the task that has this block alone
            linked &= block[:, None] != block[None, :]
        counts = linked.sum(axis=1)
        group = np.arange(len(ids))  # smallest row that can be reached
        while True:
            near = np.where(linked, group[None, :], len(ids)).min(axis=1, initial=len(ids))
            closer = np.minimum(group, near)
            closer = closer[closer]
            if (closer == group).all():
                break
            group = closer
        some = counts > 0
        return pa.table({"doc_id": ids[some], "near": ids[group[some]], "n_links": counts[some]})

    return count


def similar_texts(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), its group of similar texts.

    Returns ``doc_id``, ``class_id`` (smallest id with the same set of n-grams),
    ``n_links`` (other classes at ``threshold`` or more) and ``group_id`` (smallest
    id that a chain of links or equal sets leads to).
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    path = scratch_root(spark, "sketches")
    docs.mapInArrow(_sketch(n), SKETCHES).write.parquet(path)
    sketches = spark.read.schema(SKETCHES).parquet(path)

    classes = sketches.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    values = sketches.join(
        classes.select(F.col("class_id").alias("doc_id")).hint("merge"), "doc_id", "left_semi"
    ).select(
        "doc_id", "values"
    )
    pools = connected_groups(candidate_pairs(docs, values, n, threshold))

    sizes = pools.groupBy("group_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = pools.join(sizes.hint("merge"), "group_id").select(
        F.col("id").alias("doc_id"),
        F.col("group_id").alias("pool"),
        "blocks",
        F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
    )
    path = scratch_root(spark, "similar")
    shingled = (
        with_listed_ids(docs, pools.select(F.col("id").alias("doc_id")))
        .join(placed.hint("merge"), "doc_id")
        .mapInArrow(_shingle_rows(n), "pool long, blocks int, block int, doc_id long, grams binary")
    )
    (
        _in_blocks(shingled, "pool")
        .groupBy("pool", "first", "second")
        .applyInArrow(_verify(threshold), "doc_id long, near long, n_links long")
        .write.parquet(path)
    )
    found = spark.read.schema("doc_id long, near long, n_links long").parquet(path)
    groups = connected_groups(found.select(F.col("doc_id").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy(F.col("doc_id").alias("class_id")).agg(F.sum("n_links").alias("n_links"))
    linked = classes.join(counts.hint("merge"), "class_id", "left").join(
        groups.withColumnRenamed("id", "class_id").hint("merge"), "class_id", "left"
    )
    known = sketches.select("doc_id", "class_key").join(linked.hint("merge"), "class_key").drop("class_key")
    return (
        docs.select("doc_id")
        .join(known.hint("merge"), "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("group_id", "class_id", "doc_id").alias("group_id"),
        )
    )
