"""Which sources use other words than the rest of their language, and which words those are.

A term is a run of letters: A-Z lower-cased, and every character beyond ASCII as it
is.  A language keeps the terms that occur in at least ``least_docs`` of its
documents.  Each source, and each language as a whole, gives each of them a share in
parts of 10**9, with two added to every count.  Two shares p and q differ by
``(p - q)**2 / (p + q)``, rounded down, so that all sums are exact.

1. Terms are counted per batch of texts, then per language, source and term; a term arrives from
   each task at most once per source.
2. The sources of a language are compared over all its terms, dealt out in shards.
3. The terms that stand out in a source come from a *skyband*.  A term is dominated by
   another one that is as frequent in the source, as rare in the language, and
   earlier in the alphabet, for it then ranks behind it whatever the totals are.
   Each partition keeps the terms that fewer than ``ranks`` others dominate; these
   are merged, and only what remains is ranked by its exact value.

A null text, language or source counts as empty.  A source without terms still has its
pairs, of value 0 if its language keeps no term at all.  Repeated rows count
each time.  The comparison needs the square of the number of sources of a language in
memory, as its result has; some thousands of sources are fine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridehouse.llm import words as W
from ridehouse.plans.refresh import scratch_root

#: Bytes that belong to no term.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

#: Bytes of text counted at a time; each needs some thirty bytes while its words are gathered.
BATCH = 1 << 21
#: Rows of one shard when sources are compared, and cells of the tables made there.
SHARD, CELLS = 100_000, 1 << 20
#: Rows that a partition gathers before it reduces them to their skyband.
GATHERED = 1 << 18

COUNTED = "lang string, source string, term string, docs long, n long"
BAND = "lang string, source string, term string, n long, total long"


def _summed(counted: pa.Table) -> pa.Table:
    """Counts of equal language, source and term made one."""
    sums = counted.group_by(["lang", "source", "term"], use_threads=False).aggregate([("docs", "sum"), ("n", "sum")])
    return sums.rename_columns({"docs_sum": "docs", "n_sum": "n"})


def _gathered(batches: Iterable[pa.RecordBatch], reduce: Callable[[pa.Table], pa.Table]) -> pa.Table | None:
    """All rows, reduced whenever many new ones have come."""
    held, size, limit = [], 0, GATHERED
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.num_rows
        if size > limit:
            held = [reduce(pa.concat_tables(held))]
            size = held[0].num_rows
            limit = 2 * size + GATHERED
    return reduce(pa.concat_tables(held)) if held else None


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = _gathered(_counts(batches), _summed)
    if table:
        yield from table.select(["lang", "source", "term", "docs", "n"]).to_batches()


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and texts that hold it, per language and source."""
    for batch in W.small_batches(batches, size=BATCH):
        data, offsets = W.text_bytes(batch.column("text"))
        words = W.split_words(W.LOWER[data], offsets, BETWEEN)
        terms = W.byte_strings(words.data, words.starts, words.ends).dictionary_encode()
        known, size = terms.dictionary, max(1, len(terms.dictionary))
        text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        places, counts = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        cells, which, docs = np.unique(
            group[places // size] * size + places % size, return_inverse=True, return_counts=True
        )
        group = cells // size
        yield pa.RecordBatch.from_arrays(
            [
                lang.dictionary.take(pa.array(group // len(source.dictionary))),
                source.dictionary.take(pa.array(group % len(source.dictionary))),
                known.take(pa.array(cells % size)).cast(pa.string()),
                pa.array(docs),
                pa.array(np.bincount(which, counts, len(cells)).astype(np.int64)),
            ],
            names=["lang", "source", "term", "docs", "n"],
        )


def _keep_terms(least_docs: int):
    """Add up the counts of whole terms, and keep those in enough documents, with their ``total``."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _gathered(batches, _summed)
        if table is None:
            return
        terms = table.group_by(["lang", "term"], use_threads=False).aggregate([("docs", "sum"), ("n", "sum")])
        terms = terms.filter(pc.greater_equal(terms.column("docs_sum"), least_docs)).rename_columns({"n_sum": "total"})
        kept = table.join(terms, ["lang", "term"], join_type="inner", use_threads=False)
        yield from kept.select(["lang", "source", "term", "n", "total"]).to_batches()

    return rows


def skyband(n: np.ndarray, total: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Positions of those that fewer than ``k`` others dominate by greater ``n``, smaller ``total`` and ``place``.

    In sorted order nobody is dominated by a later one, and whoever has k dominators
    has k of them in the skyband, so it is enough to compare with that.
    """
    order = np.lexsort((place, total, -n))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(n[order]) != 0) | (np.diff(total[order]) != 0)
    begins = np.flatnonzero(new)
    order = order[np.arange(len(order)) - begins[np.cumsum(new) - 1] < k]  # alike but for their place
    kept = order[:0]
    for begin in range(0, len(order), 256):
        part = order[begin : begin + 256]
        rivals = np.append(kept, part)
        ahead = (
            (n[rivals] >= n[part, None]) & (total[rivals] <= total[part, None]) & (place[rivals] < place[part, None])
        )
        kept = np.append(kept, part[ahead.sum(axis=1) < k])
    return kept


def _bands(k: int):
    def reduced(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        lang, source = (rows.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        n, total = rows.column("n").to_numpy(), rows.column("total").to_numpy()
        place = pc.rank(rows.column("term").cast(pa.binary()), tiebreaker="dense").to_numpy().astype(np.int64)
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.diff(group[order])) + 1
        parts = np.split(order, cuts) if len(order) else []
        kept = [part[skyband(n[part], total[part], place[part], k)] for part in parts]
        return rows.take(pa.array(np.concatenate(kept))) if kept else rows

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _gathered(batches, reduced)
        if table:
            yield from table.to_batches()

    return rows


def _share(n, total, terms, divide):
    """``1 + floor(10**9 * (n + 2) / (total + 2 * terms))`` by long division, three digits a step."""
    rest, below, share = n + 2, total + 2 * terms, 1
    for digits in (10**6, 10**3, 1):
        rest = rest * 1000
        share = share + divide(rest, below) * digits
        rest = rest % below
    return share


def _difference(p, q, divide):
    return divide((p - q) * (p - q), p + q)


def _divide(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _compare_sources(key: tuple[pa.Scalar, ...], uses: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences of each two sources of a language, over the terms of one shard."""
    names = sources.column("source").combine_chunks()
    totals, terms = sources.column("total").to_numpy(), sources.column("terms").to_numpy()
    term = uses.column("term").combine_chunks().dictionary_encode()
    row = term.indices.to_numpy().astype(np.int64)
    column = pc.index_in(uses.column("source"), value_set=names).to_numpy()
    n = uses.column("n").to_numpy()
    value = np.zeros((len(names), len(names)), np.int64)
    height = max(1, CELLS // max(1, len(names)))
    order = np.argsort(row, kind="stable")
    for begin in range(0, len(term.dictionary), height):
        part = order[slice(*np.searchsorted(row[order], (begin, begin + height)))]
        counts = np.zeros((min(height, len(term.dictionary) - begin), len(names)), np.int64)
        counts[row[part] - begin, column[part]] = n[part]
        shares = _share(counts, totals, terms, np.floor_divide)
        for a in range(len(names)):
            value[a, a + 1 :] += _difference(shares[:, a, None], shares[:, a + 1 :], np.floor_divide).sum(axis=0)
    a, b = np.triu_indices(len(names), 1)
    lang = pa.array([key[0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": value[a, b]})


def source_divergence(docs: DataFrame, least_docs: int = 10, ranks: int = 10) -> DataFrame:
    """Compare the sources of each language in ``docs`` (``text``, ``lang``, ``source``).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part
    ``pair``, the items are all other sources of the language and the value is their
    difference over all terms.  In part ``term``, they are the ``ranks`` terms that the
    source uses more than its language and that differ most.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    path = scratch_root(spark, "terms")
    (
        docs.mapInArrow(_count_terms, COUNTED)
        .repartition("lang", "term")
        .mapInArrow(_keep_terms(least_docs), BAND)
        .write.parquet(path)
    )
    uses = spark.read.schema(BAND).parquet(path)

    kept = uses.select("lang", "term", "total").distinct()
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        docs.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0)
    )

    shards = uses.count() // SHARD + 1
    pairs = (
        uses.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
        .groupBy("lang", "shard")
        .cogroup(
            sources.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
            .groupBy("lang", "shard")
        )
        .applyInArrow(_compare_sources, "lang string, a string, b string, value long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
    )
    both = F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")),
    )
    pairs = pairs.select("lang", F.lit("pair").alias("part"), "value", F.inline(both))

    bands = uses.mapInArrow(_bands(ranks), BAND)
    bands = bands.repartition("lang", "source").mapInArrow(_bands(ranks), BAND)
    p = _share(F.col("n"), F.col("source_total"), F.col("terms"), _divide)
    q = _share(F.col("total"), F.col("lang_total"), F.col("terms"), _divide)
    terms = (
        bands.join(sources.withColumnRenamed("total", "source_total"), ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
        .where("p > q")
        .select("lang", F.lit("term").alias("part"), _difference(F.col("p"), F.col("q"), _divide).alias("value"), "source", "item")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .union(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks))
        .select("lang", "source", "part", "item", "value", "rank")
    )
