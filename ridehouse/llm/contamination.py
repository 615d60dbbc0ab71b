"""Which documents hold passages of benchmark items, found by winnowing.

Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.  A
passage counts from ``SPAN`` consecutive words of an item on; a shorter item counts as a
whole.

1. Every ``GRAM`` consecutive words are hashed, and of each window of hashes only
   the least one is kept as a fingerprint.  A window covers ``SPAN`` words, so whatever
   two texts share over that length, they share a fingerprint inside it.  The
   fingerprint of a shorter item is the least hash of its single words.
2. The fingerprints of documents are joined with those of the items.
3. Around each hit the document's words are extended to all spans that hold it, and these are
   joined with the items' spans word by word, so no chance hit stays.

All work is done by Spark's own functions.  Fingerprints and spans of the items are
broadcast only if there are few of them; otherwise these joins shuffle.  Spans that the same
items hold share one number, so a preamble of many items costs each document one row.

Null texts have no words.  Items without an id count as one with an empty id, and items that
repeat an id as one item.  Documents that repeat an id are judged each by its own text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridehouse.llm.groups import with_listed_ids
from ridehouse.plans.refresh import scratch_root

SPAN, GRAM = 10, 4
#: A fingerprint is the upper part of a hash; the lower ``PLACE`` bits hold its position in the text.
PLACE = 30
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Rows of the items' side, of some hundred bytes each, that every executor can hold.
BROADCAST_ROWS = 500_000

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is looked at."""
    return F.transform(F.array(value), use)[0]


def _upto(last: Column) -> Column:
    """The numbers from 0 to ``last``; none if it is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)  # then lower-casing changes A-Z only
    small = F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.regexp_extract_all(small, F.lit(WORD), F.lit(0))


def _shifted(values: Column, by: int, pick: Callable[[Column, Column], Column]) -> Column:
    """``pick`` of each value and the one ``by`` places behind it, or null at the end."""
    return _with(values, lambda x: F.zip_with(x, F.slice(x, by + 1, F.greatest(F.size(x) - by, F.lit(0))), lambda a, b: pick(a, b)))


def _placed(hashes: Column) -> Column:
    """Hashes with their positions in the lowest bits."""
    return F.transform(hashes, lambda x, i: F.shiftleft(F.shiftright(x, PLACE), PLACE) + i)


def fingerprints(found: Column) -> Column:
    """The least hash of each window of ``SPAN`` words, with its position.

    Two steps hash four words, and three steps find the least of seven hashes.  The last
    windows reach beyond the end and may add a few fingerprints.
    """
    grams = _shifted(_shifted(found, 1, F.xxhash64), 2, F.xxhash64)
    least = _shifted(_shifted(_shifted(_placed(grams), 1, F.least), 2, F.least), 3, F.least)
    return F.when(F.size(found) >= SPAN, F.array_distinct(least))


def _word_prints(found: Column) -> Column:
    """Hash and position of every single word, for items shorter than a span."""
    return _placed(F.transform(found, lambda w: F.xxhash64(w)))


def _item_print(span: Column, length: Column) -> Column:
    """The fingerprint by which a span of an item is found."""
    found = F.split(span, " ")
    grams = _placed(_shifted(_shifted(found, 1, F.xxhash64), 2, F.xxhash64))
    least = F.when(length == SPAN, F.array_min(F.slice(grams, 1, SPAN - GRAM + 1))).otherwise(F.array_min(_word_prints(found)))
    return F.shiftright(least, PLACE)


def _few(rows: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is small."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    path = scratch_root(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _spans_of_items(items: DataFrame) -> DataFrame:
    """Each distinct ``span`` of the items with its ``length`` and the sorted ids of the ``items`` that hold it."""
    found = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(SPAN))
    spans = F.transform(_upto(F.size("words") - length), lambda i: F.array_join(F.slice("words", i + 1, length), " "))
    return (
        found.where(F.size("words") > 0)
        .select("item", length.alias("length"), F.explode(spans).alias("span"))
        .groupBy("span", "length")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def _hits(read: DataFrame, docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Where documents share a fingerprint with a span: ``hits``, numbers made of position and length."""
    prints = _stored(spans.select("length", _item_print(F.col("span"), F.col("length")).alias("hash")).distinct(), "item-prints")
    long, short = prints.where(F.col("length") == SPAN), prints.where(F.col("length") < SPAN)

    def meet(places: DataFrame, wanted: DataFrame) -> DataFrame:
        return places.withColumn("hash", F.shiftright("place", PLACE)).join(_few(wanted), "hash")

    places = meet(read.select("mark", F.explode("prints").alias("place")), long)
    if not short.isEmpty():
        every = docs.select("mark", F.explode(_word_prints(words(F.col("text")))).alias("place"))
        places = places.unionByName(meet(every, short))
    at = F.col("place").bitwiseAND((1 << PLACE) - 1)
    return places.groupBy("mark").agg(F.collect_set(at * (SPAN + 1) + F.col("length")).alias("hits"))


def _candidates(found: Column, hits: Column) -> Column:
    """All spans of a document that hold one of its hits: ``start``, ``length`` and ``span``."""

    def around(hit: Column) -> Column:
        at, length = F.floor(hit / (SPAN + 1)).cast("int"), (hit % (SPAN + 1)).cast("int")
        gram = F.when(length == SPAN, GRAM).otherwise(1)
        first, last = F.greatest(at - length + gram, F.lit(0)), F.least(at, F.size(found) - length)
        starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda s: s.cast("long") * (SPAN + 1) + length)

    def span(place: Column) -> Column:
        start, length = F.floor(place / (SPAN + 1)).cast("int"), (place % (SPAN + 1)).cast("int")
        text = F.array_join(F.slice(found, start + 1, length), " ")
        return F.struct(start.alias("start"), length.alias("length"), text.alias("span"))

    return F.transform(F.array_distinct(F.flatten(F.transform(hits, around))), span)


def _joined(spans: Column) -> Column:
    """Sorted spans ``start``, ``end`` with those that touch or overlap made one."""
    kind = "array<struct<start:int,end:int>>"
    begin = F.struct(F.array().cast(kind).alias("done"), F.lit(-1).alias("start"), F.lit(-1).alias("end"))

    def closed(so_far: Column) -> Column:
        last = F.array(F.struct(so_far["start"].alias("start"), so_far["end"].alias("end")))
        return F.when(so_far["end"] > 0, F.concat(so_far["done"], last)).otherwise(so_far["done"])

    def add(so_far: Column, x: Column) -> Column:
        apart = x["start"] > so_far["end"]
        return F.struct(
            F.when(apart, closed(so_far)).otherwise(so_far["done"]).alias("done"),
            F.when(apart, x["start"]).otherwise(so_far["start"]).alias("start"),
            F.greatest(so_far["end"], x["end"]).alias("end"),
        )

    return F.aggregate(spans, begin, add, closed)


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Passages of ``items`` (``item_id``, ``text``) in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``passages`` (first word and the word after the last
    one of each stretch that items cover) and ``items`` (sorted ids, as text).
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("mark", F.xxhash64("doc_id", "text"))  # knows rows with the same id and text again
    spans = _stored(_spans_of_items(items), "item-spans")
    groups = _stored(spans.select("items").distinct().select(F.xxhash64("items").alias("group"), "items"), "item-groups")
    spans = spans.select("span", "length", F.xxhash64("items").alias("group"))

    found = F.transform(
        F.array(words(F.col("text"))), lambda w: F.struct(F.size(w).alias("n_words"), fingerprints(w).alias("prints"))
    )
    read = _stored(docs.select("doc_id", "mark", F.inline(found)), "prints")
    hits = _stored(_hits(read, docs, spans), "hits")
    near = F.transform(F.array(words(F.col("text"))), lambda w: _candidates(w, F.col("hits")))[0]
    found = (
        with_listed_ids(docs, hits, "mark")
        .join(hits, "mark")
        .select("mark", F.inline(near))
        .join(_few(spans), ["span", "length"])
        .groupBy("mark")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
            F.sort_array(F.collect_set("group")).alias("groups"),
        )
        .select("mark", "groups", _joined(F.col("spans")).alias("passages"))
    )
    found = _stored(found, "passages")
    together = (
        found.select("groups").distinct()
        .select("groups", F.explode("groups").alias("group"))
        .join(groups, "group")
        .select("groups", F.explode("items").alias("item"))
        .groupBy("groups")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    return (
        read.select("doc_id", "mark", "n_words")
        .join(found.join(together, "groups").drop("groups"), "mark", "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("passages", F.array().cast("array<struct<start:int,end:int>>")).alias("passages"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
