"""Groups of linked ids, and the rows that belong to them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridehouse.plans.refresh import scratch_root

#: Bits of the filter in ``with_listed_ids``: 16 MB, which every executor holds.
FILTER_BITS = 1 << 27
#: Links that one task groups at once, when no more are left.
FEW_LINKS = 10_000


def with_listed_ids(rows: DataFrame, listed: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``listed``.

    Meant to go before a join on that column, so that fewer long texts are shuffled.
    The ids are hashed into a bitmap of fixed size, whatever their number; no
    listed row is lost, and a few others stay when their hashes meet.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bitmaps = listed.groupBy(F.bitmap_bucket_number(bit).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")
    )
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = (F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1)
    return rows.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(bit) == F.col("_part")) & is_set, "left_semi")


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give all rows that the links ``a``, ``b`` connect the same label, that of their smallest row.

    ``label`` holds a row number for each row, and each label is its own label.
    """
    while (label[a] != label[b]).any():
        x, y = label[a], label[b]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label


def _group_few(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    ids, rows = np.unique(np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]), return_inverse=True)
    label = join_labels(np.arange(len(ids)), *np.split(rows, 2))
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[label])], names=["id", "to"])


def connected_groups(links: DataFrame) -> DataFrame:
    """Smallest id (``group_id``) of the connected group of each ``id`` in ``links`` (``a``, ``b``).

    Each round joins every id to that neighbour which comes first in an order of the round's own, and goes
    on with the links between the ids so chosen.  Their number falls by a constant factor on average,
    whatever the shape of a group, so all rounds together pass over a few times the links.  Every round is
    written to the shared folder, which cuts the lineage.  The last ``FEW_LINKS`` are grouped by one task.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame, purpose: str) -> DataFrame:
        path = scratch_root(spark, purpose)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def distinct_links(rows: DataFrame) -> DataFrame:
        return rows.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    links, rounds = stored(distinct_links(links), "links"), []
    while links.count() > FEW_LINKS:
        place = F.struct(F.xxhash64(F.lit(len(rounds)), "b"), "b")
        own = F.struct(F.xxhash64(F.lit(len(rounds)), "id"), F.col("id").alias("b"))
        chosen = (
            links.union(links.select("b", "a"))
            .groupBy(F.col("a").alias("id"))
            .agg(F.min(place).alias("first"))
            .select("id", F.least("first", own)["b"].alias("to"))
        )
        rounds.append(stored(chosen, "groups"))
        for side in "ab":
            step = rounds[-1].withColumnRenamed("id", side).hint("merge")
            links = links.join(step, side).drop(side).withColumnRenamed("to", side)
        links = stored(distinct_links(links.select("a", "b")), "links")

    ends = stored(links.coalesce(1).mapInArrow(_group_few, "id long, to long"), "groups")
    while rounds:
        last = ends.select(F.col("id").alias("to"), F.col("to").alias("end")).hint("merge")
        ends = rounds.pop().join(last, "to", "left").select("id", F.coalesce("end", "to").alias("to"))
    smallest = ends.groupBy("to").agg(F.min("id").alias("group_id"))
    return stored(ends.join(smallest.hint("merge"), "to").select("id", "group_id"), "groups")
