"""Token ids stored in Parquet, for reading whole documents or only their metadata.

Each row is one document; its ids are a list column.  Documents lie in the
order of their ids, so the statistics of row groups and pages (the page index)
lead a reader that wants some documents to the few pages that hold them, and a
reader that wants lengths or positions never touches the ids.

Ids are stored with a dictionary by default: few distinct numbers, packed into
as many bits as the largest position needs.  ``encoding="delta"`` suits ids that
grow slowly within a document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridehouse.llm import words as W
from ridehouse.llm.byte_bpe import byte_bpe
from ridehouse.llm.units import with_ends

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"


def _encode(tokenizer: str, end_id: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer)
        part, start = TaskContext.get().partitionId(), 0
        for batch in W.small_batches(batches):
            ids, bounds = with_ends(*encoder.encode(batch.column("text")), [], [end_id])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(batch.num_rows, part, np.int32)),
                    pa.array(bounds[:-1] + start),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32))),
                ],
                names=["doc_id", "part", "part_start", "n_tokens", "tokens"],
            )
            start += int(bounds[-1])

    return rows


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 0,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to ``path`` in ascending id order.

    ``tokenizer`` is the path of a byte-level BPE file that the workers can read;
    ``end_id`` ends each document.  A null or empty text is its end id alone.
    Rows without an id are left out; rows that repeat an id lie side by side.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError("encoding must be 'dictionary' or 'delta'")
    delta = encoding == "delta"
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .where("doc_id is not null")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_encode(tokenizer, end_id), SCHEMA)
        .write.option("compression", "zstd")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.dictionary.page.size", 1 << 20)
        .option("parquet.enable.dictionary", str(not delta).lower())
        .option("parquet.writer.version", "PARQUET_2_0" if delta else "PARQUET_1_0")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents with ``start``, the number of ids of all documents before each.

    Columns: ``doc_id``, ``start``, ``n_tokens``, ``tokens``; those that are not
    selected are not read.
    """
    stored = spark.read.schema(SCHEMA).parquet(path)
    # one row per written file, so both the single window and the broadcast are small
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        bounds = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1, tokens.offset * 4).astype(np.int64)
        body = memoryview(tokens.flatten().to_numpy().astype("<u4").view(np.uint8))
        bounds = ((bounds - bounds[0]) * 4).tolist()
        sums = [zlib.crc32(body[a:b]) for a, b in zip(bounds, bounds[1:])]
        columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
        )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids of ``read_token_files`` by ``ids_crc32``, their CRC-32 as unsigned 32-bit integers."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
