"""Structured Streaming over landed event files.

Loads land as Parquet files (one folder per load) under a landing folder.
Two streams pick them up:

* :func:`start_order_facts_stream` keeps order facts.  Each micro-batch writes
  the partial facts of the orders it touched to ``version=<batch id>``.
  Because every fact column is a maximum, readers merge the versions by
  another maximum: no watermark or state store is needed, no event is ever
  too late, and a replayed load changes nothing.  Now and then a batch also
  writes all facts so far to ``base=<batch id>``, so that readers merge only
  the versions after it.  A batch re-run after a failure rewrites its own
  folders with the same rows.
* :func:`start_staged_events_stream` appends flattened events to a Parquet
  sink partitioned by ``load_date``; the file sink's commit log makes the
  output exactly once across restarts.

Both keep their progress in a checkpoint folder and resume from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridehouse.operators import orders, staging
from ridehouse.sources import schemas, storage

VERSION, BASE = "version", "base"
#: Batches after which all facts so far are written once.
COMPACT_EVERY = 60
#: Loads whose files one task keeps open at a time.
OPEN_FILES = 8


def landed_events(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    """The landed order events as a stream, one folder for each load."""
    reader = spark.readStream.schema(schemas.ORDER_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing.rstrip('/')}/*")


def _path(facts_root: str, kind: str, batch_id: int) -> str:
    return f"{facts_root.rstrip('/')}/{kind}={batch_id}"


def fact_versions(spark: SparkSession, facts_root: str, kind: str = VERSION) -> list[int]:
    """Batches with committed partial facts (or, for ``BASE``, with all facts so far), oldest first."""
    return sorted(int(v) for v in storage.committed_partitions(spark, facts_root, kind))


def read_facts_version(spark: SparkSession, facts_root: str, version: int) -> DataFrame:
    """The partial facts of one batch."""
    return spark.read.schema(schemas.ORDER_FACTS).parquet(_path(facts_root, VERSION, version))


def latest_facts(spark: SparkSession, facts_root: str, before: int | None = None) -> DataFrame:
    """All facts so far (empty before the first batch): the newest base merged with later versions.

    With ``before``, bases of that batch and later ones are passed over.
    """
    bases = [b for b in fact_versions(spark, facts_root, BASE) if before is None or b < before][-1:]
    later = [v for v in fact_versions(spark, facts_root) if not bases or v > bases[0]]
    paths = [_path(facts_root, BASE, b) for b in bases] + [_path(facts_root, VERSION, v) for v in later]
    if not paths:
        return spark.createDataFrame([], schemas.ORDER_FACTS)
    facts = spark.read.schema(schemas.ORDER_FACTS).parquet(*paths)
    return orders.merge_facts(facts) if len(paths) > 1 else facts


def fold_batch(batch: DataFrame, batch_id: int, facts_root: str, compact_every: int = COMPACT_EVERY) -> None:
    """Write the partial facts of one micro-batch of raw events, and all facts when it is time."""
    partial = orders.order_facts(staging.flatten_events(batch))
    partial.write.mode("overwrite").parquet(_path(facts_root, VERSION, batch_id))
    if (batch_id + 1) % compact_every == 0:
        facts = latest_facts(batch.sparkSession, facts_root, before=batch_id)
        facts.write.mode("overwrite").parquet(_path(facts_root, BASE, batch_id))


def start_order_facts_stream(
    spark: SparkSession,
    landing: str,
    facts_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start folding landed loads into order facts; read them with :func:`latest_facts`.

    A batch takes every newly landed file unless ``files_per_batch`` keeps it
    small.  Folders that a later base covers are kept; nothing reads them, so
    they can be removed by age.
    """
    events = landed_events(spark, landing, files_per_batch)
    writer = (
        events.writeStream.foreachBatch(lambda df, batch_id: fold_batch(df, batch_id, facts_root, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_staged_events_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start staging landed loads into a Parquet table partitioned by ``load_date``.

    A task reads few loads, so it keeps a file open for each instead of sorting all its rows by load first.
    Spark sorts only what is left once ``OPEN_FILES`` are open.
    """
    events = landed_events(storage.with_open_files(spark, OPEN_FILES), landing, files_per_batch)
    staged = staging.flatten_events(events, keep=("load_date",))
    writer = (
        staged.writeStream.format("parquet")
        .partitionBy("load_date")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def read_staged_events(spark: SparkSession, output: str) -> DataFrame:
    """Rows committed by the staging stream (read through the sink's commit log)."""
    columns = ("load_date", *staging.EVENT_COLUMNS)
    return spark.read.parquet(output).select(*columns)
