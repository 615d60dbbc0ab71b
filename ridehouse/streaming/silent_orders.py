"""A watch over orders in progress: which of them fell silent, told while the events stream in.

A silence follows a step of an order when the next one comes more than some hours later or not at all.
The distinct step times of every order are kept in the stream's checkpoint folder, and each micro-batch compares
the silences before and after it, for all orders at once.

The clock is the end of the latest load that has arrived, not the time of the computer, so a stream that
catches up after a stop tells the same silences.  No load is too late.

Each change is appended to a Parquet table: a new silence, its end, or its withdrawal when a late
event fills it.  :func:`silences` gives the latest word on each.  A batch that is run again after a failure may append its
changes again, which leaves the latest word as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridehouse.functions.steps import STEPS, is_step
from ridehouse.functions.time import MOSCOW_OFFSET_SECONDS, moscow_time
from ridehouse.operators import staging
from ridehouse.streaming.order_stream import landed_events

ENDS = (STEPS.index("delivered"), STEPS.index("cancelled"))

CHANGES = "order_id string, step int, since long, resumed long, withdrawn boolean, revision long"
#: Step times as ``seconds * 8 + step``, the end of their load in seconds, and the batch that brought them.
HEARD = "order_id string, time long, landed long, batch long"


def silences_of(times: list[int], clock: int, limit: int) -> dict[int, tuple[int, int | None]]:
    """The silences of one order by their first second: the step before, and the second of the next step, if any.

    ``times`` are sorted step times as in ``STATE``; ``limit`` and ``clock`` are in seconds.
    """
    found = {}
    for k, packed in enumerate(times):
        second, step = packed >> 3, packed & 7
        if step in ENDS:
            break
        after = times[k + 1] >> 3 if k + 1 < len(times) else None
        if (clock if after is None else after) - second > limit:
            found[second] = (step, after)
    return found


def changes_of(old: list[int], before: int, times: list[int], clock: int, limit: int) -> list[tuple]:
    """What changed in one order's silences since it had the step times ``old`` and the clock stood at ``before``.

    Each change is the step, the first second, the second of the next step, and whether the silence is withdrawn.
    """
    known, now = silences_of(old, before, limit), silences_of(times, clock, limit)
    told = [(now[s][0], s, now[s][1], False) for s in now if known.get(s) != now[s]]
    return told + [(known[s][0], s, known[s][1], True) for s in known if s not in now]


def tell_batch(steps: DataFrame, batch_id: int, output: str, kept: str, limit: int) -> None:
    """Keep the step times of one micro-batch under ``kept`` and append the changes it makes to ``output``."""
    batch = F.col("batch")
    steps.distinct().withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(kept)
    heard = steps.sparkSession.read.schema(HEARD).parquet(kept).where(batch <= batch_id)
    clock, before = heard.select(F.max("landed"), F.max(F.when(batch < batch_id, F.col("landed")))).first()
    heard = heard.where("order_id is not null and time is not null")
    if clock == before:  # then only orders with new events can change
        heard = heard.join(heard.where(batch == batch_id).select("order_id").distinct(), "order_id", "left_semi")

    @F.udf("array<struct<step: int, since: long, resumed: long, withdrawn: boolean>>", useArrow=True)
    def changes(old, times):
        return changes_of(list(map(int, old)), before or 0, list(map(int, times)), clock, limit)

    orders = heard.groupBy("order_id").agg(
        F.sort_array(F.collect_set(F.when(batch < batch_id, F.col("time")))).alias("old"),
        F.sort_array(F.collect_set("time")).alias("times"),
    )
    told = orders.select("order_id", F.inline(changes("old", "times")))
    told.withColumn("revision", F.lit(batch_id).cast("long")).write.mode("append").parquet(output)


def start_silent_orders_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    hours: float = 1,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start telling silences of more than ``hours``; read them with :func:`silences`.

    Landed events without an order id, a time or a known step only move the clock.
    """
    step = F.coalesce(*[F.when(is_step(F.col("event_type"), s), F.lit(k)) for k, s in enumerate(STEPS)])
    load_end = (F.unix_date("load_date").cast("long") + 1) * 86400 - MOSCOW_OFFSET_SECONDS
    steps = staging.flatten_events(landed_events(spark, landing, files_per_batch), keep=("load_date",)).select(
        "order_id", (F.col("event_ts") * 8 + step).alias("time"), load_end.alias("landed")
    )
    kept, limit = f"{checkpoint.rstrip('/')}/steps", round(hours * 3600)
    writer = steps.writeStream.foreachBatch(
        lambda df, batch_id: tell_batch(df, batch_id, output, kept, limit)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def silences(spark: SparkSession, output: str) -> DataFrame:
    """The silences told so far, each as its latest change left it."""
    latest = F.max_by(F.struct("step", "resumed", "withdrawn"), "revision").alias("latest")
    return (
        spark.read.schema(CHANGES).parquet(output)
        .groupBy("order_id", "since")
        .agg(latest)
        .where("not latest.withdrawn")
        .select(
            "order_id",
            F.element_at(F.array(*map(F.lit, STEPS)), F.col("latest.step") + 1).alias("last_milestone"),
            moscow_time(F.col("since")).alias("silent_since"),
            moscow_time(F.col("latest.resumed")).alias("resumed_at"),
        )
    )
