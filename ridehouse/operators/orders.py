"""Order facts: one accumulating row per order, built from its events.

Every fact column is a maximum over the order's events (ids, the created
price, the cancellation details, the latest time of each step), so facts are
an idempotent, commutative merge: replayed events change nothing, events may
arrive in any order, and the facts of two loads merge by taking the maximum
again.  That is what lets daily upserts and the streaming job reuse one
aggregation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridehouse.functions.steps import (
    AS_WRITTEN_STEP_EVENT_TYPES,
    STEP_EVENT_TYPES,
    STEPS,
    is_step,
)
from ridehouse.functions.time import as_date, moscow_time

FACT_COLUMNS = (
    "order_id",
    "puid",
    "driver_id",
    "device_id",
    "region_id",
    "cost_lcl",
    "currency",
    "cancel_reason",
    "driver_cancel_flg",
    "msk_created_dttm",
    "msk_assigned_dttm",
    "msk_started_dttm",
    "msk_delivered_dttm",
    "msk_cancelled_dttm",
    "delivered_flg",
    "started_flg",
    "assigned_flg",
    "cancelled_flg",
)

TIME_COLUMNS = tuple(f"msk_{step}_dttm" for step in STEPS)
FLAG_COLUMNS = ("delivered_flg", "started_flg", "assigned_flg", "cancelled_flg")


def _fact_aggregates(vocabulary: dict, counted: Column | None = None) -> list[Column]:
    """The maxima that make up a fact, over all events or over those for which ``counted`` holds."""

    def step(name: str) -> Column:
        return is_step(F.col("event_type"), name, vocabulary)

    values = {name: F.col(name) for name in ("puid", "driver_id", "device_id", "region_id")}
    values |= {
        "cost_lcl": F.when(step("created"), F.col("cost")),
        "currency": F.when(step("created"), F.col("currency")),
        "cancel_reason": F.when(step("cancelled"), F.col("cancel_reason")),
        "driver_cancel_flg": F.when(step("cancelled"), F.col("driver_cancel_flg")),
    }
    values |= {f"_{s}_ts": F.when(step(s), F.col("event_ts")) for s in STEPS}
    return [F.max(v if counted is None else F.when(counted, v)).alias(name) for name, v in values.items()]


def _finished(side: str = "") -> list[Column]:
    """Fact columns after the key: epoch maxima as Moscow wall time, plus the four never-NULL flags."""
    plain = [F.col(f"{side}{c}").alias(c) for c in FACT_COLUMNS[1:9]]
    times = [moscow_time(F.col(f"{side}_{s}_ts")).alias(f"msk_{s}_dttm") for s in STEPS]
    flags = [
        F.col(f"{side}_{s}_ts").isNotNull().alias(f"{s}_flg") for s in ("delivered", "started", "assigned", "cancelled")
    ]
    return [*plain, *times, *flags]


#: Partitions by order for each split of the input, so that one task sorts a share of bounded size.
PARTITIONS_PER_SPLIT = 8


def _by_order(rows: DataFrame, splits: int) -> DataFrame:
    """``rows`` with those of an order in one partition, ``PARTITIONS_PER_SPLIT`` of them for each of ``splits``.

    The number is given, as Spark would otherwise join partitions by their packed size, and a
    task would have to sort several times as much.  A single split is left to Spark.
    """
    return rows.repartition(PARTITIONS_PER_SPLIT * splits, "order_id") if splits > 1 else rows.repartition("order_id")


def _dealt_by_order(events: DataFrame) -> DataFrame:
    """Events with an order id, those of an order in one partition.

    Maxima of text make Spark sort what it aggregates.  An order has few events, so sorting them before the
    shuffle too would save little, and would take memory for a whole split of the input.
    """
    return _by_order(events.where(F.col("order_id").isNotNull()), events.rdd.getNumPartitions())


def order_facts(events: DataFrame) -> DataFrame:
    """Collapse flattened events into one fact row per order id.

    Rows without an order id carry nothing an order can use and are left out.
    """
    partial = (
        _dealt_by_order(events)
        .groupBy("order_id")
        .agg(*_fact_aggregates(STEP_EVENT_TYPES))
    )
    return partial.select("order_id", *_finished())


def facts_by_load(events_with_load: DataFrame) -> DataFrame:
    """The facts of each load on its own: one row per ``load_date`` and order id.

    Those of several loads merge by :func:`merge_facts` into the facts over all of them.
    """
    partial = (
        _dealt_by_order(events_with_load)
        .groupBy("load_date", "order_id")
        .agg(*_fact_aggregates(STEP_EVENT_TYPES))
    )
    return partial.select("load_date", "order_id", *_finished())


def order_facts_as_written(events_with_load: DataFrame) -> DataFrame:
    """The legacy per-load facts: grouped by ``(load_date, order_id)``.

    Only the lower-case ``order_<step>`` names mark steps, so finished and
    upper-case events feed the ids alone; rows with a NULL order id form a
    group of their own in each load; an order spanning two loads gives two rows.
    That group may be large, so its rows are combined before the shuffle.
    """
    without_order = events_with_load.where(F.col("order_id").isNull())
    partial = reduce(
        DataFrame.unionByName,
        [
            events.groupBy("load_date", "order_id").agg(*_fact_aggregates(AS_WRITTEN_STEP_EVENT_TYPES))
            for events in (_dealt_by_order(events_with_load), without_order)
        ],
    )
    return partial.select("load_date", "order_id", *_finished())


def merge_facts(*facts: DataFrame) -> DataFrame:
    """Merge fact tables (e.g. cumulative facts and one load's facts) into one row per order.

    Every column is a maximum, so the merge is a second maximum; flags are
    recomputed from the merged times.  Each input holds one row per order,
    so a map-side partial merge would only sort without reducing: the rows
    are hash-partitioned by order id first and merged once per partition.  The
    first table should be stored and the largest: its splits tell how many partitions are needed.
    """
    splits = facts[0].rdd.getNumPartitions()
    union = facts[0].select(*FACT_COLUMNS)
    for more in facts[1:]:
        union = union.unionByName(more.select(*FACT_COLUMNS))
    merged = _by_order(union, splits).groupBy("order_id").agg(
        *[F.max(c).alias(c) for c in FACT_COLUMNS[1:14]]
    )
    flags = [
        F.col(f"msk_{s}_dttm").isNotNull().alias(f"{s}_flg")
        for s in ("delivered", "started", "assigned", "cancelled")
    ]
    return merged.select(*FACT_COLUMNS[:14], *flags)


# -- analyses over facts ---------------------------------------------------

LIFECYCLE_PATHS = (
    "completed",
    "cancelled_after_create",
    "cancelled_after_assign",
    "cancelled_after_start",
    "in_progress",
    "invalid",
)


def lifecycle_path() -> Column:
    """Name the path an order took from the set of steps that have a time."""
    has = {s: F.col(f"msk_{s}_dttm").isNotNull() for s in STEPS}
    c, a, s, d, x = (has[k] for k in STEPS)
    return (
        F.when(c & a & s & d & ~x, "completed")
        .when(c & ~a & ~s & ~d & x, "cancelled_after_create")
        .when(c & a & ~s & ~d & x, "cancelled_after_assign")
        .when(c & a & s & ~d & x, "cancelled_after_start")
        .when(c & ~d & ~x & (a | ~s), "in_progress")
        .otherwise("invalid")
    )


def last_in_progress_step() -> tuple[Column, Column]:
    """For an in-progress order: its latest step name and that step's time."""
    a = F.col("msk_assigned_dttm").isNotNull()
    s = F.col("msk_started_dttm").isNotNull()
    name = F.when(s, "started").when(a, "assigned").otherwise("created")
    time = F.when(s, F.col("msk_started_dttm")).when(a, F.col("msk_assigned_dttm")).otherwise(
        F.col("msk_created_dttm")
    )
    return name, time


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose fact row is new or differs between two fact tables.

    ``change`` is ``new`` or ``changed``; ``changed_columns`` lists, in column
    order, the columns whose value differs (NULL equal to NULL), empty for
    new orders.  Both sides are keyed by order id, so this is one join.
    """
    old = before.select("order_id", F.struct(*FACT_COLUMNS[1:]).alias("_old"))
    new = after.select("order_id", F.struct(*FACT_COLUMNS[1:]).alias("_new"))
    return _changes(new.join(old, "order_id", "left"))


def fact_changes_by_load(events_with_load: DataFrame, day: str | dt.date) -> DataFrame:
    """:func:`fact_changes` between the facts without and with the load of ``day``.

    One aggregation per order gives both sides: the maxima over the earlier
    loads alone, and over all.
    """
    earlier = F.col("load_date") < F.lit(as_date(day))
    sides = (
        _dealt_by_order(events_with_load)
        .groupBy("order_id")
        .agg(
            F.max(earlier).alias("_known"),
            F.struct(*_fact_aggregates(STEP_EVENT_TYPES, earlier)).alias("_before"),
            F.struct(*_fact_aggregates(STEP_EVENT_TYPES)).alias("_after"),
        )
    )
    return _changes(
        sides.select(
            "order_id",
            F.when(F.col("_known"), F.struct(*_finished("_before."))).alias("_old"),
            F.struct(*_finished("_after.")).alias("_new"),
        )
    )


def _changes(joined: DataFrame) -> DataFrame:
    """Compare ``_new`` with ``_old`` (NULL for a new order) column by column."""
    compared = FACT_COLUMNS[1:]
    differing = F.filter(
        F.array(*[F.when(~F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    is_new = F.col("_old").isNull()
    return (
        joined.select(
            "order_id",
            F.when(is_new, "new").otherwise("changed").alias("change"),
            F.when(is_new, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        )
        .where((F.col("change") == "new") | (F.size("changed_columns") > 0))
    )
