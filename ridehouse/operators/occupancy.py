"""How many orders are in progress from moment to moment.

Time is cut into cells (hours or days).  Each order gives one row for every cell
it touches and one for each of its two ends; equal moments are summed before the
shuffle.  A window so holds at most one row per second of one cell, however many
orders a region or driver has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridehouse.functions.time import at_second, seconds_since_epoch

HOUR, DAY = 3600, 86400


def open_orders(facts: DataFrame, key: str, since: str, cell_seconds: int) -> DataFrame:
    """The number of open orders of each ``key`` between one change and the next.

    An order is open from ``since`` to its delivery, or its cancellation if it was
    never delivered; orders without both ends, or with none after the other, are
    left out.  Columns: ``key``, ``cell`` (number since 1970), ``moment`` and
    ``until`` (seconds since 1970), ``open``, and ``orders``, whose sum over a cell
    counts the orders that were open in it.
    """
    size = F.lit(cell_seconds).cast("bigint")
    begin, end = F.col("_begin"), F.col("_end")

    def cell_of(second: Column) -> Column:
        return F.floor(second / size).cast("bigint")

    def change(cell: Column, moment: Column, by: Column, orders: int) -> Column:
        return F.struct(
            cell.alias("cell"),
            moment.alias("moment"),
            by.cast("bigint").alias("change"),
            F.lit(orders).cast("bigint").alias("orders"),
        )

    spans = facts.select(
        key,
        seconds_since_epoch(F.col(since)).alias("_begin"),
        seconds_since_epoch(F.coalesce("msk_delivered_dttm", "msk_cancelled_dttm")).alias("_end"),
    ).where(begin < end)
    first, last = cell_of(begin), cell_of(end - 1)
    touched = F.transform(
        F.sequence(first, last), lambda c: change(c, c * size, F.when(c > first, 1).otherwise(0), 1)
    )
    ends = F.array(change(first, begin, F.lit(1), 0), change(last, end, F.lit(-1), 0))
    changes = (
        spans.select(key, F.inline(F.concat(touched, ends)))
        .where(F.col("moment") < (F.col("cell") + 1) * size)
        .groupBy(key, "cell", "moment")
        .agg(F.sum("change").alias("change"), F.sum("orders").alias("orders"))
    )
    in_cell = Window.partitionBy(key, "cell").orderBy("moment")
    return changes.select(
        key,
        "cell",
        "moment",
        F.coalesce(F.lead("moment").over(in_cell), (F.col("cell") + 1) * size).alias("until"),
        F.sum("change").over(in_cell).alias("open"),
        "orders",
    )


def driver_busy_time(facts: DataFrame) -> DataFrame:
    """Per driver and Moscow day: seconds with at least one order, with two or more, and the orders.

    A driver is busy from the assignment on.
    """
    lasting = F.col("until") - F.col("moment")

    def seconds_with(orders: int) -> Column:
        return F.sum(F.when(F.col("open") >= orders, lasting).otherwise(0))

    return (
        open_orders(facts.where(F.col("driver_id").isNotNull()), "driver_id", "msk_assigned_dttm", DAY)
        .groupBy("driver_id", F.date_from_unix_date(F.col("cell").cast("int")).alias("day"))
        .agg(
            seconds_with(1).alias("busy_sec"),
            seconds_with(2).alias("shared_sec"),
            F.sum("orders").alias("orders"),
        )
    )


def peak_open_orders(facts: DataFrame) -> DataFrame:
    """Per region and Moscow hour: orders open in it, the most at once, and the first such moment."""
    highest = F.max(F.struct("open", (-F.col("moment")).alias("earlier")))
    return (
        open_orders(facts, "region_id", "msk_created_dttm", HOUR)
        .groupBy("region_id", "cell")
        .agg(F.sum("orders").alias("orders"), highest.alias("highest"))
        .select(
            "region_id",
            at_second(F.col("cell") * HOUR).alias("hour"),
            "orders",
            F.col("highest.open").alias("peak"),
            at_second(-F.col("highest.earlier")).alias("peak_time"),
        )
    )
