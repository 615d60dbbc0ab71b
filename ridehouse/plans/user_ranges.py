"""Distinct and returning users of any range of days, from one small summary per day and region.

A summary counts the event rows of its day and holds a theta sketch of their users.  Sketches of several
days unite into the sketch of the range, so a user who comes every day counts once, and the
intersection with an earlier range gives those who have returned.  Up to ``2 ** SKETCH_SIZE`` users a
sketch is exact; beyond, it keeps that many hashes (half a megabyte) and has a standard error of 0.4 %.

Summaries are stored by event day.  A late load touches the days of its events, and only those are counted again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridehouse.functions.time import as_date, moscow_day
from ridehouse.plans import refresh
from ridehouse.plans.refresh import PARTITION, scratch_root
from ridehouse.plans.upkeep import days_between
from ridehouse.sources import tables

TABLE = "cdm_region_users"
#: Power of two of the hashes that a sketch keeps.
SKETCH_SIZE = 16


def day_summaries(raw_events: DataFrame) -> DataFrame:
    """Event rows and sketched users per event day (``run_date``) and region; rows without a time or user don't count."""
    event = F.col("event")
    return (
        raw_events.select(
            moscow_day(event["event_ts"]).alias(PARTITION), event["order"]["region_id"].alias("region_id"), event["user_id"].alias("user")
        )
        .where(F.col(PARTITION).isNotNull() & F.col("user").isNotNull())
        .groupBy(PARTITION, "region_id")
        .agg(F.count("*").alias("events"), F.theta_sketch_agg("user", F.lit(SKETCH_SIZE)).alias("users"))
    )


def store_summaries(spark: SparkSession, raw_folder: str, root: str, days: list[dt.date]) -> None:
    """Replace the stored summaries of the event days ``days``."""
    found = day_summaries(tables.order_events(spark, raw_folder)).where(F.col(PARTITION).isin(days))
    refresh.write_partitions(found, root, TABLE, days)


def read_summaries(spark: SparkSession, root: str, days: list[dt.date]) -> DataFrame:
    """The stored summaries of ``days``, with their ``day``."""
    parts = [refresh.read_partition(spark, root, TABLE, x).withColumn("day", F.lit(x)) for x in days]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def users_by_range(summaries: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Events, users and returning users of every region and range of days from ``first`` to ``last``.

    ``returning_approx`` counts users of the range who also came between ``first`` and the day before it.
    """
    first, last = F.lit(as_date(first)), F.lit(as_date(last))
    regions = summaries.where(F.col("day").between(first, last)).select(F.col("region_id").alias("region")).distinct()
    grid = regions.select("region", F.explode(F.sequence(first, last)).alias("last_day"))
    same = F.col("region").eqNullSafe(F.col("region_id")) & (F.col("last_day") == F.col("day"))
    so_far = Window.partitionBy("region", "first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (
        grid.join(summaries, same, "left")
        .select("region", F.explode(F.sequence(first, "last_day")).alias("first_day"), "last_day", "events", "users")
        .select(
            F.col("region").alias("region_id"),
            "first_day",
            "last_day",
            F.coalesce(F.sum("events").over(so_far), F.lit(0)).alias("events"),
            F.theta_union_agg("users", F.lit(SKETCH_SIZE)).over(so_far).alias("users"),
        )
    )
    earlier = ranges.where(F.col("first_day") == first).select(
        F.col("region_id").alias("region"), F.date_add("last_day", 1).alias("next_day"), F.col("users").alias("earlier")
    )
    before = F.col("region").eqNullSafe(F.col("region_id")) & (F.col("next_day") == F.col("first_day"))
    returning = F.theta_sketch_estimate(F.theta_intersection("users", "earlier"))
    return ranges.join(earlier, before, "left").select(
        "region_id",
        "first_day",
        "last_day",
        "events",
        F.coalesce(F.theta_sketch_estimate("users"), F.lit(0)).alias("users_approx"),
        F.coalesce(returning, F.lit(0)).alias("returning_approx"),
    )


def users_by_date_range_approx(
    spark: SparkSession, folder: str, first=dt.date(2024, 12, 16), last=dt.date(2024, 12, 22), root: str | None = None
) -> DataFrame:
    """Store the summaries of ``first`` to ``last``, then answer every range between them from these alone."""
    root, days = root or scratch_root(spark, "warehouse"), days_between(first, last)
    store_summaries(spark, folder, root, days)
    return users_by_range(read_summaries(spark, root, days), first, last)
