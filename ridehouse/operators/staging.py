"""Staging: flatten one day's raw dump or event load into a typed table.

Each function is a single projection over the raw input (plus a date filter),
so Catalyst pushes the date into the scan and prunes every nested field that
is not lifted.  Ids become text: user ids are numbers in the dumps but the
warehouse joins them with text keys, and a declared text type keeps the union
of old and new history rows from depending on ANSI type coercion.  ``keep`` names
raw top-level columns to carry along.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridehouse.functions.time import as_date
from ridehouse.sources.schemas import MONEY, RATE


def _on_day(column: str, day: str | dt.date | None) -> Column | None:
    return None if day is None else F.col(column) == F.lit(as_date(day))


def _where(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.where(cond)


def stage_users(raw: DataFrame, day: str | dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Users dump of ``day``: ``id`` becomes text ``puid``; ``msk_dt`` is the run date."""
    d = as_date(day)
    return _where(raw, _on_day("snapshot_date", d)).select(
        *[F.col(c) for c in keep],
        F.col("id").cast("string").alias("puid"),
        F.col("info.first_name").alias("first_name"),
        F.col("info.last_name").alias("last_name"),
        F.col("info.age").alias("age"),
        F.lit(d).alias("msk_dt"),
    )


def licence_of(info: str = "info") -> Column:
    """The licence under either spelling; ``licence_id`` wins when both are set."""
    return F.coalesce(F.col(f"{info}.licence_id"), F.col(f"{info}.license_id"))


def stage_drivers(raw: DataFrame, day: str | dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drivers dump of ``day``: licence under either spelling; ``msk_dt`` is the run date."""
    d = as_date(day)
    return _where(raw, _on_day("snapshot_date", d)).select(
        *[F.col(c) for c in keep],
        F.col("id").alias("driver_id"),
        F.col("info.first_name").alias("first_name"),
        F.col("info.last_name").alias("last_name"),
        F.col("info.age").alias("age"),
        licence_of().alias("licence_id"),
        F.lit(d).alias("msk_dt"),
    )


def stage_devices(raw: DataFrame, day: str | dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Devices dump of ``day``: key, platform and version as landed; ``msk_dt`` is the run date."""
    d = as_date(day)
    return _where(raw, _on_day("snapshot_date", d)).select(
        *[F.col(c) for c in keep],
        F.col("info.device_id").alias("device_id"),
        F.col("info.platform").alias("platform"),
        F.col("info.version").alias("version"),
        F.lit(d).alias("msk_dt"),
    )


def stage_currencies(raw: DataFrame, day: str | dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rate dump of ``day``; the value becomes a six-place decimal (half up)."""
    d = as_date(day)
    return _where(raw, _on_day("dump_date", d)).select(
        *[F.col(c) for c in keep],
        F.col("info.currency").alias("currency"),
        F.col("info.value").try_cast(RATE).alias("value"),
        F.lit(d).alias("msk_dt"),
    )


EVENT_COLUMNS = (
    "puid",
    "event_type",
    "device_id",
    "driver_id",
    "event_ts",
    "cost",
    "currency",
    "cancel_reason",
    "driver_cancel_flg",
    "order_id",
    "region_id",
)


def flatten_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lift the eleven event fields; ``keep`` names raw top-level columns to carry along."""
    return raw.select(
        *[F.col(c) for c in keep],
        F.col("event.user_id").cast("string").alias("puid"),
        F.col("event.event_type").alias("event_type"),
        F.col("event.device_id").alias("device_id"),
        F.col("event.driver_id").alias("driver_id"),
        F.col("event.event_ts").alias("event_ts"),
        F.col("event.order.cost").try_cast(MONEY).alias("cost"),
        F.col("event.order.currency").alias("currency"),
        F.col("event.order.cancel.reason").alias("cancel_reason"),
        F.col("event.order.cancel.is_driver_cancellation").alias("driver_cancel_flg"),
        F.col("event.order.id").alias("order_id"),
        F.col("event.order.region_id").alias("region_id"),
    )


def stage_events(raw: DataFrame, day: str | dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """The event load of ``day``, flattened; nothing is filtered or deduplicated."""
    return flatten_events(_where(raw, _on_day("load_date", day)), keep)


def events_up_to(raw: DataFrame, day: str | dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flattened events of every load up to and including ``day``."""
    return flatten_events(raw.where(F.col("load_date") <= F.lit(as_date(day))), keep)
