"""Marts: the order mart and the user mart, plus point-in-time lookups.

Two scale concerns shape these operators:

* A corporate account can hold a large share of all orders, so "the user's
  previous order" must not put one user's orders into one task.  It is
  computed per (user, minute) cell, and the first order of a cell takes the
  last time of the user's previous non-empty cell from a per-cell summary.
  The largest window partitions are one user's orders in one minute and one
  user's active minutes.
* Orders without a driver would all share a NULL join key and land in one
  task of the licence lookup.  Their key is salted with the order id so they
  spread out and, never matching, keep a NULL licence.  A hot driver is left to
  adaptive execution, which splits skewed partitions of the outer side and
  broadcasts the history side when it turns out small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridehouse.functions.time import as_date, minutes_since_epoch
from ridehouse.operators.orders import FACT_COLUMNS
from ridehouse.sources.schemas import MONEY_SUM


def previous_time(
    rows: DataFrame, key: str, time_col: str, tiebreak: tuple[str, ...], out: str
) -> DataFrame:
    """Add ``out``: the ``time_col`` of the row before each row of its ``key``.

    Rows of a key are ordered by ``time_col`` (NULLs first), then
    ``tiebreak``; a NULL key forms one group.  The first row gets NULL.  Rows
    without a time, and the row after them, get NULL either way, so they are kept
    out of the windows.

    Plan: one shuffle of the rows by (key, minute) for the in-cell window; the
    per-cell summary reads only the key and time columns of ``rows`` (Spark
    prunes the rest, and re-evaluates that narrow projection when ``rows`` is
    not a stored table), is windowed per key over at most one row per minute,
    and joins back on the cell, where the rows are already partitioned.
    """
    undated = rows.where(F.col(time_col).isNull())
    return _previous_of_dated(rows, key, time_col, tiebreak, out).unionByName(
        undated.withColumn(out, F.col(time_col))
    )


def _previous_of_dated(
    rows: DataFrame, key: str, time_col: str, tiebreak: tuple[str, ...], out: str
) -> DataFrame:
    """``previous_time`` for the rows that have a time, without the others."""
    rows = rows.where(F.col(time_col).isNotNull())
    bucket = minutes_since_epoch(F.col(time_col))
    cell = F.struct(F.col(key).alias("k"), bucket.alias("b"))
    order = [F.col(time_col), *[F.col(c).asc_nulls_first() for c in tiebreak]]
    in_cell = Window.partitionBy("_cell").orderBy(*order)
    ranked = (
        rows.withColumn("_cell", cell)
        .withColumn("_prev_in_cell", F.lag(time_col).over(in_cell))
        .withColumn("_first_in_cell", F.row_number().over(in_cell) == 1)
    )
    summary = ranked.groupBy("_cell").agg(F.max(time_col).alias("_last"))
    by_key = Window.partitionBy(F.col("_cell.k")).orderBy(F.col("_cell.b"))
    carried = summary.select("_cell", F.lag("_last").over(by_key).alias("_prev_cell_last"))
    joined = ranked.join(carried, "_cell", "left")
    value = F.when(F.col("_first_in_cell"), F.col("_prev_cell_last")).otherwise(F.col("_prev_in_cell"))
    return joined.withColumn(out, value).drop("_cell", "_prev_in_cell", "_first_in_cell", "_prev_cell_last")


def _salted_key(key: Column, usable: Column, salt: Column) -> Column:
    """A join key that never matches (and spreads out) where ``usable`` is false."""
    return F.when(usable, F.struct(key.alias("k"), F.lit(None).cast("string").alias("s"))).otherwise(
        F.struct(F.lit(None).cast("string").alias("k"), salt.cast("string").alias("s"))
    )


def lookup_version(
    rows: DataFrame,
    history: DataFrame,
    row_key: str,
    history_key: str,
    on_day: Column,
    columns: dict[str, str],
    salt: str,
    inner: bool = False,
) -> DataFrame:
    """Attach the history version of ``row_key`` whose inclusive range contains ``on_day``.

    ``columns`` maps history columns to output names.  Left join by default
    (rows without a key, day or covering version get NULLs); ``inner`` keeps
    one row per matching version and drops the rest.
    """
    usable = F.col(row_key).isNotNull() & on_day.isNotNull()
    left = rows.withColumn("_lk", _salted_key(F.col(row_key), usable, F.col(salt))).withColumn(
        "_on", on_day
    )
    right = history.where(F.col(history_key).isNotNull()).select(
        _salted_key(F.col(history_key), F.lit(True), F.lit(None)).alias("_rk"),
        F.col("valid_from").alias("_vf"),
        F.col("valid_to").alias("_vt"),
        *[F.col(c).alias(f"_h_{c}") for c in columns],
    )
    cond = (F.col("_lk") == F.col("_rk")) & F.col("_on").between(F.col("_vf"), F.col("_vt"))
    joined = left.join(right, cond, "inner" if inner else "left")
    return joined.select(
        *[F.col(c) for c in rows.columns],
        *[F.col(f"_h_{c}").alias(name) for c, name in columns.items()],
    )


def created_day() -> Column:
    """The Moscow calendar day of an order's creation time."""
    return F.to_date(F.col("msk_created_dttm"))


MART_COLUMNS = (
    "driver_id",
    *[c for c in FACT_COLUMNS if c != "driver_id"],
    "previous_order_created_time",
    "licence_id",
)


def previous_orders(facts: DataFrame) -> DataFrame:
    """Orders with a creation time and the time of their user's order before."""
    narrow = facts.select("order_id", "puid", "msk_created_dttm")
    return _previous_of_dated(narrow, "puid", "msk_created_dttm", ("order_id",), "previous_order_created_time")


def order_mart(facts: DataFrame, driver_history: DataFrame) -> DataFrame:
    """Each fact, its user's previous order time and the driver's licence on the creation day.

    The previous-order window runs on a narrow projection (order id, user,
    creation time) and joins back on the order id, so the wide fact rows are
    not shuffled for it; facts computed by aggregation are already
    partitioned by order id for that join.
    """
    previous = previous_orders(facts).select("order_id", "previous_order_created_time")
    with_prev = facts.join(previous, "order_id", "left")
    enriched = lookup_version(
        with_prev,
        driver_history,
        "driver_id",
        "driver_id",
        created_day(),
        {"licence_id": "licence_id"},
        salt="order_id",
    )
    return enriched.select(*MART_COLUMNS)


def order_mart_as_written(facts_as_written: DataFrame, driver_history_as_written: DataFrame) -> DataFrame:
    """The legacy mart: one row per covering driver version; rows without one are dropped."""
    with_prev = previous_time(
        facts_as_written,
        "puid",
        "msk_created_dttm",
        ("order_id", "load_date"),
        "previous_order_created_time",
    )
    enriched = lookup_version(
        with_prev,
        driver_history_as_written,
        "driver_id",
        "driver_id",
        created_day(),
        {"licence_id": "licence_id"},
        salt="order_id",
        inner=True,
    )
    return enriched.select(*MART_COLUMNS)


def _contains(day: dt.date) -> Column:
    return F.lit(day).between(F.col("valid_from"), F.col("valid_to"))


def profiles(user_history: DataFrame, day: str | dt.date, as_written: bool = False) -> DataFrame:
    """Per user: names and age of the earliest version and of the version valid on ``day``."""
    d = as_date(day)
    first = F.min(F.struct("valid_from", "first_name", "last_name", "age"))
    if as_written:
        actual = [
            F.max(F.when(_contains(d), F.col(c))).alias(f"actual_{c}")
            for c in ("first_name", "last_name", "age")
        ]
    else:
        current = F.max(F.when(_contains(d), F.struct("first_name", "last_name", "age"))).alias("_now")
        actual = [current]
    agg = user_history.groupBy("puid").agg(first.alias("_first"), *actual)
    initial = [F.col(f"_first.{c}").alias(f"initial_{c}") for c in ("first_name", "last_name", "age")]
    if as_written:
        now = [F.col(f"actual_{c}") for c in ("first_name", "last_name", "age")]
    else:
        now = [F.col(f"_now.{c}").alias(f"actual_{c}") for c in ("first_name", "last_name", "age")]
    return agg.select("puid", *initial, *now)


def profiles_as_of(user_history: DataFrame, day: str | dt.date) -> DataFrame:
    """Per user: first recorded values and the values valid on ``day`` (``asof_*``)."""
    p = profiles(user_history, day)
    return p.select(
        "puid",
        "initial_first_name",
        "initial_last_name",
        "initial_age",
        F.col("actual_first_name").alias("asof_first_name"),
        F.col("actual_last_name").alias("asof_last_name"),
        F.col("actual_age").alias("asof_age"),
    )


def entity_profiles_as_of(
    history: DataFrame, key: str, columns: tuple[str, ...], day: str | dt.date
) -> DataFrame:
    """Per key: the tracked values of its earliest version (``initial_*``) and of the
    version containing ``day`` (``asof_*``, NULL when none)."""
    d = as_date(day)
    agg = history.groupBy(key).agg(
        F.min(F.struct("valid_from", *columns)).alias("_first"),
        F.max(F.when(_contains(d), F.struct(*columns))).alias("_now"),
    )
    return agg.select(
        key,
        *[F.col(f"_first.{c}").alias(f"initial_{c}") for c in columns],
        *[F.col(f"_now.{c}").alias(f"asof_{c}") for c in columns],
    )


def _first_order_id() -> Column:
    created = F.col("msk_created_dttm")
    first = F.min(F.when(created.isNotNull(), F.struct(created.alias("t"), F.col("order_id").alias("o"))))
    return first.getField("o")


USER_MART_COLUMNS = (
    "puid",
    "initial_first_name",
    "initial_last_name",
    "initial_age",
    "actual_first_name",
    "actual_last_name",
    "actual_age",
    "unique_drivers_cnt",
    "orders_cnt",
    "first_order_id",
    "newbie_flg",
    "has_orders_flg",
    "gmv_spent_sum",
    "order_cancelled_cnt",
    "order_delivered_cnt",
    "cancellation_pct",
)


def user_mart(user_history: DataFrame, orders: DataFrame, day: str | dt.date) -> DataFrame:
    """One row per user with a history version: first and current profile, lifetime metrics.

    Users without orders get zero counts and sum, ``newbie_flg`` true,
    ``has_orders_flg`` false and NULL first order and ratio.  ``orders`` are facts or an order mart.  In a mart
    the first order is the one without an order before it, so Spark can hash the users
    instead of sorting all orders to find it.
    """
    known = orders.where(F.col("puid").isNotNull())
    in_mart = "previous_order_created_time" in orders.columns
    metrics = known.groupBy("puid").agg(
        F.count_distinct("driver_id").alias("unique_drivers_cnt"),
        F.count(F.lit(1)).alias("orders_cnt"),
        *([] if in_mart else [_first_order_id().alias("first_order_id")]),
        F.max("delivered_flg").alias("_any_delivered"),
        F.sum("cost_lcl").alias("_gmv"),
        F.count_if("cancelled_flg").alias("_cancelled"),
        F.count_if("delivered_flg").alias("_delivered"),
    )
    joined = profiles(user_history, day).join(metrics, "puid", "left")
    if in_mart:
        first = known.where("msk_created_dttm is not null and previous_order_created_time is null")
        joined = joined.join(first.select("puid", F.col("order_id").alias("first_order_id")), "puid", "left")
    has = F.col("orders_cnt").isNotNull()
    cancelled = F.coalesce(F.col("_cancelled"), F.lit(0))
    delivered = F.coalesce(F.col("_delivered"), F.lit(0))
    return joined.select(
        *USER_MART_COLUMNS[:7],
        F.coalesce(F.col("unique_drivers_cnt"), F.lit(0)).alias("unique_drivers_cnt"),
        F.coalesce(F.col("orders_cnt"), F.lit(0)).alias("orders_cnt"),
        "first_order_id",
        (~F.coalesce(F.col("_any_delivered"), F.lit(False))).alias("newbie_flg"),
        has.alias("has_orders_flg"),
        F.coalesce(F.col("_gmv"), F.lit(0)).cast(MONEY_SUM).alias("gmv_spent_sum"),
        cancelled.alias("order_cancelled_cnt"),
        delivered.alias("order_delivered_cnt"),
        F.try_divide(cancelled, cancelled + delivered).cast("double").alias("cancellation_pct"),
    )


def user_mart_as_written(user_history: DataFrame, orders: DataFrame, day: str | dt.date) -> DataFrame:
    """The legacy user mart: inverted outcome counters, NULL metrics without orders."""
    not_cancelled = F.count_if(~F.col("cancelled_flg"))
    not_delivered = F.count_if(~F.col("delivered_flg"))
    metrics = orders.groupBy("puid").agg(
        F.count_distinct("driver_id").alias("unique_drivers_cnt"),
        F.count("order_id").alias("orders_cnt"),
        _first_order_id().alias("first_order_id"),
        F.lit(False).alias("newbie_flg"),
        F.lit(True).alias("has_orders_flg"),
        F.sum("cost_lcl").cast(MONEY_SUM).alias("gmv_spent_sum"),
        not_cancelled.alias("order_cancelled_cnt"),
        not_delivered.alias("order_delivered_cnt"),
    )
    joined = profiles(user_history, day, as_written=True).join(metrics, "puid", "left")
    c, d = F.col("order_cancelled_cnt"), F.col("order_delivered_cnt")
    pct = F.when((c != 0) & (d != 0), (c / (c + d)).cast("double"))
    return joined.select(*USER_MART_COLUMNS[:15], pct.alias("cancellation_pct"))
