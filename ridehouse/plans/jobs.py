"""Warehouse jobs over a folder of raw inputs.

Every function here takes ``(spark, folder)`` (plus optional parameters with
the warehouse's defaults), reads the raw tables it needs from ``folder`` and
returns a lazy DataFrame.  Jobs that must write (refreshes, reruns,
compaction, streams) live in :mod:`ridehouse.plans.refresh` and
:mod:`ridehouse.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridehouse.functions.time import as_date
from ridehouse.operators import currency, history, marts, occupancy, orders, quality, reports, staging
from ridehouse.operators.history import DEVICES, DRIVERS, USERS, Entity
from ridehouse.sources import tables

# Default run date: the last full day of the event span.
DEFAULT_RUN_DATE = dt.date(2024, 12, 22)
# Default day for point-in-time and skipped-day jobs.
DEFAULT_AS_OF = dt.date(2024, 12, 19)
# Calendar covered by the daily rate table by default.
DEFAULT_RATE_DAYS = (dt.date(2024, 12, 1), dt.date(2024, 12, 31))

_SNAPSHOT_TABLE = {"user": "user_snapshots", "driver": "driver_snapshots", "device": "device_snapshots"}


# -- staging ---------------------------------------------------------------


def stage_users(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """The user dump of ``day`` as the typed staging table: text ``puid``, names and age as landed,
    ``msk_dt`` = ``day``; repeats kept.
    """
    return staging.stage_users(tables.user_snapshots(spark, folder), day)


def stage_drivers(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """The driver dump of ``day`` as the typed staging table; the licence is read under either
    spelling.
    """
    return staging.stage_drivers(tables.driver_snapshots(spark, folder), day)


def stage_devices(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """The device dump of ``day`` as the typed staging table."""
    return staging.stage_devices(tables.device_snapshots(spark, folder), day)


def stage_currencies(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """The rate dump of ``day`` as the typed staging table, values as six-place decimals."""
    return staging.stage_currencies(tables.rate_dumps(spark, folder), day)


def stage_events(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """The event load of ``day`` flattened into the event staging table; nothing filtered or
    deduplicated.
    """
    return staging.stage_events(tables.order_events(spark, folder), day)


# -- facts -----------------------------------------------------------------


def events_up_to(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Flattened events of every load up to ``day``."""
    return staging.events_up_to(tables.order_events(spark, folder), day)


def order_facts(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """One fact row per order over every load up to ``day``."""
    return orders.order_facts(events_up_to(spark, folder, day))


def order_facts_as_written(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """The legacy per-load facts: one row per (load, order id); only lower-case step names count,
    so finished rides never count as delivered and orders spanning loads split.
    """
    events = staging.events_up_to(tables.order_events(spark, folder), day, keep=("load_date",))
    return orders.order_facts_as_written(events)


def facts_changes_by_load(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Orders the load of ``day`` added to or changed in the facts of the day before, with the
    changed columns; late events, reassignments and late cancellations show up here."""
    events = staging.events_up_to(tables.order_events(spark, folder), day, keep=("load_date",))
    return orders.fact_changes_by_load(events, day)


# -- histories -------------------------------------------------------------


def snapshot_rows(spark: SparkSession, folder: str, entity: Entity, as_written: bool = False) -> DataFrame:
    """Dump rows of an entity as ``(day, key, *tracked, _row)``."""
    raw = tables.read_raw(spark, folder, _SNAPSHOT_TABLE[entity.name])
    return history.snapshot_rows(raw, entity, as_written)


def entity_history(spark: SparkSession, folder: str, entity: Entity, day=DEFAULT_RUN_DATE) -> DataFrame:
    """SCD2 history of an entity as of ``day`` from every dump up to it."""
    rows = snapshot_rows(spark, folder, entity)
    rows = rows.where(F.col("day") <= F.lit(as_date(day)))
    return history.rebuild_history(history.consistent_day_rows(rows, entity), entity, day)


def user_history(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Type-2 history of users as of ``day``: a version opens when age or a name changes; repeated
    conflicting rows of a day are set aside.
    """
    return entity_history(spark, folder, USERS, day)


def driver_history(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Type-2 history of drivers as of ``day``, tracking age, names and the licence."""
    return entity_history(spark, folder, DRIVERS, day)


def device_history(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Type-2 history of devices as of ``day``, tracking platform and version."""
    return entity_history(spark, folder, DEVICES, day)


def dump_days(spark: SparkSession, folder: str, entity: Entity, day=DEFAULT_RUN_DATE) -> list[dt.date]:
    """Days up to ``day`` that have a dump: one value per calendar day, a short list."""
    raw = tables.read_raw(spark, folder, _SNAPSHOT_TABLE[entity.name])
    rows = raw.where(F.col("snapshot_date") <= F.lit(as_date(day))).select("snapshot_date").distinct()
    return sorted(r[0] for r in rows.collect())


def history_rebuild(spark: SparkSession, folder: str, entity: Entity, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Every daily history partition up to ``day``, tagged ``as_of``, computed in one pass."""
    rows = history.consistent_day_rows(snapshot_rows(spark, folder, entity), entity)
    return history.rebuild_history_as_of(rows, entity, dump_days(spark, folder, entity, day), day)


def history_as_written(spark: SparkSession, folder: str, entity: Entity, day=DEFAULT_RUN_DATE) -> DataFrame:
    """The legacy day-by-day merge replayed over every dump up to ``day``."""
    rows = snapshot_rows(spark, folder, entity, as_written=True)
    return history.replay_as_written(rows.where(F.col("day") <= F.lit(as_date(day))), entity)


def user_history_as_written(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """User history exactly as the legacy job left it: closed versions can match, NULL
    comparisons keep extra open versions, repeated dump rows multiply versions.
    """
    return history_as_written(spark, folder, USERS, day)


def driver_history_as_written(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Driver history exactly as the legacy job left it, reading only the ``license_id``
    spelling.
    """
    return history_as_written(spark, folder, DRIVERS, day)


def device_history_as_written(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Device history through the legacy day-by-day merge, defects included."""
    return history_as_written(spark, folder, DEVICES, day)


def history_integrity_report(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Users whose as-written history lacks exactly one open version or has overlapping versions,
    with counts.
    """
    return reports.history_integrity(user_history_as_written(spark, folder, day), "puid")


def user_profile_as_of(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each user's first recorded names and age, and those valid on ``as_of`` (NULL when none)."""
    return marts.profiles_as_of(user_history(spark, folder, day), as_of)


def driver_profile_as_of(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each driver's first recorded names, age and licence, and those valid on ``as_of``."""
    columns = ("first_name", "last_name", "age", "licence_id")
    return marts.entity_profiles_as_of(driver_history(spark, folder, day), "driver_id", columns, as_of)


def driver_licence_changes(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Each change of a driver's licence between consecutive history versions."""
    return reports.licence_changes(driver_history(spark, folder, day))


def snapshot_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that occur more than once in one day's dump, with row and distinct-content counts; keys
    with more than one content are the conflicts set aside.
    """
    parts = [history.key_conflicts(snapshot_rows(spark, folder, e), e) for e in (USERS, DRIVERS, DEVICES)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def vanished_users(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Users with an open history version who are missing from the dump of ``day``, with the last
    day they were seen.
    """
    seen = tables.user_snapshots(spark, folder).select(
        F.col("id").cast("string").alias("puid"), "snapshot_date"
    )
    return reports.vanished_users(user_history(spark, folder, day), seen, day)


# -- marts -----------------------------------------------------------------


def order_mart(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Order facts with the user's previous order creation time and the driver's licence valid on
    the creation day (every fact kept).
    """
    return marts.order_mart(order_facts(spark, folder, day), driver_history(spark, folder, day))


def order_mart_as_written(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """The legacy order mart over per-load facts: one row per covering driver version, rows
    without one dropped.
    """
    return marts.order_mart_as_written(
        order_facts_as_written(spark, folder, day), driver_history_as_written(spark, folder, day)
    )


def user_mart(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """One row per user with a history version: first and current profile plus lifetime order
    metrics as of ``day``.
    """
    return marts.user_mart(user_history(spark, folder, day), order_facts(spark, folder, day), day)


def user_mart_as_written(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """The legacy user mart: inverted outcome counters, newbie always false, NULL metrics for
    users without orders.
    """
    return marts.user_mart_as_written(
        user_history_as_written(spark, folder, day), order_mart_as_written(spark, folder, day), day
    )


# -- currency --------------------------------------------------------------


def parse_rate_feed(spark: SparkSession, folder: str, currencies=currency.DEFAULT_CURRENCIES) -> DataFrame:
    """Roubles per unit of each listed currency per publication day, from the XML feed, with RUB at
    1.
    """
    return currency.parse_rate_feed(tables.rate_feeds(spark, folder), tuple(currencies))


def daily_rates(
    spark: SparkSession, folder: str, days=DEFAULT_RATE_DAYS, currencies=currency.DEFAULT_CURRENCIES
) -> DataFrame:
    """Every calendar day and listed currency with the latest publication on or before that day."""
    rates = parse_rate_feed(spark, folder, currencies)
    return currency.carried_rates(rates, days[0], days[1], tuple(currencies))


def order_cost_in_roubles_full(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Order facts with ``rate_date``, ``rate`` and ``cost_rub`` appended."""
    return currency.convert_to_roubles(order_facts(spark, folder, day), parse_rate_feed(spark, folder))


def order_cost_in_roubles(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Each order's local cost converted to roubles at the latest rate on or before its creation
    day.
    """
    return order_cost_in_roubles_full(spark, folder, day).select(
        "order_id", "currency", "cost_lcl", "rate_date", "rate", "cost_rub"
    )


def rate_dump_check(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rate dumps reconciled with the feed: dump value, feed rate and their difference
    per day and currency.
    """
    return currency.rate_dump_check(tables.rate_dumps(spark, folder), daily_rates(spark, folder))


# -- reports ---------------------------------------------------------------


def gmv_by_currency_day(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Orders and gross value in local money per Moscow creation day and currency, all and
    delivered.
    """
    return reports.gmv_by_currency_day(order_facts(spark, folder, day))


def region_daily_kpis(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Orders, outcomes and rouble value of delivered orders per region and Moscow creation day."""
    return reports.region_daily_kpis(order_cost_in_roubles_full(spark, folder, day))


def top_users_by_spend(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE, n: int = 100) -> DataFrame:
    """The ``n`` users with the greatest rouble spend on delivered orders, ranked."""
    return reports.top_users_by_spend(order_cost_in_roubles_full(spark, folder, day), n)


def top_drivers_by_deliveries(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE, n: int = 100) -> DataFrame:
    """The ``n`` drivers with the most delivered orders, ranked, with their distinct riders."""
    return reports.top_drivers_by_deliveries(order_facts(spark, folder, day), n)


def hourly_demand(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Orders and distinct ordering users per region and Moscow creation hour."""
    return reports.hourly_demand(order_facts(spark, folder, day))


def milestone_durations(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Mean seconds from creation to assignment, assignment to start and start to delivery, per
    region and day.
    """
    return reports.milestone_durations(order_facts(spark, folder, day))


def wait_time_quantiles_approx(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seconds from creation to assignment per
    region.
    """
    return reports.wait_time_quantiles_approx(order_facts(spark, folder, day))


def unique_drivers_per_user_approx(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """HyperLogLog estimate of the distinct drivers of each user."""
    return reports.unique_drivers_per_user_approx(order_facts(spark, folder, day))


def daily_active_users_approx(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Approximate distinct users with any event, and exact event rows, per Moscow event day."""
    raw = tables.order_events(spark, folder).where(F.col("load_date") <= F.lit(as_date(day)))
    return reports.daily_active_users_approx(raw)


def order_lifecycle_paths(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Orders and share per lifecycle path (completed, cancelled after each step, in progress,
    invalid).
    """
    return reports.lifecycle_paths(order_facts(spark, folder, day))


def driver_daily_stats(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Per driver and creation day: orders, deliveries, cancellations, driver cancellations and
    distinct riders.
    """
    return reports.driver_daily_stats(order_facts(spark, folder, day))


def cancellation_reasons(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Cancelled orders per normalised reason (trimmed, spaces collapsed, lower-cased) and
    canceller.
    """
    return reports.cancellation_reasons(order_facts(spark, folder, day))


def order_funnel(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Per creation day: created orders and how many reached assignment, start, delivery or
    cancellation.
    """
    return reports.order_funnel(order_facts(spark, folder, day))


def user_cohort_retention(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Users grouped by first order day, and how many order on each following day up to ``day``."""
    return reports.user_cohort_retention(order_facts(spark, folder, day), day)


def repeat_order_gaps(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Per user: number, mean and shortest gap in seconds between consecutive orders."""
    return reports.repeat_order_gaps(marts.previous_orders(order_facts(spark, folder, day)))


def reassigned_orders(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Orders whose assignment events name two or more drivers, with the first, last and reported
    driver.
    """
    return reports.reassigned_orders(events_up_to(spark, folder, day))


def orders_missing_creation(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Orders whose creation event never arrived, with their event count and first event time."""
    return reports.orders_missing_creation(events_up_to(spark, folder, day))


def stuck_orders(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE, hours: int = 2) -> DataFrame:
    """Orders still in progress whose latest step is more than ``hours`` before the end of ``day``."""
    return reports.stuck_orders(order_facts(spark, folder, day), day, hours)


def device_platform_orders(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Orders and deliveries per device platform and version valid on the creation day."""
    return reports.device_platform_orders(order_facts(spark, folder, day), device_history(spark, folder, day))


def user_age_band_orders(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Orders, deliveries and users per rider age band on the creation day."""
    return reports.user_age_band_orders(order_facts(spark, folder, day), user_history(spark, folder, day))


def driver_busy_time(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Seconds of each Moscow day on which a driver had one order, or several, under way."""
    return occupancy.driver_busy_time(order_facts(spark, folder, day))


def peak_open_orders(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """The most orders in progress at once per region and Moscow hour, and when that was first so."""
    return occupancy.peak_open_orders(order_facts(spark, folder, day))


def active_users(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Users of the dump of ``day`` who appear in the event log."""
    keys = events_up_to(spark, folder, day).select("puid")
    return reports.active_members(stage_users(spark, folder, day), "puid", keys)


def active_drivers(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Drivers of the dump of ``day`` who appear in the event log."""
    keys = events_up_to(spark, folder, day).select("driver_id")
    return reports.active_members(stage_drivers(spark, folder, day), "driver_id", keys)


def active_devices(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Devices of the dump of ``day`` that appear in the event log."""
    keys = events_up_to(spark, folder, day).select("device_id")
    return reports.active_members(stage_devices(spark, folder, day), "device_id", keys)


def unconverted_orders(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Orders without a rouble cost per currency, creation day and first missing input."""
    return reports.unconverted_orders(order_cost_in_roubles_full(spark, folder, day))


def orders_without_licence(spark: SparkSession, folder: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """Assigned orders whose driver has no history version on the creation day, and why."""
    return reports.orders_without_licence(order_mart(spark, folder, day), driver_history(spark, folder, day))


# -- data quality ----------------------------------------------------------


def invalid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows no order fact can use (no order id, no time, or an unknown type), with the first
    problem; to quarantine.
    """
    return quality.invalid_events(tables.order_events(spark, folder))


def replayed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events delivered more than once (equal but for the load date), with copies and first and
    last load.
    """
    return quality.replayed_events(tables.order_events(spark, folder))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event rows per load and number of days they landed after their Moscow event day."""
    return quality.late_events(tables.order_events(spark, folder))
