"""Analyses over order facts, marts and histories.

Each report is a declarative aggregation that Catalyst plans with map-side
partial aggregation, so a hot region, user or driver shrinks to one partial
row per task before the shuffle.  Distinct counts are exact unless the report
says approximate; top-k reports use ``orderBy().limit()``, which Spark runs as
a per-task top-k followed by one small merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridehouse.functions.steps import STEP_EVENT_TYPES, normalized_reason
from ridehouse.functions.time import (
    as_date,
    hour_floor,
    moscow_day,
    moscow_time,
    open_end,
    seconds_between,
)
from ridehouse.operators.marts import created_day, lookup_version
from ridehouse.operators.orders import LIFECYCLE_PATHS, last_in_progress_step, lifecycle_path
from ridehouse.sources.schemas import MONEY_SUM


def _count(cond: Column | None = None) -> Column:
    return F.count(F.lit(1)) if cond is None else F.count_if(cond)


def _money_sum(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)


def _with_creation(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("msk_created_dttm").isNotNull())


def gmv_by_currency_day(facts: DataFrame) -> DataFrame:
    """Per Moscow creation day and currency: orders, delivered orders, and the sum of local cost
    over all and over delivered orders (0 when nothing is summed).
    """
    delivered = F.col("delivered_flg")
    return (
        _with_creation(facts)
        .groupBy(created_day().alias("day"), "currency")
        .agg(
            _count().alias("orders"),
            _count(delivered).alias("delivered_orders"),
            _money_sum(F.col("cost_lcl")).alias("gmv"),
            _money_sum(F.when(delivered, F.col("cost_lcl"))).alias("delivered_gmv"),
        )
    )


def region_daily_kpis(facts_in_roubles: DataFrame) -> DataFrame:
    """Per region and Moscow creation day: orders, assigned, delivered, cancelled and driver-
    cancelled orders, and the rouble value of delivered orders.
    """
    return (
        _with_creation(facts_in_roubles)
        .groupBy("region_id", created_day().alias("day"))
        .agg(
            _count().alias("orders"),
            _count(F.col("assigned_flg")).alias("assigned"),
            _count(F.col("delivered_flg")).alias("delivered"),
            _count(F.col("cancelled_flg")).alias("cancelled"),
            _count(F.col("driver_cancel_flg")).alias("driver_cancelled"),
            _money_sum(F.when(F.col("delivered_flg"), F.col("cost_rub"))).alias("gmv_rub"),
        )
    )


def _ranked(agg: DataFrame, order: list[Column], n: int) -> DataFrame:
    top = agg.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "*")


def top_users_by_spend(facts_in_roubles: DataFrame, n: int = 100) -> DataFrame:
    """Users ranked by rouble spend on delivered orders (ties by ``puid``), the first ``n``."""
    agg = (
        facts_in_roubles.where(F.col("delivered_flg") & F.col("puid").isNotNull())
        .groupBy("puid")
        .agg(_money_sum(F.col("cost_rub")).alias("spend_rub"), _count().alias("delivered_orders"))
    )
    return _ranked(agg, [F.col("spend_rub").desc(), F.col("puid").asc()], n)


def top_drivers_by_deliveries(facts: DataFrame, n: int = 100) -> DataFrame:
    """Drivers ranked by delivered orders (ties by ``driver_id``), the first ``n``, with distinct
    riders.
    """
    agg = (
        facts.where(F.col("delivered_flg") & F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(_count().alias("delivered"), F.count_distinct("puid").alias("users"))
    )
    return _ranked(agg, [F.col("delivered").desc(), F.col("driver_id").asc()], n)


def hourly_demand(facts: DataFrame) -> DataFrame:
    """Orders and distinct users per region and Moscow creation hour (an NTZ timestamp on the
    hour).
    """
    return (
        _with_creation(facts)
        .groupBy("region_id", hour_floor(F.col("msk_created_dttm")).alias("hour"))
        .agg(_count().alias("orders"), F.count_distinct("puid").alias("users"))
    )


def milestone_durations(facts: DataFrame) -> DataFrame:
    """Count and mean seconds of each step gap (created to assigned, assigned to started, started
    to delivered) per region and creation day; negative gaps count as they are.
    """
    spans = {
        "assign": ("msk_created_dttm", "msk_assigned_dttm"),
        "start": ("msk_assigned_dttm", "msk_started_dttm"),
        "trip": ("msk_started_dttm", "msk_delivered_dttm"),
    }
    aggs = []
    for name, (a, b) in spans.items():
        sec = seconds_between(F.col(a), F.col(b))
        aggs += [F.count(sec).alias(f"n_{name}"), F.avg(sec).alias(f"avg_{name}_sec")]
    return _with_creation(facts).groupBy("region_id", created_day().alias("day")).agg(*aggs)


def wait_time_quantiles_approx(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of creation-to-assignment seconds per region.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    hot region costs one summary per task; its rank error is at most
    ``n / accuracy``.
    """
    sec = seconds_between(F.col("msk_created_dttm"), F.col("msk_assigned_dttm"))
    q = F.percentile_approx(sec, [0.5, 0.9, 0.99], accuracy)
    agg = (
        facts.where(F.col("msk_created_dttm").isNotNull() & F.col("msk_assigned_dttm").isNotNull())
        .groupBy("region_id")
        .agg(_count().alias("n"), q.alias("_q"))
    )
    return agg.select(
        "region_id",
        "n",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50_sec", "p90_sec", "p99_sec"))],
    )


def unique_drivers_per_user_approx(facts: DataFrame, lg_k: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct drivers per user (0 when none).

    The sketch holds few values as they are, so small counts are exact and small
    sketches travel light; ``lg_k`` is the logarithm of its size.
    """
    return (
        facts.where(F.col("puid").isNotNull())
        .groupBy("puid")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_k)).alias("drivers_approx"))
    )


def daily_active_users_approx(raw_events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per Moscow event day: HyperLogLog estimate of distinct users and the exact number of event
    rows.
    """
    ts, user = F.col("event.event_ts"), F.col("event.user_id")
    return (
        raw_events.where(ts.isNotNull() & user.isNotNull())
        .groupBy(moscow_day(ts).alias("day"))
        .agg(F.approx_count_distinct(user, rsd).alias("users_approx"), _count().alias("events"))
    )


def lifecycle_paths(facts: DataFrame) -> DataFrame:
    """Orders and share per lifecycle path; all six paths appear, even at 0.

    The six names are joined in as a broadcast literal table; the fact side is
    aggregated first, so no fact row is shuffled.
    """
    counts = facts.groupBy(lifecycle_path().alias("path")).agg(_count().alias("_n"))
    spark = facts.sparkSession
    names = spark.createDataFrame([(p,) for p in LIFECYCLE_PATHS], "path string")
    joined = F.broadcast(names).join(counts, "path", "left")
    total = F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(Window.partitionBy(F.lit(1)))
    orders = F.coalesce(F.col("_n"), F.lit(0))
    return joined.select("path", orders.alias("orders"), F.try_divide(orders, total).cast("double").alias("share"))


def driver_daily_stats(facts: DataFrame) -> DataFrame:
    """Per driver and creation day: orders, outcomes, driver cancellations, distinct riders and the
    driver share of cancellations.
    """
    agg = (
        _with_creation(facts)
        .where(F.col("driver_id").isNotNull())
        .groupBy("driver_id", created_day().alias("day"))
        .agg(
            _count().alias("orders"),
            _count(F.col("delivered_flg")).alias("delivered"),
            _count(F.col("cancelled_flg")).alias("cancelled"),
            _count(F.col("driver_cancel_flg")).alias("driver_cancelled"),
            F.count_distinct("puid").alias("users"),
        )
    )
    share = F.try_divide(F.col("driver_cancelled"), F.col("cancelled")).cast("double")
    return agg.withColumn("driver_cancel_share", share)


def cancellation_reasons(facts: DataFrame) -> DataFrame:
    """Cancelled orders per normalised reason and ``driver_cancel_flg``; NULLs form their own
    groups.
    """
    return (
        facts.where(F.col("cancelled_flg"))
        .groupBy(normalized_reason(F.col("cancel_reason")).alias("reason_key"), "driver_cancel_flg")
        .agg(_count().alias("orders"))
    )


def order_funnel(facts: DataFrame) -> DataFrame:
    """Per Moscow creation day: created orders and those that reached each later step."""
    return (
        _with_creation(facts)
        .groupBy(created_day().alias("day"))
        .agg(
            _count().alias("created"),
            *[_count(F.col(f"{s}_flg")).alias(s) for s in ("assigned", "started", "delivered", "cancelled")],
        )
    )


def user_cohort_retention(facts: DataFrame, day: str | dt.date) -> DataFrame:
    """Cohorts by first order day and the users ordering again on each following day.

    Activity is first reduced to one row per (user, day), so a hot user is a
    handful of rows; each cohort's offsets 0..D-cohort are generated in place.
    """
    d = as_date(day)
    active = (
        _with_creation(facts)
        .where(F.col("puid").isNotNull())
        .select("puid", created_day().alias("day"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort_date", F.min("day").over(Window.partitionBy("puid")))
    offset = F.datediff(F.col("day"), F.col("cohort_date")).cast("int")
    counts = with_cohort.groupBy("cohort_date", offset.alias("day_offset")).agg(_count().alias("users"))
    sizes = counts.where(F.col("day_offset") == 0).select("cohort_date", F.col("users").alias("cohort_size"))
    span = F.datediff(F.lit(d), F.col("cohort_date"))
    grid = sizes.where(span >= 0).select(
        "cohort_date", "cohort_size", F.explode(F.sequence(F.lit(0), span)).alias("day_offset")
    )
    return grid.join(counts, ["cohort_date", "day_offset"], "left").select(
        "cohort_date",
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_size",
        F.coalesce(F.col("users"), F.lit(0)).alias("users"),
    )


def repeat_order_gaps(previous_orders: DataFrame) -> DataFrame:
    """Per user: how many orders followed an earlier one, and the mean and smallest gap in seconds."""
    gap = seconds_between(F.col("previous_order_created_time"), F.col("msk_created_dttm"))
    return (
        previous_orders.where(
            F.col("puid").isNotNull()
            & F.col("msk_created_dttm").isNotNull()
            & F.col("previous_order_created_time").isNotNull()
        )
        .groupBy("puid")
        .agg(_count().alias("gaps"), F.avg(gap).alias("avg_gap_sec"), F.min(gap).alias("min_gap_sec"))
    )


def reassigned_orders(events: DataFrame) -> DataFrame:
    """Orders whose assignment events name two or more drivers, beside the driver of their fact."""
    assigned = (
        F.col("event_type").isin(*STEP_EVENT_TYPES["assigned"])
        & F.col("driver_id").isNotNull()
        & F.col("event_ts").isNotNull()
    )
    assignment = F.when(assigned, F.struct("event_ts", "driver_id"))
    return (
        events.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.size(F.collect_set(F.when(assigned, F.col("driver_id")))).cast("long").alias("drivers"),
            F.min(assignment).getField("driver_id").alias("first_driver"),
            F.max(assignment).getField("driver_id").alias("last_driver"),
            F.max("driver_id").alias("fact_driver"),
        )
        .where(F.col("drivers") >= 2)
    )


def orders_missing_creation(events: DataFrame) -> DataFrame:
    """Orders without a timed creation event, with their user, event rows and the Moscow time of
    their first event.
    """
    created = F.col("event_type").isin(*STEP_EVENT_TYPES["created"])
    return (
        events.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("puid").alias("puid"),
            _count().alias("events"),
            F.min("event_ts").alias("_first_ts"),
            F.max(F.when(created, F.col("event_ts"))).alias("_created_ts"),
        )
        .where(F.col("_created_ts").isNull())
        .select("order_id", "puid", "events", moscow_time(F.col("_first_ts")).alias("first_seen"))
    )


def stuck_orders(facts: DataFrame, day: str | dt.date, hours: int = 2) -> DataFrame:
    """In-progress orders whose latest step is more than ``hours`` before the end of ``day``."""
    end_of_day = dt.datetime.combine(as_date(day) + dt.timedelta(days=1), dt.time())
    cutoff = F.lit(end_of_day.isoformat(sep=" ")).cast("timestamp_ntz")
    cutoff = F.timestamp_add("HOUR", F.lit(-hours), cutoff)
    name, time = last_in_progress_step()
    return (
        facts.where(lifecycle_path() == "in_progress")
        .select("order_id", "puid", name.alias("last_milestone"), time.alias("last_time"))
        .where(F.col("last_time") < cutoff)
    )


def device_platform_orders(facts: DataFrame, device_history: DataFrame) -> DataFrame:
    """Orders and deliveries per device platform and version valid on the Moscow creation day (NULL
    when no version covers it).
    """
    with_device = lookup_version(
        _orders_by_key_and_day(facts, "device_id"),
        device_history,
        "device_id",
        "device_id",
        F.col("day"),
        {"platform": "platform", "version": "version"},
        salt="day",
    )
    return with_device.groupBy("platform", "version", "day").agg(
        F.sum("orders").alias("orders"), F.sum("delivered").alias("delivered")
    )


def _orders_by_key_and_day(facts: DataFrame, key: str) -> DataFrame:
    """Orders and deliveries per key and creation day: what a hot key brings to a version lookup."""
    return _with_creation(facts).groupBy(key, created_day().alias("day")).agg(
        _count().alias("orders"), _count(F.col("delivered_flg")).alias("delivered")
    )


def age_band(age: Column) -> Column:
    """Age band label: under_18, 18_24, 25_34, 35_44, 45_54 or 55_plus; NULL for a NULL age."""
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age < 18, "under_18")
        .when(age < 25, "18_24")
        .when(age < 35, "25_34")
        .when(age < 45, "35_44")
        .when(age < 55, "45_54")
        .otherwise("55_plus")
    )


def user_age_band_orders(facts: DataFrame, user_history: DataFrame) -> DataFrame:
    """Orders, deliveries and distinct users per age band of the rider's version valid on the
    creation day.
    """
    with_age = lookup_version(
        _orders_by_key_and_day(facts, "puid"),
        user_history,
        "puid",
        "puid",
        F.col("day"),
        {"age": "age"},
        salt="day",
    )
    return with_age.groupBy(age_band(F.col("age")).alias("band")).agg(
        F.sum("orders").alias("orders"),
        F.sum("delivered").alias("delivered"),
        F.count_distinct("puid").alias("users"),
    )


def vanished_users(user_history: DataFrame, staged_snapshots: DataFrame, day: str | dt.date) -> DataFrame:
    """Users whose version is still open but who are missing from the dump of ``day``.

    ``staged_snapshots`` holds ``(puid, snapshot_date)`` rows of every dump.
    No rows when ``day`` has no dump.
    """
    d = as_date(day)
    today = staged_snapshots.where(F.col("snapshot_date") == F.lit(d)).select("puid").distinct()
    if today.isEmpty():
        return user_history.sparkSession.createDataFrame([], "puid string, last_seen date, open_since date")
    open_versions = user_history.where(F.col("valid_to") == open_end()).select(
        "puid", F.col("valid_from").alias("open_since")
    )
    missing = open_versions.join(today, "puid", "left_anti")
    last_seen = (
        staged_snapshots.where(F.col("snapshot_date") < F.lit(d))
        .groupBy("puid")
        .agg(F.max("snapshot_date").alias("last_seen"))
    )
    return missing.join(last_seen, "puid", "left").select("puid", "last_seen", "open_since")


def licence_changes(driver_history: DataFrame) -> DataFrame:
    """Consecutive driver versions whose licence differs (NULL equal to NULL)."""
    w = Window.partitionBy("driver_id").orderBy("valid_from")
    prev = F.lag(F.struct(F.col("licence_id").alias("l"))).over(w)
    with_prev = driver_history.select("driver_id", "valid_from", "licence_id", prev.alias("_prev"))
    return with_prev.where(
        F.col("_prev").isNotNull() & ~F.col("_prev.l").eqNullSafe(F.col("licence_id"))
    ).select(
        "driver_id",
        F.col("valid_from").alias("changed_on"),
        F.col("_prev.l").alias("old_licence"),
        F.col("licence_id").alias("new_licence"),
    )


def history_integrity(history: DataFrame, key: str) -> DataFrame:
    """Keys without exactly one open version or with overlapping versions.

    Overlapping pairs are counted without forming pairs: of a key's n
    versions, a pair is disjoint exactly when one ends before the other
    starts, so overlaps = n(n-1)/2 minus, summed over versions, the number of
    versions ending before it starts.  That count comes from one running sum
    over the key's start and end points.
    """
    starts = history.select(
        F.col(key).alias("_k"), F.col("valid_from").alias("_t"), F.lit(0).alias("_kind"),
        (F.col("valid_to") == open_end()).cast("int").alias("_open"),
    )
    ends = history.select(
        F.col(key).alias("_k"), F.col("valid_to").alias("_t"), F.lit(1).alias("_kind"), F.lit(0).alias("_open")
    )
    w = (
        Window.partitionBy("_k")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    points = starts.unionByName(ends).withColumn("_ended_before", F.sum("_kind").over(w))
    per_key = points.groupBy("_k").agg(
        F.count_if(F.col("_kind") == 0).alias("versions"),
        F.sum("_open").cast("bigint").alias("open_versions"),
        F.sum(F.when(F.col("_kind") == 0, F.col("_ended_before"))).alias("_disjoint"),
    )
    pairs = F.col("versions") * (F.col("versions") - 1) / 2
    overlapping = (pairs - F.col("_disjoint")).cast("bigint")
    return per_key.select(
        F.col("_k").alias(key), "versions", "open_versions", overlapping.alias("overlapping_pairs")
    ).where((F.col("open_versions") != 1) | (F.col("overlapping_pairs") > 0))


def active_members(staged: DataFrame, key: str, event_keys: DataFrame) -> DataFrame:
    """Staged dump rows whose key occurs among ``event_keys`` (one column named ``key``).

    Event keys are deduplicated first (map-side), so a hot key reaches the
    semi join as one row per task.
    """
    keys = event_keys.where(F.col(key).isNotNull()).distinct()
    return staged.join(keys, key, "left_semi")


def unconverted_orders(facts_in_roubles: DataFrame) -> DataFrame:
    """Orders without a rouble cost, per currency, Moscow creation day and first missing input.

    ``reason`` is ``no_cost``, ``no_currency``, ``no_creation_time`` or
    ``no_rate`` (no publication for the currency on or before the day).
    """
    reason = (
        F.when(F.col("cost_lcl").isNull(), "no_cost")
        .when(F.col("currency").isNull(), "no_currency")
        .when(F.col("msk_created_dttm").isNull(), "no_creation_time")
        .otherwise("no_rate")
    )
    return (
        facts_in_roubles.where(F.col("cost_rub").isNull())
        .groupBy("currency", created_day().alias("day"), reason.alias("reason"))
        .agg(_count().alias("orders"))
    )


def orders_without_licence(order_mart: DataFrame, driver_history: DataFrame) -> DataFrame:
    """Assigned orders whose driver has no history version on the creation day.

    ``reason`` is ``unknown_driver`` when the driver has no version at all,
    else ``no_version_on_day``.  The driver keys of the history are
    deduplicated before the lookup, so each driver is one row.
    """
    known = driver_history.select("driver_id").distinct().withColumn("_known", F.lit(True))
    missing = order_mart.where(
        F.col("driver_id").isNotNull() & F.col("msk_created_dttm").isNotNull() & F.col("licence_id").isNull()
    ).select("order_id", "driver_id", created_day().alias("day"))
    reason = F.when(F.col("_known").isNull(), "unknown_driver").otherwise("no_version_on_day")
    return missing.join(known, "driver_id", "left").select(
        "order_id", "driver_id", "day", reason.alias("reason")
    )
