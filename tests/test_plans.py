"""Plan shape: pushed-down filters, pruned scans, no Python UDFs or cartesian products, zone-free times."""

from __future__ import annotations

import datetime as dt

import pytest

from ridehouse.functions.time import moscow_time
from ridehouse.plans import jobs

PLANNED = [
    "order_facts",
    "order_mart",
    "user_mart",
    "user_history",
    "device_platform_orders",
    "region_daily_kpis",
    "user_cohort_retention",
    "active_users",
    "replayed_events",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian_operators(spark, sf0001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf0001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_fact_scan_prunes_and_pushes_the_load_date(spark, sf0001):
    df = jobs.order_facts(spark, sf0001)
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "LessThanOrEqual(load_date,2024-12-22)" in text
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema:")][0]
    assert "iso_eventtime" not in schema and "source" not in schema and "order:struct<type" not in schema


def test_previous_order_window_is_not_partitioned_by_user_alone(spark, sf0001):
    text = physical_plan(jobs.order_mart(spark, sf0001))
    assert "windowspecdefinition(_cell" in text
    assert "windowspecdefinition(puid" not in text


def test_moscow_time_ignores_the_session_zone(spark):
    epoch = spark.createDataFrame([(1700000000,)], "ts bigint")
    seen = []
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append(epoch.select(moscow_time(epoch.ts).alias("t")).first().t)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert seen == [dt.datetime(2023, 11, 15, 1, 13, 20)] * 3


def test_facts_do_not_depend_on_the_session_zone(spark, sf0001):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = sorted(jobs.hourly_demand(spark, sf0001).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        b = sorted(jobs.hourly_demand(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert a == b


@pytest.mark.parametrize("name", ["order_facts", "facts_changes_by_load", "replayed_events"])
def test_events_are_dealt_out_before_they_are_grouped(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.rsplit("Exchange ", 1)[1]
    assert "FileScan" in before_shuffle and "Aggregate" not in before_shuffle
