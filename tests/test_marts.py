"""Order facts, order mart and user mart on a hand-worked set of five orders, in both modes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridehouse.operators import history, marts, orders, staging
from ridehouse.operators.history import DRIVERS, USERS
from tests.builders import DAY18, DAY19, DAY20, drivers, events, users
from tests.test_history import AGES


def ts(day, hhmm):
    h, m = (int(x) for x in hhmm.split(":"))
    return dt.datetime.combine(day, dt.time(h, m))


@pytest.fixture(scope="module")
def inputs(spark):
    user_rows = [
        (day, uid, age)
        for uid, ages in AGES.items()
        for day, age in zip((DAY18, DAY19, DAY20), ages)
        if age != "absent"
    ]
    driver_rows = [(DAY18, "d1", None, "L1"), (DAY19, "d1", None, "L2"), (DAY20, "d1", None, "L2")]
    E = []

    def add(load, etype, day, hhmm, uid, did, oid, cost, cur, *cancel):
        E.append((load, etype, day, hhmm, uid, did, oid, cost, cur, *cancel))

    add(DAY18, "order_created", DAY18, "10:00", 1, None, "o1", 100.0, "RUB")
    add(DAY18, "order_assigned", DAY18, "10:01", 1, "d1", "o1", None, None)
    add(DAY18, "order_started", DAY18, "10:05", 1, "d1", "o1", None, None)
    add(DAY18, "order_delivered", DAY18, "10:30", 1, "d1", "o1", None, None)
    add(DAY18, "order_created", DAY18, "12:00", 1, None, "o2", 200.0, "RUB")
    add(DAY18, "order_cancelled", DAY18, "12:02", 1, None, "o2", None, None, "changed plans", False)
    add(DAY19, "order_created", DAY19, "09:00", 1, None, "o3", 10.0, "BYN")
    add(DAY19, "order_assigned", DAY19, "09:01", 1, "d1", "o3", None, None)
    add(DAY19, "order_started", DAY19, "09:05", 1, "d1", "o3", None, None)
    add(DAY19, "order_finished", DAY19, "09:30", 1, "d1", "o3", None, None)
    add(DAY19, "order_created", DAY19, "23:50", 1, None, "o4", 300.0, "RUB")
    add(DAY19, "order_assigned", DAY19, "23:51", 1, "d1", "o4", None, None)
    add(DAY19, "order_started", DAY19, "23:55", 1, "d1", "o4", None, None)
    add(DAY20, "order_delivered", DAY20, "00:20", 1, "d1", "o4", None, None)
    add(DAY19, "order_created", DAY19, "11:00", 2, None, "o5", 50.0, "RUB")
    add(DAY19, "order_assigned", DAY19, "11:01", 2, "d1", "o5", None, None)
    add(DAY19, "order_cancelled", DAY19, "11:03", 2, "d1", "o5", None, None, "false", True)
    return users(spark, user_rows), drivers(spark, driver_rows), events(spark, E)


def _default(spark, inputs):
    u, d, e = inputs
    facts = orders.order_facts(staging.events_up_to(e, DAY20))
    urows = history.consistent_day_rows(history.snapshot_rows(u, USERS), USERS)
    drows = history.consistent_day_rows(history.snapshot_rows(d, DRIVERS), DRIVERS)
    uh = history.rebuild_history(urows, USERS, DAY20)
    dh = history.rebuild_history(drows, DRIVERS, DAY20)
    mart = marts.order_mart(facts, dh)
    return facts, mart, marts.user_mart(uh, mart, DAY20)


def _as_written(spark, inputs):
    u, d, e = inputs
    facts = orders.order_facts_as_written(staging.events_up_to(e, DAY20, keep=("load_date",)))
    hists = []
    for raw, entity in ((u, USERS), (d, DRIVERS)):
        rows = history.snapshot_rows(raw, entity, as_written=True)
        current = history.empty_history(spark, entity)
        for day in (DAY18, DAY19, DAY20):
            current = history.apply_snapshot_as_written(current, rows.where(F.col("day") == day), entity, day)
        hists.append(current)
    mart = marts.order_mart_as_written(facts, hists[1])
    return facts, mart, marts.user_mart_as_written(hists[0], mart, DAY20)


def test_default_order_mart(spark, inputs):
    facts, mart, _ = _default(spark, inputs)
    assert facts.count() == 5
    got = {r.order_id: (r.licence_id, r.previous_order_created_time, r.delivered_flg) for r in mart.collect()}
    assert got == {
        "o1": ("L1", None, True),
        "o2": (None, ts(DAY18, "10:00"), False),
        "o3": ("L2", ts(DAY18, "12:00"), True),
        "o4": ("L2", ts(DAY19, "09:00"), True),
        "o5": ("L2", None, False),
    }


def test_default_user_mart(spark, inputs):
    _, _, um = _default(spark, inputs)
    got = {
        r.puid: (r.unique_drivers_cnt, r.orders_cnt, r.first_order_id, r.newbie_flg, r.has_orders_flg,
                 float(r.gmv_spent_sum), r.order_cancelled_cnt, r.order_delivered_cnt, r.cancellation_pct,
                 r.initial_age, r.actual_age)
        for r in um.collect()
    }
    none = (0, 0, None, True, False, 0.0, 0, 0, None)
    assert got == {
        "1": (1, 4, "o1", False, True, 610.0, 1, 3, 0.25, 30, 30),
        "2": (1, 1, "o5", True, True, 50.0, 1, 0, 1.0, 30, 31),
        "3": (*none, 30, 30),
        "4": (*none, 30, 30),
        "5": (*none, 40, 40),
        "6": (*none, 30, None),
    }


def test_as_written_marts(spark, inputs):
    facts, mart, um = _as_written(spark, inputs)
    assert facts.count() == 6
    got = sorted((r.order_id, r.licence_id) for r in mart.collect())
    assert got == [("o1", "L1"), ("o3", "L2"), ("o4", "L2"), ("o5", "L2")]
    rows = {
        r.puid: (r.unique_drivers_cnt, r.orders_cnt, r.first_order_id, r.newbie_flg, r.has_orders_flg,
                 None if r.gmv_spent_sum is None else float(r.gmv_spent_sum), r.order_cancelled_cnt,
                 r.order_delivered_cnt, r.cancellation_pct, r.initial_age, r.actual_age)
        for r in um.collect()
    }
    nulls = (None,) * 9
    assert rows == {
        "1": (1, 3, "o1", False, True, 410.0, 3, 2, 0.6, 30, 30),
        "2": (1, 1, "o5", False, True, 50.0, 0, 1, None, 30, 31),
        "3": (*nulls, 30, None),
        "4": (*nulls, 30, 30),
        "5": (*nulls, 40, 40),
        "6": (*nulls, 30, 30),
    }


def test_facts_ignore_replays_and_event_order(spark, inputs):
    _, _, e = inputs
    once = orders.order_facts(staging.events_up_to(e, DAY20))
    twice = orders.order_facts(staging.events_up_to(e.unionByName(e).orderBy(F.rand(7)), DAY20))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_merging_loads_equals_facts_over_all_loads(spark, inputs):
    _, _, e = inputs
    all_loads = orders.order_facts(staging.events_up_to(e, DAY20))
    parts = [orders.order_facts(staging.stage_events(e, day)) for day in (DAY18, DAY19, DAY20)]
    merged = orders.merge_facts(*parts)
    assert sorted(all_loads.collect()) == sorted(merged.collect())
    assert sorted(orders.merge_facts(merged, parts[2]).collect()) == sorted(all_loads.collect())


def test_previous_time_spans_hour_buckets_and_null_keys(spark):
    # made-up rows: user "a" orders in three hours; NULL user forms its own group; NULL time sorts first
    rows = [
        ("a", ts(DAY18, "10:00"), "x1"),
        ("a", ts(DAY18, "10:00"), "x2"),
        ("a", None, "x0"),
        ("a", ts(DAY18, "13:59"), "x3"),
        ("a", ts(DAY19, "00:00"), "x4"),
        (None, ts(DAY18, "09:00"), "y1"),
        (None, ts(DAY20, "09:00"), "y2"),
    ]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, o string")
    got = {r.o: r.prev for r in marts.previous_time(df, "k", "t", ("o",), "prev").collect()}
    assert got == {
        "x0": None,
        "x1": None,
        "x2": ts(DAY18, "10:00"),
        "x3": ts(DAY18, "10:00"),
        "x4": ts(DAY18, "13:59"),
        "y1": None,
        "y2": ts(DAY18, "09:00"),
    }


def test_fact_changes_name_new_orders_and_changed_columns(spark, inputs):
    _, _, e = inputs
    before = orders.order_facts(staging.events_up_to(e, DAY19))
    after = orders.order_facts(staging.events_up_to(e, DAY20))
    got = {r.order_id: (r.change, r.changed_columns) for r in orders.fact_changes(before, after).collect()}
    # only o4 is touched by the load of day 20 (its delivery after midnight)
    assert got == {"o4": ("changed", ["msk_delivered_dttm", "delivered_flg"])}
    fresh = {r.order_id: (r.change, r.changed_columns) for r in orders.fact_changes(before.limit(0), before).collect()}
    assert set(fresh) == {"o1", "o2", "o3", "o4", "o5"}
    assert all(v == ("new", []) for v in fresh.values())
