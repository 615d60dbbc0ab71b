"""Type-2 history: the hand-worked case in both modes, and the laws of the default mode."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridehouse.operators import history
from ridehouse.operators.history import DRIVERS, USERS
from ridehouse.plans import jobs
from ridehouse.sources import schemas
from tests.builders import DAY18, DAY19, DAY20, drivers, users
from tests.helpers import assert_same_rows

OPEN = dt.date(9999, 12, 31)

# Only the age varies: the age of users 1-6 on days 18, 19 and 20 (None: absent).
AGES = {
    1: (30, 30, 30),
    2: (30, 31, 31),
    3: (30, 31, 30),
    4: (30, "absent", "absent"),
    5: ("absent", 40, 40),
    6: (30, None, None),
}


@pytest.fixture(scope="module")
def golden_users(spark):
    rows = [
        (day, uid, age)
        for uid, ages in AGES.items()
        for day, age in zip((DAY18, DAY19, DAY20), ages)
        if age != "absent"
    ]
    return users(spark, rows)


def v(frm, to, puid, age):
    return (frm, to, str(puid), age, "Ann", "Lee")


DEFAULT = [
    v(DAY18, OPEN, 1, 30),
    v(DAY18, DAY18, 2, 30),
    v(DAY19, OPEN, 2, 31),
    v(DAY18, DAY18, 3, 30),
    v(DAY19, DAY19, 3, 31),
    v(DAY20, OPEN, 3, 30),
    v(DAY18, OPEN, 4, 30),
    v(DAY19, OPEN, 5, 40),
    v(DAY18, DAY18, 6, 30),
    v(DAY19, OPEN, 6, None),
]

AS_WRITTEN = [
    v(DAY18, OPEN, 1, 30),
    v(DAY18, DAY18, 2, 30),
    v(DAY19, OPEN, 2, 31),
    v(DAY18, DAY18, 3, 30),
    v(DAY19, DAY19, 3, 31),
    v(DAY18, OPEN, 4, 30),
    v(DAY19, OPEN, 5, 40),
    v(DAY18, OPEN, 6, 30),
    v(DAY19, OPEN, 6, None),
    v(DAY20, OPEN, 6, None),
]


def test_rebuild_matches_hand_worked_history(golden_users):
    rows = history.consistent_day_rows(history.snapshot_rows(golden_users, USERS), USERS)
    assert_same_rows(history.rebuild_history(rows, USERS, DAY20), DEFAULT)


def test_daily_merge_matches_hand_worked_history(spark, golden_users):
    rows = history.consistent_day_rows(history.snapshot_rows(golden_users, USERS), USERS)
    current = history.empty_history(spark, USERS)
    for day in (DAY18, DAY19, DAY20):
        current = history.apply_snapshot(current, rows.where(F.col("day") == day), USERS, day)
    assert_same_rows(current, DEFAULT)


def test_as_written_merge_keeps_its_defects(spark, golden_users):
    rows = history.snapshot_rows(golden_users, USERS, as_written=True)
    current = history.empty_history(spark, USERS)
    for day in (DAY18, DAY19, DAY20):
        current = history.apply_snapshot_as_written(current, rows.where(F.col("day") == day), USERS, day)
    assert_same_rows(current, AS_WRITTEN)
    assert_same_rows(history.replay_as_written(rows, USERS), AS_WRITTEN)


def test_repeated_keys_in_one_dump(spark):
    # user 7 repeats exactly (counts once); user 8 has two different rows on day 19 (absent that day)
    raw = users(
        spark,
        [
            (DAY18, 7, 30), (DAY18, 7, 30), (DAY19, 7, 31),
            (DAY18, 8, 50), (DAY19, 8, 51), (DAY19, 8, 52), (DAY20, 8, 50),
        ],
    )
    rows = history.consistent_day_rows(history.snapshot_rows(raw, USERS), USERS)
    expected = [v(DAY18, DAY18, 7, 30), v(DAY19, OPEN, 7, 31), v(DAY18, OPEN, 8, 50)]
    assert_same_rows(history.rebuild_history(rows, USERS, DAY20), expected)
    conflicts = history.key_conflicts(history.snapshot_rows(raw, USERS), USERS)
    assert_same_rows(
        conflicts,
        [("user", DAY18, "7", 2, 1), ("user", DAY19, "8", 2, 2)],
    )


def test_driver_licence_under_either_spelling(spark):
    raw = drivers(spark, [(DAY18, "d1", "L1", None), (DAY19, "d1", None, "L1"), (DAY20, "d1", None, "L2")])
    rows = history.consistent_day_rows(history.snapshot_rows(raw, DRIVERS), DRIVERS)
    expected = [
        (DAY18, DAY19, "d1", 40, "Bob", "Roe", "L1"),
        (DAY20, OPEN, "d1", 40, "Bob", "Roe", "L2"),
    ]
    assert_same_rows(history.rebuild_history(rows, DRIVERS, DAY20), expected)


def _laws_hold(hist, key):
    by_key = hist.groupBy(key).agg(F.count_if(F.col("valid_to") == OPEN).alias("open"))
    assert by_key.where("open <> 1").count() == 0
    prev = hist.selectExpr(
        key, "valid_from", "valid_to",
        f"lag(valid_to) over (partition by {key} order by valid_from) as prev_to",
    )
    assert prev.where("prev_to is not null and date_add(prev_to, 1) <> valid_from").count() == 0


def test_default_history_laws_on_generated_dumps(spark, sf001):
    _laws_hold(jobs.user_history(spark, sf001), "puid")
    _laws_hold(jobs.driver_history(spark, sf001), "driver_id")
    _laws_hold(jobs.device_history(spark, sf001), "device_id")


def test_rebuild_equals_daily_merge_on_generated_dumps(spark, sf001):
    rows = history.consistent_day_rows(jobs.snapshot_rows(spark, sf001, USERS), USERS).cache()
    current = history.empty_history(spark, USERS)
    days = jobs.dump_days(spark, sf001, USERS)
    for day in days:
        current = history.apply_snapshot(current, rows.where(F.col("day") == day), USERS, day).checkpoint()
    assert_same_rows(current, jobs.user_history(spark, sf001, days[-1]).collect())
    again = history.apply_snapshot(current, rows.where(F.col("day") == days[-1]), USERS, days[-1])
    assert_same_rows(again, current.collect())
    rows.unpersist()


def test_conflicting_rows_are_set_aside_as_landed(spark):
    raw = users(spark, [(DAY18, 7, 30), (DAY18, 7, 30), (DAY19, 8, 51), (DAY19, 8, 52), (DAY19, 9, 20)])
    got = history.conflicting_rows(raw, USERS)
    assert got.columns == raw.columns
    assert sorted((r.id, r.info.age) for r in got.collect()) == [(8, 51), (8, 52)]


def test_differing_rows_are_set_aside_with_their_copies_in_one_pass_over_the_dump(spark, tmp_path):
    path = str(tmp_path / "dump")
    users(spark, [(DAY18, 7, 30), (DAY18, 7, 30), (DAY19, 8, 51), (DAY19, 8, 51), (DAY19, 8, None)]).write.parquet(path)
    got = history.conflicting_rows(spark.read.schema(schemas.USER_SNAPSHOTS).parquet(path), USERS)
    assert sorted(((r.id, r.info.age) for r in got.collect()), key=repr) == [(8, 51), (8, 51), (8, None)]
    assert got._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
