"""Users of date ranges from stored sketches against exact sets."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridehouse.functions.time import moscow_day
from ridehouse.plans import user_ranges
from ridehouse.sources import tables

FIRST, LAST = dt.date(2024, 12, 16), dt.date(2024, 12, 22)
DAYS = [FIRST + dt.timedelta(k) for k in range(7)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_range(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    rows = tables.order_events(spark, folder).select(
        moscow_day(F.col("event.event_ts")).alias("day"), "event.order.region_id", "event.user_id"
    )
    events, users = defaultdict(int), defaultdict(set)
    for day, region, user in rows.where("day is not null and user_id is not null").collect():
        if FIRST <= day <= LAST:
            events[region, day] += 1
            users[region, day].add(user)
    found = user_ranges.users_by_date_range_approx(spark, folder).collect()
    regions = {region for region, _ in users}
    assert len(found) == 28 * len(regions) == len({r[:3] for r in found})
    for r in found:
        within = [d for d in DAYS if r.first_day <= d <= r.last_day]
        now = set().union(*(users[r.region_id, d] for d in within))
        before = set().union(*(users[r.region_id, d] for d in DAYS if d < r.first_day))
        assert r.events == sum(events[r.region_id, d] for d in within)
        assert abs(r.users_approx - len(now)) <= max(1, 0.02 * len(now))
        assert abs(r.returning_approx - len(now & before)) <= max(1, 0.02 * len(now | before))


def test_sketches_beyond_their_size(spark):
    """Two days of 300,000 users, 100,000 of them the same."""
    day = F.when(F.col("id") < 300_000, F.lit(DAYS[0])).otherwise(F.lit(DAYS[1]))
    user = F.when(F.col("id") < 300_000, F.col("id")).otherwise(F.col("id") - 100_000)
    summaries = (
        spark.range(600_000)
        .groupBy(day.alias("day"), F.lit(None).cast("long").alias("region_id"))
        .agg(F.count("*").alias("events"), F.theta_sketch_agg(user, F.lit(user_ranges.SKETCH_SIZE)).alias("users"))
    )
    found = {r[1:3]: r[3:] for r in user_ranges.users_by_range(summaries, DAYS[0], DAYS[1]).collect()}
    events, users, returning = found[DAYS[0], DAYS[1]]
    assert events == 600_000 and returning == 0 and abs(users - 500_000) < 10_000
    assert abs(found[DAYS[1], DAYS[1]][2] - 100_000) < 10_000


def test_days_without_events(spark, sf0001, tmp_path):
    later = dt.date(2025, 3, 1)
    assert user_ranges.users_by_date_range_approx(spark, sf0001, later, later, str(tmp_path)).count() == 0
