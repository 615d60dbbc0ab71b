"""Open orders counted second by second in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from ridehouse.operators import occupancy
from ridehouse.sources import schemas
from tests.helpers import assert_same_rows

EPOCH = dt.datetime(1970, 1, 1)
NAMES = [f.name for f in schemas.ORDER_FACTS.fields]


def facts_of(spark, spans):
    """``spans``: (region, driver, since, delivered, cancelled), made up; all other columns are NULL."""
    rows = []
    for n, (region, driver, since, delivered, cancelled) in enumerate(spans):
        known = {
            "order_id": f"o{n}",
            "region_id": region,
            "driver_id": driver,
            "msk_created_dttm": since,
            "msk_assigned_dttm": since,
            "msk_delivered_dttm": delivered,
            "msk_cancelled_dttm": cancelled,
        }
        rows.append(tuple(known.get(name) for name in NAMES))
    return spark.createDataFrame(rows, schemas.ORDER_FACTS)


def open_by_second(spans, key, cell):
    """(key, cell) -> orders touching it, and second -> open orders."""
    touching, open_at = defaultdict(set), defaultdict(lambda: defaultdict(int))
    for n, span in enumerate(spans):
        since, end = span[2], span[3] or span[4]
        if since is None or end is None:
            continue
        for second in range(int((since - EPOCH).total_seconds()), int((end - EPOCH).total_seconds())):
            touching[span[key], second // cell].add(n)
            open_at[span[key], second // cell][second] += 1
    return touching, open_at


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(5)
    midnight = dt.datetime(2024, 12, 19)
    hour = midnight + dt.timedelta(hours=1)
    made = [
        (1, "d1", midnight - dt.timedelta(seconds=50), midnight, None),  # ends as the day does
        (1, "d1", midnight, hour, None),  # starts where the other ended
        (2, "d2", midnight - dt.timedelta(hours=5), midnight + dt.timedelta(hours=30), None),  # over three days
        (1, "d1", hour, hour, None),
        (1, "d1", hour, hour - dt.timedelta(seconds=9), None),
        (1, "d1", hour, None, None),
        (1, "d1", None, hour, None),
    ]
    for _ in range(150):
        since = midnight + dt.timedelta(seconds=rng.randrange(-4000, 9000))
        end = since + dt.timedelta(seconds=rng.randrange(-5, 4000))
        ends = rng.choice([(end, None), (None, end), (end, end + dt.timedelta(seconds=7))])
        made.append((rng.choice([1, 1, 2, None]), rng.choice(["d1", "d2", "d3", None]), since, *ends))
    return made


def test_peak_open_orders(spark, spans):
    touching, open_at = open_by_second(spans, 0, 3600)
    expected = []
    for (region, hour), seconds in open_at.items():
        peak = max(seconds.values())
        first = min(s for s, n in seconds.items() if n == peak)
        times = [EPOCH + dt.timedelta(seconds=s) for s in (hour * 3600, first)]
        expected.append((region, times[0], len(touching[region, hour]), peak, times[1]))
    got = occupancy.peak_open_orders(facts_of(spark, spans))
    assert_same_rows(got, expected, ["region_id", "hour", "orders", "peak", "peak_time"])


def test_driver_busy_time(spark, spans):
    touching, open_at = open_by_second(spans, 1, 86400)
    expected = [
        (driver, (EPOCH + dt.timedelta(days=day)).date(), len(seconds), sum(n > 1 for n in seconds.values()),
         len(touching[driver, day]))
        for (driver, day), seconds in open_at.items()
        if driver is not None
    ]
    got = occupancy.driver_busy_time(facts_of(spark, spans))
    assert_same_rows(got, expected, ["driver_id", "day", "busy_sec", "shared_sec", "orders"])


def test_no_orders(spark):
    none = facts_of(spark, [])
    assert occupancy.peak_open_orders(none).count() == occupancy.driver_busy_time(none).count() == 0
