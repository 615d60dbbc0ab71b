"""Small raw-shaped input tables built in the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridehouse.sources import schemas

DAY18, DAY19, DAY20 = dt.date(2024, 12, 18), dt.date(2024, 12, 19), dt.date(2024, 12, 20)


def epoch_of_moscow(day: dt.date, hhmm: str) -> int:
    """Epoch seconds of a Moscow wall-clock time (UTC+3)."""
    h, m = (int(x) for x in hhmm.split(":"))
    moscow = dt.datetime.combine(day, dt.time(h, m))
    return int((moscow - dt.timedelta(hours=3)).replace(tzinfo=dt.timezone.utc).timestamp())


def users(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows``: (day, id, age[, first_name, last_name])."""
    data = []
    for r in rows:
        day, uid, age = r[:3]
        first, last = (r[3], r[4]) if len(r) > 3 else ("Ann", "Lee")
        data.append((uid, (first, last, age), f"{day.isoformat()}T00:01:00", day))
    return spark.createDataFrame(data, schemas.USER_SNAPSHOTS)


def drivers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows``: (day, id, licence_id, license_id)."""
    data = [
        (did, ("Bob", "Roe", 40, license_id, licence_id), f"{day.isoformat()}T00:02:00", day)
        for day, did, licence_id, license_id in rows
    ]
    return spark.createDataFrame(data, schemas.DRIVER_SNAPSHOTS)


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows``: (load_date, event_type, day, hh:mm, user_id, driver_id, order_id, cost, currency[, reason, by_driver])."""
    data = []
    for r in rows:
        load, etype, day, hhmm, uid, did, oid, cost, cur = r[:9]
        cancel = (r[9], r[10]) if len(r) > 9 else None
        event = (etype, epoch_of_moscow(day, hhmm), uid, did, f"device{uid}", ("basic", oid, cost, cur, 1, cancel))
        data.append((f"{day.isoformat()}T{hhmm}:00", event, "mobile_app", load))
    return spark.createDataFrame(data, schemas.ORDER_EVENTS)
