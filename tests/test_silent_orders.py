"""The watch over silent orders, load by load and with a restart after each."""

from __future__ import annotations

import datetime as dt

from ridehouse.streaming import silent_orders
from tests.builders import DAY18, DAY19, DAY20, events


def at(day: dt.date, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour, minute))


def test_each_silence_is_told_once_and_corrected_by_late_events(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    loads = [
        (DAY18, [("order_created", DAY18, "10:00", "a"), ("order_created", DAY18, "23:30", "b"), ("order_created", DAY18, "12:00", "c"), ("order_delivered", DAY18, "12:40", "c")]),
        (DAY19, [("order_assigned", DAY18, "15:00", "a"), ("order_rated", DAY19, "15:00", "b")]),
        (DAY18, [("order_created", DAY18, "10:00", "a")]),  # received again
        (DAY20, [("order_cancelled", DAY18, "15:30", "a"), ("order_started", DAY18, "10:40", "a"), ("order_started", DAY18, "11:30", "a")]),
    ]
    told, seen = [], 0
    for number, (load, rows) in enumerate(loads):
        raw = [(load, kind, day, time, 1, "d1", order, 5.0, "RUB") for kind, day, time, order in rows]
        events(spark, raw).write.parquet(f"{landing}/{number}")
        query = silent_orders.start_silent_orders_stream(spark, landing, out, checkpoint)
        query.awaitTermination()
        found = silent_orders.silences(spark, out).collect()
        told.append({(r.order_id, r.last_milestone, r.silent_since, r.resumed_at) for r in found})
        changes = spark.read.parquet(out).count()
        seen, new = changes, changes - seen
        assert new == (1, 3, 0, 3)[number]
    b = ("b", "created", at(DAY18, 23, 30), None)
    assert told[0] == {("a", "created", at(DAY18, 10), None)}
    assert told[1] == told[2] == {
        ("a", "created", at(DAY18, 10), at(DAY18, 15)),
        ("a", "assigned", at(DAY18, 15), None),
        b,
    }
    assert told[3] == {b, ("a", "started", at(DAY18, 11, 30), at(DAY18, 15))}


def test_silences_of_one_order():
    created, assigned, delivered = 0, 1, 3
    times = [100 * 8 + created, 100 * 8 + assigned, 300 * 8 + delivered, 900 * 8 + created]
    assert silent_orders.silences_of(times, 5000, 199) == {100: (assigned, 300)}
    assert silent_orders.silences_of(times, 5000, 200) == {}
    assert silent_orders.silences_of(times[:2], 300, 200) == {}
    assert silent_orders.silences_of(times[:2], 301, 200) == {100: (assigned, None)}
    assert silent_orders.silences_of([], 5000, 200) == {}


def test_a_batch_run_again_tells_nothing_new_and_no_load_is_too_late(spark, tmp_path):
    out, kept = str(tmp_path / "out"), str(tmp_path / "kept")
    day = 86400
    steps = [  # created at second 0; thirty years later another order; then a late step of the first
        [("a", 0 * 8 + 0, day)],
        [("b", 11000 * day * 8 + 0, 11001 * day)],
        [("a", 5000 * 8 + 3, day)],
    ]
    for number, rows in enumerate(steps):
        for _ in range(2):  # the second time as after a failure
            batch = spark.createDataFrame(rows, "order_id string, time long, landed long")
            silent_orders.tell_batch(batch, number, out, kept, 3600)
    found = {(r.order_id, r.last_milestone, r.resumed_at is None) for r in silent_orders.silences(spark, out).collect()}
    assert found == {("a", "created", False), ("b", "created", True)}
