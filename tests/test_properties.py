"""Randomised checks of the operators that split work for hot keys."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ridehouse.operators import marts, reports

BASE = dt.datetime(2024, 12, 18)


def _sort_key(row):
    key, t, oid = row
    return (t is not None, t or BASE, oid)


def test_previous_time_equals_a_plain_lag(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        # a hot key with most rows, a few others, and NULL keys and times
        key = rng.choice(["hot"] * 8 + ["a", "b", None])
        t = None if rng.random() < 0.05 else BASE + dt.timedelta(seconds=rng.randrange(0, 3 * 86400, 7))
        rows.append((key, t, f"o{i}"))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, o string").repartition(7)
    got = {r.o: r.prev for r in marts.previous_time(df, "k", "t", ("o",), "prev").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == key), key=_sort_key)
        prev = None
        for _, t, oid in group:
            expected[oid] = prev
            prev = t
    assert got == expected


def test_overlap_count_equals_pairwise_count(spark):
    rng = random.Random(5)
    rows = []
    for key in range(40):
        for _ in range(rng.randrange(1, 7)):
            start = dt.date(2024, 12, 1) + dt.timedelta(days=rng.randrange(0, 20))
            end = dt.date(9999, 12, 31) if rng.random() < 0.3 else start + dt.timedelta(days=rng.randrange(0, 6))
            rows.append((str(key), start, end))
    df = spark.createDataFrame(rows, "puid string, valid_from date, valid_to date")
    got = {r.puid: (r.versions, r.open_versions, r.overlapping_pairs) for r in reports.history_integrity(df, "puid").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        spans = [(a, b) for k, a, b in rows if k == key]
        opened = sum(1 for _, b in spans if b == dt.date(9999, 12, 31))
        pairs = sum(
            1 for i in range(len(spans)) for j in range(i + 1, len(spans))
            if spans[i][0] <= spans[j][1] and spans[j][0] <= spans[i][1]
        )
        if opened != 1 or pairs:
            expected[key] = (len(spans), opened, pairs)
    assert got == expected


def test_salted_lookup_keeps_every_row(spark):
    rows = [(f"o{i}", None if i % 3 == 0 else f"d{i % 5}", dt.date(2024, 12, 18 + i % 3)) for i in range(300)]
    facts = spark.createDataFrame(rows, "order_id string, driver_id string, day date")
    hist = spark.createDataFrame(
        [(f"d{i}", dt.date(2024, 12, 18), dt.date(2024, 12, 19), f"L{i}") for i in range(4)],
        "driver_id string, valid_from date, valid_to date, licence_id string",
    )
    out = marts.lookup_version(facts, hist, "driver_id", "driver_id", F.col("day"), {"licence_id": "licence_id"}, salt="order_id")
    got = {r.order_id: r.licence_id for r in out.collect()}
    assert len(got) == 300
    for oid, did, day in rows:
        want = f"L{did[1:]}" if did and did != "d4" and day <= dt.date(2024, 12, 19) else None
        assert got[oid] == want


OPEN = dt.date(9999, 12, 31)


def _scd2_by_hand(dumps):
    """Apply dumps day by day with the warehouse rules, in plain Python."""
    open_versions, closed = {}, []
    for day in sorted(dumps):
        by_key = {}
        for key, attrs in dumps[day]:
            by_key.setdefault(key, set()).add(attrs)
        for key, variants in by_key.items():
            if len(variants) != 1:
                continue  # conflicting rows: the key is absent that day
            (attrs,) = variants
            current = open_versions.get(key)
            if current is None:
                open_versions[key] = (day, attrs)
            elif current[1] != attrs:
                closed.append((current[0], day - dt.timedelta(days=1), key, *current[1]))
                open_versions[key] = (day, attrs)
    return closed + [(vf, OPEN, key, *attrs) for key, (vf, attrs) in open_versions.items()]


def test_history_rules_on_random_dumps(spark):
    from ridehouse.operators import history
    from ridehouse.operators.history import USERS
    from tests.builders import users

    rng = random.Random(3)
    days = [dt.date(2024, 12, 10) + dt.timedelta(days=i) for i in range(6)]
    raw_rows, dumps = [], {}
    for day in days:
        if rng.random() < 0.15:
            continue  # a day without a dump
        for uid in range(1, 40):
            if rng.random() < 0.2:
                continue  # key absent that day
            age = rng.choice([30, 31, None])
            last = rng.choice(["Lee", "Li"])
            copies = 2 if rng.random() < 0.1 else 1
            rows = [(day, uid, age, "Ann", last)] * copies
            if rng.random() < 0.05:
                rows.append((day, uid, 99, "Ann", last))  # a conflicting row the same day
            raw_rows += rows
            dumps.setdefault(day, []).extend((str(uid), (a, f, ln)) for _, _, a, f, ln in rows)
    raw = users(spark, raw_rows)
    rows = history.consistent_day_rows(history.snapshot_rows(raw, USERS), USERS)
    got = sorted(history.rebuild_history(rows, USERS, days[-1]).collect(), key=repr)
    want = sorted(_scd2_by_hand(dumps), key=repr)
    assert [tuple(r) for r in got] == want
    current = history.empty_history(spark, USERS)
    for day in sorted(dumps):
        current = history.apply_snapshot(current, rows.where(F.col("day") == day), USERS, day)
    assert sorted((tuple(r) for r in current.collect()), key=repr) == want


def test_fact_rules_on_random_events(spark):
    from ridehouse.functions.steps import STEP_EVENT_TYPES
    from ridehouse.operators import orders, staging
    from tests.builders import epoch_of_moscow, events

    rng = random.Random(9)
    names = [n for v in STEP_EVENT_TYPES.values() for n in v] + ["order_rated", None]
    day = dt.date(2024, 12, 18)
    rows = []
    for _ in range(400):
        oid = rng.choice([f"o{i}" for i in range(60)] + [None])
        etype = rng.choice(names)
        hhmm = f"{rng.randrange(0, 24):02d}:{rng.randrange(0, 60):02d}"
        cancel = (rng.choice([" Late ", "late", None]), rng.choice([True, False, None]))
        rows.append((day, etype, day, hhmm, rng.choice([1, 2, 10, None]), rng.choice(["d9", "d10", None]),
                     oid, rng.choice([10.0, 12.5, None]), rng.choice(["RUB", "BYN", None]), *cancel))
    got = {r.order_id: r for r in orders.order_facts(staging.events_up_to(events(spark, rows), day)).collect()}

    def step_of(etype):
        return next((s for s, v in STEP_EVENT_TYPES.items() if etype in v), None)

    def biggest(values):
        values = [v for v in values if v is not None]
        return max(values) if values else None

    by_order = {}
    for r in rows:
        if r[6] is not None:
            by_order.setdefault(r[6], []).append(r)
    assert set(got) == set(by_order)
    for oid, evs in by_order.items():
        f = got[oid]
        assert f.puid == biggest([None if e[4] is None else str(e[4]) for e in evs])
        assert f.driver_id == biggest([e[5] for e in evs])
        created = [e for e in evs if step_of(e[1]) == "created"]
        cost = biggest([e[7] for e in created])
        assert (None if f.cost_lcl is None else float(f.cost_lcl)) == cost
        assert f.currency == biggest([e[8] for e in created])
        cancelled = [e for e in evs if step_of(e[1]) == "cancelled"]
        assert f.cancel_reason == biggest([e[9] for e in cancelled])
        assert f.driver_cancel_flg == biggest([e[10] for e in cancelled])
        for step in STEP_EVENT_TYPES:
            ts = biggest([epoch_of_moscow(e[2], e[3]) for e in evs if step_of(e[1]) == step])
            want = None if ts is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts + 3 * 3600)
            assert getattr(f, f"msk_{step}_dttm") == want
            if step != "created":
                assert getattr(f, f"{step}_flg") is (want is not None)
