"""The as-written jobs against a plain-Python replay of the legacy day-by-day logic at sf0.001."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ridehouse.plans import jobs
from ridehouse.plans.reference_sql import reference_sql
from tests.helpers import duckdb_over, rows_of

OPEN = dt.date(9999, 12, 31)
D = dt.date(2024, 12, 22)

DUMPS = {
    "user": "SELECT snapshot_date, CAST(id AS VARCHAR), info.age, info.first_name, info.last_name FROM user_snapshots",
    "driver": "SELECT snapshot_date, id, info.age, info.first_name, info.last_name, info.license_id FROM driver_snapshots",
    "device": "SELECT snapshot_date, info.device_id, info.platform, info.version FROM device_snapshots",
}


def _ne(a, b):
    return None if a is None or b is None else a != b


def _or3(values):
    if any(v is True for v in values):
        return True
    if any(v is None for v in values):
        return None
    return False


def replay_as_written(dump_rows, until=D):
    """The legacy merge, one day at a time, in plain Python."""
    by_day = defaultdict(list)
    for day, key, *attrs in dump_rows:
        if day <= until:
            by_day[day].append((key, tuple(attrs)))
    hist = []
    for day in sorted(by_day):
        dump = by_day[day]
        by_key = defaultdict(list)
        for key, attrs in dump:
            if key is not None:
                by_key[key].append(attrs)
        nxt, unchanged = [], set()
        for vf, vt, key, attrs in hist:
            matches = by_key.get(key, []) if key is not None else []
            if not matches:
                nxt.append((vf, vt, key, attrs))
                continue
            for new in matches:
                changed = _or3([_ne(a, b) for a, b in zip(new, attrs)])
                closes = changed is True and vt == OPEN
                nxt.append((vf, day - dt.timedelta(days=1) if closes else vt, key, attrs))
                if changed is False:
                    unchanged.add(key)
        for key, attrs in dump:
            if key is None or key not in unchanged:
                nxt.append((day, OPEN, key, attrs))
        hist = nxt
    return [(vf, vt, key, *attrs) for vf, vt, key, attrs in hist]


@pytest.fixture(scope="module")
def con(sf0001):
    return duckdb_over(sf0001)


@pytest.fixture(scope="module")
def replayed(con):
    return {name: replay_as_written(con.execute(sql).fetchall()) for name, sql in DUMPS.items()}


@pytest.mark.parametrize("entity", ["user", "driver", "device"])
def test_history_as_written_equals_replay(spark, sf0001, replayed, entity):
    job = getattr(jobs, f"{entity}_history_as_written")
    assert rows_of(job(spark, sf0001).collect()) == rows_of(replayed[entity])


@pytest.mark.parametrize("entity", ["user", "driver", "device"])
def test_history_as_written_equals_replay_of_odd_rows(spark, data_dir, entity):
    folder = f"{data_dir}/odd"
    expected = replay_as_written(duckdb_over(folder).execute(DUMPS[entity]).fetchall())
    job = getattr(jobs, f"{entity}_history_as_written")
    assert rows_of(job(spark, folder).collect()) == rows_of(expected)


def test_integrity_report_counts_pairs(spark, sf0001, replayed):
    per_key = defaultdict(list)
    for vf, vt, key, *_ in replayed["user"]:
        per_key[key].append((vf, vt))
    expected = []
    for key, spans in per_key.items():
        opened = sum(1 for _, vt in spans if vt == OPEN)
        pairs = sum(
            1
            for i in range(len(spans))
            for j in range(i + 1, len(spans))
            if spans[i][0] <= spans[j][1] and spans[j][0] <= spans[i][1]
        )
        if opened != 1 or pairs > 0:
            expected.append((key, len(spans), opened, pairs))
    assert rows_of(jobs.history_integrity_report(spark, sf0001).collect()) == rows_of(expected)
    from ridehouse.operators.reports import history_integrity

    assert history_integrity(jobs.user_history(spark, sf0001), "puid").count() == 0


def _nulls_first(value):
    return (0,) if value is None else (1, value)


def test_marts_as_written_equal_replay(spark, sf0001, con, replayed):
    result = con.execute(reference_sql("order_facts_as_written"))
    cols = [d[0] for d in result.description]
    facts = [dict(zip(cols, r)) for r in result.fetchall()]
    # previous order time per puid over the as-written facts
    by_puid = defaultdict(list)
    for f in facts:
        by_puid[f["puid"]].append(f)
    for group in by_puid.values():
        group.sort(key=lambda f: (_nulls_first(f["msk_created_dttm"]), _nulls_first(f["order_id"]), f["load_date"]))
        prev = None
        for i, f in enumerate(group):
            f["previous_order_created_time"] = prev
            prev = f["msk_created_dttm"]
    versions = defaultdict(list)
    for vf, vt, key, _age, _first, _last, licence in replayed["driver"]:
        versions[key].append((vf, vt, licence))
    mart = []
    for f in facts:
        if f["driver_id"] is None or f["msk_created_dttm"] is None:
            continue
        day = f["msk_created_dttm"].date()
        for vf, vt, licence in versions.get(f["driver_id"], []):
            if vf <= day <= vt:
                mart.append({**f, "licence_id": licence})
    spark_mart = jobs.order_mart_as_written(spark, sf0001)
    mart_cols = spark_mart.columns
    assert rows_of(spark_mart.collect()) == rows_of([tuple(m[c] for c in mart_cols) for m in mart])

    # user mart over the replayed user history and this mart
    hist = defaultdict(list)
    for vf, vt, key, age, first, last in replayed["user"]:
        hist[key].append((vf, vt, age, first, last))
    rows_by_puid = defaultdict(list)
    for m in mart:
        rows_by_puid[m["puid"]].append(m)
    expected = []
    for puid, vs in hist.items():
        first = min(vs, key=lambda v: (v[0], _nulls_first(v[3]), _nulls_first(v[4]), _nulls_first(v[2])))
        valid = [v for v in vs if v[0] <= D <= v[1]]

        def actual(i):
            values = [v[i] for v in valid if v[i] is not None]
            return max(values) if values else None

        rows = rows_by_puid.get(puid, [])
        if rows:
            created = [(m["msk_created_dttm"], m["order_id"]) for m in rows if m["msk_created_dttm"] is not None]
            costs = [m["cost_lcl"] for m in rows if m["cost_lcl"] is not None]
            c = sum(1 for m in rows if m["cancelled_flg"] is False)
            d = sum(1 for m in rows if m["delivered_flg"] is False)
            metrics = (
                len({m["driver_id"] for m in rows if m["driver_id"] is not None}),
                sum(1 for m in rows if m["order_id"] is not None),
                min(created)[1] if created else None,
                False,
                True,
                sum(costs) if costs else None,
                c,
                d,
                c / (c + d) if c and d else None,
            )
        else:
            metrics = (None,) * 9
        expected.append((puid, first[3], first[4], first[2], actual(3), actual(4), actual(2), *metrics))
    assert rows_of(jobs.user_mart_as_written(spark, sf0001).collect()) == rows_of(expected)
