"""Upkeep of a stored warehouse: marts of a range, erasure, publishing, landed files."""

from __future__ import annotations

import datetime as dt
import json
import os
from pathlib import Path

from ridehouse.operators import history, marts
from ridehouse.plans import jobs, refresh
from ridehouse.sources import tables
from tests.helpers import assert_same_rows

D20, D21, D22 = (dt.date(2024, 12, d) for d in (20, 21, 22))


def test_device_history_goes_on_after_a_missed_dump(spark, sf0001):
    rows = jobs.snapshot_rows(spark, sf0001, history.DEVICES).where("day <= date'2024-12-22' and day <> date'2024-12-19'")
    expected = history.rebuild_history(history.consistent_day_rows(rows, history.DEVICES), history.DEVICES, D22)
    assert_same_rows(refresh.device_history_skip_day(spark, sf0001), expected.collect())


def test_facts_are_published_from_the_stored_mart_without_merging_loads_again(spark, sf0001, tmp_path, monkeypatch):
    root, target = str(tmp_path / "warehouse"), str(tmp_path / "published")
    refresh.daily_refresh_to(spark, sf0001, root, D21)

    def merged_again(*_):
        raise AssertionError("the loads were merged again")

    monkeypatch.setattr(refresh, "merged_facts", merged_again)
    refresh.publish_to_folder(spark, root, D21, target)
    published = spark.read.parquet(f"{target}/{refresh.published_name('dds_orders', D21)}")
    assert_same_rows(published, jobs.order_facts(spark, sf0001, D21).collect())
