"""Order facts stored by load: what a day writes, bases, and loads that change later."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridehouse.operators import orders, staging
from ridehouse.plans import jobs, refresh
from ridehouse.sources import tables
from tests.helpers import assert_same_rows

DAYS = [dt.date(2024, 12, d) for d in range(16, 23)]


def facts(spark, root, day):
    return refresh.read_partition(spark, root, "dds_orders", day)


def raw_without(spark, source: str, target: str, gone) -> str:
    """The raw events of ``source`` without those for which ``gone`` holds."""
    tables.order_events(spark, source).where(~F.coalesce(gone, F.lit(False))).write.parquet(tables.table_path(target, "order_events"))
    return target


def test_a_day_stores_the_orders_of_its_load_only(spark, sf0001, tmp_path):
    root = str(tmp_path / "warehouse")
    for day in DAYS:
        refresh.store_loads(spark, sf0001, root, [day])
        load = tables.order_events(spark, sf0001).where(F.col("load_date") == F.lit(day)).select("event.order.id")
        stored = refresh.read_partition(spark, root, "dds_order_loads", day)
        assert stored.count() == load.where("id is not null").distinct().count()
        assert_same_rows(facts(spark, root, day), jobs.order_facts(spark, sf0001, day).collect())
    assert refresh.stored_days(spark, root, "dds_orders") == []


def test_facts_after_a_gap_and_over_bases(spark, sf0001, tmp_path):
    root = str(tmp_path / "warehouse")
    for day in (DAYS[1], DAYS[4], DAYS[5], DAYS[6]):
        refresh.store_loads(spark, sf0001, root, [day], base_every=3)
    assert refresh.stored_days(spark, root, "dds_order_loads") == DAYS
    assert refresh.stored_days(spark, root, "dds_orders") == [DAYS[4]]
    for day in DAYS:
        assert_same_rows(facts(spark, root, day), jobs.order_facts(spark, sf0001, day).collect())
    with pytest.raises(RuntimeError, match="not stored"):
        facts(spark, root, "2024-12-23")


def test_later_facts_follow_an_old_load_that_changed(spark, sf0001, tmp_path):
    root, old = str(tmp_path / "warehouse"), DAYS[2]
    for day in DAYS:
        refresh.store_loads(spark, sf0001, root, [day], base_every=4)
    lost = (F.col("load_date") == F.lit(old)) & (F.crc32(F.col("event.order.id").cast("binary")) % 3 == 0)
    changed = raw_without(spark, sf0001, str(tmp_path / "raw"), lost)
    refresh.store_loads(spark, changed, root, [old], base_every=4)
    for day in DAYS:
        assert_same_rows(facts(spark, root, day), jobs.order_facts(spark, changed, day).collect())


def test_many_splits_are_dealt_to_more_tasks_than_the_session_default(spark, sf0001, tmp_path):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = str(tmp_path / "events")
    staging.flatten_events(tables.order_events(spark, sf0001)).repartition(4).write.parquet(stored)
    events = reduce(DataFrame.unionByName, [spark.read.parquet(stored)] * 3)
    made = orders.order_facts(events)
    assert made.rdd.getNumPartitions() > usual
    assert_same_rows(made, jobs.order_facts(spark, sf0001, "2024-12-31").collect())


def test_merging_many_splits_takes_more_tasks_than_the_session_default(spark, sf0001, tmp_path):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = str(tmp_path / "facts")
    jobs.order_facts(spark, sf0001, DAYS[-1]).write.parquet(stored)
    merged = orders.merge_facts(reduce(DataFrame.unionByName, [spark.read.parquet(stored)] * 3))
    assert merged.rdd.getNumPartitions() > usual
    assert_same_rows(merged, jobs.order_facts(spark, sf0001, DAYS[-1]).collect())
