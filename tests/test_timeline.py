"""The history with two times against daily histories, also after an old dump has changed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridehouse.operators.history import DEVICES, USERS
from ridehouse.plans import jobs, timeline
from ridehouse.sources import tables
from tests.helpers import assert_same_rows

DAYS = [dt.date(2024, 12, d) for d in range(16, 23)]


@pytest.mark.parametrize("entity, name, job", [(USERS, "user", jobs.user_history), (DEVICES, "device", jobs.device_history)])
def test_any_day_can_be_read(spark, sf0001, tmp_path, entity, name, job):
    root = str(tmp_path)
    timeline.update_timeline(spark, sf0001, root, entity, DAYS)
    stored = timeline.read_timeline(spark, root, entity)
    for day in DAYS:
        assert_same_rows(timeline.history_on(stored, entity, day), job(spark, sf0001, day).collect())


def test_a_changed_dump_writes_only_the_keys_it_touches(spark, sf0001, tmp_path):
    root, raw, old = str(tmp_path / "warehouse"), str(tmp_path / "raw"), DAYS[3]
    timeline.update_timeline(spark, sf0001, root, USERS, DAYS)
    users = tables.user_snapshots(spark, sf0001)
    known = [r.id for r in users.where(F.col("snapshot_date") == F.lit(old)).select("id").distinct().orderBy("id").limit(6).collect()]
    there = F.col("snapshot_date") == F.lit(old)
    older = F.when(there & F.col("id").isin(known[:3]), F.col("info").withField("age", F.lit(99).cast("long"))).otherwise(F.col("info"))
    only_once = users.where(F.col("id") == known[0]).limit(1).withColumn("id", F.lit(-5).cast("long")).withColumn("snapshot_date", F.lit(old))
    changed = users.withColumn("info", older).where(~(there & F.col("id").isin(known[3:]))).unionByName(only_once)
    changed.write.parquet(tables.table_path(raw, "user_snapshots"))

    run = timeline.update_timeline(spark, raw, root, USERS, [old])
    written = {r.puid for r in spark.read.parquet(f"{root}/dds/user_timeline/run={run}").collect()}
    assert {"-5", *map(str, known[:3])} <= written <= {"-5", *map(str, known)}
    for day in DAYS:
        got = timeline.history_on(timeline.read_timeline(spark, root, USERS), USERS, day)
        assert_same_rows(got, jobs.user_history(spark, raw, day).collect())

    run = timeline.update_timeline(spark, sf0001, root, USERS, [old])  # the dump is put right again
    assert spark.read.parquet(f"{root}/dds/user_timeline/run={run}").where("puid = '-5' and valid_from is null").count() == 1
    for day in DAYS:
        got = timeline.history_on(timeline.read_timeline(spark, root, USERS), USERS, day)
        assert_same_rows(got, jobs.user_history(spark, sf0001, day).collect())
