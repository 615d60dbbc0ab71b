"""The daily refresh: day-by-day equals one run after a gap, reruns replace only their date."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from ridehouse.plans import jobs, refresh
from ridehouse.sources import tables
from tests.helpers import assert_same_rows

FIRST = dt.date(2024, 12, 16)


def days(first, last):
    out, x = [], first
    while x <= last:
        out.append(x)
        x += dt.timedelta(days=1)
    return out


def file_digests(root: str, skip_day: dt.date) -> dict[str, str]:
    marker = f"run_date={skip_day.isoformat()}"
    digests = {}
    for folder, _, files in os.walk(root):
        if marker in folder:
            continue
        for name in files:
            path = os.path.join(folder, name)
            with open(path, "rb") as fh:
                digests[os.path.relpath(path, root)] = hashlib.md5(fh.read()).hexdigest()
    return digests


def copy_raw(spark, src: str, dst: str, drop: dict) -> str:
    """Write the raw tables of ``src`` to ``dst``, leaving out rows matching ``drop[table]``."""
    for name in tables.RAW_TABLES:
        df = tables.read_raw(spark, src, name)
        if name in drop:
            df = df.where(~drop[name])
        df.write.parquet(tables.table_path(dst, name))
    return dst


@pytest.fixture(scope="module")
def warehouse(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    for day in days(FIRST, dt.date(2024, 12, 22)):
        refresh.daily_refresh_to(spark, sf0001, root, day)
    return root


def test_day_by_day_equals_one_run_after_a_gap(spark, sf0001, warehouse, tmp_path):
    d = dt.date(2024, 12, 22)
    by_day = refresh.read_partition(spark, warehouse, "cdm_dm_users", d)
    alone = str(tmp_path / "alone")
    refresh.daily_refresh_to(spark, sf0001, alone, dt.date(2024, 12, 18))
    refresh.daily_refresh_to(spark, sf0001, alone, d)
    expected = jobs.user_mart(spark, sf0001, d).collect()
    assert_same_rows(by_day, expected)
    assert_same_rows(refresh.read_partition(spark, alone, "cdm_dm_users", d), expected)
    for table, job in (("dds_users", jobs.user_history), ("dds_orders", jobs.order_facts), ("dds_devices", jobs.device_history)):
        assert_same_rows(refresh.read_partition(spark, warehouse, table, d), job(spark, sf0001, d).collect())


def test_rerun_replaces_only_its_date(spark, sf0001, warehouse):
    d = dt.date(2024, 12, 20)
    before = file_digests(warehouse, d)
    refresh.daily_refresh_to(spark, sf0001, warehouse, d)
    assert file_digests(warehouse, d) == before
    assert_same_rows(refresh.read_partition(spark, warehouse, "cdm_dm_users", d), jobs.user_mart(spark, sf0001, d).collect())
    assert_same_rows(refresh.read_partition(spark, warehouse, "ods_events", d), jobs.stage_events(spark, sf0001, d).collect())


def test_rerun_with_an_empty_load_empties_the_staging_partition(spark, sf0001, warehouse, tmp_path):
    d = dt.date(2024, 12, 21)
    assert refresh.read_partition(spark, warehouse, "ods_events", d).count() > 0
    emptied = copy_raw(spark, sf0001, str(tmp_path / "raw"), {"order_events": F.col("load_date") == F.lit(d)})
    refresh.daily_refresh_to(spark, emptied, warehouse, d)
    assert refresh.read_partition(spark, warehouse, "ods_events", d).count() == 0
    refresh.daily_refresh_to(spark, sf0001, warehouse, d)


def test_missed_dump_continues_from_the_latest_history(spark, sf0001, tmp_path):
    missed = dt.date(2024, 12, 19)
    raw = copy_raw(spark, sf0001, str(tmp_path / "raw"), {"user_snapshots": F.col("snapshot_date") == F.lit(missed)})
    root = str(tmp_path / "warehouse")
    for day in days(FIRST, dt.date(2024, 12, 22)):
        if day != missed:
            refresh.daily_refresh_to(spark, raw, root, day)
    assert refresh.latest_before(spark, root, "dds_users", dt.date(2024, 12, 20)) == dt.date(2024, 12, 18)
    got = refresh.read_partition(spark, root, "dds_users", dt.date(2024, 12, 22))
    assert_same_rows(got, refresh.user_history_skip_day(spark, sf0001).collect())


def test_compaction_keeps_rows(spark, sf0001, tmp_path):
    d = dt.date(2024, 12, 22)
    facts = jobs.order_facts(spark, sf0001, d)
    root = str(tmp_path / "warehouse")
    refresh.write_partition(facts, root, "dds_orders", d, files=6)
    refresh.write_partition(facts, root, "dds_orders", dt.date(2024, 12, 21), files=3)
    other = file_digests(root, d)
    out = refresh.compact_partition(spark, root, "dds_orders", d, files=2)
    path = refresh.valid_path(spark, root, "dds_orders", d).replace("file:", "")
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 2
    assert_same_rows(out, facts.collect())
    assert file_digests(root, d) == other


def test_one_file_is_written_without_a_shuffle(spark, tmp_path):
    spark.range(0, 100, 1, 4).write.parquet(str(tmp_path / "rows"))
    rows = refresh.in_files(spark.read.parquet(str(tmp_path / "rows")), 1)
    assert rows.rdd.getNumPartitions() == 1 and rows.count() == 100
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert refresh.in_files(rows, 3).rdd.getNumPartitions() == 3


def test_published_names():
    assert refresh.published_name("dds_orders", "2024-12-22") == "dds_orders_partition_2024_12_22"


def test_rebuilding_all_partitions_replaces_stale_ones(spark, sf0001, tmp_path):
    root = str(tmp_path / "warehouse")
    d = dt.date(2024, 12, 22)
    stale = jobs.user_history(spark, sf0001, dt.date(2024, 12, 17))
    refresh.write_partition(stale, root, "dds_users", dt.date(2024, 12, 21))
    refresh.rebuild_history_partitions(spark, sf0001, root, refresh.USERS, d)
    assert refresh.stored_days(spark, root, "dds_users") == days(FIRST, d)
    got = refresh.read_history_partitions(spark, root, refresh.USERS, d)
    assert_same_rows(got, jobs.history_rebuild(spark, sf0001, refresh.USERS, d).collect())


def test_merge_job_upserts_into_stored_facts(spark, sf0001):
    assert_same_rows(refresh.order_facts_merge(spark, sf0001), jobs.order_facts(spark, sf0001).collect())


def test_catching_up_keeps_one_scratch_table(spark, sf0001, tmp_path):
    folder = spark.sparkContext.getCheckpointDir().replace("file:", "")

    def scratch():
        return {n for n in os.listdir(folder) if n.startswith("user-history-")}

    root, d = str(tmp_path / "warehouse"), dt.date(2024, 12, 22)
    refresh.write_partition(jobs.user_history(spark, sf0001, FIRST), root, "dds_users", FIRST)
    before = scratch()
    got = refresh.advance_history(spark, sf0001, root, refresh.USERS, d)
    assert len(scratch() - before) == 1  # six dumps are applied, the last one by the caller
    assert_same_rows(got, jobs.user_history(spark, sf0001, d).collect())


def test_half_written_partition_is_not_trusted(spark, sf0001, tmp_path):
    root = str(tmp_path / "warehouse")
    d = dt.date(2024, 12, 21)
    refresh.write_partition(jobs.order_facts(spark, sf0001, d), root, "dds_orders", d, files=4)
    path = refresh.valid_path(spark, root, "dds_orders", d).replace("file:", "")
    for name in os.listdir(path):  # as a job leaves it that ended while it committed
        if "_SUCCESS" in name or "part-00001" in name:
            os.remove(os.path.join(path, name))
    assert refresh.stored_days(spark, root, "dds_orders") == []
    got = refresh.advance_facts(spark, sf0001, root, "2024-12-22")
    assert_same_rows(got, jobs.order_facts(spark, sf0001, "2024-12-22").collect())


def test_rebuild_replaces_stored_days_without_a_dump(spark, sf0001, tmp_path):
    root, raw = str(tmp_path / "warehouse"), str(tmp_path / "raw")
    gone = dt.date(2024, 12, 19)
    dumps = refresh.tables.user_snapshots(spark, sf0001).where(f"snapshot_date <> date'{gone}'")
    dumps.write.parquet(f"{raw}/user_snapshots.parquet")
    nothing = jobs.user_history(spark, sf0001).limit(0)
    for day in (dt.date(2024, 12, 10), gone):
        refresh.write_partition(nothing, root, "dds_users", day)
    small = {"advisoryPartitionSizeInBytes": "300b", "coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(f"spark.sql.adaptive.{k}") for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(f"spark.sql.adaptive.{k}", v)
        refresh.rebuild_history_partitions(spark, raw, root, refresh.USERS, gone)
    finally:
        for k, v in before.items():
            spark.conf.set(f"spark.sql.adaptive.{k}", v)
    assert refresh.read_partition(spark, root, "dds_users", "2024-12-10").count() == 0
    assert_same_rows(
        refresh.read_partition(spark, root, "dds_users", gone), jobs.user_history(spark, raw, gone).collect()
    )
    files = os.listdir(refresh.valid_path(spark, root, "dds_users", gone).replace("file:", ""))
    assert "_SUCCESS" in files and len([f for f in files if f.endswith(".parquet")]) > 1
    next_day = refresh.advance_history(spark, raw, root, refresh.USERS, "2024-12-20")
    assert_same_rows(next_day, jobs.user_history(spark, raw, "2024-12-20").collect())


def test_an_unfinished_write_leaves_the_old_partition_readable(spark, sf0001, tmp_path):
    root, d = str(tmp_path / "warehouse"), dt.date(2024, 12, 22)
    facts = jobs.order_facts(spark, sf0001, d)
    refresh.write_partition(facts, root, "dds_orders", d, files=3)
    reader = refresh.read_partition(spark, root, "dds_orders", d)

    fails = F.when(F.col("order_id") == facts.agg(F.max("order_id")).first()[0], F.raise_error(F.lit("made to fail")))
    with pytest.raises(Exception, match="made to fail"):
        refresh.write_partition(facts.withColumn("currency", F.coalesce(fails.cast("string"), "currency")), root, "dds_orders", d, files=3)
    begun = refresh.storage.next_version(spark, refresh.partition_path(root, "dds_orders", d))
    facts.limit(1).write.parquet(begun)
    os.remove(os.path.join(begun, "_SUCCESS"))  # as a job leaves it that was killed before its last step
    assert_same_rows(refresh.read_partition(spark, root, "dds_orders", d), facts.collect())

    refresh.write_partition(facts.limit(2), root, "dds_orders", d)
    assert refresh.read_partition(spark, root, "dds_orders", d).count() == 2
    assert_same_rows(reader, facts.collect())  # whoever had begun to read goes on with the same files
    assert len(refresh.storage.superseded_versions(spark, refresh.partition_path(root, "dds_orders", d))) == 1


def test_a_partition_that_was_never_finished_is_refused(spark, tmp_path):
    with pytest.raises(RuntimeError, match="never finished"):
        refresh.compact_partition(spark, str(tmp_path), "dds_orders", FIRST)


def test_days_refreshed_together_equal_those_refreshed_in_turn(spark, sf0001, tmp_path):
    together, in_turn = str(tmp_path / "together"), str(tmp_path / "in_turn")
    days = [dt.date(2024, 12, d) for d in (17, 18, 20)]  # a day is left out
    results = refresh.refresh_days(spark, sf0001, together, days)
    for day, result in zip(days, results, strict=True):
        expected = refresh.daily_refresh_to(spark, sf0001, in_turn, day)
        assert result.day == day and result.written.keys() == expected.written.keys()
        for table in expected.written:
            rows = refresh.read_partition(spark, together, table, day)
            assert_same_rows(rows, refresh.read_partition(spark, in_turn, table, day).collect())
