"""The facts stream over loads that land one by one, with a restart after each."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridehouse.operators import staging
from ridehouse.plans import jobs
from ridehouse.sources import tables
from ridehouse.streaming import order_stream
from tests.helpers import assert_same_rows


def test_batches_write_only_their_orders_and_merge_to_all_facts(spark, sf0001, tmp_path):
    landing, facts, progress = (str(tmp_path / name) for name in ("landing", "facts", "progress"))
    raw = tables.order_events(spark, sf0001)
    days = sorted(r[0] for r in raw.select("load_date").distinct().collect())
    touched = {
        r.load_date: r.n
        for r in raw.groupBy("load_date").agg(F.count_distinct("event.order.id").alias("n")).collect()
    }
    loads = [*days[1:4], days[0], *days[4:], days[2]]  # one comes late, one comes twice
    for number, day in enumerate(loads):
        load = raw.where(F.col("load_date") == F.lit(day)).coalesce(1)
        load.write.parquet(f"{landing}/{number}")
        order_stream.start_order_facts_stream(spark, landing, facts, progress, compact_every=4).awaitTermination()
        newest = order_stream.fact_versions(spark, facts)[-1]
        assert newest == number
        assert order_stream.read_facts_version(spark, facts, newest).count() == touched[day]
    assert order_stream.fact_versions(spark, facts, order_stream.BASE) == list(range(3, len(loads), 4))
    assert_same_rows(order_stream.latest_facts(spark, facts), jobs.order_facts(spark, sf0001, days[-1]).collect())


def test_staging_keeps_files_open_and_leaves_the_callers_settings(spark, sf0001, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    landing, staged = str(tmp_path / "landing"), str(tmp_path / "staged")
    raw = tables.order_events(spark, sf0001)
    raw.coalesce(1).write.parquet(f"{landing}/all")  # more loads in one file than are kept open
    query = order_stream.start_staged_events_stream(spark, landing, staged, str(tmp_path / "progress"))
    query.awaitTermination()
    settings = query._jsq.streamingQuery().sparkSessionForStream().conf()
    assert int(settings.get(setting)) == order_stream.OPEN_FILES
    assert spark.conf.get(setting) == before
    expected = staging.flatten_events(raw, keep=("load_date",)).select("load_date", *staging.EVENT_COLUMNS)
    assert_same_rows(order_stream.read_staged_events(spark, staged), expected.collect())


def test_a_batch_is_sorted_in_shares_that_follow_its_splits(spark, sf0001, tmp_path):
    setting, facts = "spark.sql.shuffle.partitions", str(tmp_path / "facts")
    tables.order_events(spark, sf0001).repartition(4).write.parquet(str(tmp_path / "landed"))
    landed = spark.read.parquet(*map(str, (tmp_path / "landed").glob("*.parquet")))
    splits, before = landed.rdd.getNumPartitions(), spark.conf.get(setting)
    assert splits > 1
    spark.conf.set(setting, 200)  # more than the batch needs, so Spark may join them
    try:
        order_stream.fold_batch(landed, 0, facts)
    finally:
        spark.conf.set(setting, before)
    files = list((tmp_path / "facts" / "version=0").glob("*.parquet"))
    assert len(files) == order_stream.orders.PARTITIONS_PER_SPLIT * splits
