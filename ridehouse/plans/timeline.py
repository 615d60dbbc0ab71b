"""One history table with two times: when values were valid, and when the warehouse knew them.

A daily history partition repeats every version for each day.  The timeline holds each version once
while it is open and once more when it is closed, with the dump days ``known_from`` to
``known_to`` between which a history of that day would show the row so.  The history of any day is a filter.

A run compares the dumps that have landed or changed with what the timeline says of their days, and
writes anew only the keys where they disagree.  Each run makes a folder of its own; the latest run that
holds a key is the one that counts.  A key that no dump holds any more leaves one row without dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridehouse.functions.time import as_date, open_end
from ridehouse.operators import history
from ridehouse.operators.history import USERS, Entity
from ridehouse.plans.refresh import SNAPSHOT_TABLE, scratch_root
from ridehouse.sources import storage, tables

RUN = "run"
KNOWN = ("known_from", "known_to")


def _path(root: str, entity: Entity) -> str:
    return f"{root.rstrip('/')}/dds/{entity.name}_timeline"


def timeline_of(day_rows: DataFrame, entity: Entity) -> DataFrame:
    """All versions of consistent dump rows, with the days between which they were known so."""
    starts = history.version_starts(day_rows, entity)
    closes = F.date_sub("next_from", 1)
    opened = F.struct(
        open_end().alias("valid_to"), F.col("valid_from").alias("known_from"), F.coalesce(closes, open_end()).alias("known_to")
    )
    closed = F.struct(closes.alias("valid_to"), F.col("next_from").alias("known_from"), open_end().alias("known_to"))
    both = F.filter(F.array(opened, closed), lambda x: x["known_from"].isNotNull())
    return starts.select("*", F.inline(both)).select(*entity.columns, *KNOWN)


def read_timeline(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """The timeline as the latest run of each key left it."""
    runs = storage.committed_partitions(spark, _path(root, entity), RUN)
    schema = history.empty_history(spark, entity).select("*", *(F.lit(None).cast("date").alias(c) for c in KNOWN)).schema
    if not runs:
        return spark.createDataFrame([], schema)
    stored = [spark.read.schema(schema).parquet(f"{_path(root, entity)}/{RUN}={n}").withColumn(RUN, F.lit(int(n))) for n in runs]
    rows = stored[0]
    for more in stored[1:]:
        rows = rows.unionByName(more)
    latest = F.max(RUN).over(Window.partitionBy(entity.key))
    return rows.withColumn("_latest", latest).where(f"{RUN} = _latest and valid_from is not null").drop(RUN, "_latest")


def history_on(timeline: DataFrame, entity: Entity, day: str | dt.date) -> DataFrame:
    """The history as it stood after the dump of ``day``."""
    return timeline.where(F.lit(as_date(day)).between(*map(F.col, KNOWN))).select(*entity.columns)


def _disagreeing(timeline: DataFrame, rows: DataFrame, entity: Entity, days: list[dt.date]) -> DataFrame:
    """Keys whose dump rows of ``days`` differ from the versions valid then, or whose versions lost their first row."""
    now = timeline.where(F.col("known_to") == open_end())
    asked = F.explode(F.array(*map(F.lit, days)))
    valid = now.select("*", asked.alias("day")).where("day between valid_from and valid_to")
    new = rows.where(F.col("day").isin(days)).withColumn("_landed", F.lit(True))
    both = valid.alias("h").join(new.alias("n"), ["day", entity.key], "full_outer")
    landed, known = F.col("n._landed").isNotNull(), F.col("h.valid_from").isNotNull()
    lost = known & ~landed & (F.col("h.valid_from") == F.col("day"))
    return both.where(lost | (landed & (~known | history.differs("h", "n", entity.tracked)))).select(entity.key).distinct()


def update_timeline(spark: SparkSession, raw_folder: str, root: str, entity: Entity, days: list[dt.date]) -> int:
    """Bring the dumps of ``days`` into the timeline, whether they are new or have changed; returns the run's number.

    Dumps of other days that are neither in the timeline nor listed must not exist; they would count for the keys
    that are written anew, but for no others.
    """
    rows = history.snapshot_rows(tables.read_raw(spark, raw_folder, SNAPSHOT_TABLE[entity.name]), entity)
    rows = history.consistent_day_rows(rows, entity)
    touched_path = scratch_root(spark, "touched-keys")
    _disagreeing(read_timeline(spark, root, entity), rows, entity, days).write.parquet(touched_path)
    touched = spark.read.parquet(touched_path)

    known = storage.committed_partitions(spark, _path(root, entity), RUN, marked=False)
    number = max(map(int, known), default=0) + 1
    anew = timeline_of(rows.join(touched, entity.key, "left_semi"), entity)
    touched.join(anew, entity.key, "left").select(*entity.columns, *KNOWN).write.parquet(f"{_path(root, entity)}/{RUN}={number}")
    storage.remove_scratch_folder(spark, touched_path)
    return number


def user_timeline(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The timeline of users after all dumps, each version with the days between which it was known so."""
    root = root or scratch_root(spark, "warehouse")
    raw = tables.user_snapshots(spark, folder)
    days = sorted(r[0] for r in raw.select("snapshot_date").distinct().collect())
    if days:
        update_timeline(spark, folder, root, USERS, days)
    return read_timeline(spark, root, USERS)
