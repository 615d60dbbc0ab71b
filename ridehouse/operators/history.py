"""Type-2 slowly changing dimensions (SCD2) of users, drivers and devices.

A version is ``[valid_from, valid_to]`` with both ends inclusive and
``9999-12-31`` as the open end.  Three ways to build the same history:

* :func:`rebuild_history` derives it from every dated dump at once.  A row
  opens a version when it is a key's first row or differs from the key's
  previous row; the next version's start closes it.  This is a window over
  each key's rows (at most one per day), so no key can grow one task beyond
  the number of days, and it needs no earlier state.
* :func:`rebuild_history_as_of` tags the versions valid in every daily
  partition, which rebuilds all partitions in one job after an old day is
  rerun.
* :func:`apply_snapshot` advances yesterday's history by one day's dump, the
  daily incremental step.  Only open versions take part in the join; closed
  ones pass through untouched.

:func:`apply_snapshot_as_written` reproduces the legacy job, including its
defects: it compares with closed versions too (a value going A, B, A leaves no
open version), its comparison is NULL when a side is NULL (the old version
stays open and another opens every day), and a key repeated in a dump
multiplies its versions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridehouse.functions.time import as_date, open_end
from ridehouse.operators.staging import licence_of
from ridehouse.sources import schemas


@dataclass(frozen=True)
class Entity:
    """A tracked dimension: its name, key and the attributes whose change opens a version."""

    name: str
    key: str
    tracked: tuple[str, ...]
    schema: StructType

    @property
    def columns(self) -> tuple[str, ...]:
        return ("valid_from", "valid_to", self.key, *self.tracked)


USERS = Entity("user", "puid", ("age", "first_name", "last_name"), schemas.USER_HISTORY)
DRIVERS = Entity(
    "driver", "driver_id", ("age", "first_name", "last_name", "licence_id"), schemas.DRIVER_HISTORY
)
DEVICES = Entity("device", "device_id", ("platform", "version"), schemas.DEVICE_HISTORY)

ENTITIES = {e.name: e for e in (USERS, DRIVERS, DEVICES)}


def _tracked_values(entity: Entity, as_written: bool = False) -> list[Column]:
    """``day``, the key and the tracked attributes, read from the columns of a raw dump row."""
    if entity is USERS:
        key = F.col("id").cast("string")
        attrs = [F.col("info.age"), F.col("info.first_name"), F.col("info.last_name")]
    elif entity is DRIVERS:
        key = F.col("id")
        licence = F.col("info.license_id") if as_written else licence_of()
        attrs = [F.col("info.age"), F.col("info.first_name"), F.col("info.last_name"), licence]
    elif entity is DEVICES:
        key = F.col("info.device_id")
        attrs = [F.col("info.platform"), F.col("info.version")]
    else:
        raise ValueError(f"unknown entity {entity.name}")
    return [F.col("snapshot_date").alias("day"), key.alias(entity.key), *[a.alias(n) for a, n in zip(attrs, entity.tracked)]]


def snapshot_rows(raw: DataFrame, entity: Entity, as_written: bool = False) -> DataFrame:
    """Dump rows as ``(day, key, *tracked, _row)``; ``_row`` is the whole raw row.

    Drivers read the licence under either spelling (only ``license_id`` as
    written).  Device rows without a key are dropped except as written.
    """
    whole = F.struct(*[F.col(c) for c in raw.columns])
    rows = raw.select(*_tracked_values(entity, as_written), whole.alias("_row"))
    if entity is DEVICES and not as_written:
        rows = rows.where(F.col(entity.key).isNotNull())
    return rows


def _variants(rows: DataFrame, entity: Entity) -> DataFrame:
    """The different rows of each (day, key): each once, with its copies ``_n`` and how many there are, ``_variants``.

    Copies are counted by hashing before the shuffle, so a key landed in many copies reaches it as
    one row per task.  Only the raw rows are shuffled, and the tracked values are read from them again.  What is
    left is dealt out by key alone, as later windows and joins on the key need it.
    """
    copies = rows.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).select("_row.*", "_row", "_n")
    of_day = Window.partitionBy(entity.key, "day")
    dealt = copies.select(*_tracked_values(entity), "_row", "_n").repartition(entity.key)
    return dealt.withColumn("_variants", F.count(F.lit(1)).over(of_day))


def consistent_day_rows(rows: DataFrame, entity: Entity) -> DataFrame:
    """One row per (day, key): exact repeats count once; keys whose rows differ that day are dropped."""
    return _variants(rows, entity).where(F.col("_variants") == 1).select("day", entity.key, *entity.tracked)


def key_conflicts(rows: DataFrame, entity: Entity) -> DataFrame:
    """Keys occurring more than once in one day's dump, with their row and variant counts."""
    return (
        rows.where(F.col(entity.key).isNotNull())
        .groupBy("day", entity.key)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_row").alias("variants"))
        .where(F.col("rows") >= 2)
        .select(
            F.lit(entity.name).alias("entity"),
            F.col("day").alias("snapshot_date"),
            F.col(entity.key).alias("key"),
            "rows",
            "variants",
        )
    )


def conflicting_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """The raw dump rows of keys whose rows differ within one day, as landed.

    These are the rows the default histories set aside.
    """
    rows = snapshot_rows(raw, entity).where(F.col(entity.key).isNotNull())
    differing = _variants(rows, entity).where(F.col("_variants") > 1)
    landed = differing.select("_row", F.explode(F.sequence(F.lit(1).cast("long"), "_n")))
    return landed.select("_row.*")


def differs(left: str, right: str, columns: tuple[str, ...], null_safe: bool = True) -> Column:
    """OR of per-column inequality between two aliased sides.

    Null-safe by default; ``null_safe=False`` gives SQL three-valued logic.
    """
    terms = []
    for c in columns:
        a, b = F.col(f"{left}.{c}"), F.col(f"{right}.{c}")
        terms.append(~a.eqNullSafe(b) if null_safe else a != b)
    return reduce(lambda x, y: x | y, terms)


def version_starts(day_rows: DataFrame, entity: Entity) -> DataFrame:
    """Rows that open a version, with the start of the key's next version.

    ``day_rows`` is one consistent row per (day, key).  Output:
    ``(key, valid_from, next_from, *tracked)``.
    """
    by_key = Window.partitionBy(entity.key).orderBy("day")
    current = F.struct(*entity.tracked)
    previous = F.lag(current).over(by_key)
    changed = reduce(
        lambda x, y: x | y,
        [~F.col(c).eqNullSafe(previous.getField(c)) for c in entity.tracked],
    )
    starts = day_rows.withColumn("_opens", previous.isNull() | changed).where("_opens")
    next_from = F.lead("day").over(Window.partitionBy(entity.key).orderBy("day"))
    return starts.select(
        entity.key,
        F.col("day").alias("valid_from"),
        next_from.alias("next_from"),
        *entity.tracked,
    )


def rebuild_history(day_rows: DataFrame, entity: Entity, day: str | dt.date) -> DataFrame:
    """History as of ``day`` from all consistent dump rows up to that day."""
    d = as_date(day)
    starts = version_starts(day_rows.where(F.col("day") <= F.lit(d)), entity)
    valid_to = F.coalesce(F.date_sub("next_from", 1), open_end())
    return starts.select(
        "valid_from", valid_to.alias("valid_to"), entity.key, *entity.tracked
    )


def rebuild_history_as_of(
    day_rows: DataFrame, entity: Entity, dump_days: list[dt.date], day: str | dt.date
) -> DataFrame:
    """Every daily history partition up to ``day``, tagged ``as_of``.

    ``dump_days`` are the days that have a dump (one per calendar day at
    most, so a short list); each version is repeated into every partition from
    its start on, closed only once the partition can see its successor.
    """
    d = as_date(day)
    days = sorted(x for x in dump_days if x <= d)
    starts = version_starts(day_rows.where(F.col("day") <= F.lit(d)), entity)
    day_array = F.array(*[F.lit(x) for x in days]) if days else F.array().cast("array<date>")
    tagged = starts.select(
        F.explode(F.filter(day_array, lambda x: x >= F.col("valid_from"))).alias("as_of"),
        "*",
    )
    closed = F.col("next_from").isNotNull() & (F.col("next_from") <= F.col("as_of"))
    valid_to = F.when(closed, F.date_sub("next_from", 1)).otherwise(open_end())
    return tagged.select(
        "as_of", "valid_from", valid_to.alias("valid_to"), entity.key, *entity.tracked
    )


def _versions(df: DataFrame, entity: Entity) -> DataFrame:
    return df.select(*[F.col(c).cast(entity.schema[c].dataType) for c in entity.columns])


def empty_history(spark, entity: Entity) -> DataFrame:
    """A typed history without rows, the start of a new warehouse."""
    return spark.createDataFrame([], entity.schema)


def apply_snapshot(history: DataFrame, day_rows: DataFrame, entity: Entity, day: str | dt.date) -> DataFrame:
    """Advance ``history`` by one day's consistent dump rows (``key, *tracked``).

    Open versions join the dump on the key (full outer).  A changed version is
    closed at ``day - 1`` and the new values open at ``day``; an unseen key
    opens; a key absent from the dump stays open.  Closed versions bypass the
    join.
    """
    d = as_date(day)
    k = entity.key
    is_open = F.col("valid_to") == open_end()
    closed = history.where(~is_open)
    opened = history.where(is_open)
    today = day_rows.select(k, *entity.tracked, F.lit(True).alias("_seen"))
    j = opened.alias("h").join(today.alias("n"), k, "full_outer")
    has_h = F.col("h.valid_from").isNotNull()
    has_n = F.col("n._seen").isNotNull()
    changed = has_h & has_n & differs("h", "n", entity.tracked)

    def version(vf: Column, vt: Column, side: str) -> Column:
        return F.struct(
            vf.alias("valid_from"),
            vt.alias("valid_to"),
            *[F.col(f"{side}.{c}").alias(c) for c in entity.tracked],
        )

    closed_to = F.when(changed, F.lit(d - dt.timedelta(days=1))).otherwise(F.col("h.valid_to"))
    kept = F.when(has_h, version(F.col("h.valid_from"), closed_to, "h"))
    new = F.when((~has_h) | changed, version(F.lit(d), open_end(), "n"))
    rows = j.select(k, F.explode(F.filter(F.array(kept, new), lambda v: v.isNotNull())).alias("v"))
    advanced = rows.select(
        "v.valid_from", "v.valid_to", k, *[F.col(f"v.{c}").alias(c) for c in entity.tracked]
    )
    return _versions(closed, entity).unionByName(_versions(advanced, entity))


def apply_snapshot_as_written(
    history: DataFrame, dump: DataFrame, entity: Entity, day: str | dt.date
) -> DataFrame:
    """One day of the legacy merge, defects included.

    Every version is paired with every dump row of its key (left join); the
    change test is SQL three-valued; a dump row opens a version unless its key
    has a pair whose test is false.
    """
    d = as_date(day)
    k = entity.key
    today = dump.select(k, *entity.tracked)
    j = history.alias("h").join(today.alias("n"), k, "left")
    changed = differs("h", "n", entity.tracked, null_safe=False)
    closes = changed & (F.col("h.valid_to") == open_end())
    paired = j.select(
        F.col("h.valid_from").alias("valid_from"),
        F.when(closes, F.lit(d - dt.timedelta(days=1))).otherwise(F.col("h.valid_to")).alias("valid_to"),
        k,
        *[F.col(f"h.{c}").alias(c) for c in entity.tracked],
    )
    unchanged_keys = j.where(~changed).select(k)
    new = today.join(unchanged_keys, k, "left_anti").select(
        F.lit(d).alias("valid_from"), open_end().alias("valid_to"), k, *entity.tracked
    )
    return _versions(paired, entity).unionByName(_versions(new, entity))


def replay_as_written(rows: DataFrame, entity: Entity) -> DataFrame:
    """What :func:`apply_snapshot_as_written` leaves after every dump in ``rows``, in one pass.

    Keys never affect each other, so the days of each key are folded in order
    where its rows meet.  Equal dump rows and equal versions are held once with
    their count ``n`` and repeated only at the end.  Rows without a key match
    nothing: each stays an open version and bypasses the fold.
    """
    k, tracked = entity.key, entity.tracked
    attributes = ",".join(f"{c}:{rows.schema[c].dataType.simpleString()}" for c in tracked)
    none = F.array().cast(f"array<struct<valid_from:date,valid_to:date,{attributes},n:bigint>>")
    zero = F.lit(0).cast("long")

    def version(values: Column, valid_from: Column, valid_to: Column, n: Column) -> Column:
        attrs = [values[c].alias(c) for c in tracked]
        return F.struct(valid_from.alias("valid_from"), valid_to.alias("valid_to"), *attrs, n.alias("n"))

    def changed(old: Column, new: Column) -> Column:
        return reduce(lambda x, y: x | y, [old[c] != new[c] for c in tracked])

    def next_day(versions: Column, dump: Column) -> Column:
        def paired(v: Column) -> Column:
            closes = F.aggregate(
                dump["rows"], zero, lambda total, new: total + F.when(changed(v, new), new["n"]).otherwise(zero)
            )
            closes = F.when(v["valid_to"] == open_end(), closes).otherwise(zero)
            every = F.aggregate(dump["rows"], zero, lambda total, new: total + new["n"])
            both = F.array(
                version(v, v["valid_from"], F.date_sub(dump["day"], 1), v["n"] * closes),
                version(v, v["valid_from"], v["valid_to"], v["n"] * (every - closes)),
            )
            return F.filter(both, lambda x: x["n"] > 0)

        unchanged = F.exists(
            versions, lambda v: F.exists(dump["rows"], lambda new: F.coalesce(~changed(v, new), F.lit(False)))
        )
        new = F.transform(dump["rows"], lambda x: version(x, dump["day"], open_end(), x["n"]))
        return F.concat(F.flatten(F.transform(versions, paired)), F.when(unchanged, none).otherwise(new))

    by_key = (
        rows.where(F.col(k).isNotNull())
        .groupBy("day", k, *tracked)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(k)
        .agg(F.collect_list(F.struct("day", *tracked, "n")).alias("_rows"))
    )
    days = F.array_sort(F.array_distinct(F.transform("_rows", lambda x: x["day"])))
    dumps = F.transform(
        days, lambda day: F.struct(day.alias("day"), F.filter("_rows", lambda x: x["day"] == day).alias("rows"))
    )
    versions = by_key.select(k, F.inline(F.aggregate(dumps, none, next_day)))
    copies = versions.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    keyless = rows.where(F.col(k).isNull()).select(
        F.col("day").alias("valid_from"), open_end().alias("valid_to"), k, *tracked
    )
    return _versions(copies, entity).unionByName(_versions(keyless, entity))


def sort_history(history: DataFrame, entity: Entity) -> DataFrame:
    """Open versions last: ``(valid_to, valid_from, key)`` within each output file."""
    return history.sortWithinPartitions("valid_to", "valid_from", entity.key)

