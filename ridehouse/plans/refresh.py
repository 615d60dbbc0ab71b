"""The daily refresh: stage, historise, merge facts and build marts for one run date.

Storage is date-partitioned Parquet under a warehouse root::

    <root>/<layer>/<table>/run_date=yyyy-MM-dd/_version-<number>-<id>/part-*.parquet

Each run gives the partitions of its own date a new version and never touches
another date.  A version is in force only when it is complete, so a run that ends early
leaves the old partition readable, and no job overwrites what another one is reading.
Versions that a later one has replaced stay until the operator of the warehouse removes them;
``storage.superseded_versions`` lists them.  Marts and publications are built from the written
partitions, not recomputed.

Order facts are stored by load.  A partition of ``fct_orders_loads`` holds what one load says about
its orders, and the facts of a day are the maxima over all loads up to it.  So a day writes as much
as it has landed, and after a rerun of an old day the facts of all later days are right at once.  Every
``BASE_EVERY`` loads a partition of ``fct_orders_act`` holds all facts so far, and readers
merge only the loads after it.

A run after a gap catches up: histories and facts continue from the latest
earlier partition and apply every dump and load in between.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridehouse.functions.time import as_date
from ridehouse.operators import history, marts, orders, quality, sequences, staging
from ridehouse.operators.history import DEVICES, DRIVERS, USERS, Entity
from ridehouse.sources import schemas, storage, tables

PARTITION = "run_date"
#: Loads after which all facts so far are stored once.
BASE_EVERY = 30
#: Codec of stored tables: their ids are long texts, which it packs much tighter than Spark's default.
COMPRESSION = "zstd"

# Warehouse tables: logical name -> (folder under the root, schema).
LAYOUT: dict[str, tuple[str, StructType]] = {
    "ods_users": ("ods/users", schemas.STAGED_USERS),
    "ods_drivers": ("ods/drivers", schemas.STAGED_DRIVERS),
    "ods_devices": ("ods/devices", schemas.STAGED_DEVICES),
    "ods_currencies": ("ods/currencies", schemas.STAGED_CURRENCIES),
    "ods_events": ("ods/events", schemas.STAGED_EVENTS),
    "dds_users": ("dds/users_hist", schemas.USER_HISTORY),
    "dds_drivers": ("dds/drivers_hist", schemas.DRIVER_HISTORY),
    "dds_devices": ("dds/devices_hist", schemas.DEVICE_HISTORY),
    "dds_orders": ("dds/fct_orders_act", schemas.ORDER_FACTS),
    "dds_order_steps": ("dds/order_steps", None),
    "dds_order_loads": ("dds/fct_orders_loads", schemas.ORDER_FACTS),
    "cdm_dm_order": ("cdm/dm_order", None),
    "cdm_dm_users": ("cdm/dm_user", schemas.USER_MART),
    "cdm_region_users": ("cdm/region_users", schemas.REGION_USERS),
    "quarantine_user_conflicts": ("quarantine/user_conflicts", schemas.USER_SNAPSHOTS),
    "quarantine_driver_conflicts": ("quarantine/driver_conflicts", schemas.DRIVER_SNAPSHOTS),
    "quarantine_device_conflicts": ("quarantine/device_conflicts", schemas.DEVICE_SNAPSHOTS),
    "quarantine_events": ("quarantine/invalid_events", None),
    **{
        f"quarantine_{feed}_lines": (f"quarantine/broken_lines/{feed}", schemas.BROKEN_LINES)
        for feed in ("users", "drivers", "devices", "currencies", "events")
    },
}

HISTORY_TABLE = {"user": "dds_users", "driver": "dds_drivers", "device": "dds_devices"}
SNAPSHOT_TABLE = {"user": "user_snapshots", "driver": "driver_snapshots", "device": "device_snapshots"}

# Tables published to the relational database each day, in publishing order.
PUBLISHED = (
    "ods_users",
    "ods_drivers",
    "ods_events",
    "dds_users",
    "dds_drivers",
    "dds_orders",
    "cdm_dm_order",
    "cdm_dm_users",
)


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Jobs that cut lineage or keep scratch tables need it.  When it is unset
    and Spark runs in local mode (one machine, so a local folder is shared),
    a new local folder is taken; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridehouse-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the session's checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def fold_days(
    start: DataFrame,
    days: list[dt.date],
    step: Callable[[DataFrame, dt.date], DataFrame],
    purpose: str,
    materialize_last: bool = True,
) -> DataFrame:
    """Apply ``step`` day by day, cutting the lineage after each day.

    Each day's result is written to a new scratch table and read back; the
    previous day's table, made by this call, is removed once the next one is
    written, so a long replay keeps one table on disk.  With
    ``materialize_last`` false the last day stays a lazy plan (for a caller
    that writes it anyway).
    """
    spark = start.sparkSession
    current, previous_path = start, None
    for i, day in enumerate(days):
        result = step(current, day)
        if i == len(days) - 1 and not materialize_last:
            return result
        path = scratch_root(spark, purpose)
        result.write.parquet(path)
        current = spark.read.schema(result.schema).parquet(path)
        if previous_path is not None:
            storage.remove_scratch_folder(spark, previous_path)
        previous_path = path
    return current


def partition_path(root: str, table: str, day: str | dt.date) -> str:
    """Folder of one date partition of a warehouse table."""
    return f"{root.rstrip('/')}/{LAYOUT[table][0]}/{PARTITION}={as_date(day).isoformat()}"


def table_path(root: str, table: str) -> str:
    """Folder of a warehouse table."""
    return f"{root.rstrip('/')}/{LAYOUT[table][0]}"


def published_name(table: str, day: str | dt.date) -> str:
    """``<table>_partition_yyyy_MM_dd``."""
    return f"{table}_partition_{as_date(day).isoformat().replace('-', '_')}"


def write_partition(df: DataFrame, root: str, table: str, day: str | dt.date, files: int | None = None) -> str:
    """Replace one date partition once ``df`` is written in full; an empty result leaves an empty partition."""
    path = storage.next_version(df.sparkSession, partition_path(root, table, day))
    out = df.repartition(files) if files else df
    out.write.parquet(path, compression=COMPRESSION)
    return path


def valid_path(spark: SparkSession, root: str, table: str, day: str | dt.date) -> str:
    """The folder that holds the valid files of one date partition."""
    return storage.valid_version(spark, partition_path(root, table, day))


def read_partition(spark: SparkSession, root: str, table: str, day: str | dt.date) -> DataFrame:
    """One stored date partition, read with the table's schema.

    Order facts of a day without a partition of their own are merged from the loads up to it.
    """
    if table == "dds_orders" and not storage.is_committed(spark, partition_path(root, table, day)):
        return merged_facts(spark, root, day)
    schema = LAYOUT[table][1]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(valid_path(spark, root, table, day))


def write_partitions(tagged: DataFrame, root: str, table: str, days: list[dt.date]) -> None:
    """Replace the partitions of all ``days`` by the rows of ``tagged`` with that ``run_date``, in one job.

    Days without rows get an empty partition.  A day's rows are rebalanced, so adaptive execution
    gives a large one to several tasks.
    """
    spark = tagged.sparkSession
    written = f"{table_path(root, table)}/_written-{uuid.uuid4().hex}"
    tagged.write.partitionBy(PARTITION).parquet(written, compression=COMPRESSION)
    for x in days:
        part = f"{written}/{PARTITION}={x.isoformat()}"
        if storage.exists(spark, part):
            storage.adopt_version(spark, part, partition_path(root, table, x))
        else:
            write_partition(tagged.drop(PARTITION).limit(0), root, table, x)
    storage.remove_scratch_folder(spark, written)


def stored_days(spark: SparkSession, root: str, table: str) -> list[dt.date]:
    """Dates with a committed partition (a short list: one per day)."""
    values = storage.committed_partitions(spark, table_path(root, table), PARTITION)
    return sorted(dt.date.fromisoformat(v) for v in values)


def latest_before(spark: SparkSession, root: str, table: str, day: str | dt.date) -> dt.date | None:
    """The latest committed partition date before ``day``, or None."""
    d = as_date(day)
    earlier = [x for x in stored_days(spark, root, table) if x < d]
    return earlier[-1] if earlier else None


@dataclass
class RefreshResult:
    root: str
    day: dt.date
    written: dict[str, str] = field(default_factory=dict)


def _dump_days_between(raw: DataFrame, after: dt.date | None, until: dt.date) -> list[dt.date]:
    cond = F.col("snapshot_date") <= F.lit(until)
    if after is not None:
        cond = cond & (F.col("snapshot_date") > F.lit(after))
    return sorted(r[0] for r in raw.where(cond).select("snapshot_date").distinct().collect())


def advance_history(
    spark: SparkSession, raw_folder: str, root: str, entity: Entity, day: str | dt.date, missed: tuple = ()
) -> DataFrame:
    """History of ``day``: the latest earlier partition advanced by every dump since.

    Dumps of the days in ``missed`` are left out.  Without any earlier partition the history is rebuilt from all dumps up to
    ``day`` in one pass.  Intermediate days are written to scratch tables.
    """
    d = as_date(day)
    table = HISTORY_TABLE[entity.name]
    raw = tables.read_raw(spark, raw_folder, SNAPSHOT_TABLE[entity.name])
    if missed:
        raw = raw.where(~F.col("snapshot_date").isin([as_date(x) for x in missed]))
    rows = history.consistent_day_rows(history.snapshot_rows(raw, entity), entity)
    previous = latest_before(spark, root, table, d)
    if previous is None:
        return history.rebuild_history(rows, entity, d)
    pending = _dump_days_between(raw, previous, d)

    def step(current: DataFrame, x: dt.date) -> DataFrame:
        return history.apply_snapshot(current, rows.where(F.col("day") == F.lit(x)), entity, x)

    start = read_partition(spark, root, table, previous)
    return fold_days(start, pending, step, f"{entity.name}-history", materialize_last=False)


def merged_facts(spark: SparkSession, root: str, day: str | dt.date) -> DataFrame:
    """Facts of ``day``, merged from the latest earlier base and the loads since, that of ``day`` included."""
    d = as_date(day)
    base = latest_before(spark, root, "dds_orders", d)
    loads = [x for x in stored_days(spark, root, "dds_order_loads") if x <= d and (base is None or x > base)]
    if d not in loads:
        raise RuntimeError(f"the load of {d} is not stored under {root}; refresh that day first")
    paths = [valid_path(spark, root, "dds_order_loads", x) for x in loads]
    paths += [valid_path(spark, root, "dds_orders", base)] if base else []
    return orders.merge_facts(spark.read.schema(schemas.ORDER_FACTS).parquet(*paths))


def store_loads(
    spark: SparkSession, raw_folder: str, root: str, days: list[dt.date], base_every: int = BASE_EVERY
) -> None:
    """Store the facts of the loads of ``days``, each on its own, in one pass over the raw events.

    Loads that were missed before are stored too.  Bases that cover one of ``days`` are built again,
    as a load may have lost events; a new one follows after ``base_every`` loads.
    """
    first, last = min(days), max(days)
    bases = stored_days(spark, root, "dds_orders")
    covering = [x for x in bases if x >= first]
    before = latest_before(spark, root, "dds_orders", first)
    until = max([last, *covering])
    raw = tables.order_events(spark, raw_folder).where(F.col("load_date") <= F.lit(until))
    if before:
        raw = raw.where(F.col("load_date") > F.lit(before))
    known = set(stored_days(spark, root, "dds_order_loads"))
    landed = {r[0] for r in raw.select("load_date").distinct().collect()}
    todo = sorted({*days, *covering} - known | set(days) | (landed - known))
    events = staging.flatten_events(raw.where(F.col("load_date").isin(todo)), keep=("load_date",))
    facts = orders.facts_by_load(events).withColumnRenamed("load_date", PARTITION)
    if len(todo) == 1:  # nothing to sort out by day
        write_partition(facts.drop(PARTITION), root, "dds_order_loads", todo[0])
    else:
        write_partitions(facts.hint("rebalance", PARTITION), root, "dds_order_loads", todo)
    for x in covering:
        write_partition(merged_facts(spark, root, x), root, "dds_orders", x)
    newest = max([x for x in (before, *covering) if x and x <= last], default=None)
    since = [x for x in stored_days(spark, root, "dds_order_loads") if x <= last and (newest is None or x > newest)]
    if len(since) >= base_every:
        write_partition(merged_facts(spark, root, last), root, "dds_orders", last)


def advance_facts(spark: SparkSession, raw_folder: str, root: str, day: str | dt.date) -> DataFrame:
    """Cumulative facts of ``day``: the latest earlier facts upserted with every load since."""
    d = as_date(day)
    raw = tables.order_events(spark, raw_folder)
    previous = latest_before(spark, root, "dds_orders", d)
    if previous is None:
        return orders.order_facts(staging.events_up_to(raw, d))
    loads = raw.where((F.col("load_date") > F.lit(previous)) & (F.col("load_date") <= F.lit(d)))
    new = orders.order_facts(staging.flatten_events(loads))
    return orders.merge_facts(read_partition(spark, root, "dds_orders", previous), new)


def daily_refresh_to(
    spark: SparkSession,
    raw_folder: str,
    root: str,
    day: str | dt.date,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
    files: int | None = None,
    concurrent_writes: int = 8,
) -> RefreshResult:
    """Build and write every layer of ``day`` under ``root``; publish when a JDBC URL is given."""
    (result,) = refresh_days(spark, raw_folder, root, [as_date(day)], files, concurrent_writes)
    if jdbc_url:
        publish_to_database(spark, root, day, jdbc_url, jdbc_properties or {})
    return result


def refresh_days(
    spark: SparkSession,
    raw_folder: str,
    root: str,
    days: list[dt.date],
    files: int | None = None,
    concurrent_writes: int = 8,
) -> list[RefreshResult]:
    """Build and write every layer of each of ``days`` under ``root``, as refreshing them one after the other does.

    The loads of all days are stored in one pass, and so are histories that begin with these days.  The
    order mart of a day follows its facts and driver history, its user mart follows the order mart
    and the user history.  Nothing waits for staging, quarantines and the device history, and no mart for that of
    another day, so they are written side by side; up to ``concurrent_writes`` tables are written at a time.
    """
    require_checkpoint_dir(spark)
    days = sorted(set(days))
    results = {d: RefreshResult(root, d) for d in days}

    def put(table: str, d: dt.date, build: Callable[[dt.date], DataFrame]) -> None:
        results[d].written[table] = write_partition(build(d), root, table, d, files)

    def events() -> DataFrame:
        return tables.order_events(spark, raw_folder)

    def conflicts(entity: Entity, d: dt.date) -> DataFrame:
        raw = tables.read_raw(spark, raw_folder, SNAPSHOT_TABLE[entity.name])
        return history.conflicting_rows(raw.where(F.col("snapshot_date") == F.lit(d)), entity)

    def entity_history(entity: Entity) -> None:
        table = HISTORY_TABLE[entity.name]
        if len(days) > 1 and not files and latest_before(spark, root, table, days[0]) is None:
            write_history_partitions(spark, raw_folder, root, entity, days)
            for d in days:
                results[d].written[table] = valid_path(spark, root, table, d)
            return
        for d in days:
            put(table, d, lambda x: history.sort_history(advance_history(spark, raw_folder, root, entity, x), entity))

    def facts() -> None:
        store_loads(spark, raw_folder, root, days)
        for d in days:
            results[d].written["dds_order_loads"] = valid_path(spark, root, "dds_order_loads", d)

    def build_marts(d: dt.date) -> None:
        put("cdm_dm_order", d, order_mart)
        put("cdm_dm_users", d, user_mart)

    def order_mart(d: dt.date) -> DataFrame:
        facts = read_partition(spark, root, "dds_orders", d)
        return marts.order_mart(facts, read_partition(spark, root, "dds_drivers", d))

    def user_mart(d: dt.date) -> DataFrame:
        users = read_partition(spark, root, "dds_users", d)
        return marts.user_mart(users, read_partition(spark, root, "cdm_dm_order", d), d)

    others: dict[str, Callable[[dt.date], DataFrame]] = {
        "ods_users": lambda d: staging.stage_users(tables.user_snapshots(spark, raw_folder), d),
        "ods_drivers": lambda d: staging.stage_drivers(tables.driver_snapshots(spark, raw_folder), d),
        "ods_devices": lambda d: staging.stage_devices(tables.device_snapshots(spark, raw_folder), d),
        "ods_currencies": lambda d: staging.stage_currencies(tables.rate_dumps(spark, raw_folder), d),
        "ods_events": lambda d: staging.stage_events(events(), d),
        "quarantine_events": lambda d: quality.invalid_events(events().where(F.col("load_date") == F.lit(d))),
        "quarantine_user_conflicts": partial(conflicts, USERS),
        "quarantine_driver_conflicts": partial(conflicts, DRIVERS),
        "quarantine_device_conflicts": partial(conflicts, DEVICES),
    }
    for_marts = [facts, partial(entity_history, USERS), partial(entity_history, DRIVERS)]
    latest_first = [partial(build_marts, d) for d in reversed(days)]  # the later the day, the larger its marts
    staged = [partial(put, table, d, build) for table, build in others.items() for d in days]
    run_concurrently(for_marts, concurrent_writes)
    run_concurrently([*latest_first, partial(entity_history, DEVICES), *staged], concurrent_writes)
    return [results[d] for d in days]


def run_concurrently(tasks: list[Callable[[], None]], workers: int) -> None:
    """Run independent job submissions on a few threads; the first failure is raised."""
    if workers <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


def published_rows(spark: SparkSession, root: str, table: str, day: str | dt.date) -> DataFrame:
    """The stored rows of a published table.

    The facts of a day may be stored by load only; its order mart holds them merged, one row per order.
    """
    if table == "dds_orders" and not storage.is_committed(spark, partition_path(root, table, day)):
        return read_partition(spark, root, "cdm_dm_order", day).select(*orders.FACT_COLUMNS)
    return read_partition(spark, root, table, day)


def publish_to_database(
    spark: SparkSession, root: str, day: str | dt.date, url: str, properties: dict
) -> list[str]:
    """Write the day's eight tables to a database as ``<table>_partition_yyyy_MM_dd``.

    Reads the written partitions, so the database gets exactly the stored
    rows; each table is replaced if it exists.  Connection settings come from
    the caller.
    """
    names = []
    for table in PUBLISHED:
        name = published_name(table, day)
        published_rows(spark, root, table, day).write.jdbc(url, name, mode="overwrite", properties=properties)
        names.append(name)
    return names


def publish_to_folder(spark: SparkSession, root: str, day: str | dt.date, target: str) -> list[str]:
    """Write the day's eight tables as Parquet folders ``<target>/<table>_partition_yyyy_MM_dd``.

    Like ``publish_to_database``, for readers that need no server.
    """
    names = []
    for table in PUBLISHED:
        name = published_name(table, day)
        rows = published_rows(spark, root, table, day)
        rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}", compression=COMPRESSION)
        names.append(name)
    return names


def rebuild_history_partitions(
    spark: SparkSession, raw_folder: str, root: str, entity: Entity, day: str | dt.date
) -> list[dt.date]:
    """Rewrite every daily history partition up to ``day`` from all dumps, in one job.

    Used after an old day was rerun: later partitions were built on the old
    answer.  The partitions of all dump days and of all stored days are replaced,
    also those that end up empty; no partition depends on dumps later than its
    own day.
    """
    d = as_date(day)
    raw = tables.read_raw(spark, raw_folder, SNAPSHOT_TABLE[entity.name])
    stored = [x for x in stored_days(spark, root, HISTORY_TABLE[entity.name]) if x <= d]
    days = sorted({*_dump_days_between(raw, None, d), *stored})
    write_history_partitions(spark, raw_folder, root, entity, days)
    return days


def write_history_partitions(
    spark: SparkSession, raw_folder: str, root: str, entity: Entity, days: list[dt.date]
) -> None:
    """Replace the history partitions of ``days`` from all dumps, in one job."""
    if not days:
        return
    last = max(days)
    raw = tables.read_raw(spark, raw_folder, SNAPSHOT_TABLE[entity.name]).where(F.col("snapshot_date") <= F.lit(last))
    rows = history.consistent_day_rows(history.snapshot_rows(raw, entity), entity)
    tagged = history.rebuild_history_as_of(rows, entity, days, last).withColumnRenamed("as_of", PARTITION)
    ordered = tagged.hint("rebalance", PARTITION).sortWithinPartitions(PARTITION, "valid_to", "valid_from", entity.key)
    write_partitions(ordered, root, HISTORY_TABLE[entity.name], days)


def read_history_partitions(spark: SparkSession, root: str, entity: Entity, day: str | dt.date) -> DataFrame:
    """Every stored history partition up to ``day``, tagged ``as_of``."""
    table = HISTORY_TABLE[entity.name]
    days = [x for x in stored_days(spark, root, table) if x <= as_date(day)]
    parts = [read_partition(spark, root, table, x).select(F.lit(x).alias("as_of"), "*") for x in days]
    if not parts:
        return history.empty_history(spark, entity).select(F.lit(None).cast("date").alias("as_of"), "*")
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def rewrite_partition(
    spark: SparkSession, root: str, table: str, day: str | dt.date, change: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace one stored partition by ``change`` of its rows.

    A partition that was never finished is refused: its day must be refreshed first.
    """
    path = partition_path(root, table, day)
    if not storage.is_committed(spark, path):
        raise RuntimeError(f"{path} was never finished; refresh its day first")
    write_partition(change(read_partition(spark, root, table, day)), root, table, day)
    return read_partition(spark, root, table, day)


def in_files(rows: DataFrame, files: int) -> DataFrame:
    """``rows`` in ``files`` partitions.

    A single file is written by one task in any case, so that task reads the stored columns itself, which are
    smaller than shuffled rows.
    """
    return rows.coalesce(1) if files == 1 else rows.repartition(files)


def compact_partition(spark: SparkSession, root: str, table: str, day: str | dt.date, files: int = 1) -> DataFrame:
    """Rewrite one stored partition as ``files`` files without changing its rows."""
    return rewrite_partition(spark, root, table, day, lambda rows: in_files(rows, files))


# -- jobs over a folder of raw inputs ----------------------------------------

FIRST_LOAD = dt.date(2024, 12, 16)
LAST_LOAD = dt.date(2024, 12, 25)


def daily_refresh(spark: SparkSession, folder: str, day=dt.date(2024, 12, 22)) -> DataFrame:
    """Refresh ``day`` alone into a new warehouse; returns the user mart read back."""
    root = scratch_root(spark, "warehouse")
    daily_refresh_to(spark, folder, root, day)
    return read_partition(spark, root, "cdm_dm_users", day)


def rerun_day(
    spark: SparkSession, folder: str, day=dt.date(2024, 12, 22), first=FIRST_LOAD, last=LAST_LOAD
) -> DataFrame:
    """Refresh every day from ``first`` to ``last``, then ``day`` again; returns its user mart."""
    root = scratch_root(spark, "warehouse")
    x = as_date(first)
    while x <= as_date(last):
        daily_refresh_to(spark, folder, root, x)
        x += dt.timedelta(days=1)
    daily_refresh_to(spark, folder, root, day)
    return read_partition(spark, root, "cdm_dm_users", day)


def _rebuild(spark: SparkSession, folder: str, entity: Entity, day) -> DataFrame:
    root = scratch_root(spark, "warehouse")
    rebuild_history_partitions(spark, folder, root, entity, day)
    return read_history_partitions(spark, root, entity, day)


def user_history_rebuild(spark: SparkSession, folder: str, day=dt.date(2024, 12, 22)) -> DataFrame:
    """Rewrite every daily user history partition up to ``day``; returns them read back."""
    return _rebuild(spark, folder, USERS, day)


def driver_history_rebuild(spark: SparkSession, folder: str, day=dt.date(2024, 12, 22)) -> DataFrame:
    """Rewrite every daily driver history partition up to ``day``; returns them read back."""
    return _rebuild(spark, folder, DRIVERS, day)


def device_history_rebuild(spark: SparkSession, folder: str, day=dt.date(2024, 12, 22)) -> DataFrame:
    """Rewrite every daily device history partition up to ``day``; returns them read back."""
    return _rebuild(spark, folder, DEVICES, day)


def _history_after_missed_day(spark: SparkSession, folder: str, entity: Entity, day, missed) -> DataFrame:
    """Store the history of the day before ``missed``, go on from it to ``day``, read that back."""
    root, table = scratch_root(spark, "warehouse"), HISTORY_TABLE[entity.name]
    last_good = min(as_date(missed), as_date(day)) - dt.timedelta(days=1)
    for x in (last_good, day):
        write_partition(advance_history(spark, folder, root, entity, x, (missed,)), root, table, x)
    return read_partition(spark, root, table, day)


def user_history_skip_day(
    spark: SparkSession, folder: str, day=dt.date(2024, 12, 22), missed=dt.date(2024, 12, 19)
) -> DataFrame:
    """User history of ``day`` when the dump of ``missed`` was never applied."""
    return _history_after_missed_day(spark, folder, USERS, day, missed)


def device_history_skip_day(
    spark: SparkSession, folder: str, day=dt.date(2024, 12, 22), missed=dt.date(2024, 12, 19)
) -> DataFrame:
    """Device history of ``day`` when the dump of ``missed`` was never applied."""
    return _history_after_missed_day(spark, folder, DEVICES, day, missed)


def order_facts_merge(spark: SparkSession, folder: str, day=dt.date(2024, 12, 22)) -> DataFrame:
    """Store the facts of ``day - 1``, upsert the load of ``day`` into a new partition, read it back."""
    d = as_date(day)
    root = scratch_root(spark, "warehouse")
    previous = d - dt.timedelta(days=1)
    write_partition(orders.order_facts(staging.events_up_to(tables.order_events(spark, folder), previous)),
                    root, "dds_orders", previous)
    write_partition(advance_facts(spark, folder, root, d), root, "dds_orders", d)
    return read_partition(spark, root, "dds_orders", d)


def compact_partitions(spark: SparkSession, folder: str, day=dt.date(2024, 12, 22), files: int = 1) -> DataFrame:
    """Write the facts partition of ``day`` in many files, then compact it to ``files``."""
    root = scratch_root(spark, "warehouse")
    facts = orders.order_facts(staging.events_up_to(tables.order_events(spark, folder), day))
    write_partition(facts, root, "dds_orders", day, files=8)
    return compact_partition(spark, root, "dds_orders", day, files)


def order_step_transitions(
    spark: SparkSession, folder: str, day=dt.date(2024, 12, 22), root: str | None = None
) -> DataFrame:
    """Store each order's steps up to ``day`` by time, and count how often one step follows another."""
    root = root or scratch_root(spark, "warehouse")
    events = staging.events_up_to(tables.order_events(spark, folder), day)
    write_partition(sequences.step_sequences(events), root, "dds_order_steps", day)
    return sequences.step_transitions(read_partition(spark, root, "dds_order_steps", day))
