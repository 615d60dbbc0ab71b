"""Reading the raw inputs.

Every raw table lives as Parquet under one folder, ``<folder>/<name>.parquet``
(a file or a directory of part files).  Readers apply the declared schema, so
nested fields that a job does not touch are pruned at the scan and filters on
the load or snapshot date are pushed into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridehouse.functions.time import as_date
from ridehouse.sources import schemas

RAW_TABLES = tuple(schemas.RAW_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    """Path of a raw table under its folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    return spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(table_path(folder, name))


#: Column of each raw table that says on which day a row landed.
LANDING_DAY = {
    "order_events": "load_date",
    "user_snapshots": "snapshot_date",
    "driver_snapshots": "snapshot_date",
    "device_snapshots": "snapshot_date",
    "rate_dumps": "dump_date",
}


def _json_texts(spark: SparkSession, path: str, name: str, multiline: bool) -> DataFrame:
    """The texts at ``path`` as ``value``, each with its ``records``: NULL where the JSON is broken."""
    schema = T.ArrayType(schemas.RAW_SCHEMAS[name])  # also reads a single record, as an array of one
    texts = spark.read.text(path, wholetext=multiline).where(F.trim("value") != "")
    return texts.select("value", F.from_json("value", schema).alias("records"))


def read_json_dump(
    spark: SparkSession,
    path: str,
    name: str,
    multiline: bool = False,
    landed: str | dt.date | None = None,
    broken: str | None = None,
) -> DataFrame:
    """A landed JSON dump with its declared schema.

    Each line is a record or an array of records; ``multiline`` takes each file
    whole, for records that run over several lines.  ``landed`` is the day of the
    landing folder; source systems send records without it.  A value that its
    column cannot hold becomes NULL.  Broken lines are left out;
    ``broken_json_lines`` has them.  With ``broken``, each of them is a row that has its text in a
    column of that name and no other value, so that one read gives both.  Lines split across tasks; an array cannot, so
    large landings should prefer one record per line or many files.
    """
    # An outer explode, as Spark would parse each text once more to find those that a plain one skips.
    found = _json_texts(spark, path, name, multiline).select(
        F.when(F.col("records").isNull(), F.col("value")).alias("line"),
        F.posexplode_outer("records").alias("place", "record"),
    )
    if broken is None:
        rows = found.where("place is not null").select("record.*")
    else:
        rows = found.where("place is not null or line is not null").select("record.*", F.col("line").alias(broken))
    return rows if landed is None else rows.withColumn(LANDING_DAY[name], F.lit(as_date(landed)))


def broken_json_lines(spark: SparkSession, path: str, name: str, multiline: bool = False) -> DataFrame:
    """The lines of a JSON dump that hold no readable record, whole, as ``line``."""
    return _json_texts(spark, path, name, multiline).where("records is null").select(F.col("value").alias("line"))


def order_events(spark: SparkSession, folder: str) -> DataFrame:
    """The landed order events, one row per state change."""
    return read_raw(spark, folder, "order_events")


def user_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The daily user dumps."""
    return read_raw(spark, folder, "user_snapshots")


def driver_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The daily driver dumps."""
    return read_raw(spark, folder, "driver_snapshots")


def device_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The daily device dumps."""
    return read_raw(spark, folder, "device_snapshots")


def rate_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The stored XML rate feed documents."""
    return read_raw(spark, folder, "rate_feeds")


def rate_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rate dumps."""
    return read_raw(spark, folder, "rate_dumps")
