"""Declared schemas of the raw inputs and of the warehouse tables.

Raw inputs are read with these schemas instead of inferring them, so a
malformed or partial landing cannot silently change column types, and the
Parquet reader can prune nested fields it does not need.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
RATE = DecimalType(18, 6)

# -- raw inputs ------------------------------------------------------------

CANCEL = _struct(("reason", StringType()), ("is_driver_cancellation", BooleanType()))

ORDER = _struct(
    ("type", StringType()),
    ("id", StringType()),
    ("cost", DoubleType()),
    ("currency", StringType()),
    ("region_id", LongType()),
    ("cancel", CANCEL),
)

EVENT = _struct(
    ("event_type", StringType()),
    ("event_ts", LongType()),
    ("user_id", LongType()),
    ("driver_id", StringType()),
    ("device_id", StringType()),
    ("order", ORDER),
)

ORDER_EVENTS = _struct(
    ("iso_eventtime", StringType()),
    ("event", EVENT),
    ("source", StringType()),
    ("load_date", DateType()),
)

USER_SNAPSHOTS = _struct(
    ("id", LongType()),
    (
        "info",
        _struct(("first_name", StringType()), ("last_name", StringType()), ("age", LongType())),
    ),
    ("iso_eventtime", StringType()),
    ("snapshot_date", DateType()),
)

DRIVER_SNAPSHOTS = _struct(
    ("id", StringType()),
    (
        "info",
        _struct(
            ("first_name", StringType()),
            ("last_name", StringType()),
            ("age", LongType()),
            ("license_id", StringType()),
            ("licence_id", StringType()),
        ),
    ),
    ("iso_eventtime", StringType()),
    ("snapshot_date", DateType()),
)

DEVICE_SNAPSHOTS = _struct(
    ("iso_timestamp", StringType()),
    (
        "info",
        _struct(("platform", StringType()), ("version", LongType()), ("device_id", StringType())),
    ),
    ("snapshot_date", DateType()),
)

RATE_FEEDS = _struct(("rate_date", DateType()), ("xml", StringType()))

RATE_DUMPS = _struct(
    ("iso_timestamp", StringType()),
    ("info", _struct(("currency", StringType()), ("value", DoubleType()))),
    ("dump_date", DateType()),
)

RAW_SCHEMAS = {
    "order_events": ORDER_EVENTS,
    "user_snapshots": USER_SNAPSHOTS,
    "driver_snapshots": DRIVER_SNAPSHOTS,
    "device_snapshots": DEVICE_SNAPSHOTS,
    "rate_feeds": RATE_FEEDS,
    "rate_dumps": RATE_DUMPS,
}

# -- warehouse tables ------------------------------------------------------

STAGED_USERS = _struct(
    ("puid", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("age", LongType()),
    ("msk_dt", DateType()),
)

STAGED_DRIVERS = _struct(
    ("driver_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("age", LongType()),
    ("licence_id", StringType()),
    ("msk_dt", DateType()),
)

STAGED_DEVICES = _struct(
    ("device_id", StringType()),
    ("platform", StringType()),
    ("version", LongType()),
    ("msk_dt", DateType()),
)

STAGED_CURRENCIES = _struct(("currency", StringType()), ("value", RATE), ("msk_dt", DateType()))

STAGED_EVENTS = _struct(
    ("puid", StringType()),
    ("event_type", StringType()),
    ("device_id", StringType()),
    ("driver_id", StringType()),
    ("event_ts", LongType()),
    ("cost", MONEY),
    ("currency", StringType()),
    ("cancel_reason", StringType()),
    ("driver_cancel_flg", BooleanType()),
    ("order_id", StringType()),
    ("region_id", LongType()),
)

USER_HISTORY = _struct(
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("puid", StringType()),
    ("age", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
)

DRIVER_HISTORY = _struct(
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("driver_id", StringType()),
    ("age", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("licence_id", StringType()),
)

DEVICE_HISTORY = _struct(
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("device_id", StringType()),
    ("platform", StringType()),
    ("version", LongType()),
)

ORDER_FACTS = _struct(
    ("order_id", StringType()),
    ("puid", StringType()),
    ("driver_id", StringType()),
    ("device_id", StringType()),
    ("region_id", LongType()),
    ("cost_lcl", MONEY),
    ("currency", StringType()),
    ("cancel_reason", StringType()),
    ("driver_cancel_flg", BooleanType()),
    ("msk_created_dttm", TimestampNTZType()),
    ("msk_assigned_dttm", TimestampNTZType()),
    ("msk_started_dttm", TimestampNTZType()),
    ("msk_delivered_dttm", TimestampNTZType()),
    ("msk_cancelled_dttm", TimestampNTZType()),
    ("delivered_flg", BooleanType()),
    ("started_flg", BooleanType()),
    ("assigned_flg", BooleanType()),
    ("cancelled_flg", BooleanType()),
)

USER_MART = _struct(
    ("puid", StringType()),
    ("initial_first_name", StringType()),
    ("initial_last_name", StringType()),
    ("initial_age", LongType()),
    ("actual_first_name", StringType()),
    ("actual_last_name", StringType()),
    ("actual_age", LongType()),
    ("unique_drivers_cnt", LongType()),
    ("orders_cnt", LongType()),
    ("first_order_id", StringType()),
    ("newbie_flg", BooleanType()),
    ("has_orders_flg", BooleanType()),
    ("gmv_spent_sum", MONEY_SUM),
    ("order_cancelled_cnt", LongType()),
    ("order_delivered_cnt", LongType()),
    ("cancellation_pct", DoubleType()),
)

# Lines of landed files that hold no readable record.
BROKEN_LINES = _struct(("feed", StringType()), ("day", DateType()), ("line", StringType()))

# One day's users of a region: event rows, and the theta sketch of who sent them.
REGION_USERS = _struct(("region_id", LongType()), ("events", LongType()), ("users", BinaryType()))
