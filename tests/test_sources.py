"""Reading landed dumps and the rate feed; small edge cases of parsing and facts."""

from __future__ import annotations

import datetime as dt
import json

from ridehouse.operators import currency, orders, staging
from ridehouse.sources import schemas, tables
from tests.builders import DAY18, events


def test_pretty_printed_json_dump_stages_like_json_lines(spark, tmp_path):
    # made-up driver records under both licence spellings
    records = [
        {"id": "d1", "info": {"first_name": "Bob", "last_name": "Roe", "age": 40, "license_id": "L1"},
         "iso_eventtime": "2024-12-18T00:01:00", "snapshot_date": "2024-12-18"},
        {"id": "d2", "info": {"first_name": "Eve", "last_name": "Poe", "age": None, "licence_id": "L2"},
         "iso_eventtime": "2024-12-18T00:02:00", "snapshot_date": "2024-12-18"},
    ]
    pretty = tmp_path / "pretty.json"
    pretty.write_text(json.dumps(records, indent=2))
    lines = tmp_path / "lines.json"
    lines.write_text("\n".join(json.dumps(r) for r in records))
    a = staging.stage_drivers(tables.read_json_dump(spark, str(pretty), "driver_snapshots", multiline=True), DAY18)
    b = staging.stage_drivers(tables.read_json_dump(spark, str(lines), "driver_snapshots"), DAY18)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted((r.driver_id, r.licence_id, r.age) for r in a.collect()) == [("d1", "L1", 40), ("d2", "L2", None)]


def test_boolean_cancel_reason_reads_as_text(spark, tmp_path):
    # made-up event whose cancellation reason arrives as a JSON boolean
    record = {"iso_eventtime": None, "event": {"event_type": "order_cancelled", "event_ts": 1700000000,
              "user_id": 7, "driver_id": "d1", "device_id": "device7",
              "order": {"id": "o1", "cancel": {"reason": False, "is_driver_cancellation": True}}},
              "source": "app", "load_date": "2024-12-18"}
    path = tmp_path / "events.json"
    path.write_text(json.dumps(record))
    staged = staging.stage_events(tables.read_json_dump(spark, str(path), "order_events"), DAY18).first()
    assert (staged.cancel_reason, staged.driver_cancel_flg, staged.puid) == ("false", True, "7")


def test_rate_feed_keeps_listed_codes_and_adds_roubles(spark):
    # made-up feed documents; one day published twice with different values
    doc = (
        '<?xml version="1.0"?><ValCurs Date="{d}" name="x">'
        '<Valute ID="1"><CharCode>BYN</CharCode><Nominal>1</Nominal><Value>12,5</Value><VunitRate>{byn}</VunitRate></Valute>'
        '<Valute ID="2"><CharCode>USD</CharCode><Nominal>1</Nominal><Value>90,0</Value><VunitRate>90,0</VunitRate></Valute>'
        "</ValCurs>"
    )
    feeds = spark.createDataFrame(
        [
            (dt.date(2024, 12, 2), doc.format(d="02.12.2024", byn="12,5")),
            (dt.date(2024, 12, 2), doc.format(d="02.12.2024", byn="12,25")),
            (dt.date(2024, 12, 4), doc.format(d="04.12.2024", byn="13,000001")),
        ],
        schemas.RATE_FEEDS,
    )
    rates = currency.parse_rate_feed(feeds)
    got = sorted((r.rate_date.day, r.currency, str(r.value), r.iso_timestamp) for r in rates.collect())
    assert got == [
        (2, "BYN", "12.500000", "2024-12-02T00:00:00"),
        (2, "RUB", "1.000000", "2024-12-02T00:00:00"),
        (4, "BYN", "13.000001", "2024-12-04T00:00:00"),
        (4, "RUB", "1.000000", "2024-12-04T00:00:00"),
    ]
    daily = currency.carried_rates(rates, "2024-12-01", "2024-12-05", ("BYN",))
    got = sorted((r.day.day, r.rate_date and r.rate_date.day, r.rate and str(r.rate)) for r in daily.collect())
    assert got == [(1, None, None), (2, 2, "12.500000"), (3, 2, "12.500000"), (4, 4, "13.000001"), (5, 4, "13.000001")]


def test_reassigned_order_keeps_the_lexically_greatest_driver(spark):
    raw = events(
        spark,
        [
            (DAY18, "order_created", DAY18, "10:00", 1, None, "o1", 10.0, "RUB"),
            (DAY18, "order_assigned", DAY18, "10:01", 1, "d9", "o1", None, None),
            (DAY18, "order_assigned", DAY18, "10:05", 1, "d10", "o1", None, None),
        ],
    )
    fact = orders.order_facts(staging.events_up_to(raw, DAY18)).first()
    assert fact.driver_id == "d9"
    assert fact.msk_assigned_dttm == dt.datetime(2024, 12, 18, 10, 5)


def test_reason_normalisation_handles_unicode_space(spark):
    from ridehouse.functions.steps import normalized_reason

    reasons = [("\u00a0 Late \t\u2003DRIVER ",), (" Late driver\u3000",), (None,)]
    df = spark.createDataFrame(reasons, "r string")
    assert [r[0] for r in df.select(normalized_reason(df.r)).collect()] == ["late driver", "late driver", None]


def test_json_lines_without_a_date_take_the_landing_day(spark, tmp_path):
    # made-up users as the source system sends them, one line cut off
    lines = ['{"id": 1, "info": {"first_name": "Ann", "age": 30}}', '{"id": 2, "info": {"first_name": "Bo"']
    path = tmp_path / "users.json"
    path.write_text("\n".join(lines))
    dump = tables.read_json_dump(spark, str(path), "user_snapshots", landed=DAY18)
    assert [r.puid for r in staging.stage_users(dump, DAY18).collect()] == ["1"]
    assert [r.line for r in tables.broken_json_lines(spark, str(path), "user_snapshots").collect()] == lines[1:]


def test_cost_beyond_the_column_becomes_null(spark, tmp_path):
    # made-up event with an absurd cost
    record = {"event": {"event_type": "order_created", "event_ts": 1700000000, "order": {"id": "o1", "cost": 1e17}}}
    path = tmp_path / "events.json"
    path.write_text(json.dumps(record))
    staged = staging.stage_events(tables.read_json_dump(spark, str(path), "order_events", landed=DAY18), DAY18).first()
    assert (staged.order_id, staged.cost) == ("o1", None)


def test_rouble_is_listed_once_at_one(spark):
    # made-up feed that lists the rouble itself
    doc = '<ValCurs Date="18.12.2024"><Valute><CharCode>RUB</CharCode><VunitRate>2,5</VunitRate></Valute></ValCurs>'
    feeds = spark.createDataFrame([(DAY18, doc)], "rate_date date, xml string")
    for listed in (("RUB",), ("BYN",)):
        assert [(r.currency, r.value) for r in currency.parse_rate_feed(feeds, listed).collect()] == [("RUB", 1)]
