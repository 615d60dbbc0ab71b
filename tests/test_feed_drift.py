"""Changes between the fields of landed JSON records (made up for the test)."""

from __future__ import annotations

import datetime as dt

from ridehouse.plans import feed_drift

DAYS = [dt.date(2024, 12, d) for d in (16, 17, 20)]
USERS = [
    ['{"id": 1, "info": {"age": 30, "Name": "Ann"}}', '{"id": 2, "info": {}}', '{"id": 1, "info": {"age": 30, "Name": "Ann"}}'],
    ['{"id": "3", "info": {"age": 30.5}, "tags": ["a"]}', '{"id": 4, "info": null}', "{broken", "7", ""],
    ['{"info": {"age": 1e3, "home": {"city": {"zip": true}}}}'],
]
EXPECTED = {
    (0, "id", 3, "number", "new"),
    (0, "info", 3, "object", "new"),
    (0, "info.age", 2, "number", "new"),
    (0, "info.Name", 2, "string", "new"),
    (1, "id", 2, "number,string", "retyped"),
    (1, "info", 1, "object", "same"),
    (1, "info.age", 1, "number", "same"),
    (1, "info.Name", 0, None, "missing"),
    (1, "tags", 1, "array", "new"),
    (2, "id", 0, None, "missing"),
    (2, "tags", 0, None, "missing"),
    (2, "info", 1, "object", "same"),
    (2, "info.age", 1, "number", "same"),
    (2, "info.home", 1, "object", "new"),
    (2, "info.home.city", 1, "object", "new"),
    (2, "info.home.city.zip", 1, "boolean", "new"),
}


def test_fields_by_day(spark, tmp_path):
    for feed in ("users", "devices"):
        for day, lines in zip(DAYS, USERS):
            folder = tmp_path / feed / f"day={day}"
            folder.mkdir(parents=True)
            (folder / "part.json").write_text("\n".join(lines))
    found = feed_drift.landed_field_changes(spark, str(tmp_path)).collect()
    for feed in ("users", "devices"):
        assert {(DAYS.index(r.day), *r[2:]) for r in found if r.feed == feed} == EXPECTED
    assert len(found) == 2 * len(EXPECTED)


def test_nothing_landed(spark, tmp_path):
    assert feed_drift.landed_field_changes(spark, str(tmp_path)).count() == 0


def test_counting_does_not_sort_the_texts(spark):
    rows = [("users", DAYS[0], '{"id": 1}'), ("users", DAYS[0], '{"id": 2}'), ("users", DAYS[0], '{"id": 2}')]
    shapes = feed_drift.record_shapes(spark.createDataFrame(rows, "feed string, day date, value string"))
    assert [(r.n, r.example in {rows[0][2], rows[1][2]}) for r in shapes.collect()] == [(3, True)]
    plan = shapes._jdf.queryExecution().sparkPlan().toString()
    assert "count(1)" in plan and not any("count(1)" in x and "SortAggregate" in x for x in plan.splitlines())


def test_lines_are_parsed_once_for_counting(spark):
    rows = [("users", DAYS[0], x) for x in ('{"id": 1}', "7", "[1]", "{broken", "", None)]
    shapes = feed_drift.record_shapes(spark.createDataFrame(rows, "feed string, day date, value string"))
    assert [(r.n, r.example) for r in shapes.collect()] == [(1, rows[0][2])]
    plan = shapes._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan and not any("Filter" in x and "parseJson" in x for x in plan.splitlines())
