"""Approximate reports stay within their stated tolerance of the exact answer (DuckDB)."""

from __future__ import annotations

import pytest

from ridehouse.operators import reports
from ridehouse.plans.reference_sql import reference_sql
from tests.helpers import duckdb_over


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb_over(sf001)
    c.execute(f"CREATE TABLE facts AS {reference_sql('order_facts')}")
    return c


def test_small_driver_counts_stay_within_the_limit(spark):
    # made-up facts: 50,000 users with 10 to 39 drivers each
    facts = spark.range(50_000).selectExpr(
        "id as puid", "explode(transform(sequence(1, cast(10 + id % 30 as int)), k -> concat('d', id * 97 + k))) as driver_id"
    )
    got = reports.unique_drivers_per_user_approx(facts)
    off = "abs(drivers_approx - (10 + puid % 30)) > if(puid % 30 < 10, 1, 0.05 * (10 + puid % 30))"
    assert got.count() == 50_000 and got.where(off).count() == 0
