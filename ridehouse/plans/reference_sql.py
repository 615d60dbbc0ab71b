"""Reference SQL for DuckDB, one ``.sql`` file per job in ``sql/``.

Each file states a job's result over the raw tables registered as views under
their own names; the tests compare the Spark job with it.  ``SAME_RESULT`` names the jobs that store
something on the way but return what another job does.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")
SAME_RESULT = {
    "daily_refresh": "user_mart",
    "rerun_day": "user_mart",
    "compact_partitions": "order_facts",
    "order_facts_merge": "order_facts",
}


def reference_sql(name: str) -> str:
    return (SQL_FOLDER / f"{SAME_RESULT.get(name, name)}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in sorted({*SAME_RESULT, *(p.stem for p in SQL_FOLDER.glob("*.sql"))})}
