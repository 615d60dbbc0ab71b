"""The steps of each order in the order in which they happened.

Order facts keep the latest time of each step.  A sequence keeps every time, so it shows
steps that repeat, are skipped, or come after the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridehouse.functions.steps import STEPS, is_step

START = "start"
#: Steps that may follow each step.
EXPECTED = {
    START: ("created",),
    "created": ("assigned", "cancelled"),
    "assigned": ("started", "cancelled"),
    "started": ("delivered", "cancelled"),
}


def step_sequences(events: DataFrame) -> DataFrame:
    """``steps`` of each order by time; equal steps at the same time count once, other ties follow ``STEPS``.

    ``events`` are flattened events.  Copies of an event are combined before the shuffle.
    """
    number = F.coalesce(*[F.when(is_step(F.col("event_type"), s), F.lit(k)) for k, s in enumerate(STEPS)])
    times = F.sort_array(F.collect_set(F.struct(F.col("event_ts").alias("time"), F.col("number"))))
    names = F.array(*map(F.lit, STEPS))
    return (
        events.select("order_id", "event_ts", number.alias("number"))
        .where("order_id is not null and event_ts is not null and number is not null")
        .groupBy("order_id")
        .agg(times.alias("times"))
        .select(
            "order_id",
            F.transform("times", lambda x: F.struct(x["time"].alias("event_ts"), names[x["number"]].alias("step"))).alias("steps"),
        )
    )


def step_transitions(sequences: DataFrame) -> DataFrame:
    """How often one step follows another, in how many orders, and of which kind that is."""
    after = F.transform("steps", lambda x: x["step"])
    before = F.concat(F.array(F.lit(START)), F.slice(after, 1, F.size(after) - 1))
    pairs = F.arrays_zip(before.alias("from_step"), after.alias("to_step"))
    a, b = F.col("from_step"), F.col("to_step")
    expected = reduce(lambda x, y: x | y, [(a == step) & b.isin(*following) for step, following in EXPECTED.items()])
    names = F.array(*map(F.lit, STEPS))
    kind = (
        F.when(a == b, "repeated")
        .when(a.isin("delivered", "cancelled"), "after_end")
        .when(expected, "expected")
        .when(F.array_position(names, b) < F.array_position(names, a), "backward")
        .otherwise("skipped")
    )
    return (
        sequences.select("order_id", F.inline(pairs))
        .groupBy("order_id", "from_step", "to_step")
        .agg(F.count("*").alias("n"))
        .groupBy("from_step", "to_step")
        .agg(F.sum("n").alias("transitions"), F.count("*").alias("orders"))
        .select("from_step", "to_step", kind.alias("kind"), "transitions", "orders")
    )
