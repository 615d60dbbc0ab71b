"""Order lifecycle steps and the event names that mark them.

Three vocabularies reach the event log: the current one (``order_created`` ...),
an older gateway's upper-case names, and ``order_finished`` as a second name
for a completed ride.  The warehouse accepts all of them; the as-written mode
reproduces the legacy fact job, which knew only the lower-case
``order_<step>`` names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lifecycle steps, in lifecycle order.
STEPS = ("created", "assigned", "started", "delivered", "cancelled")

# Event type names accepted for each step (exact text).
STEP_EVENT_TYPES = {
    "created": ("order_created", "CREATED"),
    "assigned": ("order_assigned", "ASSIGNED"),
    "started": ("order_started", "STARTED"),
    "delivered": ("order_delivered", "order_finished", "COMPLETED"),
    "cancelled": ("order_cancelled", "CANCELED"),
}

# Event type names the legacy fact job matched for each step.
AS_WRITTEN_STEP_EVENT_TYPES = {
    "created": ("order_created",),
    "assigned": ("order_assigned",),
    "started": ("order_started",),
    "delivered": ("order_delivered",),
    "cancelled": ("order_cancelled",),
}

KNOWN_EVENT_TYPES = tuple(name for names in STEP_EVENT_TYPES.values() for name in names)


def is_step(event_type: Column, step: str, vocabulary: dict | None = None) -> Column:
    """True where ``event_type`` names ``step`` in the given vocabulary."""
    names = (vocabulary or STEP_EVENT_TYPES)[step]
    return event_type.isin(*names)


def normalized_reason(reason: Column) -> Column:
    """Trim, collapse inner white space runs to one space and lower-case.

    White space is Unicode white space (no-break and wide spaces included).
    """
    collapsed = F.regexp_replace(reason, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))
