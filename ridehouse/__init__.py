"""ridehouse: a ride-hailing warehouse on Spark.

Staging, type-2 histories, order facts, marts, rates, reports, a daily
refresh and streams, all as DataFrame jobs; see ``ridehouse.plans.jobs`` for
the entry points.
"""
