"""Currency rates: parsing the XML feed, daily carried-forward rates, conversion.

Rates are roubles per one unit of a currency.  The rate tables are tiny by
construction (days times listed currencies), which is what allows them to be
broadcast to the order facts; the conversion checks that bound before it
broadcasts and falls back to a shuffle join above it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridehouse.functions.time import as_date, midnight_text
from ridehouse.sources.schemas import MONEY, RATE

# Currencies the warehouse converts by default; RUB is the home currency.
DEFAULT_CURRENCIES = ("RUB", "BYN", "KZT")
HOME_CURRENCY = "RUB"

# Fields read from each <Valute> element under the <ValCurs> root.
FEED_SCHEMA = "Valute ARRAY<STRUCT<CharCode: STRING, VunitRate: STRING>>"

# Largest rate grid (days x currencies) broadcast without a shuffle join.
BROADCAST_RATE_ROWS = 2_000_000


def comma_decimal(text: Column) -> Column:
    """``12,5`` -> 12.500000; unparsable text gives NULL."""
    return F.translate(F.trim(text), ",", ".").try_cast(RATE)


def parse_rate_feed(feeds: DataFrame, currencies: tuple[str, ...] = DEFAULT_CURRENCIES) -> DataFrame:
    """Rates per (rate_date, currency) from ``(rate_date, xml)`` documents.

    Listed currencies only (exact CharCode), comma decimals read as points, and
    always one home-currency row at 1 per publication day, whatever the feed says; a day published twice
    keeps the greatest value.  Rows carry the rate dump's ``iso_timestamp``.
    """
    parsed = feeds.select(
        "rate_date",
        F.from_xml("xml", FEED_SCHEMA, {"ignoreSurroundingSpaces": "false"}).alias("_doc"),
    )
    valutes = parsed.select("rate_date", F.explode("_doc.Valute").alias("_v")).select(
        "rate_date",
        F.col("_v.CharCode").alias("currency"),
        comma_decimal(F.col("_v.VunitRate")).alias("value"),
    )
    listed = valutes.where(F.col("currency").isin(*currencies) & (F.col("currency") != HOME_CURRENCY))
    home = feeds.select(
        "rate_date", F.lit(HOME_CURRENCY).alias("currency"), F.lit(1).cast(RATE).alias("value")
    )
    rates = listed.unionByName(home).groupBy("rate_date", "currency").agg(F.max("value").alias("value"))
    return rates.select(
        midnight_text(F.col("rate_date")).alias("iso_timestamp"), "rate_date", "currency", "value"
    )


def carried_rates(
    rates: DataFrame,
    first_day: str | dt.date,
    last_day: str | dt.date,
    currencies: tuple[str, ...] = DEFAULT_CURRENCIES,
    require_value: bool = False,
) -> DataFrame:
    """One row per (day, currency) over a calendar range, carrying the latest publication forward.

    ``rate_date`` and ``rate`` are NULL before a currency's first publication;
    with ``require_value`` only publications with a non-NULL value count.
    The grid is generated in place (``sequence`` and ``explode``), and each
    currency's publications are merged in by one window ordered by day.
    """
    start, end = as_date(first_day), as_date(last_day)
    grid = (
        rates.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
        .select("day", F.explode(F.array(*[F.lit(c) for c in currencies])).alias("currency"))
        .select("day", "currency", F.lit(None).cast("date").alias("_rd"), F.lit(None).cast(RATE).alias("_rv"))
    )
    usable = F.col("currency").isin(*currencies)
    if require_value:
        usable = usable & F.col("value").isNotNull()
    published = rates.where(usable).select(
        F.col("rate_date").alias("day"),
        "currency",
        F.col("rate_date").alias("_rd"),
        F.col("value").alias("_rv"),
    )
    w = (
        Window.partitionBy("currency")
        .orderBy(F.col("day"), F.col("_rd").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    publication = F.when(
        F.col("_rd").isNotNull(), F.struct(F.col("_rd").alias("d"), F.col("_rv").alias("v"))
    )
    filled = grid.unionByName(published).withColumn(
        "_latest", F.last(publication, ignorenulls=True).over(w)
    )
    return filled.where(F.col("_rd").isNull()).select(
        "day",
        "currency",
        F.col("_latest.d").alias("rate_date"),
        F.col("_latest.v").alias("rate"),
    )


def convert_to_roubles(
    facts: DataFrame, rates: DataFrame, currencies: tuple[str, ...] = DEFAULT_CURRENCIES
) -> DataFrame:
    """Facts with ``rate_date``, ``rate`` and ``cost_rub`` (half up to cents).

    The rate is the latest publication on or before the Moscow creation day
    for the order's currency.  Days after the last publication use it, so the
    lookup grid spans the publications only: its size is (publication span)
    x (currencies), checked before it is broadcast.
    """
    bounds = rates.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi")).first()
    day = F.to_date(F.col("msk_created_dttm"))
    if bounds is None or bounds["lo"] is None:
        return facts.select(
            "*",
            F.lit(None).cast("date").alias("rate_date"),
            F.lit(None).cast(RATE).alias("rate"),
            F.lit(None).cast(MONEY).alias("cost_rub"),
        )
    lo, hi = bounds["lo"], bounds["hi"]
    grid = carried_rates(rates, lo, hi, currencies, require_value=True).where(F.col("rate").isNotNull())
    grid_rows = ((hi - lo).days + 1) * len(currencies)
    lookup = grid.select(
        F.col("day").alias("_day"), F.col("currency").alias("_cur"), F.col("rate_date"), F.col("rate")
    )
    if grid_rows <= BROADCAST_RATE_ROWS:
        lookup = F.broadcast(lookup)
    key_day = F.when(day > F.lit(hi), F.lit(hi)).otherwise(day)
    keyed = facts.withColumn("_key_day", key_day)
    cond = (F.col("_key_day") == F.col("_day")) & (F.col("currency") == F.col("_cur"))
    joined = keyed.join(lookup, cond, "left")
    usable = F.col("cost_lcl").isNotNull()
    return joined.select(
        *[F.col(c) for c in facts.columns],
        F.when(usable, F.col("rate_date")).alias("rate_date"),
        F.when(usable, F.col("rate")).alias("rate"),
        F.when(usable, F.round(F.col("cost_lcl") * F.col("rate"), 2)).cast(MONEY).alias("cost_rub"),
    )


def rate_dump_check(dumps: DataFrame, daily: DataFrame) -> DataFrame:
    """Per (dump_date, currency): dump rows, the dump value, the feed's rate and their difference."""
    per_day = dumps.groupBy("dump_date", F.col("info.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("dump_rows"),
        F.max("info.value").try_cast(RATE).alias("dump_value"),
    )
    feed = daily.select(F.col("day").alias("_day"), F.col("currency").alias("_cur"), F.col("rate").alias("feed_rate"))
    cond = (F.col("dump_date") == F.col("_day")) & F.col("currency").eqNullSafe(F.col("_cur"))
    joined = per_day.join(feed, cond, "left")
    return joined.select(
        "dump_date",
        "currency",
        "dump_rows",
        "dump_value",
        "feed_rate",
        (F.col("dump_value") - F.col("feed_rate")).alias("diff"),
    )
