"""Weekly activity and the dataset span, for both profiles.

Events profile: Monday-to-Sunday weeks of the local event date, visits and
order deltas merged per customer and week, and a span ``W`` taken over every
usable event.  Tables profile: Sunday-to-Saturday weeks of the UTC date,
visits counted once per (customer, instant), revenue from exact previous
versions, and ``W`` from the first to the last visit week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ltvforge.functions.columns import sunday_week, weekday_monday0
from ltvforge.operators.cleaning import once
from ltvforge.operators.events import of_type
from ltvforge.schemas import MONEY

MICROS_PER_DAY = 86_400_000_000


def weekly_activity(visits: DataFrame, deltas: DataFrame) -> DataFrame:
    """Visits and booked revenue per ``(customer, week_id)``; a missing side is 0.

    ``visits`` are visit events (copies allowed, see ``once``); ``deltas`` are
    order deltas, one row per event.
    Both inputs are stacked and summed in one aggregation, which combines
    partially on each task before the shuffle, so a customer with a great many
    rows costs one small row per task and week.
    """
    v = once(visits.select("seq", "customer", "week_id")).select(
        "customer", "week_id", F.lit(1).cast("bigint").alias("visits"),
        F.lit(0).cast(MONEY).alias("revenue"),
    )
    r = deltas.select(
        "customer", "week_id", F.lit(0).cast("bigint").alias("visits"),
        F.col("delta").alias("revenue"),
    )
    return (
        v.unionByName(r)
        .groupBy("customer", "week_id")
        .agg(F.sum("visits").alias("visits"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )


def span_bounds(typed: DataFrame) -> DataFrame:
    """One row ``(a, b)``: the first and last event by instant, lowest seq on ties.

    Bounds of parts of a log combine with :func:`merge_span_bounds`, which is
    how a stream keeps them up to date.
    """
    first = F.min(F.struct("ts", "seq", "event_date"))
    last = F.max(F.struct(F.col("ts"), (-F.col("seq")).alias("neg_seq"), F.col("event_date")))
    return typed.agg(first.alias("a"), last.alias("b"))


def merge_span_bounds(bounds: DataFrame) -> DataFrame:
    """Combines several rows of :func:`span_bounds` into one."""
    return bounds.agg(F.min("a").alias("a"), F.max("b").alias("b"))


def span_from_bounds(bounds: DataFrame, *columns: str) -> DataFrame:
    """``span_weeks`` of each row of bounds, behind the ``columns`` named."""
    span_days = F.floor(
        (F.unix_micros(F.col("b.ts")) - F.unix_micros(F.col("a.ts"))) / F.lit(MICROS_PER_DAY)
    )
    widened = span_days + weekday_monday0("a.event_date") + 1 + weekday_monday0("b.event_date") + 1
    weeks = F.greatest(F.floor(widened / 7), F.lit(1)).cast("bigint")
    return bounds.select(*columns, F.when(F.col("a").isNotNull(), weeks).alias("span_weeks"))


def event_span_weeks(typed: DataFrame) -> DataFrame:
    """``W`` of the events profile: one row, ``span_weeks``.

    The earliest and latest instants (lowest seq on ties) are each widened by
    their weekday + 1 days, Monday 0; whole days are floor-divided by 7, with
    a minimum of 1.  Null when there are no usable events.
    """
    return span_from_bounds(span_bounds(typed))


def weekly_activity_events(typed: DataFrame, deltas: DataFrame) -> DataFrame:
    """Weekly visits (SITE_VISIT rows) and revenue (order deltas) of the clean log."""
    return weekly_activity(of_type(typed, "SITE_VISIT"), deltas)


def weekly_visits_tables(site_visits: DataFrame) -> DataFrame:
    """Visits per customer and Sunday-start UTC week; one visit per (customer, instant)."""
    return (
        site_visits.select("customer_id", "visit_time", sunday_week(F.to_date("visit_time")).alias("week_id"))
        .groupBy("customer_id", "week_id")
        .agg(F.count_distinct("visit_time").alias("visits"))
    )


def visit_span_weeks_tables(weekly_visits: DataFrame) -> DataFrame:
    """``W`` of the tables profile: weeks between the first and last visit week."""
    return weekly_visits.agg(
        (F.datediff(F.max("week_id"), F.min("week_id")) / 7).cast("bigint").alias("span_weeks")
    )


def order_version_deltas(order_versions: DataFrame) -> DataFrame:
    """Revenue change of each stored order version against exactly the previous version.

    Rows repeated in all columns count once.  A version with differing rows is
    ambiguous and left out.  After a gap, or when either amount is null, the
    full amount counts.  Copies collapse in a map-side distinct, each
    ``(order_id, version)`` is then one small group, and the previous version
    is found with an equi-join on ``(order_id, version - 1)``; an order with
    very many versions is never gathered into one task.
    """
    per_version = order_versions.dropDuplicates().groupBy("order_id", "version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first("customer_id").alias("customer_id"),
        F.first("order_time").alias("order_time"),
        F.first("amount").alias("amount"),
    )
    # A key with a single distinct row is exact under first().
    unique = per_version.filter(F.col("n_rows") == 1).drop("n_rows")
    previous = unique.select(
        "order_id", (F.col("version") + 1).alias("version"), F.col("amount").alias("prev_amount")
    )
    joined = unique.join(previous, ["order_id", "version"], "left")
    delta = F.when(
        F.col("amount").isNotNull() & F.col("prev_amount").isNotNull(),
        F.col("amount") - F.col("prev_amount"),
    ).otherwise(F.col("amount"))
    return joined.select(
        "order_id",
        "version",
        "customer_id",
        sunday_week(F.to_date("order_time")).alias("week_id"),
        "amount",
        delta.cast(MONEY).alias("delta"),
    )


def ambiguous_versions(order_versions: DataFrame) -> DataFrame:
    """``(order_id, version)`` keys whose rows differ."""
    return (
        order_versions.dropDuplicates()
        .groupBy("order_id", "version")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )


def weekly_revenue_tables(version_deltas: DataFrame) -> DataFrame:
    """Sum of non-null deltas per customer and week; null when all are null."""
    return version_deltas.groupBy("customer_id", "week_id").agg(
        F.sum("delta").cast(MONEY).alias("revenue")
    )


def visit_weeks_with_revenue(weekly_visits: DataFrame, weekly_revenue: DataFrame) -> DataFrame:
    """Visit weeks with the revenue of the same week; revenue-only weeks are dropped."""
    return weekly_visits.join(weekly_revenue, ["customer_id", "week_id"], "left").select(
        "customer_id", "week_id", "visits", "revenue"
    )


def current_orders_tables(order_versions: DataFrame) -> DataFrame:
    """The highest version of every stored order, flagged when that version is ambiguous.

    Repeated rows count once.  When the highest version has differing rows,
    its amount and time are null and ``ambiguous`` is true.  The work is a
    chain of hash aggregates (distinct rows, then per order and version, then
    per order), each combined map-side before its shuffle, so an order with
    very many versions or copies is never gathered into one group.
    """
    per_version = order_versions.dropDuplicates().groupBy("order_id", "version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("order_time").alias("order_time"),
        F.min("customer_id").alias("customer_id"),
        F.min("amount").alias("amount"),
    )
    # Versions are unique per order here, so the largest struct is the top version.
    top = per_version.groupBy("order_id").agg(
        F.max(F.struct("version", "n_rows", "order_time", "customer_id", "amount")).alias("top"),
        F.min(F.struct("version", "order_time"))["order_time"].alias("first_time"),
        F.count(F.lit(1)).alias("n_versions"),
    ).select("order_id", "top.*", "first_time", "n_versions")
    ambiguous = F.col("n_rows") > 1
    return top.select(
        "order_id",
        "version",
        F.when(~ambiguous, F.col("order_time")).alias("order_time"),
        "customer_id",
        F.when(~ambiguous, F.col("amount")).alias("amount"),
        "first_time",
        "n_versions",
        ambiguous.alias("ambiguous"),
    )
