"""Simple lifetime value and rankings.

Both profiles use the same formula over a customer's weeks::

    S   = sum over weeks with visits of (week revenue / week visits)
    V   = total visits
    W   = span of the whole dataset in weeks
    LTV = (S / W) * (V / W) * 52 * lifetime_years

``S`` is summed in fixed point: each week contributes
``(revenue in cents * 10^7) div visits``, i.e. billionths of a currency unit,
so the sum is exact and independent of the order in which Spark combines
partial sums.  Each week loses less than 1e-9.  The remaining arithmetic is in
doubles, in the order written above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ltvforge.operators import changes
from ltvforge.operators.changes import ARRIVAL
from ltvforge.operators.cleaning import once
from ltvforge.operators.events import of_type
from ltvforge.operators.weekly import (
    event_span_weeks,
    order_version_deltas,
    visit_span_weeks_tables,
    visit_weeks_with_revenue,
    weekly_activity,
    weekly_revenue_tables,
    weekly_visits_tables,
)
from ltvforge.schemas import MONEY

WEEKS_PER_YEAR = 52
LIFETIME_YEARS = 10
FIXED_POINT_SCALE = 1e9

KEEP = "keep"
RESET = "reset"


def visit_revenue(revenue_col: str, visits_col: str):
    """One week's ``revenue / visits`` in whole billionths; null without visits.

    A wide decimal holds it for any amount that the revenue columns can hold.
    """
    billionths = f"CAST({revenue_col} * 1000000000BD AS DECIMAL(28,0))"
    whole = f"CAST(({billionths} - {billionths} % {visits_col}) / {visits_col} AS DECIMAL(28,0))"
    return F.when(F.col(visits_col) > 0, F.expr(whole))


def ltv_expr(s_fixed, v, w, lifetime_years: int = LIFETIME_YEARS):
    """``(S / W) * (V / W) * 52 * years`` with ``S`` given in billionths."""
    s = s_fixed.cast("double") / F.lit(FIXED_POINT_SCALE)
    return (s / w) * (v / w) * F.lit(WEEKS_PER_YEAR) * F.lit(lifetime_years)


def customer_week_stats(weekly: DataFrame, customer_col: str) -> DataFrame:
    """``(customer, s_fixed, v)`` per customer; weeks without visits add nothing to ``S``."""
    return weekly.groupBy(customer_col).agg(
        F.sum(visit_revenue("revenue", "visits")).alias("s_fixed"),
        F.sum("visits").alias("v"),
    )


def customer_ltv_events(
    typed: DataFrame,
    history: str = KEEP,
    order: str = ARRIVAL,
    lifetime_years: int = LIFETIME_YEARS,
) -> DataFrame:
    """LTV and its two weekly stats for every registered customer, events profile.

    ``history='keep'`` keeps activity across profile updates.  ``'reset'``
    counts only activity after the customer's last CUSTOMER event, as the
    original application does; revisions of dropped orders then book their full
    amount.  ``order='event_time'`` applies events by instant, then seq.  The
    span ``W`` always comes from the whole clean log.  Customers without
    activity get zeros; ids without a CUSTOMER event are not output.
    """
    if history == KEEP:
        return _customer_ltv_with_history(typed, order, lifetime_years)
    if history != RESET:
        raise ValueError(f"unknown history mode {history!r}")
    activity = changes.activity_since_reset(typed)
    deltas = changes.order_deltas(of_type(activity, "ORDER"), order)
    weekly = weekly_activity(of_type(activity, "SITE_VISIT"), deltas)
    return ltv_from_weekly(
        weekly, changes.registered_customers(typed, order), event_span_weeks(typed), lifetime_years
    )


def _customer_ltv_with_history(typed: DataFrame, order: str, lifetime_years: int) -> DataFrame:
    """Events-profile LTV with history kept.

    Only orders are put in order, to compare each revision with the event
    before it.  Visits and profile events are made distinct by their seq with
    hashing, so a busy customer or page is spread over the whole cluster.  Both
    feed one chain of hash aggregates: per customer and week (visits, revenue,
    first CUSTOMER seq), then per customer (``S``, ``V``), combined partially
    before each shuffle.  The span is a global aggregate of its own (a scalar
    subquery), and in event-time order the first CUSTOMER event comes from a
    separate aggregate of CUSTOMER rows.
    """
    others = once(typed.filter(F.col("type").isin("CUSTOMER", "SITE_VISIT")).select("seq", "type", "customer", "week_id"))
    contributions = others.select(
        "customer",
        "week_id",
        (F.col("type") == "SITE_VISIT").cast("bigint").alias("visits"),
        F.lit(0).cast(MONEY).alias("revenue"),
        F.when(F.col("type") == "CUSTOMER", F.col("seq")).alias("customer_seq"),
    ).unionByName(changes.order_deltas_events(typed, order).select(
        "customer",
        "week_id",
        F.lit(0).cast("bigint").alias("visits"),
        F.col("delta").alias("revenue"),
        F.lit(None).cast("bigint").alias("customer_seq"),
    ))
    weekly = contributions.groupBy("customer", "week_id").agg(
        F.sum("visits").alias("visits"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.min("customer_seq").alias("customer_seq"),
    )
    per_customer = weekly.groupBy(F.col("customer").alias("customer_id")).agg(
        F.sum(visit_revenue("revenue", "visits")).alias("s_fixed"),
        F.sum("visits").alias("v"),
        F.min("customer_seq").alias("first_seq"),
    ).filter(F.col("first_seq").isNotNull())
    if order != ARRIVAL:
        per_customer = per_customer.drop("first_seq").join(
            changes.registered_customers(typed, order), "customer_id"
        )
    registered = per_customer.withColumn("span_weeks", event_span_weeks(typed).select("span_weeks").scalar())
    w_col = F.col("span_weeks")
    s_fixed = F.coalesce(F.col("s_fixed"), F.lit(0).cast("bigint"))
    return registered.select(
        "customer_id",
        "first_seq",
        ((s_fixed.cast("double") / F.lit(FIXED_POINT_SCALE)) / w_col).alias("weekly_rev_per_visits_revenue"),
        (F.col("v") / w_col).alias("weekly_average_visits"),
        ltv_expr(s_fixed, F.col("v"), w_col, lifetime_years).alias("ltv"),
    )


def ltv_from_weekly(
    weekly: DataFrame, registered: DataFrame, span: DataFrame, lifetime_years: int = LIFETIME_YEARS
) -> DataFrame:
    """Events-profile LTV from weekly activity ``(customer, week_id, visits, revenue)``,
    registered customers ``(customer_id, first_seq)`` and the one-row span."""
    stats = customer_week_stats(weekly, "customer").withColumnRenamed("customer", "customer_id")
    # The span is a global aggregate with exactly one row: a scalar subquery
    # computes it once and inlines the value, with no join. It is projected
    # once so that the three outputs share one subquery.
    joined = registered.join(stats, "customer_id", "left").withColumn(
        "span_weeks", span.select("span_weeks").scalar()
    )
    w = F.col("span_weeks")
    s_fixed = F.coalesce(F.col("s_fixed"), F.lit(0).cast("bigint"))
    v = F.coalesce(F.col("v"), F.lit(0).cast("bigint"))
    return joined.select(
        "customer_id",
        "first_seq",
        ((s_fixed.cast("double") / F.lit(FIXED_POINT_SCALE)) / w).alias("weekly_rev_per_visits_revenue"),
        (v / w).alias("weekly_average_visits"),
        ltv_expr(s_fixed, v, w, lifetime_years).alias("ltv"),
    )


def customer_ltv_tables(
    site_visits: DataFrame, order_versions: DataFrame, lifetime_years: int = LIFETIME_YEARS
) -> DataFrame:
    """LTV of every customer with a visit, from the normalized tables.

    Null when no visit week has revenue, or when all visits lie in one week
    (``W`` = 0).
    """
    weekly_visits = weekly_visits_tables(site_visits)
    weekly_revenue = weekly_revenue_tables(order_version_deltas(order_versions))
    return ltv_from_visit_weeks(
        visit_weeks_with_revenue(weekly_visits, weekly_revenue),
        visit_span_weeks_tables(weekly_visits),
        lifetime_years,
    )


def ltv_from_visit_weeks(
    visit_weeks: DataFrame, span: DataFrame, lifetime_years: int = LIFETIME_YEARS
) -> DataFrame:
    stats = visit_weeks.groupBy("customer_id").agg(
        F.sum(visit_revenue("revenue", "visits")).alias("s_fixed"),
        F.sum("visits").alias("v"),
    )
    w = F.when(F.col("span_weeks") != 0, F.col("span_weeks"))
    return stats.withColumn("span_weeks", span.select("span_weeks").scalar()).select(
        "customer_id", ltv_expr(F.col("s_fixed"), F.col("v"), w, lifetime_years).alias("ltv")
    )


def _check_x(x: int) -> None:
    if x < 0:
        raise ValueError(f"X must be 0 or more, got {x}")


def _ranked(top: DataFrame, order_cols) -> DataFrame:
    # ``top`` holds at most X rows, so numbering them in one partition is cheap.
    w = Window.orderBy(*order_cols)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "ltv")


def top_customers_events(customer_ltv: DataFrame, x: int = 10) -> DataFrame:
    """The X highest LTVs; ties go to the earlier registration (lower ``first_seq``)."""
    _check_x(x)
    order_cols = [F.col("ltv").desc(), F.col("first_seq").asc()]
    top = customer_ltv.orderBy(*order_cols).limit(x)
    return _ranked(top, order_cols)


def top_customers_tables(customer_ltv: DataFrame, x: int = 1) -> DataFrame:
    """The X highest LTVs, null LTVs last, ties by ``customer_id``."""
    _check_x(x)
    order_cols = [F.col("ltv").desc_nulls_last(), F.col("customer_id").asc()]
    top = customer_ltv.orderBy(*order_cols).limit(x)
    return _ranked(top, order_cols)
