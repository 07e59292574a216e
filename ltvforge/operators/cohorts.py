"""How customers develop over the weeks: lifetime value as of each week, and sign-up cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ltvforge.operators import changes, ltv, weekly
from ltvforge.operators.events import of_type
from ltvforge.schemas import MONEY


def span_history(typed: DataFrame) -> DataFrame:
    """``(week_id, span_weeks)``: the span of all events up to each week that has events.

    Each week's bounds come from a map-side aggregate; only one row a week is
    put in order.
    """
    first = F.min(F.struct("ts", "seq", "event_date"))
    last = F.max(F.struct(F.col("ts"), (-F.col("seq")).alias("neg_seq"), F.col("event_date")))
    so_far = Window.orderBy("week_id")
    bounds = typed.groupBy("week_id").agg(first.alias("a"), last.alias("b")).select(
        "week_id", F.min("a").over(so_far).alias("a"), F.max("b").over(so_far).alias("b")
    )
    return weekly.span_from_bounds(bounds, "week_id")


def customer_ltv_history(typed: DataFrame, lifetime_years: int = ltv.LIFETIME_YEARS) -> DataFrame:
    """Lifetime value of each customer registered by then, as of each week with events.

    A customer has at most one row a week in every window, however much they do.
    """
    activity = weekly.weekly_activity_events(typed, changes.order_deltas_events(typed))
    stats = activity.select(
        F.col("customer").alias("customer_id"), "week_id", ltv.visit_revenue("revenue", "visits").alias("s_fixed"), "visits"
    )
    weeks = span_history(typed).agg(F.sort_array(F.collect_list(F.struct("week_id", "span_weeks")))).scalar()
    registered = of_type(typed, "CUSTOMER").groupBy(F.col("customer").alias("customer_id")).agg(F.min("week_id").alias("since"))
    cells = registered.select("customer_id", "since", F.inline(weeks))
    so_far = Window.partitionBy("customer_id").orderBy("week_id")
    zero = F.lit(0).cast("decimal(38,0)")
    running = cells.join(stats, ["customer_id", "week_id"], "left").select(
        "week_id", "customer_id", "since", "span_weeks",
        F.coalesce(F.sum("s_fixed").over(so_far), zero).alias("s"), F.coalesce(F.sum("visits").over(so_far), F.lit(0)).alias("v"),
    )
    return running.filter("week_id >= since").select(
        "week_id", "customer_id", "span_weeks",
        ltv.ltv_expr(F.col("s"), F.col("v"), F.col("span_weeks"), lifetime_years).alias("ltv"),
    )


def signup_cohorts(typed: DataFrame) -> DataFrame:
    """Activity and revenue of the customers who signed up in a week, by weeks since then.

    The first CUSTOMER event to arrive decides the cohort.  Activity before it
    has negative weeks and counts towards ``revenue_to_date`` too.
    """
    joined = of_type(typed, "CUSTOMER").groupBy("customer").agg(F.min_by("week_id", "seq").alias("cohort_week"))
    sizes = joined.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    activity = weekly.weekly_activity_events(typed, changes.order_deltas_events(typed)).join(joined, "customer")
    per_week = activity.groupBy(
        "cohort_week", (F.datediff("week_id", "cohort_week") / 7).cast("int").alias("weeks_since")
    ).agg(
        F.count(F.when(F.col("visits") > 0, 1)).alias("active_customers"), F.sum("visits").alias("visits"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    to_date = F.sum("revenue").over(Window.partitionBy("cohort_week").orderBy("weeks_since")).cast(MONEY)
    return per_week.withColumn("revenue_to_date", to_date).join(sizes, "cohort_week").select(
        "cohort_week", "weeks_since", "cohort_size", "active_customers", "visits", "revenue", "revenue_to_date",
        (F.col("revenue_to_date").cast("double") / F.col("cohort_size")).alias("revenue_per_customer"),
    )
