"""Scores from 1 to 5 that rank buyers by recency, frequency and revenue of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ltvforge.operators.events import of_type
from ltvforge.operators.weekly import MICROS_PER_DAY
from ltvforge.schemas import MONEY

SCORES = 5
RANGES = 256


def order_habits(typed: DataFrame) -> DataFrame:
    """``(customer_id, recency_days, n_orders, revenue)`` of each registered customer with an order.

    An order is placed at the time of its first event and counts with its
    latest amount.  Recency is in whole days up to the latest event of any type.
    """
    orders = of_type(typed, "ORDER").groupBy("customer", "key").agg(
        F.min_by("ts", "seq").alias("placed"), F.max_by("amount", "seq").alias("amount")
    )
    habits = orders.groupBy(F.col("customer").alias("customer_id")).agg(
        F.max("placed").alias("placed"), F.count("*").alias("n_orders"), F.sum("amount").cast(MONEY).alias("revenue")
    )
    registered = of_type(typed, "CUSTOMER").select(F.col("customer").alias("customer_id")).distinct()
    now = typed.agg(F.unix_micros(F.max("ts"))).scalar()
    recency = F.floor((now - F.unix_micros("placed")) / F.lit(MICROS_PER_DAY))
    return habits.join(registered, "customer_id", "left_semi").select(
        "customer_id", recency.cast("bigint").alias("recency_days"), "n_orders", "revenue"
    )


def score_limits(values: DataFrame) -> dict[str, list]:
    """For each ``measure``, the values that a ``value`` must exceed for each score above 1.

    A value scores ``1 + floor(5 * w / n)``, where ``w`` of ``n`` rows are
    lower.  So it scores more than ``k`` if it exceeds the row at place
    ``ceil(k * n / 5)``.  Those rows are found exactly without sorting all
    rows in one task: approximate quantiles only cut the distinct values into
    ranges, which are counted first and then put in order one by one.
    """
    quantiles = F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)
    cuts = values.groupBy("measure").agg(F.array_distinct(quantiles).alias("cuts"), F.count("*").alias("n")).collect()
    if not cuts:
        return {}
    by_measure = values.sparkSession.createDataFrame(cuts, "measure string, cuts array<decimal(38,2)>, n bigint")
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("n_rows")).join(F.broadcast(by_measure), "measure")
    placed = counts.withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")
    earlier = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("measure", "range").agg(F.sum("n_rows").alias("in_range")).select(
        "measure", "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("measure", "range").orderBy("value")
    last = F.col("before") + F.sum("n_rows").over(within)
    found = placed.join(F.broadcast(ranges), ["measure", "range"]).withColumn("last", last).select(
        "measure", "value", "last", (F.col("last") - F.col("n_rows")).alias("lower"),
        F.explode(F.transform(F.sequence(F.lit(1), F.lit(SCORES - 1)), lambda k: F.ceil(k * F.col("n") / SCORES))).alias("place"),
    ).filter("lower < place AND place <= last")
    limits: dict[str, list] = {row.measure: [] for row in cuts}
    for row in found.collect():
        limits[row.measure].append(row.value)
    return limits


def customer_rfm_scores(habits: DataFrame) -> DataFrame:
    """Adds a score from 1 to 5 (best) for each of the three habits; equal values score alike."""
    better = {"recency": -F.col("recency_days"), "frequency": F.col("n_orders"), "revenue": F.col("revenue")}
    better = {name: value.cast("decimal(38,2)") for name, value in better.items()}
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in better.items()])
    limits = score_limits(habits.select(F.inline(measures)))
    scores = [
        sum(((value > F.lit(limit)).cast("int") for limit in limits.get(name, [])), F.lit(1)).alias(f"{name}_score")
        for name, value in better.items()
    ]
    return habits.select("*", *scores)
