"""A forecast of each customer's revenue in the coming weeks, learned from how earlier weeks went on."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ltvforge.operators import changes, weekly
from ltvforge.operators.events import of_type

WEEKS_AHEAD = 8
FEATURES = ["recent_revenue", "recent_visits", "usual_revenue", "usual_visits"]
# Keeps the weights of features that say nearly the same from growing against each other.
RIDGE = 0.1


def customer_periods(typed: DataFrame, cut: date, weeks: int = WEEKS_AHEAD) -> DataFrame:
    """Each customer's features at the end of every period of ``weeks`` weeks, counted back from ``cut``.

    Period 0 ends with the week ``cut``.  Revenue and visits are for one
    period: in the latest one, and on average since the sign-up, where a
    customer's first period counts by its weeks.  ``next_revenue`` is that of
    the period after it, null for period 0.  Later events than those of the
    week ``cut`` are left out before orders are compared with their revisions,
    so they change nothing here.
    """
    known = typed.filter(F.col("week_id") <= F.lit(cut))
    period = lambda week: F.floor(F.datediff(F.lit(cut), week) / (7 * weeks)).cast("int")
    activity = weekly.weekly_activity_events(known, changes.order_deltas_events(known))
    sums = activity.groupBy(F.col("customer").alias("customer_id"), period("week_id").alias("period")).agg(
        F.sum("revenue").cast("double").alias("revenue"), F.sum("visits").cast("double").alias("visits")
    )
    signed_up = of_type(known, "CUSTOMER").groupBy(F.col("customer").alias("customer_id")).agg(F.min("week_id").alias("since"))
    cells = signed_up.select("customer_id", "since", F.explode(F.sequence(F.lit(0), period("since"))).alias("period"))
    filled = cells.join(sums, ["customer_id", "period"], "left").fillna(0.0, ["revenue", "visits"])
    in_order = Window.partitionBy("customer_id").orderBy(F.desc("period"))
    # Periods that the customer has been known for, in parts of a period.
    age = F.datediff(F.lit(cut), "since") / (7 * weeks) - F.col("period") + 1 / weeks
    share = F.least(age, F.lit(1.0))
    return filled.select(
        "customer_id", "period",
        (F.col("revenue") / share).alias("recent_revenue"), (F.col("visits") / share).alias("recent_visits"),
        (F.sum("revenue").over(in_order) / age).alias("usual_revenue"),
        (F.sum("visits").over(in_order) / age).alias("usual_visits"),
        F.lead("revenue").over(in_order).alias("next_revenue"),
    )


def train(periods: DataFrame) -> DataFrame:
    """One row with the weight of each feature and an ``intercept``, fitted to all periods that have a next one.

    Without any such period, revenue is expected to go on as before.
    """
    examples = periods.filter(F.col("next_revenue").isNotNull())
    weights = [0.0, 0.0, 1.0, 0.0, 0.0]
    if not examples.isEmpty():
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
        fitted = LinearRegression(labelCol="next_revenue", regParam=RIDGE).fit(rows)
        weights = [*map(float, fitted.coefficients), float(fitted.intercept)]
    return periods.sparkSession.createDataFrame([weights], ", ".join(f"{name} double" for name in [*FEATURES, "intercept"]))


def predict(periods: DataFrame, model: DataFrame) -> DataFrame:
    """``(customer_id, predicted_revenue)`` of the period after the latest one, by a model of :func:`train`."""
    weights = model.first()
    expected = sum((F.col(name) * weights[name] for name in FEATURES), F.lit(weights["intercept"]))
    return periods.filter("period = 0").select("customer_id", F.greatest(expected, F.lit(0.0)).alias("predicted_revenue"))
