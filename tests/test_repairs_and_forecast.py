"""Repaired events, and the revenue forecast, on made-up events and on generated ones."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ltvforge.operators import cleaning, forecast, repairs, scores
from ltvforge.plans import insights
from ltvforge.sources.tables import read_event_log
from tests.events import customer, log, order, visit

GOOD = "2024-03-04T10:00:00.000Z"


def test_only_the_form_of_times_and_amounts_is_repaired(spark):
    # Deliberately malformed times and amounts, made up for this test.
    texts = [
        (" 2024-03-04 10:00:00Z\n", "5", "2024-03-04T10:00:00.000Z", "5"),
        ("2024-03-04T10:00:00+0530", " 1,234,567.00 USD ", "2024-03-04T10:00:00.000+0530", "1234567.00 USD"),
        (GOOD, "USD -1,000", GOOD, "USD -1000"),
        (GOOD, "1,00", None, None), (GOOD, "0,123", None, None), (GOOD, "1,234.5,6", None, None), (GOOD, "1,234 EUR", None, None),
        (GOOD, None, None, None), (None, "5", None, None), ("2024-03-04  10:00:00Z", "5", None, None),
        ("2024-02-30 10:00:00Z", "5", None, None), ("2024-03-04 10:00:00", "5", None, None), ("2024-03-04 10:00:00Z", "5 EUR", None, None),
    ]
    events = log(spark, *[order("c", "o", time, amount) for time, amount, _, _ in texts], visit("c", "2024-03-04 10:00:00Z", total_amount=" x "))
    tried = repairs.repair_log(events)
    got = {r.seq: (r.event_time, r.total_amount) if r.is_repaired else None for r in tried.collect()}
    want = {i: (time, amount) if time else None for i, (_, _, time, amount) in enumerate(texts, 1)}
    assert got == want | {len(texts) + 1: (GOOD, " x ")}
    again = repairs.repair_log(tried.drop("reason", "is_repaired"))
    assert again.filter("is_repaired").isEmpty() and again.count() == sum(v is None for v in got.values())


def test_scores_of_ties_single_buyers_and_none(spark):
    habits = lambda *rows: spark.createDataFrame(rows, "customer_id string, recency_days bigint, n_orders bigint, revenue decimal(18,2)")
    score = lambda df: {r.customer_id: r[4:] for r in scores.customer_rfm_scores(df).collect()}
    assert score(habits()) == {}
    assert score(habits(("a", 3, 1, Decimal("-2.50")))) == {"a": (1, 1, 1)}
    many = spark.range(1000).selectExpr("string(id) customer_id", "id DIV 2 recency_days", "id % 3 n_orders", "decimal(id - 500) revenue")
    got = score(many)
    for i in range(1000):
        lower = (1000 - 2 * (i // 2 + 1), [0, 334, 667][i % 3], i)
        assert got[str(i)] == tuple(1 + 5 * w // 1000 for w in lower), i


def test_later_events_change_no_forecast(spark, sf001):
    typed = cleaning.typed_events(read_event_log(spark, sf001))
    cut = typed.agg(F.max("week_id")).first()[0] - timedelta(weeks=8)
    later = F.col("week_id") > F.lit(cut)
    changed = typed.withColumn("amount", F.when(later, F.col("amount") * 7).otherwise(F.col("amount")).cast("decimal(18,2)"))

    def forecasts(events):
        periods = forecast.customer_periods(events, cut)
        return {r[0]: r[1] for r in forecast.predict(periods, forecast.train(periods)).collect()}

    whole = forecasts(typed)
    assert len(whole) > 400
    for other in (changed, typed.filter(~later)):
        assert forecasts(other) == pytest.approx(whole, rel=1e-6, abs=1e-6)


def test_forecast_finds_the_buyers_of_unseen_weeks(spark, sf001):
    rows = insights.predict_customer_revenue(spark, sf001).collect()
    actual, expected = sum(float(r.actual_revenue) for r in rows), sum(r.predicted_revenue for r in rows)
    assert actual / 2 < expected < 2 * actual
    best = sorted(rows, key=lambda r: -r.predicted_revenue)[: len(rows) // 5]
    assert sum(float(r.actual_revenue) for r in best) / len(best) > 1.5 * actual / len(rows)


def test_forecast_without_an_earlier_period_goes_on_as_before(spark):
    typed = cleaning.typed_events(log(spark, customer("c", GOOD), customer("d", GOOD), order("c", "o", GOOD, "8.00")))
    periods = forecast.customer_periods(typed, date(2024, 3, 3) + timedelta(weeks=7))
    got = {r[0]: r[1] for r in forecast.predict(periods, forecast.train(periods)).collect()}
    assert got == {"c": 8.0, "d": 0.0}
    none = forecast.customer_periods(typed, date(2020, 1, 5))
    assert forecast.predict(none, forecast.train(none)).count() == 0
