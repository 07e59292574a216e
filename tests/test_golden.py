"""The figures of the original application's sample data, rebuilt as test rows.

Customer A and B, 2017, with a seven-week span.  The expected values follow
from the formula by hand: A = 1480.726530612, B = 1212.767346939 from the
log; with B's mid-February visit and order moved ten days earlier in the
tables, B = 1697.110204082.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from ltvforge.operators import cleaning, ltv
from tests.events import customer, image, log, order, table, visit

A, B = "96f55c7d8f42", "96f55c7d8f41"


def golden_log(spark):
    return log(
        spark,
        customer(A, "2017-01-03T12:45:00.000Z"),
        visit(A, "2017-01-03T12:45:00.000Z"),
        visit(A, "2017-01-06T12:45:00.000Z"),
        order(A, "o-a1", "2017-01-06T12:50:00.000Z", "12.34 USD"),
        image(A, "i-a1", "2017-01-06T12:52:00.000Z"),
        visit(A, "2017-01-20T12:45:00.000Z"),
        order(A, "o-a2", "2017-01-20T12:50:00.000Z", "40.34 USD"),
        customer(B, "2017-01-06T12:00:00.000Z"),
        visit(B, "2017-01-06T12:45:00.000Z"),
        order(B, "o-b1", "2017-01-06T12:50:00.000Z", "13.34 USD"),
        image(B, "i-b1", "2017-01-07T10:00:00.000Z"),
        visit(B, "2017-02-15T12:45:00.000Z"),
        order(B, "o-b2", "2017-02-15T12:50:00.000Z", "17.34 USD"),
        visit(B, "2017-02-16T12:45:00.000Z"),
        order(B, "o-b3", "2017-02-16T12:50:00.000Z", "5.48 USD"),
        visit(B, "2017-02-20T12:45:00.000Z"),
        order(B, "o-b2", "2017-02-20T12:55:00.000Z", "21.16 USD", verb="UPDATE"),
    )


def test_events_profile_golden(spark):
    typed = cleaning.typed_events(golden_log(spark))
    rows = {r["customer_id"]: r for r in ltv.customer_ltv_events(typed).collect()}
    assert math.isclose(rows[A]["ltv"], 1480.726530612, rel_tol=1e-8)
    assert math.isclose(rows[B]["ltv"], 1212.767346939, rel_tol=1e-8)
    assert math.isclose(rows[A]["weekly_rev_per_visits_revenue"], 6.644285714, rel_tol=1e-8)
    assert math.isclose(rows[B]["weekly_average_visits"], 4 / 7, rel_tol=1e-12)
    top = ltv.top_customers_events(ltv.customer_ltv_events(typed), 1).collect()
    assert [(r["rank"], r["customer_id"]) for r in top] == [(1, A)]


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_tables_profile_golden(spark):
    visits = table(spark, "site_visits", [
        (A, _ts("2017-01-03 12:45:00"), "p", "{}"),
        (A, _ts("2017-01-06 12:45:00"), "p", "{}"),
        (A, _ts("2017-01-20 12:45:00"), "p", "{}"),
        (B, _ts("2017-01-06 12:46:00"), "p", "{}"),
        (B, _ts("2017-02-06 12:45:00"), "p", "{}"),
        (B, _ts("2017-02-15 12:45:00"), "p", "{}"),
        (B, _ts("2017-02-20 12:45:00"), "p", "{}"),
    ])
    versions = table(spark, "order_versions", [
        ("o-a1", 1, _ts("2017-01-06 12:50:00"), A, Decimal("12.34")),
        ("o-a2", 1, _ts("2017-01-20 12:50:00"), A, Decimal("40.34")),
        ("o-b1", 1, _ts("2017-01-06 12:50:00"), B, Decimal("13.34")),
        ("o-b2", 1, _ts("2017-02-15 12:50:00"), B, Decimal("17.34")),
        ("o-b3", 1, _ts("2017-02-06 12:50:00"), B, Decimal("5.48")),
        ("o-b2", 2, _ts("2017-02-20 12:55:00"), B, Decimal("21.16")),
    ])
    rows = {r["customer_id"]: r["ltv"] for r in ltv.customer_ltv_tables(visits, versions).collect()}
    assert math.isclose(rows[A], 1480.726530612, rel_tol=1e-8)
    assert math.isclose(rows[B], 1697.110204082, rel_tol=1e-8)
    top = ltv.top_customers_tables(ltv.customer_ltv_tables(visits, versions), 1).collect()
    assert top[0]["customer_id"] == B


def test_single_sample_week(spark):
    events = log(
        spark,
        customer(A, "2017-01-06T10:00:00.000Z"),
        visit(A, "2017-01-06T10:05:00.000Z"),
        order(A, "o1", "2017-01-06T10:10:00.000Z", "12.34 USD"),
    )
    typed = cleaning.typed_events(events)
    (row,) = ltv.customer_ltv_events(typed).collect()
    assert math.isclose(row["ltv"], 6416.8, rel_tol=1e-9)
    visits = table(spark, "site_visits", [(A, _ts("2017-01-06 10:05:00"), "p", None)])
    versions = table(spark, "order_versions", [("o1", 1, _ts("2017-01-06 10:10:00"), A, Decimal("12.34"))])
    (trow,) = ltv.customer_ltv_tables(visits, versions).collect()
    assert trow["ltv"] is None
