"""Cases where the two profiles, or a careless implementation, would differ."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ltvforge.functions.columns import monday_week, parse_amount, sunday_week, time_is_good
from ltvforge.operators import changes, cleaning, events, ltv, weekly
from ltvforge.operators.events import of_type as events_of
from tests.events import customer, log, order, table, visit


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_week_labels_of_a_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    got = df.select(monday_week("d").alias("m"), sunday_week("d").alias("s")).collect()
    assert got[0]["m"] == dt.date(2023, 12, 31) and got[0]["s"] == dt.date(2024, 1, 7)
    assert got[1]["m"] == dt.date(2024, 1, 7) and got[1]["s"] == dt.date(2024, 1, 7)


def test_offset_keeps_local_date_and_utc_instant(spark):
    typed = cleaning.typed_events(log(spark, visit("c", "2024-03-03T23:10:00.000-05:00")))
    r = one(typed)
    assert r["event_date"] == dt.date(2024, 3, 3)
    assert r["week_id"] == dt.date(2024, 2, 25)
    assert one(typed.select(F.date_format("ts", "yyyy-MM-dd HH:mm").alias("t")))["t"] == "2024-03-04 04:10"


@pytest.mark.parametrize(
    "text, good",
    [
        ("2024-03-03T23:10:00.000Z", True),
        ("2024-03-03T23:10:00.5+0530", True),
        ("2024-03-03T23:10:00.123456-08:00", True),
        ("2024-03-03T23:10:00Z", False),
        ("2024-06-31T10:00:00.000Z", False),
        ("2024-03-03T24:10:00.000Z", False),
        ("2024-05-07 09:14:03.120+00:00", False),
        ("yesterday", False),
        ("", False),
        (None, False),
    ],
)
def test_time_validity(spark, text, good):
    df = spark.createDataFrame([(text,)], "t string")
    assert one(df.select(time_is_good("t").alias("ok")))["ok"] is good


@pytest.mark.parametrize(
    "text, value",
    [
        ("9.50 USD", Decimal("9.50")),
        ("USD 9.50", Decimal("9.50")),
        ("USD", Decimal("0.00")),
        ("", Decimal("0.00")),
        ("-3 USD", Decimal("-3.00")),
        ("1.005 USD", Decimal("1.01")),
        ("-1.005 USD", Decimal("-1.01")),
        ("12.50USD", Decimal("12.50")),
        ("9.50 EUR", None),
        ("1,200.00 USD", None),
        (" 24.00 USD ", None),
        ("\t9.50\nUSD", Decimal("9.50")),
        ("USD\x0b7\r", Decimal("7.00")),
        ("\f 8 \r\nUSD", Decimal("8.00")),
        ("U S D", None),
        (None, None),
    ],
)
def test_amount_parsing(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert one(df.select(parse_amount("t").alias("a")))["a"] == value


def test_spans_of_the_two_profiles(spark):
    typed = cleaning.typed_events(log(
        spark, visit("c", "2024-01-06T12:00:00.000Z"), visit("c", "2024-01-13T12:00:00.000Z")
    ))
    assert one(weekly.event_span_weeks(typed))["span_weeks"] == 2
    visits = table(spark, "site_visits", [
        ("c", dt.datetime(2024, 1, 6, 12), "p", None), ("c", dt.datetime(2024, 1, 13, 12), "p", None),
    ])
    assert one(weekly.visit_span_weeks_tables(weekly.weekly_visits_tables(visits)))["span_weeks"] == 1


def test_zero_span(spark):
    typed = cleaning.typed_events(log(
        spark, customer("c", "2024-01-08T08:00:00.000Z"), visit("c", "2024-01-08T09:00:00.000Z"),
        order("c", "o", "2024-01-08T10:00:00.000Z", "5 USD"),
    ))
    assert one(weekly.event_span_weeks(typed))["span_weeks"] == 1
    visits = table(spark, "site_visits", [("c", dt.datetime(2024, 1, 8, 9), "p", None)])
    versions = table(spark, "order_versions", [("o", 1, dt.datetime(2024, 1, 8, 10), "c", Decimal("5"))])
    assert one(ltv.customer_ltv_tables(visits, versions))["ltv"] is None


def test_empty_log_span_is_null(spark):
    typed = cleaning.typed_events(log(spark, visit("c", "not a time")))
    assert one(weekly.event_span_weeks(typed))["span_weeks"] is None


def deltas_of(spark, *evs):
    typed = cleaning.typed_events(log(spark, *evs))
    return [r["delta"] for r in changes.order_deltas_events(typed).orderBy("seq").collect()]


def test_revisions_book_differences(spark):
    assert deltas_of(
        spark,
        order("c", "o", "2024-01-08T10:00:00.000Z", "10 USD"),
        order("c", "o", "2024-01-09T10:00:00.000Z", "25 USD", verb="UPDATE"),
        order("c", "o", "2024-01-10T10:00:00.000Z", "25 USD", verb="UPDATE"),
        order("c", "o", "2024-01-11T10:00:00.000Z", "5 USD", verb="UPDATE"),
    ) == [Decimal("10.00"), Decimal("15.00"), Decimal("-20.00")]


def test_repeated_new_books_full_amount_twice(spark):
    evs = [order("c", "o", "2024-01-08T10:00:00.000Z", "10 USD"), order("c", "o", "2024-01-08T11:00:00.000Z", "10 USD")]
    assert deltas_of(spark, *evs) == [Decimal("10.00"), Decimal("10.00")]
    typed = cleaning.typed_events(log(spark, *evs))
    assert one(changes.current_orders_events(typed))["amount"] == Decimal("10.00")


def test_revision_without_new(spark):
    evs = [order("c", "o", "2024-01-08T10:00:00.000Z", "7 USD", verb="UPDATE")]
    assert deltas_of(spark, *evs) == [Decimal("7.00")]
    typed = cleaning.typed_events(log(spark, *evs))
    assert one(changes.current_orders_events(typed))["order_date"] is None


def test_redelivered_copy_counts_once(spark):
    e = order("c", "o", "2024-01-08T10:00:00.000Z", "10 USD", seq=5)
    assert deltas_of(spark, e, dict(e)) == [Decimal("10.00")]


def test_version_gap_counts_full_amount(spark):
    versions = table(spark, "order_versions", [
        ("o", 1, dt.datetime(2024, 1, 8), "c", Decimal("10")),
        ("o", 3, dt.datetime(2024, 1, 9), "c", Decimal("25")),
    ])
    got = [r["delta"] for r in weekly.order_version_deltas(versions).orderBy("version").collect()]
    assert got == [Decimal("10.00"), Decimal("25.00")]


def test_version_after_ambiguous_or_null_version_counts_full_amount(spark):
    versions = table(spark, "order_versions", [
        ("o", 1, dt.datetime(2024, 1, 8), "c", Decimal("10")),
        ("o", 2, dt.datetime(2024, 1, 9), "c", Decimal("12")),
        ("o", 2, dt.datetime(2024, 1, 9), "c", Decimal("13")),
        ("o", 3, dt.datetime(2024, 1, 10), "c", Decimal("20")),
        ("o", 3, dt.datetime(2024, 1, 10), "c", Decimal("20")),
        ("o", 4, dt.datetime(2024, 1, 11), "c", None),
        ("o", 5, dt.datetime(2024, 1, 12), "c", Decimal("7")),
        ("o", 6, dt.datetime(2024, 1, 13), "c", Decimal("4.5")),
    ])
    got = [(r["version"], r["delta"]) for r in weekly.order_version_deltas(versions).orderBy("version").collect()]
    # Version 2 is ambiguous and left out; 3 follows it, 5 follows a null amount.
    assert got == [
        (1, Decimal("10.00")), (3, Decimal("20.00")), (4, None), (5, Decimal("7.00")), (6, Decimal("-2.50"))
    ]


def test_current_order_of_tables_flags_an_ambiguous_top_version(spark):
    versions = table(spark, "order_versions", [
        ("a", 1, dt.datetime(2024, 1, 8), "c", Decimal("10")),
        ("a", 1, dt.datetime(2024, 1, 8), "c", Decimal("10")),
        ("a", 3, dt.datetime(2024, 1, 9), "c", Decimal("12")),
        ("a", 3, dt.datetime(2024, 1, 9), "c", Decimal("13")),
        ("b", 2, dt.datetime(2024, 2, 1), "d", None),
        ("b", 1, dt.datetime(2024, 1, 30), "d", Decimal("5")),
    ])
    rows = {r["order_id"]: r for r in weekly.current_orders_tables(versions).collect()}
    a, b = rows["a"], rows["b"]
    assert (a["version"], a["amount"], a["order_time"], a["ambiguous"]) == (3, None, None, True)
    assert (a["first_time"], a["n_versions"]) == (dt.datetime(2024, 1, 8), 2)
    assert (b["version"], b["amount"], b["ambiguous"], b["n_versions"]) == (2, None, False, 2)
    assert (b["order_time"], b["first_time"]) == (dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 30))


def test_order_week_without_visit_adds_nothing(spark):
    typed = cleaning.typed_events(log(
        spark,
        customer("c", "2024-01-01T08:00:00.000Z"),
        visit("c", "2024-01-02T08:00:00.000Z"),
        order("c", "o", "2024-01-09T08:00:00.000Z", "100 USD"),
    ))
    wk = weekly.weekly_activity_events(typed, changes.order_deltas_events(typed)).collect()
    assert sorted((r["visits"], r["revenue"]) for r in wk) == [(0, Decimal("100.00")), (1, Decimal("0.00"))]
    assert one(ltv.customer_ltv_events(typed))["ltv"] == 0.0


def test_no_activity_is_zero_and_unknown_customer_absent(spark):
    typed = cleaning.typed_events(log(
        spark,
        customer("c", "2024-01-01T08:00:00.000Z"),
        visit("ghost", "2024-01-02T08:00:00.000Z"),
    ))
    rows = ltv.customer_ltv_events(typed).collect()
    assert [(r["customer_id"], r["ltv"], r["weekly_average_visits"]) for r in rows] == [("c", 0.0, 0.0)]


def test_customer_update_keep_and_reset(spark):
    evs = [
        customer("c", "2024-01-01T08:00:00.000Z"),
        visit("c", "2024-01-02T08:00:00.000Z"),
        order("c", "o", "2024-01-02T09:00:00.000Z", "10 USD"),
        customer("c", "2024-01-03T08:00:00.000Z", verb="UPDATE", city="Shelbyville"),
    ]
    typed = cleaning.typed_events(log(spark, *evs))
    assert one(ltv.customer_ltv_events(typed))["ltv"] > 0
    assert one(ltv.customer_ltv_events(typed, history=ltv.RESET))["ltv"] == 0.0
    cur = one(changes.current_customers(typed))
    assert cur["city"] == "Shelbyville" and cur["updated_at"] == dt.date(2024, 1, 3)
    assert cur["created_at"] == "2024-01-01T08:00:00.000Z" and cur["n_profile_events"] == 2


def test_unknown_type_widens_span_only(spark):
    base = [customer("c", "2024-01-01T08:00:00.000Z"), visit("c", "2024-01-02T08:00:00.000Z")]
    later = dict(type="ERROR", verb="NEW", key="e1", event_time="2024-02-02T08:00:00.000Z")
    short = one(weekly.event_span_weeks(cleaning.typed_events(log(spark, *base))))["span_weeks"]
    wide = one(weekly.event_span_weeks(cleaning.typed_events(log(spark, *base, later))))["span_weeks"]
    assert wide > short


def test_ties_and_limits(spark):
    evs = [
        customer("z", "2024-01-01T08:00:00.000Z"),
        customer("a", "2024-01-01T09:00:00.000Z"),
        visit("z", "2024-01-02T08:00:00.000Z"),
        visit("a", "2024-01-02T08:00:00.000Z"),
        order("z", "o1", "2024-01-02T09:00:00.000Z", "10 USD"),
        order("a", "o2", "2024-01-02T09:00:00.000Z", "10 USD"),
    ]
    scored = ltv.customer_ltv_events(cleaning.typed_events(log(spark, *evs)))
    assert [r["customer_id"] for r in ltv.top_customers_events(scored, 2).collect()] == ["z", "a"]
    assert ltv.top_customers_events(scored, 0).count() == 0
    assert ltv.top_customers_events(scored, 5).count() == 2
    with pytest.raises(ValueError):
        ltv.top_customers_events(scored, -1)
    tables_scored = scored.select("customer_id", "ltv")
    assert [r["customer_id"] for r in ltv.top_customers_tables(tables_scored, 2).collect()] == ["a", "z"]


def test_event_time_order_revises_late_events(spark):
    evs = [
        customer("c", "2024-01-01T08:00:00.000Z"),
        order("c", "o", "2024-01-03T08:00:00.000Z", "30 USD", verb="UPDATE"),
        order("c", "o", "2024-01-02T08:00:00.000Z", "10 USD"),
    ]
    typed = cleaning.typed_events(log(spark, *evs))
    arrival = [r["delta"] for r in changes.order_deltas_events(typed).orderBy("seq").collect()]
    by_time = [r["delta"] for r in changes.order_deltas_events(typed, changes.EVENT_TIME).orderBy("seq").collect()]
    assert arrival == [Decimal("30.00"), Decimal("10.00")]
    assert by_time == [Decimal("20.00"), Decimal("10.00")]


def test_visit_tags_shapes(spark):
    evs = [
        visit("c", "2024-01-02T08:00:00.000Z", tags='[{"a": "x"}, {"b": 5, "c": true}]'),
        visit("c", "2024-01-02T08:00:00.000Z", tags='{"solo": "y"}'),
        visit("c", "2024-01-02T08:00:00.000Z", tags='"just text"'),
        visit("c", "2024-01-02T08:00:00.000Z", tags="[]"),
        visit("c", "2024-01-02T08:00:00.000Z", tags="[1, {\"d\": \"é\"}]"),
        visit("c", "2024-01-02T08:00:00.000Z", tags=None),
    ]
    rows = events.visit_tags(cleaning.typed_events(log(spark, *evs))).collect()
    got = sorted((r["seq"], r["pos"], r["tag_key"], r["tag_value"]) for r in rows)
    assert got == [(1, 0, "a", "x"), (1, 1, "b", "5"), (1, 1, "c", "true"), (2, 0, "solo", "y"), (5, 1, "d", "é")]


@pytest.mark.parametrize("order_mode", [changes.ARRIVAL, changes.EVENT_TIME])
def test_one_pass_ltv_equals_step_by_step_route(spark, order_mode):
    # Made-up events: one visit and one revision delivered many times, a page
    # shared by every customer, a revision that arrives before its new order
    # in time, and activity of an unregistered id.
    visit_copy = visit("a", "2024-01-09T10:00:00.000Z", page="hot", seq=3)
    revision_copy = order("a", "o1", "2024-01-10T10:00:00.000Z", "12 USD", verb="UPDATE", seq=5)
    rows = [
        customer("a", "2024-01-01T08:00:00.000Z", seq=1),
        customer("b", "2024-01-02T08:00:00.000Z", seq=2),
        visit_copy,
        order("a", "o1", "2024-01-09T11:00:00.000Z", "10 USD", seq=4),
        revision_copy,
        visit("b", "2024-01-16T10:00:00.000Z", page="hot", seq=6),
        order("b", "o2", "2024-01-17T10:00:00.000Z", "4 USD", verb="UPDATE", seq=7),
        order("b", "o2", "2024-01-16T09:00:00.000Z", "3 USD", seq=8),
        visit("b", "2024-01-30T10:00:00.000Z", page="hot", seq=9),
        visit("z", "2024-01-30T11:00:00.000Z", page="hot", seq=10),
        customer("a", "2024-02-01T08:00:00.000Z", verb="UPDATE", seq=11),
    ]
    rows += [dict(visit_copy, batch="b-001")] * 20 + [dict(revision_copy, batch="b-002")] * 20
    typed = cleaning.typed_events(log(spark, *rows))
    one_pass = ltv.customer_ltv_events(typed, order=order_mode)
    deltas = changes.order_deltas(events_of(typed, "ORDER"), order_mode)
    weekly_rows = weekly.weekly_activity(events_of(typed, "SITE_VISIT"), deltas)
    stepwise = ltv.ltv_from_weekly(
        weekly_rows, changes.registered_customers(typed, order_mode), weekly.event_span_weeks(typed)
    )
    got = {r["customer_id"]: r["ltv"] for r in one_pass.collect()}
    want = {r["customer_id"]: r["ltv"] for r in stepwise.collect()}
    assert set(got) == {"a", "b"}
    assert got == pytest.approx(want)
    assert got["a"] > 0 and got["b"] > 0
