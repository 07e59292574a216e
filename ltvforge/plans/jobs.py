"""Batch jobs over the event log and the normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge import session
from ltvforge.operators import changes, cleaning, events, ltv, repairs, weekly
from ltvforge.sources import sinks
from ltvforge.sources.tables import read_event_log, read_table

DEFAULT_X_EVENTS = 10
DEFAULT_X_TABLES = 1


def _out(spark: SparkSession, folder: str, *parts: str) -> str:
    return session.store_dir(spark, session.dataset_tag(folder), *parts)


def typed_log(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return cleaning.typed_events(read_event_log(spark, folder))


# Cleaning ------------------------------------------------------------------


def validate_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected events with their reason, stored as the quarantine table."""
    session.configure(spark)
    path = _out(spark, folder, "quarantine")
    sinks.write_table(cleaning.validate_event_log(read_event_log(spark, folder)), path)
    return spark.read.parquet(path)


def clean_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, de-duplicated log, stored as a table next to its quarantine."""
    session.configure(spark)
    log = read_event_log(spark, folder)
    sinks.write_table(cleaning.validate_event_log(log), _out(spark, folder, "quarantine"))
    path = _out(spark, folder, "clean_event_log")
    sinks.write_table(cleaning.clean_event_log(log), path)
    return spark.read.parquet(path)


def repair_rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Adds events that only needed a new form to the stored clean log; the others stay in the quarantine."""
    session.configure(spark)
    log = read_event_log(spark, folder)
    path = _out(spark, folder, "repairs")
    sinks.write_table(repairs.repair_log(log).dropDuplicates(["seq"]), path)
    tried = spark.read.parquet(path)
    repaired = cleaning.clean_event_log(tried.filter("is_repaired").drop("reason", "is_repaired"))
    sinks.write_table(cleaning.clean_event_log(log).unionByName(repaired), _out(spark, folder, "repaired_event_log"))
    beyond = tried.filter("NOT is_repaired").select("seq", "batch", "type", "event_time", "total_amount", "reason")
    sinks.write_table(beyond, _out(spark, folder, "quarantine_after_repair"))
    return tried.select("seq", "reason", "is_repaired", "event_time", "total_amount")


def order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed amount of every order event, whatever its time, with an ``ok`` flag."""
    from ltvforge.functions.columns import parse_amount

    session.configure(spark)
    orders = read_event_log(spark, folder).filter(F.col("type") == "ORDER")
    amount = parse_amount("total_amount")
    return cleaning.once(
        orders.select("seq", "total_amount", amount.alias("amount"), amount.isNotNull().alias("ok"))
    )


# Typed selections -----------------------------------------------------------


def customer_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.customer_events(typed_log(spark, folder))


def visit_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.visit_events(typed_log(spark, folder))


def order_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.order_events(typed_log(spark, folder))


def image_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.image_events(typed_log(spark, folder))


def visit_tags(spark: SparkSession, folder: str) -> DataFrame:
    return events.visit_tags(typed_log(spark, folder))


def week_labels(spark: SparkSession, folder: str) -> DataFrame:
    return events.week_labels(typed_log(spark, folder))


# Change handling --------------------------------------------------------------


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    return changes.current_customers(typed_log(spark, folder))


def current_orders_events(spark: SparkSession, folder: str) -> DataFrame:
    return changes.current_orders_events(typed_log(spark, folder)).drop("last_seq")


def current_images(spark: SparkSession, folder: str) -> DataFrame:
    return changes.current_images(typed_log(spark, folder)).drop("upload_ts", "last_seq")


def activity_since_reset(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.once(
        changes.activity_since_reset(typed_log(spark, folder)).select("seq", "type", "customer", "key", "week_id")
    )


def order_deltas_events(spark: SparkSession, folder: str) -> DataFrame:
    return changes.order_deltas_events(typed_log(spark, folder))


def customer_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    return changes.customer_profile_history(typed_log(spark, folder))


# Events profile ---------------------------------------------------------------


def event_span_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.event_span_weeks(typed_log(spark, folder))


def weekly_activity_events(spark: SparkSession, folder: str) -> DataFrame:
    typed = typed_log(spark, folder)
    return weekly.weekly_activity_events(typed, changes.order_deltas_events(typed))


def customer_ltv_events(spark: SparkSession, folder: str) -> DataFrame:
    return ltv.customer_ltv_events(typed_log(spark, folder))


def customer_ltv_events_reset(spark: SparkSession, folder: str) -> DataFrame:
    return ltv.customer_ltv_events(typed_log(spark, folder), history=ltv.RESET)


def customer_ltv_events_time_order(spark: SparkSession, folder: str) -> DataFrame:
    return ltv.customer_ltv_events(typed_log(spark, folder), order=changes.EVENT_TIME)


def top_customers_ltv_events(
    spark: SparkSession, folder: str, x: int = DEFAULT_X_EVENTS
) -> DataFrame:
    """The main job: the X registered customers with the highest LTV, written as CSV."""
    ranking = ltv.top_customers_events(ltv.customer_ltv_events(typed_log(spark, folder)), x)
    path = _out(spark, folder, "top_customers_events")
    sinks.write_ranking(ranking, path, "csv")
    return sinks.read_ranking(spark, path, "csv")


def top_customers_ltv_events_reset(
    spark: SparkSession, folder: str, x: int = DEFAULT_X_EVENTS
) -> DataFrame:
    """The ranking in which a new CUSTOMER event erases the customer's earlier activity, written as CSV."""
    ranking = ltv.top_customers_events(ltv.customer_ltv_events(typed_log(spark, folder), history=ltv.RESET), x)
    path = _out(spark, folder, "top_customers_events_reset")
    sinks.write_ranking(ranking, path, "csv")
    return sinks.read_ranking(spark, path, "csv")


def top_customers_ltv_events_plan(spark: SparkSession, folder: str, x: int = DEFAULT_X_EVENTS) -> DataFrame:
    """The ranking of :func:`top_customers_ltv_events` as a lazy plan, without writing it."""
    return ltv.top_customers_events(ltv.customer_ltv_events(typed_log(spark, folder)), x)


# Tables profile ---------------------------------------------------------------


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    session.configure(spark)
    return [read_table(spark, folder, n) for n in names]


def weekly_visits_tables(spark: SparkSession, folder: str) -> DataFrame:
    (visits,) = _tables(spark, folder, "site_visits")
    return weekly.weekly_visits_tables(visits)


def visit_span_weeks_tables(spark: SparkSession, folder: str) -> DataFrame:
    (visits,) = _tables(spark, folder, "site_visits")
    return weekly.visit_span_weeks_tables(weekly.weekly_visits_tables(visits))


def order_version_deltas(spark: SparkSession, folder: str) -> DataFrame:
    (ov,) = _tables(spark, folder, "order_versions")
    return weekly.order_version_deltas(ov)


def weekly_revenue_tables(spark: SparkSession, folder: str) -> DataFrame:
    (ov,) = _tables(spark, folder, "order_versions")
    return weekly.weekly_revenue_tables(weekly.order_version_deltas(ov))


def visit_weeks_with_revenue(spark: SparkSession, folder: str) -> DataFrame:
    visits, ov = _tables(spark, folder, "site_visits", "order_versions")
    return weekly.visit_weeks_with_revenue(
        weekly.weekly_visits_tables(visits),
        weekly.weekly_revenue_tables(weekly.order_version_deltas(ov)),
    )


def current_orders_tables(spark: SparkSession, folder: str) -> DataFrame:
    (ov,) = _tables(spark, folder, "order_versions")
    return weekly.current_orders_tables(ov)


def customer_ltv_tables(spark: SparkSession, folder: str) -> DataFrame:
    visits, ov = _tables(spark, folder, "site_visits", "order_versions")
    return ltv.customer_ltv_tables(visits, ov)


def top_customers_ltv_tables(
    spark: SparkSession, folder: str, x: int = DEFAULT_X_TABLES
) -> DataFrame:
    """The X highest tables-profile LTVs, exported as CSV with a header."""
    visits, ov = _tables(spark, folder, "site_visits", "order_versions")
    ranking = ltv.top_customers_tables(ltv.customer_ltv_tables(visits, ov), x)
    path = _out(spark, folder, "top_customers_tables")
    sinks.write_ranking(ranking, path, "csv")
    return sinks.read_ranking(spark, path, "csv")
