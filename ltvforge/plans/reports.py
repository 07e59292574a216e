"""Jobs for documents, exports, data-quality reports and profile comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge import session
from ltvforge.operators import changes, documents, ltv, quality, warehouse, weekly
from ltvforge.plans.jobs import DEFAULT_X_EVENTS, DEFAULT_X_TABLES, _out, typed_log
from ltvforge.schemas import TABLE_NAMES
from ltvforge.sources import sinks
from ltvforge.sources.tables import read_event_log, read_table, read_tables


def customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.customer_documents(typed_log(spark, folder))


def customer_document_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer documents in parts of bounded size, one row per customer and part."""
    return documents.customer_document_parts(typed_log(spark, folder))


def export_customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents as JSON Lines and returns collection sizes read back."""
    path = _out(spark, folder, "customer_documents_json")
    sinks.write_documents(documents.document_texts(typed_log(spark, folder)), path)
    # Only the sizes are needed, so the entries are read without what they hold.
    back = spark.read.schema(
        "customer_id string, visits array<struct<>>, images map<string, struct<>>, orders map<string, struct<>>"
    ).json(path)
    return back.select(
        "customer_id",
        F.size("visits").alias("n_visits"),
        F.size("images").alias("n_images"),
        F.size("orders").alias("n_orders"),
    )


def export_top_customers(
    spark: SparkSession, folder: str, profile: str = "events", fmt: str = "csv"
) -> DataFrame:
    """Writes either profile's ranking as CSV or JSON Lines and returns it read back."""
    if profile == "events":
        ranking = ltv.top_customers_events(ltv.customer_ltv_events(typed_log(spark, folder)), DEFAULT_X_EVENTS)
    elif profile == "tables":
        session.configure(spark)
        ranking = ltv.top_customers_tables(
            ltv.customer_ltv_tables(read_table(spark, folder, "site_visits"), read_table(spark, folder, "order_versions")),
            DEFAULT_X_TABLES,
        )
    else:
        raise ValueError(f"unknown profile {profile!r}")
    path = _out(spark, folder, f"ranking_{profile}_{fmt}")
    sinks.write_ranking(ranking, path, fmt)
    return sinks.read_ranking(spark, path, fmt)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return quality.duplicate_keys(read_tables(spark, folder, TABLE_NAMES))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return quality.orphan_rows(read_tables(spark, folder, TABLE_NAMES))


def unregistered_activity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unregistered_activity(typed_log(spark, folder))


def quality_summary_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return quality.quality_summary_by_batch(read_event_log(spark, folder))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_events(typed_log(spark, folder))


def revenue_without_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue booked in weeks without a visit, which the LTV ignores, per profile."""
    typed = typed_log(spark, folder)
    events_side = (
        weekly.weekly_activity_events(typed, changes.order_deltas_events(typed))
        .filter((F.col("visits") == 0) & (F.col("revenue") != 0))
        .select(F.lit("events").alias("profile"), F.col("customer").alias("customer_id"), "week_id", "revenue")
    )
    visits = read_table(spark, folder, "site_visits")
    ov = read_table(spark, folder, "order_versions")
    tables_side = (
        weekly.weekly_revenue_tables(weekly.order_version_deltas(ov))
        .filter(F.col("revenue").isNotNull() & (F.col("revenue") != 0))
        .join(weekly.weekly_visits_tables(visits), ["customer_id", "week_id"], "left_anti")
        .select(F.lit("tables").alias("profile"), "customer_id", "week_id", "revenue")
    )
    return events_side.unionByName(tables_side)


def customer_ltv_from_derived_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables-profile LTV over site visits and order versions derived from the log."""
    typed = typed_log(spark, folder)
    return ltv.customer_ltv_tables(warehouse.derive_site_visits(typed), warehouse.derive_order_versions(typed))


def profile_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Both profiles' LTV per customer side by side, with both spans on every row."""
    typed = typed_log(spark, folder)
    events_ltv = ltv.customer_ltv_events(typed).select("customer_id", F.col("ltv").alias("ltv_events"))
    derived_visits = warehouse.derive_site_visits(typed)
    tables_ltv = ltv.customer_ltv_tables(derived_visits, warehouse.derive_order_versions(typed)).select(
        "customer_id", F.col("ltv").alias("ltv_tables")
    )
    span_events = weekly.event_span_weeks(typed).select("span_weeks").scalar()
    span_tables = weekly.visit_span_weeks_tables(weekly.weekly_visits_tables(derived_visits)).select(
        "span_weeks"
    ).scalar()
    return events_ltv.join(tables_ltv, "customer_id", "full").select(
        "customer_id",
        "ltv_events",
        "ltv_tables",
        span_events.alias("span_weeks_events"),
        span_tables.alias("span_weeks_tables"),
    )
