"""Typed selections of the clean log, one per event type.

Type matching is exact and case-sensitive: 'order' or 'Site_Visit' match no
selection, although such rows still widen the dataset span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ltvforge.functions.columns import json_array, tag_map
from ltvforge.functions.columns import sunday_week, tag_objects
from ltvforge.operators.cleaning import once


def of_type(typed: DataFrame, type_name: str) -> DataFrame:
    return typed.filter(F.col("type") == type_name)


def customer_events(typed: DataFrame) -> DataFrame:
    """Profile events with the nested address; ``updated_at`` is set on 'UPDATE' only."""
    return once(of_type(typed, "CUSTOMER").select(
        "seq",
        "customer",
        "event_time",
        F.when(F.col("verb") == "UPDATE", F.col("event_date")).alias("updated_at"),
        "last_name",
        F.struct(F.col("adr_city").alias("city"), F.col("adr_state").alias("state")).alias("address"),
    ))


def visit_events(typed: DataFrame) -> DataFrame:
    """Site visits, duplicates kept; the page id is the event key."""
    return once(of_type(typed, "SITE_VISIT").select(
        "seq",
        "customer",
        F.col("key").alias("page_id"),
        F.col("event_time").alias("effective_date"),
        "ts",
        "week_id",
        "tags",
    ))


def order_events(typed: DataFrame) -> DataFrame:
    """Order events; ``is_new`` only for verb exactly 'NEW', any other verb revises."""
    return once(of_type(typed, "ORDER").select(
        "seq",
        "customer",
        F.col("key").alias("order_id"),
        "verb",
        "is_new",
        "ts",
        "week_id",
        "amount",
    ))


def image_events(typed: DataFrame) -> DataFrame:
    """Image uploads with the nested camera data as given."""
    return once(of_type(typed, "IMAGE").select(
        "seq",
        "customer",
        F.col("key").alias("image_id"),
        F.col("event_date").alias("upload_date"),
        F.struct("camera_make", "camera_model").alias("camera_data"),
    ))


def visit_tags(typed: DataFrame) -> DataFrame:
    """One row per visit, tag object position and key.

    A lone object counts as an array of one.  Elements that are not objects,
    and tags that are not an array or object, give no rows.  Values that are
    not strings keep their JSON text.
    """
    visits = once(of_type(typed, "SITE_VISIT").select(
        "seq", "customer", F.col("key").alias("page_id"), "tags"
    ))
    t = F.trim(F.col("tags"))
    wrapped = F.when(t.startswith("{"), F.concat(F.lit("["), t, F.lit("]"))).otherwise(t)
    elements = visits.select(
        "seq", "customer", "page_id",
        F.posexplode(json_array(wrapped)).alias("pos", "element"),
    )
    objects = elements.filter(F.ltrim("element").startswith("{"))
    return objects.select(
        "seq", "customer", "page_id", F.col("pos").cast("int").alias("pos"),
        F.explode(tag_map(F.col("element"))).alias("tag_key", "tag_value"),
    )


def week_labels(typed: DataFrame) -> DataFrame:
    """Both profiles' week labels of every usable event."""
    return once(typed.select(
        "seq",
        "event_date",
        F.col("week_id").alias("monday_week"),
        sunday_week(F.to_date("ts")).alias("sunday_week"),
    ))


__all__ = [
    "customer_events", "visit_events", "order_events", "image_events", "visit_tags",
    "week_labels", "of_type", "tag_objects",
]
