"""Validation and typing of the raw event log.

The log arrives as text.  One pass de-duplicates re-delivered rows by ``seq``,
checks every time and order amount, and types the usable rows.  Rows that
cannot be used go to a quarantine with their reason instead of stopping the
run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ltvforge.functions.columns import (
    amount_is_good,
    event_date,
    event_instant,
    monday_week,
    parse_amount,
    time_is_good,
)

KNOWN_TYPES = ["CUSTOMER", "SITE_VISIT", "IMAGE", "ORDER"]
ACTIVITY_TYPES = ["SITE_VISIT", "ORDER", "IMAGE"]

PAYLOAD = [
    "last_name", "adr_city", "adr_state", "tags", "camera_make", "camera_model",
    "total_amount", "event_time", "customer_id", "batch",
]


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per ``seq``; a re-delivered batch repeats rows that are identical."""
    return log.dropDuplicates(["seq"])


def once(rows: DataFrame) -> DataFrame:
    """One row per event, for rows projected from the log including ``seq``.

    Rows that share a seq are copies of one delivered event, and every column
    here is computed from the row alone, so a plain ``distinct`` over the
    projected columns leaves one row per seq.  Unlike ``dropDuplicates`` by
    seq, it aggregates with hashing, lets filters on any column run before it
    (down to the Parquet scan), and keeps only the columns the caller uses.
    Operators call it right after selecting their columns; aggregates that
    copies cannot change (min, max, latest-wins) skip it.
    """
    return rows.distinct()


def with_reason(log: DataFrame) -> DataFrame:
    """Adds ``reason``: 'bad_time', 'bad_amount' (orders only) or null for usable rows."""
    return log.withColumn(
        "reason",
        F.when(~time_is_good("event_time"), F.lit("bad_time"))
        .when((F.col("type") == "ORDER") & ~amount_is_good("total_amount"), F.lit("bad_amount")),
    )


def validate_event_log(log: DataFrame) -> DataFrame:
    """Every distinct event that cannot be used, with its reason."""
    return once(
        with_reason(log)
        .filter(F.col("reason").isNotNull())
        .select("seq", "batch", "type", "event_time", "total_amount", "reason")
    )


def typed_events(log: DataFrame) -> DataFrame:
    """Usable events, typed, with their raw payload kept alongside.

    Copies of a re-delivered event are still present; see :func:`once`.  Adds ``customer`` (``customer_id``, else ``key``), the instant ``ts``, the
    local ``event_date``, the Monday-start ``week_id``, exact ``amount`` for
    orders and ``is_new`` (verb exactly 'NEW').
    """
    checked = with_reason(log).filter(F.col("reason").isNull()).drop("reason")
    return type_rows(checked)


def type_rows(checked: DataFrame) -> DataFrame:
    """Typed columns of rows already known to be usable and distinct."""
    return checked.select(
        "seq",
        "type",
        "verb",
        "key",
        F.coalesce("customer_id", "key").alias("customer"),
        event_instant("event_time").alias("ts"),
        event_date("event_time").alias("event_date"),
        monday_week(event_date("event_time")).alias("week_id"),
        F.when(F.col("type") == "ORDER", parse_amount("total_amount")).alias("amount"),
        F.coalesce(F.col("verb") == "NEW", F.lit(False)).alias("is_new"),
        *PAYLOAD,
    )


CLEAN_COLUMNS = [
    "seq", "type", "verb", "key", "customer", "ts", "event_date", "week_id", "amount", "is_new",
]


def clean_event_log(log: DataFrame) -> DataFrame:
    """The typed, de-duplicated log without payload columns."""
    return once(typed_events(log).select(*CLEAN_COLUMNS))
