"""Order-dependent updates: latest-wins records, revisions and resets.

The log is applied in arrival order (``seq``) unless a caller asks for event
time.  Latest-wins records are ``max_by`` aggregates, which combine partially
before the shuffle; revisions are a ``lag`` over each order's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ltvforge.operators.cleaning import once
from ltvforge.operators.events import of_type
from ltvforge.schemas import MONEY

ARRIVAL = "arrival"
EVENT_TIME = "event_time"


def order_key(order: str):
    """Sort key of events: arrival position, or instant then position."""
    if order == ARRIVAL:
        return F.col("seq")
    if order == EVENT_TIME:
        return F.struct("ts", "seq")
    raise ValueError(f"unknown event order {order!r}")


def current_customers(typed: DataFrame) -> DataFrame:
    """One row per registered customer from its CUSTOMER events.

    The latest event supplies name and address; the first fixes ``created_at``
    and the tie order ``first_seq``.
    """
    latest = F.max_by(
        F.struct("last_name", "adr_city", "adr_state", "verb", "event_date"), F.col("seq")
    )
    profile = once(of_type(typed, "CUSTOMER").select(
        "seq", "customer", "event_time", "last_name", "adr_city", "adr_state", "verb", "event_date"
    ))
    return (
        profile
        .groupBy(F.col("customer").alias("customer_id"))
        .agg(
            F.min_by("event_time", "seq").alias("created_at"),
            latest.alias("last"),
            F.min("seq").alias("first_seq"),
            F.count(F.lit(1)).alias("n_profile_events"),
        )
        .select(
            "customer_id",
            "created_at",
            F.when(F.col("last.verb") == "UPDATE", F.col("last.event_date")).alias("updated_at"),
            F.col("last.last_name").alias("last_name"),
            F.col("last.adr_city").alias("city"),
            F.col("last.adr_state").alias("state"),
            "first_seq",
            "n_profile_events",
        )
    )


def registered_customers(typed: DataFrame, order: str = ARRIVAL) -> DataFrame:
    """``(customer_id, first_seq)`` of every id with a CUSTOMER event.

    ``first_seq`` is the seq of the first CUSTOMER event in the chosen order.
    """
    first = F.min("seq") if order == ARRIVAL else F.min_by("seq", order_key(order))
    return (
        of_type(typed, "CUSTOMER")
        .groupBy(F.col("customer").alias("customer_id"))
        .agg(first.alias("first_seq"))
    )


def current_orders_events(typed: DataFrame) -> DataFrame:
    """Current state of each order ``(customer, key)``: latest amount and dates,
    and ``last_seq``, the seq of its latest event."""
    last = F.max_by(F.struct("amount", "is_new", "event_time"), F.col("seq"))
    events = once(of_type(typed, "ORDER").select("seq", "customer", "key", "amount", "is_new", "event_time"))
    return (
        events
        .groupBy("customer", F.col("key").alias("order_id"))
        .agg(
            last.alias("last"),
            F.max_by("event_time", F.when(F.col("is_new"), F.col("seq"))).alias("order_date"),
            F.count(F.lit(1)).alias("n_events"),
            F.max("seq").alias("last_seq"),
        )
        .select(
            "customer",
            "order_id",
            "order_date",
            F.when(~F.col("last.is_new"), F.col("last.event_time")).alias("update_date"),
            F.col("last.amount").alias("amount"),
            "n_events",
            "last_seq",
        )
    )


def current_images(typed: DataFrame) -> DataFrame:
    """The last upload of each ``(customer, image id)``, with its ``last_seq``."""
    last = F.max_by(F.struct("event_date", "camera_make", "camera_model", "ts", "seq"), F.col("seq"))
    return (
        of_type(typed, "IMAGE")
        .groupBy("customer", F.col("key").alias("image_id"))
        .agg(last.alias("last"))
        .select(
            "customer",
            "image_id",
            F.col("last.event_date").alias("upload_date"),
            F.col("last.camera_make").alias("camera_make"),
            F.col("last.camera_model").alias("camera_model"),
            F.col("last.ts").alias("upload_ts"),
            F.col("last.seq").alias("last_seq"),
        )
    )


def booked_delta(previous):
    """Revenue change of an order event, given the ``previous`` amount of its order (null if none)."""
    return F.when(F.col("is_new"), F.col("amount")).otherwise(
        F.col("amount") - F.coalesce(previous, F.lit(0).cast(MONEY))
    ).cast(MONEY)


def order_deltas(orders: DataFrame, order: str = ARRIVAL) -> DataFrame:
    """Revenue change booked by each order event.

    ``orders`` holds ORDER rows of the clean log.  An order is ``(customer,
    key)``.  A new order books its full amount, also when repeated; a revision
    books the difference from the order's previous event, or its full amount if
    there is none.  Revisions that change nothing are dropped.
    """
    key = order_key(order)
    # Copies are combined map-side by the distinct before any shuffle, so a
    # much re-delivered event costs one row per task; the window then shuffles
    # the distinct rows by order.
    orders = once(orders.select("seq", "customer", "key", "week_id", "is_new", "amount", "ts"))
    w = Window.partitionBy("customer", "key").orderBy(key)
    return (
        orders.withColumn("delta", booked_delta(F.lag("amount").over(w)))
        .filter(F.col("is_new") | (F.col("delta") != 0))
        .select(
            "seq", "customer", F.col("key").alias("order_id"), "week_id", "is_new", "amount",
            "delta",
        )
    )


def order_deltas_events(typed: DataFrame, order: str = ARRIVAL) -> DataFrame:
    """:func:`order_deltas` over every ORDER event of the clean log."""
    return order_deltas(of_type(typed, "ORDER"), order)


def last_profile_seq(typed: DataFrame) -> DataFrame:
    """``(customer, reset_seq)``: seq of each customer's last CUSTOMER event."""
    return of_type(typed, "CUSTOMER").groupBy("customer").agg(F.max("seq").alias("reset_seq"))


def activity_since_reset(typed: DataFrame) -> DataFrame:
    """Activity after its customer's last CUSTOMER event, typed rows unchanged.

    A new CUSTOMER event erases earlier activity of that customer, so only
    visits, orders and images with a higher seq survive.  Activity of ids
    without a CUSTOMER event is dropped.  The rows are then dealt by seq: left
    by customer, they would keep all activity of a busy one in a single task.
    """
    activity = typed.filter(F.col("type").isin("SITE_VISIT", "ORDER", "IMAGE"))
    return (
        activity.join(last_profile_seq(typed), "customer")
        .filter(F.col("seq") > F.col("reset_seq"))
        .drop("reset_seq")
        .repartition("seq")
    )


def customer_profile_history(typed: DataFrame) -> DataFrame:
    """Every CUSTOMER event as a profile version with the period it was current."""
    w = Window.partitionBy("customer").orderBy("seq")
    nxt = F.lead("ts").over(w)
    profile = once(of_type(typed, "CUSTOMER").select("customer", "seq", "last_name", "adr_city", "adr_state", "ts"))
    return profile.select(
        F.col("customer").alias("customer_id"),
        F.row_number().over(w).cast("int").alias("version"),
        "seq",
        "last_name",
        F.col("adr_city").alias("city"),
        F.col("adr_state").alias("state"),
        F.col("ts").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead("seq").over(w).isNull().alias("is_current"),
    )
