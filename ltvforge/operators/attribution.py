"""Crediting orders to the site visit before them, and to its tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ltvforge.functions.columns import typed_tags
from ltvforge.operators import changes
from ltvforge.operators.cleaning import once
from ltvforge.operators.events import of_type
from ltvforge.schemas import MONEY


def last_visits_before(orders: DataFrame, visits: DataFrame, bucket: str = "hour") -> DataFrame:
    """``orders`` (``customer, ts, ...``) with ``visit_seq``, the customer's latest visit not after ``ts``.

    Ties go to the higher seq; without such a visit it is null.  A customer's
    time is cut into buckets: the visit is looked for among the events of the
    order's bucket, and else is the last one of the latest bucket before.  So no
    task needs all events of a busy customer, only one row for each bucket.
    """
    start = F.date_trunc(bucket, "ts").alias("bucket")
    seen = visits.select("customer", start, "ts", F.struct("ts", F.col("seq").alias("visit_seq")).alias("visit"))
    last = seen.groupBy("customer", "bucket").agg(F.max("visit").alias("visit"))
    payload = F.struct(*[F.col(f"`{c}`") for c in orders.columns])
    placed = orders.select("customer", start, "ts", payload.alias("order"))
    # Visits come before orders of the same instant.
    within = Window.partitionBy("customer", "bucket").orderBy("ts", F.col("order").isNotNull(), "visit.visit_seq").rowsBetween(Window.unboundedPreceding, 0)
    near = (
        placed.withColumn("visit", F.lit(None).cast(seen.schema["visit"].dataType))
        .unionByName(seen.withColumn("order", F.lit(None).cast(placed.schema["order"].dataType)))
        .withColumn("visit", F.last("visit", ignorenulls=True).over(within)).filter("order is not null")
    )
    buckets = last.unionByName(placed.select("customer", "bucket", F.lit(None).cast(last.schema["visit"].dataType).alias("visit")).distinct())
    earlier = Window.partitionBy("customer").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    far = buckets.groupBy("customer", "bucket").agg(F.max("visit").alias("visit")).select(
        "customer", "bucket", F.max("visit").over(earlier).alias("far")
    )
    return near.join(far, ["customer", "bucket"], "left").select(
        "order.*", F.coalesce("visit", "far")["visit_seq"].alias("visit_seq")
    )


def placed_orders(typed: DataFrame) -> DataFrame:
    """``customer, order_id, ts, amount``: each order at the time of its first event, with its current amount."""
    events = once(of_type(typed, "ORDER").select("seq", "customer", "key", "ts", "amount"))
    return events.groupBy("customer", F.col("key").alias("order_id")).agg(
        F.min_by("ts", "seq").alias("ts"), F.max_by("amount", "seq").alias("amount")
    )


def revenue_by_visit_tag(typed: DataFrame) -> DataFrame:
    """Visits, and the orders and revenue credited to them, for each tag key and value.

    An order is credited to its customer's last visit before it, and counts for
    every tag of that visit.  The row without key and value covers visits
    without tags, and orders after such a visit or none.
    """
    visits = once(of_type(typed, "SITE_VISIT").select("seq", "customer", "ts", "tags"))
    credited = last_visits_before(placed_orders(typed), visits).groupBy(F.col("visit_seq").alias("seq")).agg(
        F.count("*").alias("n_orders"), F.sum("amount").alias("revenue")
    )
    pairs = F.array_distinct(F.flatten(F.transform(typed_tags("tags"), F.map_entries)))
    tagged = visits.join(credited.filter("seq is not null"), "seq", "left").select(
        F.explode_outer(pairs).alias("tag"), F.lit(1).cast("bigint").alias("n_visits"), "n_orders", "revenue"
    )
    untagged = F.lit(None).cast(tagged.schema["tag"].dataType).alias("tag")
    # The aggregate without keys is there even if no order is.
    unvisited = credited.filter("seq is null").agg(F.sum("n_orders").alias("n_orders"), F.sum("revenue").alias("revenue"))
    return tagged.unionByName(unvisited.select(untagged, F.lit(0).cast("bigint").alias("n_visits"), "n_orders", "revenue")).groupBy(
        F.col("tag.key").alias("tag_key"), F.col("tag.value").alias("tag_value")
    ).agg(
        F.sum("n_visits").alias("n_visits"), F.coalesce(F.sum("n_orders"), F.lit(0)).alias("n_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
