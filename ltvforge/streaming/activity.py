"""Weekly activity on a stream, exact or closed by a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.operators.warehouse import merge_by_key
from ltvforge.schemas import MONEY
from ltvforge.sources import store
from ltvforge.streaming.common import DELTA_SCHEMA, clean_stream, parquet_stream, start

# Tumbling 7-day windows start on Thursdays counted from the epoch; shifting
# them by 4 days makes them start on Mondays.
MONDAY_OFFSET = "4 days"


def _activity_rows(spark: SparkSession, clean_sink: str, deltas_sink: str, files_per_trigger=None) -> DataFrame:
    visits = clean_stream(spark, clean_sink, files_per_trigger).filter(F.col("type") == "SITE_VISIT").select(
        "customer", "week_id", "ts", F.lit(1).cast("bigint").alias("visits"),
        F.lit(0).cast(MONEY).alias("revenue"),
    )
    deltas = parquet_stream(spark, deltas_sink, DELTA_SCHEMA, files_per_trigger).select(
        "customer", "week_id", "ts", F.lit(0).cast("bigint").alias("visits"), F.col("delta").alias("revenue"),
    )
    return visits.unionByName(deltas)


def start_weekly_activity(
    spark: SparkSession, clean_sink: str, deltas_sink: str, table_path: str, checkpoint: str,
    trigger: str = "available_now", files_per_trigger: int | None = None,
):
    """Keeps the weekly table ``(customer, week_id, visits, revenue)`` up to date.

    No row is dropped as late: the aggregation keeps one state row per customer
    and week.  Each micro-batch emits the changed weeks, which replace their
    rows in the stored table; replaying a micro-batch writes the same values.
    """
    weekly = _activity_rows(spark, clean_sink, deltas_sink, files_per_trigger).groupBy("customer", "week_id").agg(
        F.sum("visits").alias("visits"), F.sum("revenue").cast(MONEY).alias("revenue")
    )

    def write(updates: DataFrame, batch_id: int) -> None:
        # The merge reads the changed weeks twice; unless kept, each time would aggregate the micro-batch anew.
        updates = updates.persist()
        try:
            if store.generations(spark, table_path):
                merged = merge_by_key(store.read(spark, table_path), updates, ["customer", "week_id"])
            else:
                merged = updates
            store.replace(spark, table_path, merged)
        finally:
            updates.unpersist()

    writer = weekly.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def start_weekly_activity_watermarked(
    spark: SparkSession, clean_sink: str, deltas_sink: str, sink: str, checkpoint: str,
    lateness: str = "3 days", trigger: str = "available_now", files_per_trigger: int | None = None,
):
    """Weekly visits and revenue that close once the watermark passes a week's end.

    Weeks run Monday to Sunday in UTC and are labelled with the Sunday before.
    Rows arriving after their week closed (event time older than the latest
    seen minus ``lateness``) are dropped; closed weeks are appended to ``sink``.
    """
    rows = _activity_rows(spark, clean_sink, deltas_sink, files_per_trigger).withWatermark("ts", lateness)
    weekly = rows.groupBy("customer", F.window("ts", "7 days", "7 days", MONDAY_OFFSET).alias("w")).agg(
        F.sum("visits").alias("visits"), F.sum("revenue").cast(MONEY).alias("revenue")
    ).select(
        "customer",
        F.date_sub(F.to_date(F.col("w.start")), 1).alias("week_id"),
        "visits",
        "revenue",
    )
    writer = (
        weekly.writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    return start(writer, trigger)
