"""Publishing lifetime values from the streamed weekly table.

The span ``W`` is global, so one event can change every customer's value.  A
stream over the clean events therefore keeps two small stored tables up to
date, the registered customers and the span bounds, and at each trigger
recomputes LTV from the weekly table: a ranking snapshot, or the customers
whose value changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.operators import ltv, weekly
from ltvforge.operators.events import of_type
from ltvforge.sources import sinks, store
from ltvforge.streaming.common import clean_stream, start


def _state_stream(spark: SparkSession, clean_sink: str, files_per_trigger: int | None) -> DataFrame:
    """The columns of the clean events that the state needs: a micro-batch reads every column of its stream."""
    return clean_stream(spark, clean_sink, files_per_trigger).select("seq", "type", "customer", "ts", "event_date")


def _update_state(spark: SparkSession, batch: DataFrame, state_root: str) -> tuple[DataFrame, DataFrame]:
    """Merges a micro-batch into the stored registry and span bounds."""
    registry_path, bounds_path = f"{state_root}/registry", f"{state_root}/span_bounds"
    new_registry = of_type(batch, "CUSTOMER").groupBy(F.col("customer").alias("customer_id")).agg(
        F.min("seq").alias("first_seq")
    )
    new_bounds = weekly.span_bounds(batch).filter(F.col("a").isNotNull())
    if store.generations(spark, registry_path):
        new_registry = new_registry.unionByName(store.read(spark, registry_path)).groupBy("customer_id").agg(
            F.min("first_seq").alias("first_seq")
        )
    # Checked on its own, as a run may have stopped between the two writes.
    if store.generations(spark, bounds_path):
        new_bounds = new_bounds.unionByName(store.read(spark, bounds_path))
    registry = store.replace(spark, registry_path, new_registry)
    bounds = store.replace(spark, bounds_path, weekly.merge_span_bounds(new_bounds))
    return registry, bounds


def current_ltv(spark: SparkSession, weekly_path: str, registry: DataFrame, bounds: DataFrame) -> DataFrame:
    weekly_table = store.read(spark, weekly_path) if store.generations(spark, weekly_path) else None
    if weekly_table is None:
        weekly_table = spark.createDataFrame([], "customer string, week_id date, visits bigint, revenue decimal(18,2)")
    return ltv.ltv_from_weekly(weekly_table, registry, weekly.span_from_bounds(bounds))


def start_ltv_snapshots(
    spark: SparkSession, clean_sink: str, weekly_path: str, state_root: str, ranking_path: str,
    checkpoint: str, x: int = 10, trigger: str = "available_now", files_per_trigger: int | None = None,
):
    """Writes a fresh top-X ranking at every trigger, replacing the previous one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        registry, bounds = _update_state(spark, batch, state_root)
        ranking = ltv.top_customers_events(current_ltv(spark, weekly_path, registry, bounds), x)
        sinks.write_ranking(ranking, ranking_path, "csv")

    return start(_state_stream(spark, clean_sink, files_per_trigger).writeStream.foreachBatch(write)
                 .option("checkpointLocation", checkpoint), trigger)


def start_ltv_changes(
    spark: SparkSession, clean_sink: str, weekly_path: str, state_root: str, changes_sink: str,
    checkpoint: str, trigger: str = "available_now", files_per_trigger: int | None = None,
):
    """Appends, at every trigger, each customer whose LTV differs from the last published one.

    Rows are ``(batch_id, customer_id, ltv, previous_ltv)``; the published
    values are kept as a stored table next to the state.
    """
    published_path = f"{state_root}/published_ltv"

    def write(batch: DataFrame, batch_id: int) -> None:
        registry, bounds = _update_state(spark, batch, state_root)
        now = current_ltv(spark, weekly_path, registry, bounds).select("customer_id", "ltv")
        if store.generations(spark, published_path):
            before = store.read(spark, published_path).withColumnRenamed("ltv", "previous_ltv")
        else:
            before = spark.createDataFrame([], "customer_id string, previous_ltv double")
        if store.committed(spark, changes_sink):
            told = spark.read.parquet(changes_sink).filter(F.col("batch_id") == batch_id).select("customer_id", "ltv")
            if told.limit(1).count():
                # Published before a restart, which may have come before the next write.
                rest = before.withColumnRenamed("previous_ltv", "ltv").join(told, "customer_id", "left_anti")
                store.replace(spark, published_path, rest.unionByName(told))
                return
        changed = now.join(before, "customer_id", "left").filter(
            ~F.col("ltv").eqNullSafe(F.col("previous_ltv"))
        )
        store.append(
            changed.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "customer_id", "ltv", "previous_ltv"),
            changes_sink,
        )
        store.replace(spark, published_path, now)

    return start(_state_stream(spark, clean_sink, files_per_trigger).writeStream.foreachBatch(write)
                 .option("checkpointLocation", checkpoint), trigger)
