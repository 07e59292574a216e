"""Data-quality reports: duplicate and orphan keys, unregistered activity,
per-delivery summaries and late arrivals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ltvforge.operators import changes, cleaning
from ltvforge.operators.cleaning import ACTIVITY_TYPES, KNOWN_TYPES, once
from ltvforge.operators.events import of_type
from ltvforge.schemas import FOREIGN_KEYS, MONEY, PRIMARY_KEYS

ISO_UTC_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
LATE_BLOCK_SIZE = 1 << 20


def key_text(df: DataFrame, column: str):
    """A key part as text: timestamps as ISO UTC with microseconds, null as empty."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    text = F.date_format(c, ISO_UTC_MICROS) if isinstance(dtype, T.TimestampType) else c.cast("string")
    return F.coalesce(text, F.lit(""))


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary keys with more than one row or a null part, per table."""
    reports = []
    for name, keys in PRIMARY_KEYS.items():
        df = tables[name]
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        reports.append(
            df.select(
                F.concat_ws("|", *[key_text(df, k) for k in keys]).alias("key_value"),
                any_null.alias("null_part"),
                F.struct(*df.columns).alias("row"),
            )
            .groupBy("key_value")
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct("row").alias("distinct_rows"),
                F.max("null_part").alias("null_part"),
            )
            .filter((F.col("row_count") > 1) | F.col("null_part"))
            .select(F.lit(name).alias("table_name"), "key_value", "row_count", "distinct_rows")
        )
    return reduce(DataFrame.unionByName, reports)


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null foreign-key values with no parent row.

    Child values are counted first, so the anti join sees one row per value.
    """
    reports = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        counts = (
            tables[child].filter(F.col(column).isNotNull()).groupBy(column).agg(
                F.count(F.lit(1)).alias("row_count")
            )
        )
        parents = tables[parent].select(F.col(parent_column).alias(column)).distinct()
        reports.append(
            counts.join(parents, column, "left_anti").select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("key_value"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, reports)


def unregistered_customers(typed: DataFrame) -> DataFrame:
    """``(customer)`` values with activity and no CUSTOMER event (exact text)."""
    active = typed.filter(F.col("type").isin(*ACTIVITY_TYPES)).select("customer").distinct()
    registered = of_type(typed, "CUSTOMER").select("customer").distinct()
    return active.join(registered, "customer", "left_anti")


def unregistered_activity(typed: DataFrame) -> DataFrame:
    """Activity counts and booked revenue of ids that never registered."""
    counts = (
        once(typed.filter(F.col("type").isin(*ACTIVITY_TYPES)).select("seq", "customer", "type"))
        .groupBy("customer")
        .agg(
            F.count(F.when(F.col("type") == "SITE_VISIT", 1)).alias("n_visits"),
            F.count(F.when(F.col("type") == "ORDER", 1)).alias("n_orders"),
            F.count(F.when(F.col("type") == "IMAGE", 1)).alias("n_images"),
        )
    )
    revenue = changes.order_deltas_events(typed).groupBy("customer").agg(
        F.sum("delta").cast(MONEY).alias("revenue")
    )
    registered = of_type(typed, "CUSTOMER").select("customer").distinct()
    return (
        counts.join(registered, "customer", "left_anti")
        .join(revenue, "customer", "left")
        .select(
            "customer", "n_visits", "n_orders", "n_images",
            F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
        )
    )


def quality_summary_by_batch(log: DataFrame) -> DataFrame:
    """Per delivered batch: rows, repeats, rejects by reason, unknown types, unregistered ids."""
    raw = log.groupBy("batch").agg(F.count(F.lit(1)).alias("n_rows"))
    checked = once(
        cleaning.with_reason(log).select(
            "seq", "batch", "type", "reason", F.coalesce("customer_id", "key").alias("customer")
        )
    )
    clean = checked.filter(F.col("reason").isNull())
    unregistered = unregistered_customers(
        clean.select("type", "customer")
    ).withColumn("unregistered", F.lit(True))
    is_clean = F.col("reason").isNull()
    # Counted per customer before the join, so that a busy customer is a row for each batch there.
    per_customer = checked.groupBy("batch", "customer").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.col("reason") == "bad_time", 1)).alias("n_bad_time"),
        F.count(F.when(F.col("reason") == "bad_amount", 1)).alias("n_bad_amount"),
        F.count(F.when(is_clean & ~F.col("type").isin(*KNOWN_TYPES), 1)).alias("n_unknown_type"),
        F.count(F.when(is_clean & F.col("type").isin(*ACTIVITY_TYPES), 1)).alias("n_active"),
    )
    per_batch = per_customer.join(unregistered, "customer", "left").groupBy("batch").agg(
        *[F.sum(c).alias(c) for c in ["n_distinct", "n_bad_time", "n_bad_amount", "n_unknown_type"]],
        F.sum(F.when(F.col("unregistered"), F.col("n_active"))).alias("n_unregistered"),
    )
    return raw.join(per_batch, "batch", "left").select(
        "batch",
        "n_rows",
        (F.col("n_rows") - F.coalesce("n_distinct", F.lit(0))).alias("n_repeated"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["n_bad_time", "n_bad_amount", "n_unknown_type", "n_unregistered"]],
    )


def late_events(typed: DataFrame, block_size: int = LATE_BLOCK_SIZE) -> DataFrame:
    """Rows timed earlier than some row that arrived before them, with the lateness.

    The running maximum of ``ts`` in seq order is computed in blocks of
    ``block_size`` consecutive seqs: a window inside each block, plus the
    maximum of all earlier blocks from a small per-block aggregate.  No step
    puts the whole log in one partition.
    """
    rows = once(typed.select("seq", "type", "customer", "ts")).withColumn(
        "block", F.floor(F.col("seq") / block_size)
    )
    block_max = rows.groupBy("block").agg(F.max("ts").alias("block_max"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks = block_max.select("block", F.max("block_max").over(earlier).alias("prior_max"))
    within = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    high = F.greatest(F.max("ts").over(within), F.col("prior_max"))
    return (
        rows.join(prior_blocks, "block", "left")
        .withColumn("high", high)
        .filter(F.col("ts") < F.col("high"))
        .select(
            "seq", "type", "customer", "ts",
            ((F.unix_micros("high") - F.unix_micros("ts")) / F.lit(1_000_000)).alias("lateness_seconds"),
        )
    )
