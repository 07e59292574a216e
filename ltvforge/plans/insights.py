"""Jobs that follow customers over time and place, forecast and score them, credit revenue to visits, and clean stored
tables by their keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge import session
from ltvforge.operators import attribution, changes, cohorts, forecast, ltv, regions, scores, table_keys, weekly
from ltvforge.plans.jobs import _out, typed_log
from ltvforge.schemas import MONEY
from ltvforge.sources import store
from ltvforge.sources.tables import read_tables


def customer_ltv_history(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.customer_ltv_history(typed_log(spark, folder))


def signup_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.signup_cohorts(typed_log(spark, folder))


def revenue_by_visit_tag(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.revenue_by_visit_tag(typed_log(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    habits = store.replace(spark, _out(spark, folder, "order_habits"), scores.order_habits(typed_log(spark, folder)))
    return scores.customer_rfm_scores(habits)


def predict_customer_revenue(spark: SparkSession, folder: str, weeks: int = forecast.WEEKS_AHEAD) -> DataFrame:
    """Trains and stores a revenue model without the last ``weeks`` weeks, and sets its forecast beside their revenue."""
    typed = typed_log(spark, folder)
    cut = typed.agg(F.date_sub(F.max("week_id"), 7 * weeks)).first()[0]
    periods = store.replace(spark, _out(spark, folder, "customer_periods"), forecast.customer_periods(typed, cut, weeks))
    model = store.replace(spark, _out(spark, folder, "revenue_model"), forecast.train(periods))
    later = weekly.weekly_activity_events(typed, changes.order_deltas_events(typed)).filter(F.col("week_id") > F.lit(cut))
    actual = later.groupBy(F.col("customer").alias("customer_id")).agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    return forecast.predict(periods, model).join(actual, "customer_id", "left").select(
        "customer_id", F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("actual_revenue"), "predicted_revenue"
    )


def ltv_by_region(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    tables = read_tables(spark, folder, ["site_visits", "order_versions", "customers", "cities", "regions"])
    places = regions.customer_places(tables["customers"], tables["cities"], tables["regions"])
    return regions.ltv_by_region(ltv.customer_ltv_tables(tables["site_visits"], tables["order_versions"]), places)


def enforce_keys(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Writes the rows that satisfy all keys, and a quarantine of the others, below ``path``; returns both read back."""
    kept: dict[str, DataFrame] = {}
    removed = []
    for name in table_keys.PARENTS_FIRST:
        stays, gone = table_keys.enforce_keys(name, tables[name], kept)
        kept[name] = store.replace(spark, f"{path}/{name}", stays)
        removed.append(store.replace(spark, f"{path}/quarantine/{name}", gone))
    return kept, reduce(DataFrame.unionByName, removed)


def enforce_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the eight tables without repeated keys and orphans, and counts what stayed and what went."""
    session.configure(spark)
    kept, removed = enforce_keys(spark, read_tables(spark, folder), _out(spark, folder, "tables_with_keys"))
    went = [F.sum(F.when(F.col("reason") == reason, F.col("n_rows"))).alias(name)
            for reason, name in (("repeated", "n_repeated"), ("orphan", "n_orphans"))]
    stayed = reduce(DataFrame.unionByName, [
        table.agg(F.count("*").alias("n_kept")).select(F.lit(name).alias("table_name"), "n_kept") for name, table in kept.items()
    ])
    return stayed.join(removed.groupBy("table_name").agg(*went), "table_name", "left").fillna(0).select(
        "table_name", F.expr("n_kept + n_repeated + n_orphans").alias("n_rows"), "n_kept", "n_repeated", "n_orphans"
    )
