"""Lifetime value by place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_places(customers: DataFrame, cities: DataFrame, regions: DataFrame) -> DataFrame:
    """``customer_id, country, region_id, city_id``; a part that isn't known for certain is null.

    A customer whose rows name different cities has no known one.
    """
    same = (F.min("city_id") == F.max("city_id")) & (F.count("city_id") == F.count("*"))
    living = customers.groupBy("customer_id").agg(F.when(same, F.min("city_id")).alias("city_id"))
    known_regions = regions.select("region_id", F.col("region_country").alias("country"), F.lit(True).alias("known"))
    places = cities.select("city_id", "region_id").join(known_regions, "region_id", "left").select(
        "city_id", F.when(F.col("known"), F.col("region_id")).alias("region_id"), "country", F.lit(True).alias("exists")
    )
    return living.join(places, "city_id", "left").select(
        "customer_id", "country", "region_id", F.when(F.col("exists"), F.col("city_id")).alias("city_id")
    )


def ltv_by_region(customer_ltv: DataFrame, places: DataFrame) -> DataFrame:
    """Customers and their lifetime value by city, region, country and in total.

    Null places form groups of their own, so every level adds up to the total.
    """
    placed = customer_ltv.join(places, "customer_id", "left")
    country, region, city = F.col("country"), F.col("region_id"), F.col("city_id")
    level = F.element_at(F.array(*map(F.lit, ("city", "region", "country", "total"))), F.expr("bit_count(grouping_id()) + 1").cast("int"))
    return placed.groupingSets([[country, region, city], [country, region], [country], []], country, region, city).agg(
        level.alias("level"), F.count("*").alias("n_customers"), F.sum("ltv").alias("total_ltv"), F.avg("ltv").alias("mean_ltv")
    ).filter("n_customers > 0").select("level", "country", "region_id", "city_id", "n_customers", "total_ltv", "mean_ltv")
