"""Deriving the eight normalized tables from the event log, and merging them
into stored tables.

Dimension ids (regions, cities, camera makers and models) are 64-bit hashes
of their natural key text.  They need no global numbering pass, stay the same
from run to run (so repeated merges change nothing), and every reference can
be computed where it is needed without a lookup join.  :func:`check_unique_ids`
guards against a hash collision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ltvforge.operators import changes
from ltvforge.operators.cleaning import once
from ltvforge.operators.events import of_type

MISSING = "\u0000"  # stands for null inside a hashed key, so null differs from ''


def natural_id(*parts) -> F.Column:
    """Stable bigint id of a natural key given as text columns."""
    return F.xxhash64(*[F.coalesce(p, F.lit(MISSING)) for p in parts])


def region_id(state) -> F.Column:
    return F.when(state.isNotNull(), natural_id(F.lit("region"), state))


def city_id(city, state) -> F.Column:
    return F.when(city.isNotNull(), natural_id(F.lit("city"), city, state))


def maker_id(make) -> F.Column:
    return F.when(make.isNotNull(), natural_id(F.lit("maker"), make))


def model_id(make, model) -> F.Column:
    return F.when(model.isNotNull(), natural_id(F.lit("model"), make, model))


def derive_regions(typed: DataFrame) -> DataFrame:
    states = of_type(typed, "CUSTOMER").filter(F.col("adr_state").isNotNull()).select("adr_state").distinct()
    return states.select(
        region_id(F.col("adr_state")).alias("region_id"),
        F.col("adr_state").alias("region_id_short_name"),
        F.lit(None).cast("string").alias("region_name"),
        F.lit(None).cast("string").alias("region_country"),
    )


def derive_geography(typed: DataFrame) -> DataFrame:
    """One row per distinct (city, state) of the profile events, city not null."""
    places = (
        of_type(typed, "CUSTOMER")
        .filter(F.col("adr_city").isNotNull())
        .select("adr_city", "adr_state")
        .distinct()
    )
    return places.select(
        city_id(F.col("adr_city"), F.col("adr_state")).alias("city_id"),
        F.col("adr_city").alias("city_name"),
        region_id(F.col("adr_state")).alias("region_id"),
        F.col("adr_state").alias("region_id_short_name"),
    )


def derive_cities(typed: DataFrame) -> DataFrame:
    return derive_geography(typed).select("city_id", "city_name", "region_id")


def derive_customers(typed: DataFrame) -> DataFrame:
    """One row per registered customer: sign-up and last-update instants, name, city."""
    latest = F.max_by(F.struct("ts", "verb", "last_name", "adr_city", "adr_state"), F.col("seq"))
    return (
        of_type(typed, "CUSTOMER")
        .groupBy(F.col("customer").alias("customer_id"))
        .agg(F.min_by("ts", "seq").alias("created_at"), latest.alias("last"))
        .select(
            "customer_id",
            "created_at",
            F.when(F.col("last.verb") == "UPDATE", F.col("last.ts")).alias("updated_at"),
            F.col("last.last_name").alias("last_name"),
            city_id(F.col("last.adr_city"), F.col("last.adr_state")).alias("city_id"),
        )
    )


def derive_site_visits(typed: DataFrame) -> DataFrame:
    visits = once(of_type(typed, "SITE_VISIT").select("seq", "customer", "ts", "key", "tags"))
    return visits.select(
        F.col("customer").alias("customer_id"),
        F.col("ts").alias("visit_time"),
        F.col("key").alias("page_id"),
        "tags",
    )


def derive_images(typed: DataFrame) -> DataFrame:
    """Current images with their camera names and model reference."""
    current = changes.current_images(typed)
    return current.select(
        "image_id",
        F.col("customer").alias("customer_id"),
        F.col("upload_ts").alias("upload_time"),
        model_id(F.col("camera_make"), F.col("camera_model")).alias("camera_model_id"),
        F.col("camera_make").alias("camera_maker_name"),
        F.col("camera_model").alias("camera_model_name"),
    )


def derive_camera_makers(images: DataFrame) -> DataFrame:
    makes = images.filter(F.col("camera_maker_name").isNotNull()).select("camera_maker_name").distinct()
    return makes.select(maker_id(F.col("camera_maker_name")).alias("camera_maker_id"), "camera_maker_name")


def derive_camera_models(images: DataFrame) -> DataFrame:
    models = (
        images.filter(F.col("camera_model_name").isNotNull())
        .select("camera_maker_name", "camera_model_name")
        .distinct()
    )
    return models.select(
        model_id(F.col("camera_maker_name"), F.col("camera_model_name")).alias("camera_model_id"),
        maker_id(F.col("camera_maker_name")).alias("camera_maker_id"),
        "camera_model_name",
    )


def derive_order_versions(typed: DataFrame) -> DataFrame:
    """Every ORDER event as the next version of its order id (any verb)."""
    w = Window.partitionBy("key").orderBy("seq")
    # Copies collapse map-side in the distinct before the window shuffles by order.
    events = once(of_type(typed, "ORDER").select("seq", "key", "ts", "customer", "amount"))
    return events.select(
        F.col("key").alias("order_id"),
        F.row_number().over(w).cast("int").alias("version"),
        F.col("ts").alias("order_time"),
        F.col("customer").alias("customer_id"),
        "amount",
    )


def derive_tables(typed: DataFrame) -> dict[str, DataFrame]:
    """The eight normalized tables derived from the clean log."""
    images = derive_images(typed)
    return {
        "regions": derive_regions(typed),
        "cities": derive_cities(typed),
        "customers": derive_customers(typed),
        "site_visits": derive_site_visits(typed),
        "camera_makers": derive_camera_makers(images),
        "camera_models": derive_camera_models(images),
        "images": images.select("image_id", "customer_id", "upload_time", "camera_model_id"),
        "order_versions": derive_order_versions(typed),
    }


def check_unique_ids(df: DataFrame, id_column: str) -> None:
    """Raises if two natural keys of a dimension hashed to the same id."""
    dupes = df.groupBy(id_column).count().filter(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError(f"id collision in {id_column}; choose another id salt")


def merge_by_key(stored: DataFrame, derived: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is not derived, unchanged, plus all derived rows."""
    derived_keys = derived.select(*keys).distinct()
    kept = stored.join(derived_keys, keys, "left_anti")
    return kept.unionByName(derived.select(*stored.columns))
