"""Jobs that derive, store and merge the normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge import session
from ltvforge.operators import warehouse
from ltvforge.plans.jobs import _out, typed_log
from ltvforge.schemas import TABLE_NAMES, TABLES
from ltvforge.sources import store
from ltvforge.sources.tables import cast_to, read_table


def _store_table(spark: SparkSession, folder: str, area: str, name: str, df: DataFrame) -> DataFrame:
    return store.replace(spark, _out(spark, folder, area, name), cast_to(df, TABLES[name]))


def derive_geography_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Regions and cities from customer addresses; both are stored as tables."""
    typed = typed_log(spark, folder)
    geography = warehouse.derive_geography(typed)
    _store_table(spark, folder, "derived", "regions", warehouse.derive_regions(typed))
    _store_table(spark, folder, "derived", "cities", geography.select("city_id", "city_name", "region_id"))
    return geography


def derive_customers_from_log(spark: SparkSession, folder: str) -> DataFrame:
    return _store_table(
        spark, folder, "derived", "customers", warehouse.derive_customers(typed_log(spark, folder))
    )


def derive_site_visits_from_log(spark: SparkSession, folder: str) -> DataFrame:
    return _store_table(
        spark, folder, "derived", "site_visits", warehouse.derive_site_visits(typed_log(spark, folder))
    )


def derive_order_versions_from_log(spark: SparkSession, folder: str) -> DataFrame:
    return _store_table(
        spark, folder, "derived", "order_versions", warehouse.derive_order_versions(typed_log(spark, folder))
    )


def derive_images_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Current images with camera names; images and both camera dimensions are stored."""
    images = warehouse.derive_images(typed_log(spark, folder))
    stored = store.replace(spark, _out(spark, folder, "derived", "images_named"), images)
    _store_table(spark, folder, "derived", "images", stored)
    _store_table(spark, folder, "derived", "camera_makers", warehouse.derive_camera_makers(stored))
    _store_table(spark, folder, "derived", "camera_models", warehouse.derive_camera_models(stored))
    return stored


def normalize_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stores all eight derived tables and returns their row counts read back."""
    tables = warehouse.derive_tables(typed_log(spark, folder))
    for name in ("regions", "cities", "camera_makers", "camera_models"):
        warehouse.check_unique_ids(tables[name], TABLES[name].fieldNames()[0])
    counts = []
    for name in TABLE_NAMES:
        stored = _store_table(spark, folder, "normalized", name, tables[name])
        counts.append(stored.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_normalized_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the eight given tables with their declared schemas, rows as given."""
    session.configure(spark)
    counts = []
    for name in TABLE_NAMES:
        stored = _store_table(spark, folder, "loaded", name, read_table(spark, folder, name))
        counts.append(stored.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _stored_or_seed(spark: SparkSession, folder: str, name: str) -> tuple[str, DataFrame]:
    """The stored table ``name``, first loaded from the input folder if the store has none."""
    path = _out(spark, folder, "store", name)
    if not store.generations(spark, path):
        store.replace(spark, path, cast_to(read_table(spark, folder, name), TABLES[name]))
    return path, store.read(spark, path)


def upsert_customers_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the log's current customers into the stored customers table by id."""
    derived = warehouse.derive_customers(typed_log(spark, folder))
    path, stored = _stored_or_seed(spark, folder, "customers")
    merged = warehouse.merge_by_key(stored, cast_to(derived, TABLES["customers"]), ["customer_id"])
    return store.replace(spark, path, merged)


def upsert_order_versions_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Merges order versions derived from the log into the stored table by (order, version)."""
    derived = warehouse.derive_order_versions(typed_log(spark, folder))
    path, stored = _stored_or_seed(spark, folder, "order_versions")
    merged = warehouse.merge_by_key(stored, cast_to(derived, TABLES["order_versions"]), ["order_id", "version"])
    return store.replace(spark, path, merged)
