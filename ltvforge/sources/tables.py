"""Readers for the event log and the normalized tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ltvforge.schemas import EVENT_FILES, EVENT_LOG, TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the declared columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_as(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return cast_to(spark.read.parquet(path), schema)


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored event log: one text row per delivered event, with ``seq`` and ``batch``."""
    return read_parquet_as(spark, table_path(folder, "event_log"), EVENT_LOG)


def read_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files as ``(file_name, body)`` rows."""
    return read_parquet_as(spark, table_path(folder, "event_files"), EVENT_FILES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One normalized table, cast to its declared schema."""
    return read_parquet_as(spark, table_path(folder, name), TABLES[name])


def read_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in (names or TABLES)}
