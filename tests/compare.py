"""Comparing a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _flat_fields(schema: T.StructType, prefix: str = ""):
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            yield from _flat_fields(f.dataType, name + ".")
        elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
            continue
        else:
            yield name, f.dataType


def _spark_expr(name: str, dtype) -> "F.Column":
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, (T.DateType, T.DecimalType)):
        return c.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.cast("double")
    return c.cast("string")


def _duck_expr(name: str, dtype) -> str:
    c = ".".join(f'"{p}"' for p in name.split("."))
    if isinstance(dtype, T.TimestampType):
        return f"CAST(epoch_us({c}) AS VARCHAR)"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CAST({c} AS DOUBLE)"
    return f"CAST({c} AS VARCHAR)"


def rows_of(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str):
    """Both results as sorted lists of tuples over the flat columns of ``df``."""
    fields = list(_flat_fields(df.schema))
    spark_rows = [
        tuple(r) for r in df.select(*[_spark_expr(n, t).alias(n) for n, t in fields]).collect()
    ]
    select = ", ".join(_duck_expr(n, t) for n, t in fields)
    duck_rows = [tuple(r) for r in con.execute(f"SELECT {select} FROM ({sql}) q").fetchall()]
    doubles = [i for i, (_, t) in enumerate(fields) if isinstance(t, (T.DoubleType, T.FloatType))]

    def key(row):
        others = tuple("" if v is None else str(v) for i, v in enumerate(row) if i not in doubles)
        return others + tuple(-math.inf if row[i] is None else row[i] for i in doubles)

    return [n for n, _ in fields], sorted(spark_rows, key=key), sorted(duck_rows, key=key), doubles


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel_tol: float = 1e-12):
    names, got, want, doubles = rows_of(df, con, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    for g, w in zip(got, want):
        for i, (a, b) in enumerate(zip(g, w)):
            if i in doubles and a is not None and b is not None:
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (names[i], g, w)
            else:
                assert a == b, (names[i], g, w)
