"""Stored tables that can be replaced in place and appended to safely.

A stored table is a folder of generations, ``gen-000001``, ``gen-000002``,
and so on; each is a complete Parquet table.  Replacing the table writes the
next generation while readers still see the last committed one (Spark marks a
finished write with ``_SUCCESS``).  A write that stops half way leaves an
uncommitted generation that is never read, so a rerun is safe.  Old
generations are kept; retention is left to the operator of the store.

Append-only tables (the event log) are single Parquet folders written in
``append`` mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GEN_PREFIX = "gen-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def matches(spark: SparkSession, pattern: str) -> bool:
    """True when a file or folder fits ``pattern``."""
    fs, hpath, _ = _fs(spark, pattern)
    return bool(fs.globStatus(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write."""
    fs, hpath, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def generations(spark: SparkSession, path: str) -> list[int]:
    """Committed generation numbers of a stored table, ascending."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(GEN_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(GEN_PREFIX):]))
    return sorted(out)


def _all_generations(spark: SparkSession, path: str) -> list[int]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        int(s.getPath().getName()[len(GEN_PREFIX):])
        for s in fs.listStatus(hpath)
        if s.isDirectory() and s.getPath().getName().startswith(GEN_PREFIX)
    )


def current_path(spark: SparkSession, path: str) -> str | None:
    gens = generations(spark, path)
    return f"{path}/{GEN_PREFIX}{gens[-1]:06d}" if gens else None


def read(spark: SparkSession, path: str) -> DataFrame:
    """The last committed generation of a stored table."""
    current = current_path(spark, path)
    if current is None:
        raise FileNotFoundError(f"no stored table at {path}")
    return spark.read.parquet(current)


def replace(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Writes ``df`` as the next generation and returns it read back.

    ``df`` may read the current generation: the new one goes to another folder.
    """
    gens = _all_generations(spark, path)
    nxt = (gens[-1] + 1) if gens else 1
    target = f"{path}/{GEN_PREFIX}{nxt:06d}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def append(df: DataFrame, path: str, *folders: str) -> None:
    """Adds the rows of ``df`` to an append-only Parquet table, in a folder for each value of ``folders``."""
    df.write.mode("append").partitionBy(*folders).parquet(path)


def unseen(spark: SparkSession, rows: DataFrame, *paths: str) -> DataFrame:
    """One row for each seq that none of the tables at ``paths`` holds.

    Only seqs in the range of ``rows`` are compared, and whole rows are
    shuffled only if some of them come again; usually none do.
    """
    lo, hi, n, distinct = rows.agg(F.min("seq"), F.max("seq"), F.count("*"), F.count_distinct("seq")).first()
    if n > distinct:
        rows = rows.dropDuplicates(["seq"])
    existing = [p for p in paths if committed(spark, p)]
    if lo is None or not existing:
        return rows
    seen = reduce(DataFrame.unionByName, [
        spark.read.schema("seq long").parquet(p).filter((F.col("seq") >= lo) & (F.col("seq") <= hi)) for p in existing
    ])
    return rows.join(seen.distinct(), "seq", "left_anti") if seen.count() else rows
