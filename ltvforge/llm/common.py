"""Helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge import session
from ltvforge.sources.tables import table_path

ARROW_BATCH_BYTES = 8 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, in a session set up for batches of long texts."""
    session.configure(spark)
    # Batches end by size, so that a batch of very long texts stays small.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, **options: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs no more than the tasks since
    the last stored table.  The folder's owner decides how long it is kept.
    ``options`` are those of the Parquet writer.
    """
    path = f"{session.checkpoint_dir(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of each node of the undirected links ``(a, b)``.

    ``component`` is the smallest node that links lead to.  Alternates two star
    steps until nothing changes: first every larger neighbour of a node points
    to the smallest node near it, then every smaller one does.  The number of
    rounds grows with the logarithm of the longest chain of links.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .filter("u > v").distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        state = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.filter("v > u").join(lowest, "u").selectExpr("v as u", "low as v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").filter("v > low").selectExpr("v as u", "low as v")
        edges = stored(small.union(lowest).distinct())


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with about ``size`` bytes of texts in ``column``, and one row at least."""
    ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield batch.slice(start, end - start)
        start = end


def release_memory() -> None:
    """Gives back to the system what this process has freed; Spark keeps its Python processes for later tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(work: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` for ``mapInArrow``, after which its process releases memory."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Joins batches sorted by the long column ``key`` into tables of about ``rows``
    rows that never part rows of equal key."""
    pending: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        pending.append(batch)
        held += batch.num_rows
        if held < rows:
            continue
        table = pa.Table.from_batches(pending)
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        pending = table.slice(cut).to_batches()
        held -= cut
    if held:
        yield pa.Table.from_batches(pending)


def group_bounds(*columns: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of rows that are equal in all columns."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return list(zip(starts.tolist(), [*starts[1:].tolist(), len(changes)]))


def small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcast if it has at most ``rows`` rows.

    Beyond that it is joined by shuffles.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
