"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.llm import common

MIN_COSINE = 0.9
# A pair at cosine 0.9 shares a bucket of one table with probability 0.157, so
# of 40 tables at least one with 0.999; unrelated pairs with 0.04.
TABLES = 40
PROJECTIONS = 12
WIDTH = 2.5
BLOCK_ROWS = 1024
ROWS_AT_ONCE = 4096


def usable(vector: str) -> F.Column:
    """True for a vector that has a direction: no null or non-finite component, and not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_codes(rows: np.ndarray) -> np.ndarray:
    """One code for each unit vector and table, from quantised projections on fixed random directions."""
    random = np.random.default_rng(rows.shape[1])
    directions = random.standard_normal((rows.shape[1], TABLES * PROJECTIONS))
    shifts = random.uniform(0, WIDTH, TABLES * PROJECTIONS)
    steps = np.floor((rows @ directions + shifts) / WIDTH).astype(np.int64).reshape(len(rows), TABLES, PROJECTIONS)
    codes = np.full((len(rows), TABLES), rows.shape[1], np.int64)
    for i in range(PROJECTIONS):
        codes = (codes ^ steps[:, :, i]) * np.int64(0x5851F42D4C957F2D)
        codes ^= codes >> 29
    return codes


def _hash(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.diff(batch["vector"].offsets.to_numpy())
        for length in np.unique(lengths):
            own = batch.filter(pa.array(lengths == length))
            codes = bucket_codes(unit(matrix(own["vector"])))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(own["rep"].to_numpy(), TABLES)), pa.array(np.tile(np.arange(TABLES, dtype=np.int32), len(own))),
                pa.array(codes.ravel()),
            ], ["rep", "table", "code"])


def _linked(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    roots = np.full(len(close), -1)
    for first in range(len(close)):
        if roots[first] < 0:
            front = np.array([first])
            roots[first] = first
            while len(front):
                front = np.flatnonzero(close[front].any(0) & (roots < 0))
                roots[front] = first
    return roots


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the vectors of each room; a pair counts only in the first table where it shares a bucket."""
    for table in common.whole_groups(batches, "room", ROWS_AT_ONCE):
        reps, copies, blocks = (table[c].to_numpy() for c in ("rep", "copies", "block"))
        out = []
        for start, end in common.group_bounds(*(table[c].to_numpy() for c in ("room", "table", "code", "low", "high"))):
            if end - start < 2:
                continue
            number, low, high = (table[c][start].as_py() for c in ("table", "low", "high"))
            rows = unit(matrix(table["vector"].slice(start, end - start)))
            close = rows @ rows.T >= MIN_COSINE
            np.fill_diagonal(close, False)
            if low != high:
                close &= blocks[start:end, None] != blocks[None, start:end]
            near = np.flatnonzero(close.any(1))
            if not len(near):
                continue
            close = close[np.ix_(near, near)]
            fresh, codes = close.copy(), bucket_codes(rows[near])
            for earlier in range(number):
                fresh &= codes[:, earlier, None] != codes[None, :, earlier]
                if not fresh.any():
                    break
            own = reps[start:end][near]
            out.append((own, fresh @ copies[start:end][near], own[_linked(close)]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["rep", "links", "root"])


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of each vector, by links of cosine 0.9 and more.

    Equal vectors are compared once and count as often as they occur.  Buckets
    of many vectors are compared in pairs of blocks, each in a task of its own;
    tasks give out counts and one link to each vector, never all pairs.  Vectors
    without a direction link with nothing, and so do those of different length.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    valid = vectors.filter(usable("vector"))
    groups = common.stored(valid.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    codes = common.stored(
        groups.select("rep", "vector").mapInArrow(_hash, "rep long, table int, code long")
    )
    sizes = codes.groupBy("table", "code").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    members = codes.join(sizes, ["table", "code"]).select(
        "rep", "table", "code", F.pmod(F.xxhash64("rep"), blocks).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"),
    ).select(
        "rep", "table", "code", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    room = F.xxhash64("table", "code", "low", "high")
    rooms = members.join(groups, "rep").withColumn("room", room)
    compared = common.stored(
        rooms.repartition("room").sortWithinPartitions("room", "table", "code", "low", "high")
        .mapInArrow(_compare, "rep long, links long, root long")
    )
    links = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    components = common.connected_components(compared.selectExpr("rep as a", "root as b"))
    found = (
        groups.join(links, "rep", "left").join(components.withColumnRenamed("node", "rep"), "rep", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id"))
    )
    linked = valid.join(found, "vector").select("vec_id", "n_links", "component_id")
    alone = vectors.filter(~usable("vector")).selectExpr("vec_id", "0L as n_links", "vec_id as component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all rows of ``embeddings``."""
    return link_vectors(common.read(spark, folder, "embeddings"))
