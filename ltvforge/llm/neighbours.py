"""Approximate nearest neighbours by a navigable small-world graph for each shard."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ltvforge.llm import common
from ltvforge.llm.vectors import matrix, usable

SHARD_ROWS = 8192
QUERY_ROWS = 1024
DEGREE = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 128


class Graph:
    """A hierarchical small-world graph in flat arrays, for the largest inner product.

    ``links[level]`` has a row of neighbour numbers for each point, -1 where
    there are fewer.  Points get one more component, so that all are equally
    long; the nearest point is then that of the largest inner product.
    """

    def __init__(self, points: np.ndarray, links: list[np.ndarray], entry: int):
        self.points, self.links, self.entry = points, links, entry

    def _search(self, target: np.ndarray, entries: list[int], level: int, width: int) -> list[tuple[float, int]]:
        """The ``width`` nearest points found from ``entries``, as (-product, point), nearest first."""
        links, points = self.links[level], self.points
        seen = set(entries)
        found = [(float(points[e] @ target), e) for e in entries]
        front = [(-p, e) for p, e in found]
        heapq.heapify(front)
        heapq.heapify(found)
        while front:
            score, at = heapq.heappop(front)
            if len(found) >= width and -score < found[0][0]:
                break
            near = [i for i in links[at].tolist() if i >= 0 and i not in seen]
            if not near:
                continue
            seen.update(near)
            for product, i in zip((points[near] @ target).tolist(), near):
                if len(found) < width or product > found[0][0]:
                    heapq.heappush(front, (-product, i))
                    (heapq.heappush if len(found) < width else heapq.heappushpop)(found, (product, i))
        return sorted((-p, i) for p, i in found)

    def search(self, target: np.ndarray, width: int) -> list[int]:
        entries = [self.entry]
        for level in range(len(self.links) - 1, 0, -1):
            entries = [self._search(target, entries, level, 1)[0][1]]
        return [i for _, i in self._search(target, entries, 0, width)]

    def _choose(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Neighbours in different directions: each is nearer to the point than to those chosen before."""
        numbers = [i for _, i in near]
        between = self.points[numbers] @ self.points[numbers].T
        chosen: list[int] = []
        for n, (score, _) in enumerate(near):
            if len(chosen) < most and (between[n, chosen] <= -score).all():
                chosen.append(n)
        rest = [n for n in range(len(near)) if n not in set(chosen)]
        return [numbers[n] for n in [*chosen, *rest[: most - len(chosen)]]]

    @classmethod
    def build(cls, points: np.ndarray) -> Graph:
        levels = np.random.default_rng(len(points)).exponential(1 / np.log(DEGREE), len(points)).astype(int)
        room = [2 * DEGREE, *[DEGREE] * int(levels.max())]
        graph = cls(points, [np.full((len(points), r), -1, np.int32) for r in room], 0)
        top = int(levels[0])
        for i in range(1, len(points)):
            entries = [graph.entry]
            for level in range(top, int(levels[i]), -1):
                entries = [graph._search(points[i], entries, level, 1)[0][1]]
            for level in range(min(top, int(levels[i])), -1, -1):
                near = graph._search(points[i], entries, level, BUILD_WIDTH)
                entries = [j for _, j in near]
                own = graph._choose(near, DEGREE)
                graph.links[level][i, : len(own)] = own
                for j in own:
                    graph._link_back(level, j, i, room[level])
            if levels[i] > top:
                top, graph.entry = int(levels[i]), i
        return graph

    def _link_back(self, level: int, at: int, new: int, room: int) -> None:
        row = self.links[level][at]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = new
            return
        numbers = [*row.tolist(), new]
        near = sorted(zip((-(self.points[numbers] @ self.points[at])).tolist(), numbers))
        # Less than all places are filled again, so that this isn't due at each new link.
        kept = self._choose(near, room - room // 4)
        row[:] = -1
        row[: len(kept)] = kept


def _build(longest: float):
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in common.whole_groups(batches, "shard", 1):
            for start, end in common.group_bounds(table["shard"].to_numpy()):
                own = table.slice(start, end - start)
                rows = matrix(own["vector"])
                # Equal vectors are one point of the graph, so that they can't wall in a search.
                points, place = np.unique(rows, axis=0, return_inverse=True)
                place = place.ravel()
                order = np.lexsort((own["vec_id"].to_numpy(), place))
                firsts = np.searchsorted(place[order], np.arange(len(points) + 1))
                # Points come in order of value from np.unique; a graph wants them mixed.
                mixed = np.random.default_rng(0).permutation(len(points))
                extra = np.sqrt(np.maximum(longest**2 - (points**2).sum(1), 0))
                graph = Graph.build(np.column_stack([points, extra])[mixed].astype(np.float32))
                ids = own["vec_id"].to_numpy()[order]
                counts = np.diff(firsts)[mixed]
                ids = np.concatenate([ids[firsts[m] : firsts[m + 1]] for m in mixed])
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([own["shard"][0].as_py()], pa.int64()),
                    "width": pa.array([points.shape[1]], pa.int32()), "entry": pa.array([graph.entry], pa.int32()),
                    "points": [points[mixed].tobytes()], "extra": [graph.points[:, -1].tobytes()],
                    "counts": [counts.astype(np.int64).tobytes()], "ids": [ids.astype(np.int64).tobytes()],
                    "links": pa.array([[x.tobytes() for x in graph.links]], pa.list_(pa.binary())),
                })

    return build


_INDEX = (
    "shard long, width int, entry int, points binary, extra binary, counts binary, ids binary, links array<binary>"
)


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard and length of vector: its graph as flat arrays, with every usable row in it."""
    longest = vectors.agg(F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))"))).first()[0] or 0.0
    shards = vectors.count() // shard_rows + 1
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)) + F.size("vector") * F.lit(shards)
    placed = vectors.withColumn("shard", shard).repartition(shards, "shard").sortWithinPartitions("shard")
    return common.stored(placed.mapInArrow(_build(longest), _INDEX))


def _search(nearest: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                array = lambda name, kind: np.frombuffer(row[name], kind)
                points = array("points", np.float64).reshape(-1, row["width"])
                wide = np.column_stack([points, array("extra", np.float32)]).astype(np.float32)
                graph = Graph(wide, [np.frombuffer(x, np.int32).reshape(len(points), -1) for x in row["links"]], row["entry"])
                ends, ids = np.cumsum(array("counts", np.int64)), array("ids", np.int64)
                starts = ends - array("counts", np.int64)
                out: list[tuple[np.ndarray, ...]] = []
                for query in row["queries"]:
                    target = np.array(query["vector"], np.float64)
                    found = graph.search(np.append(target, 0).astype(np.float32), max(SEARCH_WIDTH, 2 * nearest))
                    # Of equal vectors, the smallest ids come first; one more than asked for, as one may be the query.
                    own = [ids[starts[i] : min(ends[i], starts[i] + nearest + 1)] for i in found]
                    scores = np.repeat(points[found] @ target, [len(x) for x in own])
                    near = np.concatenate(own)
                    keep = near != query["vec_id"]
                    near, scores = near[keep], scores[keep]
                    order = np.lexsort((near, -scores))[:nearest]
                    out.append((np.full(len(order), query["vec_id"]), near[order], scores[order]))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"]
                    )

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 20) -> DataFrame:
    """The ``nearest`` vectors found for each query by inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``.  Every shard is searched for
    every query, in blocks of queries, and the shards' results are merged;
    ties go to the smaller vec_id, and a query doesn't find its own id.
    Vectors that are null, zero or hold a null or non-finite component take no
    part; vectors of another length than the query's aren't compared.
    """
    clean = lambda df: df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")
    ).filter(usable("vector"))
    index = build_index(common.stored(clean(vectors)))
    queries = common.stored(clean(queries))
    blocks = queries.count() // QUERY_ROWS + 1
    asked = queries.groupBy(
        F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    ).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    pairs = index.join(asked, "width").repartition(F.col("shard"), F.col("block")).drop("block")
    found = pairs.mapInArrow(_search(nearest), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of each one whose id is divisible by 20."""
    vectors = common.read(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
