"""A trie of conversations: which ones begin alike, and what sharing their beginnings would save.

A turn is named by a digest of its role and text, and a conversation by the
digests of its turns, its path.  Paths are sorted into ranges.  The task of a
range numbers its different turns, puts its paths into a ternary search tree
and adds up what lies below each node.  Only nodes on the borders of ranges
occur in more than one; their sums are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ltvforge.llm import common

DIGEST = 16
NO_MEMBER = hashlib.sha256().hexdigest()

_NODES = {
    "key": pa.binary(), "shared": pa.bool_(), "conv_id": pa.int64(), "depth": pa.int64(),
    "parent_key": pa.binary(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
    "n_leaves": pa.int64(), "saved_bytes": pa.int64(),
}


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: the digests of each conversation's turns, and the bytes of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.octet_length(text).cast("long").alias("size"),
    )
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    return rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"),
    )


class TernaryTree:
    """Sequences of turn numbers; node 0 is the empty one, and parents come before their children."""

    def __init__(self):
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        # The root of the search tree of each node's children, and what lies to both sides of a node in its own.
        self.children, self.lower, self.higher = [0], [0], [0]

    def _new(self, turn: int, parent: int) -> int:
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.children, self.lower, self.higher):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node of this sequence."""
        node = 0
        for turn in turns:
            links, at = self.children, node
            while links[at]:
                at = links[at]
                if turn == self.turn[at]:
                    break
                links = self.lower if turn < self.turn[at] else self.higher
            else:
                links[at] = self._new(turn, node)
                at = links[at]
            node = at
        return node


def medians_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, each range's middle before both of its halves."""
    ranges = [(0, count)]
    for start, end in ranges:
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def _range_trie(paths: list[bytes], sizes: list[list[int]], convs: np.ndarray, before: int, after: int) -> pa.RecordBatch:
    """The nodes of one range of sorted paths.

    Its first path has the first ``before`` turns in common with the range
    before it, its last path ``after`` turns with the next range; -1 stands for
    no such range.
    """
    different = [i for i, path in enumerate(paths) if not i or path != paths[i - 1]]
    found, numbers = np.unique(np.frombuffer(b"".join(paths[i] for i in different), f"S{DIGEST}"), return_inverse=True)
    ends = np.cumsum([0, *(len(paths[i]) // DIGEST for i in different)])
    size_of = np.zeros(len(found) + 1, np.int64)
    size_of[numbers] = np.array([size for i in different for size in sizes[i]], np.int64)

    tree, node_of = TernaryTree(), [0] * len(different)
    for i in medians_first(len(different)):
        node_of[i] = tree.insert(numbers[ends[i] : ends[i + 1]].tolist())

    count = len(tree.turn)
    n_convs, n_children, n_leaves, saved = ([0] * count for _ in range(4))
    smallest: list[int | None] = [None] * count
    keys: dict[int, bytes] = {}
    for node, start, end in zip(node_of, different, [*different[1:], len(paths)]):
        n_convs[node], smallest[node] = end - start, int(convs[start:end].min())
        keys[node] = hashlib.md5(paths[start]).digest()
    shared: set[int] = set()
    # The next range counts these nodes, as they occur there too.
    later: set[int] = set()
    for which, depth, counted in ((0, before, shared), (-1, after, later)):
        node, digest, nodes = node_of[which], hashlib.md5(), []
        while node >= 0:
            nodes.append(node)
            node = tree.parent[node]
        for place, node in enumerate(nodes[::-1][: depth + 1]):
            digest.update(paths[which and different[-1]][DIGEST * (place - 1) : DIGEST * place] if place else b"")
            keys[node] = digest.digest()
            counted.add(node)
    shared |= later

    size = size_of[np.array(tree.turn)].tolist()
    size[0] = 0
    for node in range(count - 1, -1, -1):
        own = node not in later
        n_leaves[node] += own and not tree.children[node]
        saved[node] += (n_convs[node] - own) * size[node]
        parent = tree.parent[node]
        if parent >= 0:
            n_convs[parent] += n_convs[node]
            n_children[parent] += own
            n_leaves[parent] += n_leaves[node]
            saved[parent] += saved[node]
            smallest[parent] = smallest[node] if smallest[parent] is None else min(smallest[parent], smallest[node])
    parents = [None if p < 0 else p for p in tree.parent]
    columns = [
        [keys.get(n) for n in range(count)], [n in shared for n in range(count)], smallest, tree.depth,
        [keys[p] if p in shared else None for p in parents],
        [None if p is None or p in shared else smallest[p] for p in parents],
        n_convs, n_children, n_leaves, saved,
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _NODES.values())], list(_NODES))


def _range_tries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in common.whole_groups(batches, "range", 1):
        for start, end in common.group_bounds(table["range"].to_numpy()):
            own = table.slice(start, end - start)
            yield _range_trie(
                own["path"].to_pylist(), own["sizes"].to_pylist(), own["conv_id"].to_numpy(),
                own["before"][0].as_py(), own["after"][0].as_py(),
            )


@F.udf(LongType())
def _turns_in_common(a, b):
    """With how many equal turns two paths begin; -1 if there is only one."""
    if a is None or b is None:
        return -1
    most = min(len(a), len(b)) // DIGEST
    return next((i for i in range(most) if a[DIGEST * i : DIGEST * (i + 1)] != b[DIGEST * i : DIGEST * (i + 1)]), most)


def _with_borders(ranges: DataFrame) -> DataFrame:
    """``range, before, after`` of each range: the turns that its borders have in common with its neighbours."""
    borders = common.stored(ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last")))
    # There is one row for each task only.
    order = Window.orderBy("range")
    return borders.select("range", "first", "last", F.lag("last").over(order).alias("earlier"), F.lead("first").over(order).alias("later")).select(
        "range", _turns_in_common("earlier", "first").alias("before"), _turns_in_common("last", "later").alias("after")
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of conversations as ``(nodes, ends)``.

    ``turns`` has ``conv_id, turn, role, text``.  A conversation's turns are
    ordered by ``turn``, null first; turns of one number follow in a fixed
    order, and repeated rows are turns of their own.  A null role or text is an
    empty one; rows with a null conv_id are left out.  ``conversations``
    (``conv_id``) adds conversations that have no turns.

    ``nodes`` has one row for each different sequence of first turns, the empty
    one included: ``conv_id``, the smallest of the conversations that start with
    it, and ``depth``, its turns, name it; ``parent_conv_id`` names its parent.
    ``n_convs`` counts these conversations, ``n_children`` the next turns and
    ``n_leaves`` the ends without a next turn.  ``saved_bytes`` is the text that
    needn't be processed again from this node on if equal beginnings are
    processed once.  ``key`` is null or joins ``ends``: ``key, conv_id`` of the
    conversations that have no turns beyond a node.  Without conversations
    there are no nodes.
    """
    ranges = common.stored(
        conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .withColumn("range", F.spark_partition_id().cast("long"))
    )
    borders = common.small(common.stored(_with_borders(ranges)))
    tries = common.stored(
        ranges.join(borders, "range").repartition("range").sortWithinPartitions("range", "path", "conv_id")
        .select("range", "before", "after", "conv_id", "path", "sizes")
        .mapInArrow(_range_tries, ", ".join(f"{c} {_SQL_TYPES[t]}" for c, t in _NODES.items()))
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    merged = common.stored(
        tries.filter("shared").groupBy("key", "depth", "parent_key").agg(F.min("conv_id").alias("conv_id"), *sums)
    )
    nodes = tries.filter("not shared").drop("shared").unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")))
    parents = common.small(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent")))
    named = nodes.join(parents, "parent_key", "left").select(
        "key", "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_bytes",
    )
    return named, ranges.select(F.unhex(F.md5("path")).alias("key"), "conv_id")


_SQL_TYPES = {pa.binary(): "binary", pa.bool_(): "boolean", pa.int64(): "long"}


def _digest_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of the ids of each key; rows come sorted, and no list is held whole."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        ids = batch["conv_id"].to_pylist()
        runs = batch["key"].to_pylist()
        starts = [i for i, k in enumerate(runs) if not i or k != runs[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(runs)]):
            if runs[start] == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = runs[start], hashlib.sha256()
            digest.update(",".join(map(str, ids[start:end])).encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["key", "digest"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "digest"])


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``nodes`` with ``ends_sha256``: the SHA-256 of the ascending ids of the conversations that end there, joined by commas."""
    digests = (
        ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_digest_lists, "key binary, digest string")
    )
    return nodes.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_MEMBER))).drop("key", "digest")
