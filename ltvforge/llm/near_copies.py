"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.llm import common

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
ROUNDING = 1e-12
# At a similarity of 0.8, two documents share one of 20 bands of 5 registers with probability 0.9996.
BANDS = 20
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
# Documents of similarity 0.8 agree in less than 60 of 100 registers once in 500,000 pairs.
LEAST_AGREEMENT = 0.6
BLOCK_WORDS = 2_000_000
ROWS_AT_ONCE = 1000
CACHED_WORDS = 200_000

_WORD = re.compile(r"\w+")


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


_hashes = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of the lower-cased text, in order."""
    return np.array(list(map(_hashes.__getitem__, _WORD.findall((text or "").lower()))), np.uint64)


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of five words and their counts; fewer words are one run."""
    size = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _mix(runs * np.uint64(31) + words[i : len(words) - size + 1 + i])
    return np.unique(runs, return_counts=True)


def signature(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each register, the shingle that arrives first.

    Each shingle arrives again and again in random registers, as a Poisson
    process of a rate equal to its count.  Two documents agree in a register
    with the probability Jaccard similarity of their counts.  Shingles whose
    next arrival is later than the last register's first one are left.
    """
    first = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    time, turn = np.zeros(len(runs)), 0
    while len(runs):
        steps = 6 * REGISTERS // len(runs) + 1
        random = _mix(runs[:, None] + np.arange(turn + 1, turn + steps + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        waits = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / counts[:, None]
        times = time[:, None] + waits.cumsum(1)
        # The bits of positive floats sort as the floats do; the shingle follows in the lower half.
        arrivals = times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | (runs >> np.uint64(32))[:, None]
        np.minimum.at(first, (_mix(random) % np.uint64(REGISTERS)).astype(np.int64).ravel(), arrivals.ravel())
        last = (first.max() >> np.uint64(32)).astype(np.uint32).view(np.float32)
        going = ~(times[:, -1] > last)
        runs, counts, time, turn = runs[going], counts[going], times[going, -1], turn + steps
    return first.astype(np.uint32)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The exact probability Jaccard similarity of two sets of counted shingles.

    It is the plain Jaccard similarity where no shingle repeats.
    """
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    x, y = a[1][at_a], b[1][at_b]
    if np.array_equal(x, y):
        shared = int(x.sum())
        return shared / (int(a[1].sum()) + int(b[1].sum()) - shared)
    x, y = x.astype(np.float64), y.astype(np.float64)
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    ratio = x / y
    same = np.searchsorted(ratio, ratio)
    above = a[1].sum() - np.append(0, x.cumsum())[same]
    below = b[1].sum() - y.sum() + np.append(0, y.cumsum())[same]
    return float((1 / (above / x + below / y)).sum())


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, digests, lengths, rows = [], [], [], []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            words = word_hashes(text)
            if len(words):
                ids.append(doc)
                digests.append(xxhash.xxh3_128_digest(words.tobytes()))
                lengths.append(len(words))
                rows.append(signature(*shingles(words)))
        bands = np.array(rows, np.uint64).reshape(len(rows), BANDS, BAND_REGISTERS)
        codes = np.tile(np.arange(BANDS, dtype=np.uint64), (len(rows), 1))
        for i in range(BAND_REGISTERS):
            codes = _mix(codes * np.uint64(31) + bands[:, :, i])
        yield pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(lengths, pa.int64()),
            pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * BANDS, codes.astype(np.int64).ravel()),
        ], ["doc_id", "digest", "words", "bands"])
    # The process goes on to other tasks, which need the memory.
    _hashes.clear()


def _joined(docs: list[tuple[np.ndarray, np.ndarray]], signed: np.ndarray) -> np.ndarray:
    """For each document, the place of the first one that verified links join it to.

    Each pair is met once.  The lowest byte of each register tells most pairs
    apart: equal registers have equal bytes.
    """
    low_bytes = np.zeros((len(docs), -(-REGISTERS // 8) * 8), np.uint8)
    low_bytes[:, :REGISTERS] = signed & 255
    roots = np.arange(len(docs))
    for i in range(len(docs) - 1):
        if (roots == roots[i]).all():
            break
        equal = low_bytes[i + 1 :] == low_bytes[i]
        equal[:, REGISTERS:] = False
        # Eight flags are added at once, each in a byte of its own, and then the bytes, by the product's highest one.
        n_equal = (equal.view(np.uint64).sum(1) * np.uint64(0x0101010101010101)) >> np.uint64(56)
        others = i + 1 + np.flatnonzero((n_equal >= LEAST_AGREEMENT * REGISTERS) & (roots[i + 1 :] != roots[i]))
        agreement = (signed[others] == signed[i]).mean(1)
        for j in others[np.argsort(-agreement, kind="stable")][: (agreement >= LEAST_AGREEMENT).sum()]:
            if roots[j] != roots[i] and similarity(docs[i], docs[j]) >= MIN_SIMILARITY - ROUNDING:
                low, high = sorted((roots[i], roots[j]))
                roots[roots == high] = low
    return roots


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each document to the first one of those that verified links join it to, within each room.

    Pairs that earlier links join already aren't compared again.
    """
    for table in common.whole_groups(batches, "room", ROWS_AT_ONCE):
        nodes, roots_out = [], []
        ids = table["doc_id"].to_numpy()
        for start, end in common.group_bounds(table["room"].to_numpy()):
            docs = [shingles(word_hashes(t)) for t in table["text"].slice(start, end - start).to_pylist()]
            signed = np.array([signature(*d) for d in docs])
            nodes.append(ids[start:end])
            roots_out.append(ids[start:end][_joined(docs, signed)])
        yield pa.RecordBatch.from_arrays([np.concatenate(nodes), np.concatenate(roots_out)], ["a", "b"])


def group_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, component_id, kept`` of each row of ``docs`` (``doc_id, text``).

    Documents are linked if the probability Jaccard similarity of their counted
    five-word shingles is 0.8 or more; ``component_id`` is the smallest doc_id
    that links lead to, and that document is ``kept``.  Words are compared in
    lower case without punctuation; texts of the same words are compared once.
    Texts without a word (also null ones) link with nothing.  Rows of one id
    count as one document; rows with a null id have a null component and are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = texts.filter("doc_id is not null")
    signed = common.stored(known.mapInArrow(common.releasing(_sign), "doc_id long, digest binary, words long, bands array<long>"))
    firsts = signed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = common.stored(
        signed.select("digest", "doc_id").join(firsts.filter("first < last"), "digest")
        .filter("doc_id > first").selectExpr("doc_id as a", "first as b").distinct()
    )
    distinct = signed.join(common.small(copies.selectExpr("a as doc_id").distinct()), "doc_id", "left_anti")
    buckets = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b < last")
    candidates = common.connected_components(
        buckets.join(shared, "band").selectExpr("doc_id as a", "b").distinct()
    ).withColumnRenamed("node", "doc_id")
    sized = common.stored(candidates.join(distinct.select("doc_id", "words"), "doc_id"))
    blocks = F.ceil(F.col("total") / BLOCK_WORDS)
    members = common.stored(
        sized.join(sized.groupBy("component").agg(F.sum("words").alias("total")), "component")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        # Pairs of different blocks cover the pairs within each.
        .filter((F.col("total") <= BLOCK_WORDS) | (F.col("block") != F.col("other")))
        .select("doc_id", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("room"))
    )
    links = (
        known.join(common.small(members), "doc_id").repartition("room").sortWithinPartitions("room")
        .mapInArrow(common.releasing(_verify), "a long, b long")
    )
    components = common.connected_components(links.union(copies))
    found = common.small(common.stored(components.filter("node != component").withColumnRenamed("node", "doc_id")))
    return texts.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component_id"), F.col("component").isNull().alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return group_near_copies(common.read(spark, folder, "documents"))
