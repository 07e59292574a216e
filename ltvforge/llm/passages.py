"""Removal of repeated byte strings by a column-wise suffix order of many documents.

A string of ``span`` bytes that occurs twice has the same anchor in both
places: the 8-byte gram of least hash among its first ``reach`` ones.  So only
strings around anchors whose following ``span - reach + 1`` bytes, the core,
occur elsewhere can be repeated.  Places with equal bytes all around, as copied
documents have, are told by a hash: they repeat each other, and one of them
stands for all in what follows.  The strings that are left are compared core by
core, inserted column by column from the right: each round puts one more byte
in front of every string, and updates the Burrows-Wheeler order of the
collection and the common prefixes of neighbours in that order.  Strings around
a core too frequent for one task are counted by longer and longer shared parts
instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.llm import common

SPAN = 400
GRAM = 8
BYTES_AT_ONCE = 1 << 18
# Places of strings take many times the memory of the texts, so batches are worked through in parts of this size.
TEXT_AT_ONCE = 1 << 20
STRINGS_AT_ONCE = 30_000
# Cores of more strings than this aren't compared in one task.
MOST_STRINGS = 30_000
# A byte that UTF-8 never holds stands for bytes that a string doesn't have.
NO_BYTE = 0xFF


def reach_of(span: int) -> int:
    """How many grams of a string of ``span`` bytes may be its anchor: a power of two, at most two thirds of ``span``."""
    return 1 << (span * 2 // 3).bit_length() - 1


def anchors(text: bytes, span: int = SPAN) -> Iterator[tuple[int, int, int]]:
    """``(anchor, first, last)``: the strings of ``span`` bytes that start at ``first`` to ``last`` have this anchor."""
    starts, reach = len(text) - span + 1, reach_of(span)
    for begin in range(0, starts, BYTES_AT_ONCE):
        count = min(BYTES_AT_ONCE, starts - begin)
        data = np.frombuffer(text, np.uint8, count + reach - 1 + GRAM - 1, begin)
        grams = np.lib.stride_tricks.sliding_window_view(data, GRAM).copy().view("<u8").ravel()
        grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)
        # The place in the lower half lets the least value name its first place.
        least = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        firsts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        lasts = np.append(firsts[1:], count) - 1
        yield from zip((places[firsts] + begin).tolist(), (firsts + begin).tolist(), (lasts + begin).tolist())


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (part for batch in batches for part in common.slices(batch, "bytes", TEXT_AT_ONCE))


def _anchor_lister(span: int):
    core = span - reach_of(span) + 1

    def list_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            owners, cores, contents, places = [], [], [], []
            for doc, text in zip(batch["doc"].to_pylist(), batch["bytes"].to_pylist()):
                own = list(anchors(text, span))
                owners += [doc] * len(own)
                cores += [xxhash.xxh3_64_intdigest(text[a : a + core]) for a, _, _ in own]
                contents += [xxhash.xxh3_64_intdigest(text[first : last + span], a - first) for a, first, last in own]
                places += own
            places = np.array(places, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([
                *(pa.array(np.array(c, np.uint64).view(np.int64)) for c in (cores, contents)),
                pa.array(owners, pa.int64()), *map(pa.array, places.T),
            ], ["core", "content", "doc", "anchor", "first", "last"])

    return list_anchors


_PLACES = "core long, content long, doc long, anchor long, first long, last long"
_STRINGS = "core long, doc long, anchor long, first long, last long, before binary, behind binary"


def _string_cutter(span: int):
    core = span - reach_of(span) + 1

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes around the anchors of each document that its strings hold."""
        for batch in _parts(batches):
            for doc, text, places in zip(*(batch[c].to_pylist() for c in ("doc", "bytes", "places"))):
                for i in range(0, len(places), 10_000):
                    rows = [
                        (p["core"], doc, p["anchor"], p["first"], p["last"], text[p["first"] : p["anchor"]],
                         text[p["anchor"] + core : p["last"] + span])
                        for p in places[i : i + 10_000]
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*rows)], [f.split()[0] for f in _STRINGS.split(", ")]
                    )

    return cut


def _columns(texts: pa.ChunkedArray, reach: int, reverse: bool) -> np.ndarray:
    """Row ``i`` has byte ``i`` of every text, counted from the anchor."""
    out = np.full((reach - 1, len(texts)), NO_BYTE, np.uint8)
    for i, text in enumerate(texts.to_pylist()):
        own = np.frombuffer(text, np.uint8)
        out[: len(own), i] = own[::-1] if reverse else own
    return out


def _insert(order: np.ndarray, common_bytes: np.ndarray, symbols: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Puts a symbol of ``size`` bytes in front of each string.

    ``order`` has the strings in order and ``common_bytes`` what each has in
    common with the one before it.  Strings of equal symbols keep their order,
    and two that meet have the symbol in common and what all between them had.
    """
    transform = symbols[order]
    moved = np.argsort(transform, kind="stable")
    sorted_symbols = transform[moved]
    meet = np.flatnonzero(sorted_symbols[1:] == sorted_symbols[:-1]) + 1
    shared = np.zeros(len(order), np.int32)
    before, at = moved[meet - 1], moved[meet]
    shared[meet] = common_bytes[at]
    apart = np.flatnonzero(at - before > 1)
    if len(apart):
        bounds = np.column_stack([before[apart] + 1, at[apart] + 1]).ravel()
        shared[meet[apart]] = np.minimum.reduceat(np.append(common_bytes, 0), bounds)[::2]
    shared[meet] += size
    return order[moved], shared


def repeated_strings(cores: np.ndarray, before: np.ndarray, behind: np.ndarray, span: int = SPAN) -> np.ndarray:
    """For each distance from the start to the anchor (rows) and string (columns): does it occur elsewhere?"""
    reach = reach_of(span)
    order, shared = np.arange(len(cores)), np.zeros(len(cores), np.int32)
    for column in behind[::-1]:
        order, shared = _insert(order, shared, column, 1)
    order, shared = _insert(order, shared, cores, span - reach + 1)
    found = np.zeros((reach, len(cores)), bool)
    for distance in range(reach):
        if distance:
            order, shared = _insert(order, shared, before[distance - 1], 1)
        same = np.flatnonzero(shared >= span)
        found[distance, order[same]] = True
        found[distance, order[same - 1]] = True
    return found


def _comparer(span: int):
    reach = reach_of(span)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of starts of repeated strings: ``doc, first, last``."""
        for table in common.whole_groups(batches, "core", STRINGS_AT_ONCE):
            # Equal rows of the input give equal strings, which are one place.
            places = common.group_bounds(*(table[c].to_numpy() for c in ("core", "doc", "anchor", "first")))
            table = table.take([start for start, _ in places])
            first = table["first"].to_numpy()
            found = repeated_strings(
                table["core"].to_numpy(), _columns(table["before"], reach, True), _columns(table["behind"], reach, False), span
            )
            anchor, last = (table[c].to_numpy() for c in ("anchor", "last"))
            distance = np.arange(reach)[:, None]
            found &= (distance >= anchor - last) & (distance <= anchor - first)
            # Larger distances start earlier; a run ends where the next row has none.
            edges = np.diff(np.pad(found, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
            owner, near = np.nonzero(edges == 1)
            _, far = np.nonzero(edges == -1)
            yield pa.RecordBatch.from_arrays([
                pa.array(table["doc"].to_numpy()[owner]), pa.array(anchor[owner] - far + 1), pa.array(anchor[owner] - near),
            ], ["doc", "first", "last"])

    return compare


def _runs_of_frequent_cores(strings: DataFrame, span: int) -> DataFrame:
    """Runs of starts of repeated strings, ``doc, first, last``, in which no task holds all strings of a core.

    Each round parts the distances from start to anchor into smaller ranges.
    What all starts of a range cover is hashed into its ``key``, and the bytes
    that only some cover stay with it.  Places that are equal in these bytes too
    repeat at every start of the range, and one of them stands for all from then
    on.  Only keys of different bytes go on, until a range is a single start.
    """
    size = width = reach_of(span)
    ranges = strings.selectExpr(
        "core as key", "0 as low", "doc", "anchor", "int(anchor - last) as near", "int(anchor - first) as far", "before", "behind"
    )
    found = []
    while True:
        parts = (
            ranges.withColumn("at", F.explode(F.sequence("low", F.col("low") + (size - width), F.lit(width))))
            .withColumn("from", F.greatest("near", "at")).withColumn("to", F.least("far", F.col("at") + (width - 1)))
            .filter("from <= to").withColumn("shared", F.col("low") + size - F.col("at") - width)
            .selectExpr(
                "xxhash64(key, at, substring(before, far - at + 1, at - low), substring(behind, 1, shared)) as key",
                "at as low", "doc", "anchor", "from as near", "to as far",
                "substring(before, far - to + 1, to - at) as before",
                f"substring(behind, shared + 1, at + {width - 1} - from) as behind",
            ).withColumn("content", F.xxhash64("key", "near", "far", "before", "behind"))
        )
        groups = common.stored(parts.groupBy("key", "content").agg(
            F.min(F.struct("doc", "anchor", "low", "near", "far", "before", "behind")).alias("one"),
            F.max(F.struct("doc", "anchor")).alias("other"),
        ))
        repeated = groups.filter("one.doc != other.doc or one.anchor != other.anchor").select("content")
        found.append(
            parts.join(common.small(common.stored(repeated)), "content")
            .selectExpr("doc", "anchor - far as first", "anchor - near as last")
        )
        if width == 1:
            return reduce(DataFrame.union, found)
        mixed = groups.groupBy("key").agg(F.min("content").alias("a"), F.max("content").alias("b")).filter("a != b")
        ranges = groups.join(common.small(common.stored(mixed.select("key"))), "key").select("key", "one.*")
        size, width = width, max(1, width // 4)


def _whole_words(text: bytes, first: int, end: int) -> int:
    """How many words lie in ``text[first:end]`` from their first to their last byte."""
    parted = sum(0 < i < len(text) and not text[i - 1 : i].isspace() and not text[i : i + 1].isspace() for i in (first, end))
    return len(text[first:end].split()) - parted


def _remover(span: int, least_words: int, whole_characters: bool):
    def whole(part: bytes) -> bytes:
        return part.decode("utf-8", "ignore").encode() if whole_characters else part

    def passages(text: bytes, runs: list[dict]) -> Iterator[tuple[int, int]]:
        """First and end of what is long enough of each run of consecutive starts."""
        joined: list[list[int]] = []
        for first, last in sorted((r["first"], r["last"]) for r in runs):
            if joined and first <= joined[-1][1] + 1:
                joined[-1][1] = max(joined[-1][1], last)
            else:
                joined.append([first, last])
        for first, last in joined:
            if last + span - first >= SPAN or _whole_words(text, first, last + span) >= least_words:
                yield first, last + span

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cuts the union of the repeated passages out of each text."""
        for batch in _parts(batches):
            kept, sizes, removed, spans = [], [], [], []
            for text, runs in zip(batch["bytes"].to_pylist(), batch["runs"].to_pylist()):
                parts, end, count, left = [], 0, 0, len(text)
                for first, stop in passages(text, runs or []):
                    if first > end or not count:
                        parts.append(whole(text[end:first]))
                        count += 1
                        end = first
                    left -= max(0, stop - end)
                    end = max(end, stop)
                kept.append(b"".join([*parts, whole(text[end:])]) if count else text)
                sizes.append(len(text))
                removed.append(len(text) - left)
                spans.append(count)
            yield pa.RecordBatch.from_arrays([
                batch["row"], pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)),
            ], ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    return remove


def remove_repeated_passages(
    docs: DataFrame, span: int = SPAN, least_words: int = 0, whole_characters: bool = False
) -> DataFrame:
    """``docs`` (``doc_id, text``) without passages that occur twice.

    Removes each byte that a string of ``span`` bytes covers which also starts
    anywhere else in the collection, in the same document too.  Of passages
    shorter than 400 bytes, only those of ``least_words`` whole words go; longer
    ones go in any case, as some scripts put no spaces between words.  Returns ``row`` (the
    columns given), ``kept`` (the rest of the UTF-8 text as bytes), ``n_bytes``
    and ``n_removed`` (of the text) and ``n_spans`` (runs removed).  A cut may
    part a character; ``whole_characters`` leaves out what is left of one.
    A null text is an empty one.  Equal rows are one document and each gets
    its result; a null doc_id is an id like others.
    """
    texts = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("bytes"),
        F.xxhash64("doc_id", "text").alias("doc"),
    ).withColumn("row", F.col("row").dropFields("text"))
    listed = common.stored(
        texts.filter(F.octet_length("bytes") >= span).select("doc", "bytes")
        .mapInArrow(common.releasing(_anchor_lister(span)), _PLACES)
    )
    place = F.struct("doc", "anchor")
    # Stored, it meets the anchors in a join of its own, in which Spark can split a frequent core.
    repeated = common.stored(
        listed.groupBy("core").agg(
            F.min(place).alias("one"), F.max(place).alias("other"), (F.min("content") != F.max("content")).alias("mixed")
        ).filter("one != other").select("core", "mixed")
    )
    places = common.stored(listed.join(repeated, "core"))
    # Only cores of different contents need a look at the bytes, and only at one place of each content.
    contents = common.stored(places.filter("mixed").groupBy("core", "content").agg(
        F.min(F.struct("doc", "anchor", "first", "last")).alias("one"), F.max(place).alias("other")
    ))
    copied = common.stored(contents.filter("one.doc != other.doc or one.anchor != other.anchor").select("core", "content"))
    runs = places.filter("not mixed").union(
        places.filter("mixed").join(copied, ["core", "content"]).select(places.columns)
    ).select("doc", "first", "last")
    cores = common.stored(contents.groupBy("core").agg((F.count("*") > MOST_STRINGS).alias("frequent")))

    def strings_around(chosen: DataFrame) -> DataFrame:
        compared = contents.join(chosen.select("core"), "core").groupBy("one.doc").agg(
            F.collect_list(F.struct("core", "one.anchor", "one.first", "one.last")).alias("places")
        )
        # Both joins take the same columns of the texts, so that Spark shuffles these once.
        return texts.join(compared, "doc").mapInArrow(common.releasing(_string_cutter(span)), _STRINGS)

    runs = runs.union(
        strings_around(cores.filter("not frequent")).repartition("core")
        .sortWithinPartitions("core", "doc", "anchor", "first").mapInArrow(common.releasing(_comparer(span)), "doc long, first long, last long")
    )
    frequent = cores.filter("frequent")
    if not frequent.isEmpty():
        runs = runs.union(common.stored(_runs_of_frequent_cores(common.stored(strings_around(frequent)), span)))
    runs = runs.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    joined = texts.join(runs, "doc", "left").select("row", "bytes", "runs")
    schema = f"row {joined.schema['row'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long"
    return joined.mapInArrow(common.releasing(_remover(span, least_words, whole_characters)), schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, by its digest, without passages of 400 bytes that occur twice."""
    docs = common.read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
