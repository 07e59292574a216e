"""WARC archives of web pages: writing with revisit records, and reading with a verified record chain."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ltvforge import session
from ltvforge.llm import common

MAGIC = b"WARC/1.1\r\n"
END_OF_RECORD = "\r\n\r\n"
REVISIT_FROM_BYTES = 1000
RECORD_ID = "urn:x-page:"

_INDEX = (
    "file string, block long, piece int, size long, at long, next long, exit long, page_id long,"
    "record_type string, refers_to long, payload_from long, payload_to long, payload_digest string"
)


def _revisits(pages: DataFrame) -> DataFrame:
    """``page_id, refers_to`` of each page whose payload a page of larger id holds too."""
    digests = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    digests = digests.filter(F.col("size") >= REVISIT_FROM_BYTES)
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    return digests.join(shared.filter("first < refers_to"), "digest").filter("page_id < refers_to").select(
        "page_id", "refers_to"
    ).distinct()


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a WARC record for each row of ``pages`` (``page_id, url, html``) below ``path``.

    The payload is the html in UTF-8, empty for null, behind an HTTP header.
    Of equal payloads of at least 1000 bytes, the one with the largest page_id
    is a response; the others revisit it and hold no payload.  Control
    characters and spaces of a url are written as %20; a null url is left out.
    Rows with a null page_id can't be named and are left out.
    """
    pages = pages.filter("page_id is not null").select(
        F.col("page_id").cast("long"), F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"),
    )
    rows = pages.join(common.small(common.stored(_revisits(pages))), "page_id", "left")
    is_revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.col(c).cast("string"), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.octet_length("payload").cast("string")), F.lit("\r\n"),
    )
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MAGIC.decode()),
        line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        F.coalesce(line("WARC-Refers-To", record_id("refers_to")), F.lit("")),
        F.when(is_revisit, line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"),
    )
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END_OF_RECORD).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut behind every record mark, true or not, so that large files split over tasks."""
    text = spark.read.option("lineSep", END_OF_RECORD + MAGIC.decode()).text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("value"),
    )


_HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")


def _candidate(piece: bytes, at: int) -> list:
    """What a piece says if a record starts in it; ``at`` is the piece's place in its block of the file."""
    skip = len(MAGIC) if piece.startswith(MAGIC) else 0
    head, _, _ = piece[skip:].partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, v in _HEADER.findall(head)}
    number = lambda text: int(m[1]) if (m := re.search(rb"(\d+)>?$", text)) else None
    length = number(fields.get(b"content-length", b""))
    if length is None:
        return [None] * 7
    start = skip + len(head) + 4
    http = piece.find(b"\r\n\r\n", start, start + length)
    payload = http + 4 if http >= 0 else start
    end = start + length
    digest = hashlib.sha1(memoryview(piece)[payload:end]).hexdigest() if end <= len(piece) else None
    return [
        at + end + 4, number(fields.get(b"warc-record-id", b"")), fields.get(b"warc-type", b"").decode("latin-1"),
        number(fields.get(b"warc-refers-to", b"")), at + payload, at + end, digest,
    ]


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every candidate record with its successor, and where its chain leaves the block of the file."""
    names = [f.split()[0] for f in _INDEX.split(",")]
    types = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    schema = pa.schema([(n, types[f.split()[1]]) for n, f in zip(names, _INDEX.split(","))])

    def leave(rows: list[list]) -> pa.RecordBatch:
        exits: dict[int, int | None] = {}
        for row in reversed(rows):
            exits[row[4]] = row[6] = exits.get(row[5], row[5])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    rows: list[list] = []
    place = 0
    for batch in batches:
        for file, block, piece in zip(*(batch[c].to_pylist() for c in ("file", "block", "value"))):
            if rows and rows[-1][:2] != [file, block]:
                yield leave(rows)
                rows = []
            if not rows:
                place = 0
            # A record starts at its mark, which the cut took off all but the first of a file.
            mark = place if piece.startswith(MAGIC) else place - len(MAGIC)
            size = len(piece) + len(END_OF_RECORD) + len(MAGIC)
            found = _candidate(piece, place)
            rows.append([file, block, len(rows), size, mark, found[0], None, *found[1:]])
            place += size
    if rows:
        yield leave(rows)


def _follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of file and place, those that the chain from an entry reaches within a block."""
    due, block = None, None
    for batch in batches:
        keep = []
        columns = (batch[c].to_pylist() for c in ("file", "block", "at", "next", "entry"))
        for file, own, at, following, entry in zip(*columns):
            if (file, own) != block:
                due, block = None, (file, own)
            keep.append(entry or at == due)
            if keep[-1]:
                due = following
        yield batch.filter(pa.array(keep, pa.bool_()))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files below ``path``, found by their verified chain.

    Each record says where the next one starts.  Tasks list every place that
    looks like a record, and pointer jumping from the start of each file keeps
    those that the chain reaches; so record marks inside a payload are text.
    Returns ``file, at, page_id, record_type, refers_to, payload_bytes,
    payload_digest`` of the payloads held; a file that doesn't start with a
    record gives none, and a broken chain ends where it breaks.
    """
    index = common.stored(_pieces(spark, path).mapInArrow(_index, _INDEX))
    blocks = index.groupBy("file", "block").agg(F.sum("size").alias("total"))
    order = Window.partitionBy("file").orderBy("block")
    blocks = blocks.select("file", "block", (F.sum("total").over(order) - F.col("total")).alias("base"))
    moved = ["at", "next", "exit", "payload_from", "payload_to"]
    nodes = common.stored(
        index.join(blocks, ["file", "block"]).withColumns({c: F.col(c) + F.col("base") for c in moved})
    )
    reached = nodes.filter("block = 0 and piece = 0 and at = 0").select("file", "at")
    jumps, count = nodes.select("file", "at", "exit"), 0
    while True:
        reached = common.stored(
            reached.union(reached.join(jumps, ["file", "at"]).select("file", F.col("exit").alias("at"))).distinct()
        )
        if (now := reached.count()) == count:
            break
        count = now
        jumps = common.stored(jumps.alias("a").join(
            jumps.alias("b"), F.expr("a.file = b.file and a.exit = b.at")
        ).selectExpr("a.file", "a.at", "b.exit"))
    marked = nodes.join(reached.withColumn("entry", F.lit(True)), ["file", "at"], "left").withColumn(
        "entry", F.coalesce("entry", F.lit(False))
    )
    chained = marked.repartition("file", "block").sortWithinPartitions("file", "block", "at")
    records = common.stored(chained.mapInArrow(_follow, chained.schema))
    broken = records.filter("payload_digest is null and page_id is not null")
    if not broken.isEmpty():
        records = records.filter("payload_digest is not null").unionByName(
            _rejoined(broken, _pieces(spark, path), nodes)
        )
    return records.select(
        "file", "at", "page_id", "record_type", "refers_to",
        (F.col("payload_to") - F.col("payload_from")).alias("payload_bytes"), "payload_digest",
    )


def _rejoined(broken: DataFrame, pieces: DataFrame, nodes: DataFrame) -> DataFrame:
    """Digests of payloads that hold record marks: their pieces are read again and put together."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, piece = None, 0
        for batch in batches:
            numbers = []
            for owner in zip(batch["file"].to_pylist(), batch["block"].to_pylist()):
                piece = piece + 1 if owner == last else 0
                last = owner
                numbers.append(piece)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int32())], [*batch.schema.names, "piece"])

    places = nodes.select("file", "block", "piece", F.when(F.col("at") == 0, 0).otherwise(F.col("at") + len(MAGIC)).alias("place"), "size")
    owners = broken.select("file", "at", "payload_from", "payload_to")
    parts = places.join(owners, "file").filter("place < payload_to and place + size > payload_from")
    numbered = pieces.mapInArrow(number, "file string, block long, value binary, piece int")
    mark = F.lit(END_OF_RECORD + MAGIC.decode()).cast("binary")
    whole = (
        numbered.join(parts, ["file", "block", "piece"])
        .groupBy("file", "at", "payload_from", "payload_to")
        .agg(F.array_sort(F.collect_list(F.struct("place", F.concat("value", mark).alias("value")))).alias("parts"))
        .withColumn("text", F.aggregate("parts", F.lit(b""), lambda all, x: F.concat(all, x["value"])))
    )
    digest = F.sha1(F.expr(
        "substring(text, cast(payload_from - parts[0].place + 1 as int), cast(payload_to - payload_from as int))"
    ))
    return broken.drop("payload_digest").join(whole.select("file", "at", digest.alias("payload_digest")), ["file", "at"])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC archives and returns what reading them back gives for each page.

    A revisit has the size and digest of the payload it refers to.
    """
    path = f"{session.checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(common.read(spark, folder, "pages"), path)
    records = read_archives(spark, path)
    held = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(
        held.selectExpr("page_id as refers_to", "payload_bytes", "payload_digest"), "refers_to"
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return held.select(columns).unionByName(revisits.select(columns))
