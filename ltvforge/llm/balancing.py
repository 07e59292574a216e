"""Packing of documents into sequences of similar compute cost, without padding."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.llm import common
from ltvforge.llm.packing import WordIds

CAPACITY = 4096
END_OF_DOCUMENT = 2
# A layer of a transformer 2048 wide multiplies 12 * 2048 numbers for a token as often as one for each token attended to.
TOKEN_COST = 12 * 2048
TOKENS_TOGETHER = 4_000_000

_NONE = (float("inf"), -1)


def cost(length: int) -> int:
    """Compute of a piece of this many tokens: linear in the layers, quadratic in the attention."""
    return length * (TOKEN_COST + length)


class OpenSequences:
    """Sequences with room left, in a tree that finds the cheapest with enough of it."""

    def __init__(self, capacities: list[int]):
        self.leaves = 1 << max(capacities, default=0).bit_length()
        self.by_room: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]
        self.cheapest = [_NONE] * (2 * self.leaves)
        self.room = list(capacities)
        for number, room in enumerate(capacities):
            self.put(number, room, 0)

    def _update(self, room: int) -> None:
        node = room + self.leaves
        self.cheapest[node] = self.by_room[room][0] if self.by_room[room] else _NONE
        while node > 1:
            node //= 2
            self.cheapest[node] = min(self.cheapest[2 * node], self.cheapest[2 * node + 1])

    def put(self, number: int, room: int, spent: int) -> None:
        self.room[number] = room
        if room:
            heappush(self.by_room[room], (spent, number))
            self._update(room)

    def take(self, length: int) -> tuple[int, int] | None:
        """Cost and number of the cheapest sequence with room for ``length`` tokens."""
        if length >= self.leaves:
            return None
        node = length + self.leaves
        found = self.cheapest[node]
        while node > 1:
            if not node & 1:
                found = min(found, self.cheapest[node + 1])
            node //= 2
        if found is _NONE:
            return None
        room = self.room[found[1]]
        heappop(self.by_room[room])
        self._update(room)
        return found


def balance(lengths: list[int], capacities: list[int]) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int, int]]]:
    """Places pieces, longest first, each in the cheapest sequence that has room for it.

    A piece that fits nowhere fills the cheapest sequence with any room, and the
    rest of it waits for its turn by length.  Returns ``(piece, begin, length,
    sequence, offset)`` of what is placed and ``(piece, begin, length)`` of what
    is left when all sequences are full.
    """
    waiting = [(-length, piece, 0) for piece, length in enumerate(lengths) if length]
    heapify(waiting)
    opened, placed = OpenSequences(capacities), []
    while waiting:
        least, piece, begin = waiting[0]
        found = opened.take(-least) or opened.take(1)
        if not found:
            break
        heappop(waiting)
        spent, number = found
        room = opened.room[number]
        length = min(-least, room)
        placed.append((piece, begin, length, number, capacities[number] - room))
        opened.put(number, room - length, spent + cost(length))
        if length < -least:
            heappush(waiting, (least + length, piece, begin + length))
    return placed, [(piece, begin, -least) for least, piece, begin in sorted(waiting)]


def capacities_for(tokens: int, capacity: int, all_of_them: bool) -> list[int]:
    """Full sequences for so many tokens; if all must go, powers of two hold the rest without padding."""
    rest = tokens % capacity if all_of_them else 0
    return [capacity] * (tokens // capacity) + [1 << bit for bit in range(rest.bit_length()) if rest >> bit & 1]


_PIECES = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary(),
}


def _packer(tokenizer: str, capacity: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packs the documents of a task in groups; what a group leaves over joins the next."""
        words = WordIds(tokenizer)
        held: list[tuple[int | None, int, int, bytes]] = []
        tokens, number = 0, TaskContext.get().partitionId() << 32

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal held, tokens, number
            capacities = capacities_for(tokens, capacity, last)
            placed, left = balance([len(ids) // 4 for *_, ids in held], capacities)
            rows = []
            for i, begin, length, sequence, offset in placed:
                doc, start, total, ids = held[i]
                rows.append((doc, start + begin, length, total, number + sequence, offset, ids[4 * begin : 4 * (begin + length)]))
            held = [(held[i][0], held[i][1] + begin, held[i][2], held[i][3][4 * begin :]) for i, begin, _ in left]
            tokens -= sum(capacities)
            number += len(capacities)
            columns = zip(*rows) if rows else [()] * len(_PIECES)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECES.values())], list(_PIECES))

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = words.encode(text or "").copy()
                ids[-1] = END_OF_DOCUMENT
                data, total = ids.tobytes(), len(ids)
                held += [(doc, start, total, data[4 * start : 4 * (start + capacity)]) for start in range(0, total, capacity)]
                tokens += total
                if tokens >= TOKENS_TOGETHER:
                    yield packed(last=False)
        yield packed(last=True)

    return pack


def pack_balanced(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of ``docs`` (``doc_id, text``) in sequences of ``capacity`` tokens and similar cost.

    ``tokenizer`` is the JSON of a tokenizer that drops white space; each
    document ends with id 2, and a null or empty text is that id alone.  Each
    task packs the documents it reads, so nothing is shuffled and a task that
    runs again makes its sequences anew.  It fills whole sequences, and with its
    last tokens sequences as long as powers of two, so none needs padding.
    Documents stay whole but where they are longer than a sequence or close a
    gap.  Deal out documents that are ordered by length before packing them.

    Returns a row for each piece: ``doc_id``, ``start`` and ``length`` in the
    document's ids, ``doc_tokens`` (all of them), ``sequence_id``, ``offset`` in
    the sequence, and ``ids`` as little-endian 32-bit numbers.  Every row of
    ``docs`` is a document of its own, with a null or repeated id too.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        common.releasing(_packer(tokenizer, capacity)),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def balanced_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of similar cost, with a checksum of their ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    packed = pack_balanced(common.read(spark, folder, "documents"), tokenizer)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
