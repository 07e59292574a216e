"""Packing of tokenized documents into training sequences by best-fit decreasing."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ltvforge.llm import common

CAPACITY = 2048
END_OF_DOCUMENT = bytes(4)
RANKED_TOGETHER = 50_000
CACHED_WORDS = 300_000
CACHED_LENGTH = 60

# Letters of simple case rules, then signs other than the apostrophe of contractions.
_WORD_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordIds(dict):
    """Ids of the parts of a text between spaces, kept for frequent parts.

    The vocabulary drops white space and never joins across it, so the ids of
    a text are those of its parts.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # How the model sees each simple letter: its UTF-8 bytes written as characters.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {ord(c): split(c)[0][0] for c in map(chr, range(97, 256)) if _WORD_AND_SIGNS.fullmatch(c)}

    def __missing__(self, part: str) -> bytes:
        """The ids of a part as 32-bit numbers."""
        simple = _WORD_AND_SIGNS.fullmatch(part)
        if simple and (simple[2] or part != part.lower()):
            ids = self[simple[1].lower()] + (self[simple[2]] if simple[2] else b"")
        elif simple:
            # Normalising and splitting leave such a word as it is, so the model takes it at once.
            pieces = self.tokenizer.model.tokenize(part if part.isascii() else part.translate(self.letters))
            ids = np.array([piece.id for piece in pieces], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        if len(part) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        parts = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, parts)) + END_OF_DOCUMENT, "<u4")


_loaded: dict[str, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    ``tokenizer`` is the JSON of a tokenizer that drops white space.  Each
    document ends with id 0 (a null or empty text is that id alone) and is cut
    only where it is longer than ``capacity``.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _loaded:
            _loaded.clear()
            _loaded[tokenizer] = WordIds(tokenizer)
        words = _loaded[tokenizer]
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = words.encode(text or "")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((doc, piece, start, len(own), zlib.crc32(own.tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], names
            )
        # The process goes on to other tasks, which need the memory.
        _loaded.clear()

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        common.releasing(cut), "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class OpenSequences:
    """Open sequences by the room left in them, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.filled[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        """Opens sequences ``first`` to ``first + count - 1`` with this room."""
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Room, first number and count of open sequences with the least room for ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.runs[room].pop()
        self._mark(room)
        return room, first, count


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Packs ``counts[length]`` pieces of each length, longest first, each into the tightest open sequence.

    Equal pieces are placed in runs.  ``(length, rank, sequence, offset, each)``
    says that from the piece of this rank among those of its length on, each
    sequence from ``sequence`` on takes ``each`` pieces, side by side from
    ``offset``.  A piece that fits goes on filling the same sequence, as that
    stays the tightest; so runs place pieces just as one by one.
    """
    runs, unused, opened = [], 0, OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            room, first, count = opened.take(length) or (capacity, unused, end)
            fresh = first == unused
            each = min(room // length, end - rank)
            used = min(count, (end - rank) // each)
            runs.append((length, rank, first, capacity - room, each))
            rank += used * each
            opened.put(room - each * length, first, used)
            if fresh:
                unused += used
            else:
                opened.put(room, first + used, count - used)
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in as few sequences as best fit finds.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``.  Only the number of
    pieces of each length (``capacity`` rows at most) reaches the driver; each
    piece finds its place by its rank among the pieces of its length.  Lengths
    that are null, under 1 or over ``capacity`` have no place (null).
    """
    pieces = common.stored(pieces.drop("sequence_id", "offset"))
    groups = pieces.count() // RANKED_TOGETHER + 1
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    counts = (
        pieces.filter(F.col("length").between(1, capacity)).groupBy("length", share.alias("share")).count()
        .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count"))
    )
    counts = common.stored(counts)
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(best_fit_decreasing(total, capacity), np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    # Runs in order of length and rank; bases put the ranks of all lengths on one line.
    lengths = np.arange(capacity + 2)
    bases = np.cumsum([0, *(total.get(int(x), 0) for x in lengths)])
    starts = bases[runs[:, 0]] + runs[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        known = length.is_valid().to_numpy(zero_copy_only=False) & rank.is_valid().to_numpy(zero_copy_only=False)
        size, at = length.fill_null(0).to_numpy(), rank.fill_null(0).to_numpy()
        if not len(runs):
            return pa.nulls(len(length), pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())]))
        run = runs[np.searchsorted(starts, bases[np.where(known, size, 0)] + at, "right") - 1]
        behind = at - run[:, 1]
        places = [run[:, 2] + behind // run[:, 4], run[:, 3] + behind % run[:, 4] * size]
        return pa.StructArray.from_arrays([pa.array(x, mask=~known) for x in places], ["sequence_id", "offset"])

    ranked = (
        pieces.withColumn("share", share).alias("p")
        .withColumn("own", F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")))
        .join(F.broadcast(counts.select("length", "share", "before")) if groups * capacity < 1_000_000
              else counts.select("length", "share", "before"), ["length", "share"], "left")
        .withColumn("place", place("length", F.col("before") + F.col("own") - 1))
    )
    return ranked.select(*[F.col(f"`{c}`") for c in pieces.columns], "place.*")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of ``docs`` with their places in sequences of ``CAPACITY`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return pack(token_pieces(docs, file.read()))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return pack_documents(common.read(spark, folder, "documents"))
