"""Alignment of the tokens that two vocabularies cut the same text into.

Side A is a byte-level BPE given by its ranks, side B a SentencePiece model.
Both start a token wherever a space or line break follows another character, so
texts are cut there and each different part is encoded once in a task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.llm import common
from ltvforge.llm.byte_bpe import SPLIT, read_ranks

_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

PARTS_AT_ONCE = 50_000
ENCODED_TOGETHER = 1000
CACHED_PARTS = 200_000
TEXT_AT_ONCE = 2 << 20
FREQUENT_PAIRS = 200_000


def _gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + count]`` one after the other."""
    before = np.cumsum(counts) - counts
    return flat[np.repeat(starts - before, counts) + np.arange(counts.sum())]


class _Side:
    """One vocabulary, and the token ids of the parts encoded so far."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.clear()

    def clear(self) -> None:
        self.ids, self.ends = array("i"), array("q", [0])

    def add(self, text: str, part_ends: np.ndarray) -> bool:
        """Encodes a dot and the parts behind it; False, and nothing is added, if the tokens don't spell them."""
        ids = np.array(self.encode(text), np.int32)
        spelt = b"".join(map(self.tokens.__getitem__, ids.tolist())).removeprefix(b" ")
        if spelt != text.encode():
            return False
        ends = np.cumsum(self.sizes[ids])
        # The dot stands for the end of the text before, and its tokens are left out.
        at = np.searchsorted(ends - (ends[-1] - len(spelt)), part_ends, "right")
        self.ids.frombytes(ids[at[0] :].tobytes())
        self.ends.frombytes((at[1:] - at[0] + self.ends[-1]).tobytes())
        return True

    def skip(self) -> None:
        self.ends.append(self.ends[-1])

    def tokens_of(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the tokens of these parts, and how many each part has."""
        ends = np.frombuffer(self.ends, np.int64)
        counts = ends[parts + 1] - ends[parts]
        return _gather(np.frombuffer(self.ids, np.int32), ends[parts], counts), counts


def _byte_bpe_side(ranks: str) -> _Side:
    tokens = read_ranks(ranks)
    bpe = tiktoken.Encoding("side", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    return _Side(bpe.encode_ordinary, tokens)


def _piece_side(model: str) -> _Side:
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)

    def spelt(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        byte = _BYTE_PIECE.fullmatch(piece) if pieces.is_byte(i) else None
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    return _Side(pieces.encode, [spelt(i) for i in range(pieces.get_piece_size())])


class Aligner(dict):
    """Tokenizes and aligns texts; as a dict, it numbers the parts of texts."""

    def __init__(self, ranks: str, model: str):
        super().__init__()
        self.a, self.b = _byte_bpe_side(ranks), _piece_side(model)
        self.fresh: list[str] = []
        self.alone: set[str] = set()
        self.unspelt: set[int] = set()
        # Every id as text with each sign that may follow it.
        most = max(len(self.a.tokens), len(self.b.tokens))
        self.decimal = pa.array([f"{i}{sign}" for i in range(most) for sign in ",|;"])

    def __missing__(self, part: str) -> int:
        number = self[part] = len(self)
        self.fresh.append(part)
        return number

    def forget(self) -> None:
        self.clear()
        self.unspelt.clear()
        self.a.clear()
        self.b.clear()

    def _odd_parts(self, text: str) -> np.ndarray:
        """Part numbers of a text with unusual white space."""
        parts = [p[1:] if p[0] == " " and not p[1:2].isspace() else p for p in _CUT.split(" " + text)]
        if parts[-1][-1].isspace():
            self.alone.add(parts[-1])
        return np.array([self[p] for p in parts], np.int64)

    def _encode(self, parts: list[str]) -> None:
        whole = [p if p[0].isspace() else " " + p for p in parts]
        text = "." + "".join(whole)
        ends = np.cumsum([1, *map(len, whole if text.isascii() else map(str.encode, whole))])
        if self.a.add(text, ends):
            if self.b.add(text, ends):
                return
            del self.a.ends[-len(parts) :]
            del self.a.ids[self.a.ends[-1] :]
        if len(parts) > 1:
            half = len(parts) // 2
            self._encode(parts[:half])
            self._encode(parts[half:])
        else:
            self.unspelt.add(len(self.a.ends) - 1)
            self.a.skip()
            self.b.skip()

    def numbers(self, texts: pa.Array) -> list[np.ndarray]:
        """The numbers of the parts of a space and each text; new parts are encoded.

        A leading space isn't written in a part where another character follows it.
        """
        texts = texts.fill_null("")
        spaced = pc.replace_substring(texts, "\n", " \n")
        # Most texts have single spaces and line breaks only, and no other white space is printable.
        odd = pc.invert(pc.utf8_is_printable(pc.replace_substring(texts, "\n", "")))
        for found in (
            pc.match_substring(spaced, "  "), pc.match_substring(spaced, "\n "),
            pc.starts_with(spaced, " "), pc.ends_with(texts, " "), pc.ends_with(texts, "\n"),
        ):
            odd = pc.or_(odd, found)
        usual = pc.and_(pc.invert(odd), pc.greater(pc.binary_length(texts), 0))
        parts = pc.split_pattern(pc.if_else(usual, spaced, None), " ")
        distinct = parts.flatten().dictionary_encode()
        own = np.fromiter(map(self.__getitem__, distinct.dictionary.to_pylist()), np.int64)
        flat = own[distinct.indices.to_numpy()]
        ends = np.cumsum(parts.value_lengths().fill_null(0).to_numpy())
        numbers = np.split(flat, ends[:-1])
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)).tolist():
            numbers[i] = self._odd_parts(texts[i].as_py())
        self._encode_fresh()
        return numbers

    def _encode_fresh(self) -> None:
        start = 0
        for i, part in enumerate(self.fresh) if self.alone else ():
            # What follows white space changes how it is cut, so parts that end in it go alone.
            if part in self.alone:
                self._encode_groups(self.fresh[start:i])
                self._encode([part])
                start = i + 1
        self._encode_groups(self.fresh[start:])
        self.fresh.clear()
        self.alone.clear()

    def _encode_groups(self, parts: list[str]) -> None:
        for i in range(0, len(parts), ENCODED_TOGETHER):
            self._encode(parts[i : i + ENCODED_TOGETHER])


def overlaps(a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token start, in order, the number of the other side's token that covers it.

    Starts are places in all texts laid end to end, so the place is the key of
    the document too: each text starts with a token of both sides.
    """
    a = pd.DataFrame({"at": a_starts, "a": np.arange(len(a_starts))})
    b = pd.DataFrame({"at": b_starts, "b": np.arange(len(b_starts))})
    return pd.merge_asof(a, b, on="at")["b"].to_numpy(), pd.merge_asof(b, a, on="at")["a"].to_numpy()


def _aligned(aligner: Aligner, numbers: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, list[bytes], list[np.ndarray]]:
    """Counts ``(n_a, n_b, n_groups)``, groups and links of the texts whose parts start at ``firsts``."""
    a_ids, a_counts = aligner.a.tokens_of(numbers)
    b_ids, b_counts = aligner.b.tokens_of(numbers)
    a_starts, b_starts = (np.cumsum(s) - s for s in (aligner.a.sizes[a_ids], aligner.b.sizes[b_ids]))
    over_a, over_b = overlaps(a_starts, b_starts)
    # A group ends where tokens of both sides end, which is where the next ones start.
    a_opens, b_opens = b_starts[over_a] == a_starts, a_starts[over_b] == b_starts
    a_first, b_first = np.append(np.flatnonzero(a_opens), len(a_ids)), np.append(np.flatnonzero(b_opens), len(b_ids))
    a_group, b_group = np.cumsum(a_opens) - 1, np.cumsum(b_opens) - 1

    # Each group lists its A tokens, then its B tokens.
    signed = np.empty(len(a_ids) + len(b_ids), np.int64)
    a_place = np.arange(len(a_ids)) + b_first[a_group]
    signed[a_place] = a_ids * 3 + np.append(a_opens[1:], True)
    signed[np.arange(len(b_ids)) + a_first[b_group + 1]] = b_ids * 3 + 2 * np.append(b_opens[1:], True)
    text = aligner.decimal.take(pa.array(signed))
    ends, data = np.frombuffer(text.buffers()[1], np.int32, len(text) + 1), text.buffers()[2].to_pybytes()

    # A link starts where the later of its tokens does.
    only_b = np.flatnonzero(~b_opens)
    links = np.empty(len(a_ids) + len(only_b), np.int64)
    a_link = np.arange(len(a_ids)) + np.cumsum(~b_opens)[over_a]
    size = len(aligner.b.tokens)
    links[a_link] = a_ids.astype(np.int64) * size + b_ids[over_a]
    links[np.arange(len(only_b)) + over_b[only_b] + 1] = a_ids[over_b[only_b]].astype(np.int64) * size + b_ids[only_b]

    a_at = np.append(0, np.cumsum(a_counts))[firsts]
    b_at = np.append(0, np.cumsum(b_counts))[firsts]
    counts = np.diff(np.column_stack([a_at, b_at, np.append(a_group, a_group[-1] + 1)[a_at]]), axis=0)
    text_at, link_at = ends[np.append(a_place, len(signed))[a_at]], np.append(a_link, len(links))[a_at]
    return (
        counts, [data[s:e] for s, e in zip(text_at, text_at[1:])], [links[s:e] for s, e in zip(link_at, link_at[1:])],
    )


_loaded: dict[tuple[str, str], Aligner] = {}


def _blocks(numbers: list[np.ndarray]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """``(text, part numbers)`` in blocks of bounded size; a long text lies in several."""
    block, held = [], 0
    for text, own in enumerate(numbers):
        for start in range(0, len(own), PARTS_AT_ONCE):
            block.append((text, own[start : start + PARTS_AT_ONCE]))
            held += len(block[-1][1])
            if held >= PARTS_AT_ONCE:
                yield block
                block, held = [], 0
    if block:
        yield block


def align_tokens(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each text of ``docs`` (``doc_id, text``).

    ``ranks`` is the path of a byte-level BPE rank file (side A), ``model`` that
    of a SentencePiece model which puts a space before a text (side B); A gets
    that space too.  Returns ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``groups`` and ``links``.  A group ends wherever
    tokens of both sides do; it lists their ids as ``a1,a2|b1``, and ``;`` parts
    groups.  A link is a pair of tokens that share bytes, given as ``A id * size
    of B + B id``.  A text that is null or empty, or that a side can't spell
    byte for byte, has no tokens.  Every row counts as a document of its own,
    with a null or repeated id too.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (ranks, model) not in _loaded:
            _loaded.clear()
            _loaded[ranks, model] = Aligner(ranks, model)
        aligner = _loaded[ranks, model]
        for batch in (part for whole in batches for part in common.slices(whole, "text", TEXT_AT_ONCE)):
            if len(aligner) > CACHED_PARTS:
                aligner.forget()
            numbers = aligner.numbers(batch["text"])
            if aligner.unspelt:
                unspelt = np.array(sorted(aligner.unspelt))
                numbers = [n if not np.isin(n, unspelt).any() else n[:0] for n in numbers]
            counts = np.zeros((len(numbers), 3), np.int64)
            groups: list[list[bytes]] = [[] for _ in numbers]
            links: list[list[np.ndarray]] = [[] for _ in numbers]
            for block in _blocks(numbers):
                own = [n for _, n in block]
                found = _aligned(aligner, np.concatenate(own), np.cumsum([0, *map(len, own)]))
                for (text, _), count, group, link in zip(block, *found):
                    counts[text] += count
                    groups[text].append(group)
                    links[text].append(link)
            flat = [np.concatenate(parts) if parts else np.empty(0, np.int64) for parts in links]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], *map(pa.array, counts.T.copy()),
                pa.array([b"".join(g)[:-1] for g in groups], pa.binary()).cast(pa.string()),
                pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, flat)]), pa.int32()),
                    pa.array(np.concatenate([*flat, np.empty(0, np.int64)])),
                ),
            ], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
        # The process goes on to other tasks, which need the memory.
        _loaded.clear()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        common.releasing(align), "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"
    )


def link_counts(links: DataFrame, size: int) -> DataFrame:
    """``key, n_best, count_sum`` of each row of ``links``, a stored table with ``key`` and ``links``.

    The count of a pair of ids is how many links join it in all rows.
    ``count_sum`` adds up the counts of a row's links, and ``n_best`` tells how
    many of them have the highest count of their B id; ``size`` is the number of
    B ids.  Rows without links are left out.  The most frequent pairs, of a
    bounded number, are looked up where the links lie; only links of rarer ones
    are shuffled.
    """
    each = links.select("key", F.explode("links").alias("pair"))
    counted = common.stored(each.groupBy("pair").agg(F.count("*").alias("n")))
    highest = counted.groupBy(F.expr(f"pair % {size}").alias("b")).agg(F.max("n").alias("highest"))
    pairs = common.stored(
        counted.withColumn("b", F.expr(f"pair % {size}")).join(highest, "b")
        .select("pair", "n", F.expr("int(n = highest)").alias("best"))
    )
    frequent = common.stored(pairs.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS))
    found = each.join(F.broadcast(frequent), "pair").groupBy("key").agg(F.sum("best").alias("best"), F.sum("n").alias("n"))
    rare = pairs.join(F.broadcast(frequent.select("pair")), "pair", "left_anti")
    if not rare.isEmpty():
        few = each.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").groupBy("pair", "key").count()
        found = found.union(few.join(rare, "pair").selectExpr("key", "count * best as best", "count * n as n"))
    return found.groupBy("key").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two vocabularies' tokens align in every document, and how common its links are in all of them."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    aligned = align_tokens(common.read(spark, folder, "documents"), os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), model)
    table = common.stored(aligned.select(
        F.monotonically_increasing_id().alias("key"), "doc_id", "n_a", "n_b", "n_groups",
        F.size("links").cast("long").alias("n_links"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links",
    ), compression="zstd")
    size = sentencepiece.SentencePieceProcessor(model_file=model).get_piece_size()
    counts = link_counts(table.select("key", "links"), size)
    return table.drop("links").join(counts, "key", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
