"""Byte-level BPE encoding and decoding by a SentencePiece model made from a rank file."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.llm import common

# The split pattern of the published vocabularies: contractions, letters, digits, signs, spaces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Spaces by Unicode's White_Space; Python's own \s has four control characters more.
_SPACE = "\t-\r \x85\xa0  -     　"
# No token crosses the start of " word", so texts are cut there and the parts looked up.
_PARTS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_TOKENS = regex.compile(SPLIT.replace(r"\s", f"[{_SPACE}]").replace(f"[^[{_SPACE}]", f"[^{_SPACE}").replace(r"\S", f"[^{_SPACE}]"))

# SentencePiece pieces are text: byte b is written as the character 256 + b.
_BYTE_CHARS = {b: 256 + b for b in range(256)}

# A word and the signs behind it are tokens of their own, but for apostrophes.
_WORD_AND_SIGNS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")

CACHED_PARTS = 1_000_000
CACHED_LENGTH = 60


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, space, rank), by rank from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _as_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_CHARS)


def _field(number: int, value) -> bytes:
    """One protobuf field: bytes and text with their length, floats as 4 bytes, ints as varints."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    value = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model in which piece i is token i.

    Scores are negative ranks, so the lowest rank merges first; the text is
    taken as it is (identity normalisation, no added or removed spaces).
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _as_piece(t)) + _field(2, -float(i)) + _field(3, normal) for i, t in enumerate(tokens)]
    pieces.append(_field(1, "<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe(dict):
    """Encodes and decodes by a serialised model; as a dict, it keeps the ids of frequent text parts."""

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size() - 1
        back = {v: k for k, v in _BYTE_CHARS.items()}
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        self.ids = {piece: i for i, piece in enumerate(pieces)}
        self.tokens = pa.array([piece.translate(back).encode("latin-1") for piece in pieces], pa.binary())

    def __missing__(self, part: str) -> bytes:
        """The ids of a part as 32-bit numbers."""
        if simple := _WORD_AND_SIGNS.fullmatch(part):
            value = self[simple[1]] + self[simple[2]]
        else:
            ids: list[int] = []
            for token in _TOKENS.findall(part):
                piece = _as_piece(token.encode())
                whole = self.ids.get(piece)
                ids += self.model.encode(piece) if whole is None else [whole]
            value = np.array(ids, np.int32).tobytes()
        if len(part) <= CACHED_LENGTH:
            if len(self) >= CACHED_PARTS:
                self.clear()
            self[part] = value
        return value

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, _PARTS.findall(text))), np.int32)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids; tokens side by side in memory are the texts."""
        tokens = self.tokens.take(ids.flatten())
        ends = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        offsets = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1)[ends]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.tobytes()), tokens.buffers()[2]])


_loaded: dict[bytes, ByteBpe] = {}


def _bpe(model: bytes) -> ByteBpe:
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = ByteBpe(model)
    return _loaded[model]


def encoder(model: bytes):
    """A column function from text to its token ids; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _bpe(model)
        ids = [bpe.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return encode


def decoder(model: bytes):
    """A column function from token ids back to the bytes of the text; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _bpe(model).decode(ids)

    return decode


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    docs = common.read(spark, folder, "documents")
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    model = sentencepiece_model(read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")))
    encoded = docs.select("doc_id", encoder(model)("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoder(model)("ids"), 256).alias("decoded_sha256"),
    )
