"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ltvforge.llm import common

PROFILE_SIZE = 300
UNKNOWN = "und"
CODES_AT_ONCE = 1 << 18
TEXTS_AT_ONCE = 100
_SPACE = 32

_letters: list[np.ndarray] = []


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters as code points, with one space for anything between them and at the ends."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)]))
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    codes[~_letters[0][codes]] = _SPACE
    space = codes == _SPACE
    return codes[np.append(True, ~(space[1:] & space[:-1]))]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    grams, places = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return grams, np.bincount(places, np.concatenate([p[1] for p in parts])).astype(np.int64)


def ngram_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, 21 bits for each, and their counts."""

    def count(start: int) -> tuple[np.ndarray, np.ndarray]:
        own = codes[start : start + CODES_AT_ONCE + 2]
        two = own[:-1] << np.uint64(21) | own[1:]
        three = two[:-1] << np.uint64(21) | own[2:]
        one = own[:CODES_AT_ONCE]
        grams = np.concatenate([one[one != _SPACE], two[:CODES_AT_ONCE], three[:CODES_AT_ONCE]])
        grams.sort()
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        return grams[starts], np.diff(np.append(starts, len(grams)))

    # The last two codes start no n-gram of three.
    return _merged([count(i) for i in range(0, max(1, len(codes) - 2), CODES_AT_ONCE)])


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Each language's ``size`` most frequent n-grams over all texts, in order; ties go to the smaller code.

    ``labelled`` has ``text`` and ``lang``; rows where either is null teach
    nothing.  Only the profiles reach the driver.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for i in range(0, len(own), TEXTS_AT_ONCE):
                    counted = ngram_counts(letter_codes(" ".join(own[i : i + TEXTS_AT_ONCE])))
                    held[lang] = _merged([held[lang], counted] if lang in held else [counted])
        for lang, (grams, counts) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))],
                ["lang", "gram", "n"],
            )

    counts = (
        labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
        .mapInArrow(common.releasing(count), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").select("lang", "gram").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.uint64) for lang, grams in profiles.items()}


def detector(profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
    """A column function from text to ``lang_pred`` and ``score``.

    The distance to a language sums, over the text's ``size`` most frequent
    n-grams, how far each is out of place in the language's profile; one that
    isn't in the profile counts ``size``.  The nearest language wins, the first
    by name in a tie.  ``score`` is 1 less the distance's share of the largest
    one.  A null text or one without a letter is ``und`` with score 0.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *profiles.values()]))
    # The last row stands for n-grams that no profile has.
    ranks = np.full((len(known) + 1, len(langs)), 1 << 20)
    for i, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        codes = letter_codes(text or "")
        if len(codes) < 2 or not langs:
            return UNKNOWN, 0.0
        grams, counts = ngram_counts(codes)
        grams = grams[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(known, grams)
        at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
        distance = np.minimum(np.abs(ranks[at] - np.arange(len(grams))[:, None]), size).sum(0)
        best = int(distance.argmin())
        return langs[best], 1 - float(distance[best]) / (size * len(grams))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def detect(texts: pa.Array) -> pa.Array:
        found = [nearest(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            ["lang_pred", "score"],
        )

    # Spark would evaluate a deterministic function again for a filter on its result, in a second Python process.
    return detect.asNondeterministic()


def held_out(id_col: str = "doc_id"):
    """True for the quarter of the documents that is kept from learning, to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, by profiles learned from its own labelled rows."""
    detect = detector(learn_profiles(docs.filter(~held_out())))
    kept = docs.drop("lang_pred", "score")
    return kept.withColumn("_found", detect(F.col("text").cast("string"))).select(*[f"`{c}`" for c in kept.columns], "_found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = common.read(spark, folder, "documents")
    return identify_languages(docs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
