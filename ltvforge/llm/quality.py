"""A quality score for documents, learned from heuristic labellers without hand-made labels."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.llm import common

#: Documents that train the scorer, about; all documents count for the labellers' accuracies.
TRAINING_ROWS = 20_000
FEATURES = 1 << 14
ROUNDS = 200

CACHED_WORDS = 300_000
CACHED_CHARACTERS = 16 << 20

# Measures that add up over the words of a text, then those of the text as a whole.
_OF_WORDS = ["size", "capitals", "digits", "signs", "runs_of_signs", "lone_signs", "short_words", "sentences"]
_MEASURES = [*_OF_WORDS, "words", "different_words", "word_repeats"]

_SIGNS = re.compile(r"[^Aax0.,;:?'\"()-]")
_RUNS_OF_SIGNS = re.compile(r"[^Aax0]{2,}")
_SHORT_WORDS = re.compile(r"(?<![Aax])[Aax]{1,3}(?![Aax])")
_SAME_KIND = re.compile(r"([Aa0])\1+")


class Kinds(dict):
    """The kind of each character, for ``str.translate``: A, a and x for letters, 0 for numbers, signs as they are."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        kind = self[code] = "A" if c.isupper() else "a" if c.islower() else "x" if c.isalpha() else "0" if c.isnumeric() else c
        return kind


class Patterns(dict):
    """Numbers the patterns of words; ``table`` has a row for each: its measures, then its hashed shape."""

    def __init__(self):
        super().__init__()
        self.table = np.zeros((1024, len(_OF_WORDS) + 1), np.int32)

    def __missing__(self, pattern: str) -> int:
        number = self[pattern] = len(self)
        if number == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[number] = (
            len(pattern), pattern.count("A"), pattern.count("0"), len(_SIGNS.findall(pattern)),
            len(_RUNS_OF_SIGNS.findall(pattern)), not set(pattern) & set("Aax0"),
            len(_SHORT_WORDS.findall(pattern)), pattern[-1] in ".!?",
            zlib.crc32(f"shape {_SAME_KIND.sub(r'\1', pattern)[:20]}".encode()) % FEATURES,
        )
        return number


class Words(dict):
    """For each word seen, the number of its pattern and, in the lower 32 bits, the hash of its lower case."""

    def __init__(self):
        super().__init__()
        self.kinds, self.patterns, self.characters = Kinds(), Patterns(), 0

    def __missing__(self, word: str) -> int:
        self.characters += len(word)
        value = self[word] = self.patterns[word.translate(self.kinds)] << 32 | zlib.crc32(word.lower().encode())
        return value

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The values of the words of a text, in order, and the rows of their patterns."""
        if len(self) > CACHED_WORDS or self.characters > CACHED_CHARACTERS:
            self.clear()
            self.patterns.clear()
            self.characters = 0
        values = np.fromiter(map(self.__getitem__, (text or "").split()), np.int64)
        return values, self.patterns.table[values >> 32]


_words = Words()


def _measure(texts: pa.Array) -> pa.Array:
    """What the labellers look at; all measures of a text without words are 0."""
    found = []
    for text in texts:
        words, rows = _words.read(text.as_py())
        sums = rows[:, : len(_OF_WORDS)].sum(0, np.int64)
        found.append([*sums, len(words), len(np.unique(words)), np.count_nonzero(words[1:] == words[:-1])])
    columns = np.array(found, np.int64).reshape(-1, len(_MEASURES)).T
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], _MEASURES)


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed features of each text: every word, and the shape of every word."""
    for text in texts:
        words, rows = _words.read(text.as_py())
        yield np.concatenate([words % FEATURES, rows[:, -1]])


def _vector(text):
    """The share of each hashed feature in a text."""
    features, counts = np.unique(next(_features(pa.array([text]))), return_counts=True)
    return Vectors.sparse(FEATURES, features, counts / max(1, counts.sum()))


def _scorer(weights: np.ndarray, intercept: float):
    """A column function from text to the probability that it is good; 0 for a text without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        odds = [intercept + weights[f].mean() if len(f) else -np.inf for f in _features(texts)]
        return pa.array(1 / (1 + np.exp(-np.array(odds, float))))

    return score


def _votes() -> dict[str, Column]:
    """Each labeller's vote by the measures: 1 for good, -1 for bad, 0 where it can't tell."""
    words = F.col("words")
    share = lambda measure, whole="words": F.col(measure) / F.col(whole)
    bad = lambda seen: F.when(seen, -1).otherwise(0)
    either = lambda good, bad: F.when(good, 1).when(bad, -1).otherwise(0)
    return {
        "capitals": bad(share("capitals", "size") > 0.3),
        "signs": either(share("signs", "size") < 0.02, share("signs", "size") > 0.08),
        "runs_of_signs": bad(share("runs_of_signs") > 0.2),
        "lone_signs": bad(share("lone_signs") > 0.15),
        "digits": bad(share("digits", "size") > 0.3),
        "word_repeats": bad(share("word_repeats") > 0.15),
        "few_words": bad((words >= 20) & (F.col("different_words") < 0.25 * words)),
        "short_words": either(share("short_words") > 0.25, (words >= 20) & (share("short_words") < 0.1)),
        # One sentence in 3 to 40 words is usual for prose.
        "sentences": either(share("sentences").between(1 / 40, 1 / 3), words >= 40),
    }


def labeller_accuracies(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows of -1, 0, 1) and how often each occurs.

    Returns how often each labeller gives each vote to bad and to good
    documents, and the probability that a document of each pattern is good.
    """
    given = patterns[:, :, None] == np.array([-1, 0, 1])
    rates = np.repeat([[[0.4, 0.4, 0.2]], [[0.1, 0.4, 0.5]]], patterns.shape[1], axis=1)
    good = 0.7
    for _ in range(ROUNDS):
        bad_odds, good_odds = np.einsum("plv,clv->cp", given, np.log(rates))
        posterior = 1 / (1 + np.exp(np.clip(bad_odds - good_odds - np.log(good / (1 - good)), -30, 30)))
        for i, weight in enumerate(((1 - posterior) * counts, posterior * counts)):
            rates[i] = (np.einsum("p,plv->lv", weight, given) + 0.1) / (weight.sum() + 0.3)
        good = float(np.clip(posterior @ counts / counts.sum(), 0.001, 0.999))
    return rates, posterior


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id, score, keep`` of each row of ``docs`` (``doc_id, text``).

    Overlapping heuristics vote on every document; expectation-maximisation
    estimates how accurate each is from where they agree, over all documents.
    The resulting probabilities train a linear scorer on hashed words and
    shapes, from a sample of about ``TRAINING_ROWS`` documents by hash of their
    id.  ``score`` is the probability that a text is good, ``keep`` says that
    it is 0.5 or more.  Texts without a character but spaces, also null ones,
    score 0.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    measure = F.arrow_udf(_measure, f"struct<{', '.join(f'{name}: long' for name in _MEASURES)}>")
    # Otherwise the filter on its result is moved below it, and every text is measured twice.
    measure = measure.asNondeterministic()

    def voted(df: DataFrame) -> DataFrame:
        measured = df.withColumn("measures", measure("text")).select("text", "measures.*").filter("words > 0")
        return measured.select("text", F.array(*_votes().values()).alias("votes"))

    # At most three to the power of the number of labellers.
    patterns = voted(texts).groupBy("votes").count().collect()
    if not patterns:
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("keep"))
    counts = np.array([r["count"] for r in patterns], float)
    _, good = labeller_accuracies(np.array([r["votes"] for r in patterns]), counts)
    labels = docs.sparkSession.createDataFrame(
        [(r["votes"], float(g)) for r, g in zip(patterns, good)], "votes array<int>, good double"
    )
    share = min(1.0, TRAINING_ROWS / counts.sum())
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    marked = voted(sample).join(F.broadcast(labels), "votes")
    training = common.stored(marked.select(F.udf(_vector, VectorUDT())("text").alias("features"), F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")),
    )).alias("x")).select("features", "x.*"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(training)
    score = _scorer(model.coefficients.toArray(), model.intercept)
    return texts.select("doc_id", score("text").alias("score")).withColumn("keep", F.col("score") >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(common.read(spark, folder, "documents"))
