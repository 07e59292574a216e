"""From raw documents to packed training sequences, in stages that are stored one by one.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.llm import common, language, lines, near_copies, packing, passages

# Texts in a language without a profile are further out of place than any text of known ones.
LEAST_LANGUAGE_SCORE = 0.2
# Passages of over 50 words go; with spaces between them, so many words have this many bytes at least.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 2 * PASSAGE_WORDS - 1


def _named(docs: DataFrame) -> DataFrame:
    """``doc_id, text``, ``lang`` if given, and the whole row as ``whole``, so that no name clashes with a stage's own."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", *[c for c in docs.columns if c == "lang"], whole.alias("whole"))


def _documents(named: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The documents with their own columns again, but for those ``changed``."""
    own = {c: F.col("text") if c == "text" else F.col(f"whole.`{c}`") for c in columns}
    return named.select(*[changed.get(c, value).alias(c) for c, value in own.items()])


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters (also null ones) and those unlike any known language; fills in null ``lang``."""
    found = language.identify_languages(_named(docs)).filter(
        (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    )
    return _documents(found, docs.columns, lang=F.coalesce("lang", "lang_pred"))


def _cut(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of which something is left, with ``n_chars`` of the text as it is now."""
    left = cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return _documents(left, columns, n_chars=F.length("text").cast("long"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out passages that earlier documents hold line by line; drops documents of which nothing is left."""
    return _cut(lines.remove_repeated_lines(_named(docs)), docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``key, row`` of each different document: its id, or a stand-in if that is null or taken by another text.

    Stand-ins are hashes in the upper half of the positive numbers, those of null ids last, so that
    documents with ids sort first.
    """
    odd_ids = common.small(common.stored(
        docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(F.col("doc_id").alias("odd_id"))
    ))
    is_odd = F.col("doc_id").eqNullSafe(F.col("odd_id"))
    key, row = F.col("doc_id").cast("long").alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    least = F.when(F.col("doc_id").isNull(), F.lit(3 * 2**61)).otherwise(F.lit(2**62))
    stand_in = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**61 - 1)).bitwiseOR(least)
    odd = common.stored(
        docs.join(odd_ids, is_odd, "left_semi").dropDuplicates(["doc_id", "text"]).select(stand_in.alias("stand_in"), row)
    )
    owners = odd.filter("row.doc_id is not null").groupBy(F.col("row.doc_id").cast("long").alias("own")).agg(F.min("stand_in").alias("stand_in"))
    return docs.join(odd_ids, is_odd, "left_anti").select(key, row).union(
        odd.join(owners, "stand_in", "left").select(F.coalesce("own", "stand_in"), "row")
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one of smallest id; rows of one id and text are copies too."""
    keyed = _keyed(_named(docs))
    groups = near_copies.group_near_copies(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    copies = groups.filter(~F.col("kept")).select(F.col("doc_id").alias("key"))
    kept = keyed.join(common.small(common.stored(copies)), "key", "left_anti").select("row.*")
    return _documents(kept, docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out passages of over 50 words, or of 400 bytes, that occur twice; drops documents of which nothing is left."""
    cleaned = passages.remove_repeated_passages(_named(docs), PASSAGE_BYTES, PASSAGE_WORDS, whole_characters=True)
    return _cut(cleaned.select("row.*", F.col("kept").cast("string").alias("text"), "n_removed"), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of the documents and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("languages", known_languages),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored before the next begins."""
    docs = common.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = common.stored(stage(spark, docs, sf_dir))
    return docs
