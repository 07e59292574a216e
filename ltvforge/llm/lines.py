"""Removal of passages that repeat line by line, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.llm import common


def _windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every three consecutive non-blank lines: owner, first and last line number, hashes."""
    lines = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("version"),
        F.filter(
            F.transform(
                F.split(text_col, "\n"),
                lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line")),
            ),
            lambda x: x["line"] != "",
        ).alias("lines"),
    ).filter(F.size("lines") >= 3)
    hashed = lines.select(
        "id", "version",
        F.transform("lines", lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("h"))).alias("lines"),
    )
    return hashed.select(
        "id", "version",
        F.explode(F.expr(
            "transform(sequence(0, size(lines) - 3), i -> struct("
            "lines[i].at as start, lines[i + 2].at as stop,"
            "xxhash64(lines[i].h, lines[i + 1].h, lines[i + 2].h) as h,"
            "hash(lines[i].h, lines[i + 1].h, lines[i + 2].h) as h2))"
        )).alias("w"),
    ).select("id", "version", "w.*")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines of three-line windows that occurred before.

    A window is three consecutive lines that aren't blank, compared without
    outer spaces.  Its first occurrence, by id and line number, stays; the
    lines that later ones cover go, with blank lines between them, and
    overlapping windows remove their union.  An occurrence that overlaps the
    first one in the same document removes only the lines after it, so each
    removed line is still found earlier in the collection.

    Adds ``n_lines`` and ``n_removed`` (replacing columns of these names).  A
    null text stays null with 0 lines; a text of fewer than three non-blank
    lines stays whole.  Equal rows count as one document, and each gets its
    result; rows with a null id take part and sort first.
    """
    windows = _windows(docs, id_col, text_col)
    owner = F.struct("id", "version", "start", "stop")
    repeated = (
        windows.groupBy("h", "h2").agg(F.min(owner).alias("first"), F.max(owner).alias("last"))
        .filter("first != last").drop("last")
    )
    same_doc = F.expr("id <=> first.id and version = first.version")
    covered = (
        windows.join(repeated, ["h", "h2"])
        .filter(~(same_doc & (F.col("start") == F.col("first.start"))))
        .withColumn("start", F.when(same_doc, F.greatest("start", F.col("first.stop") + 1)).otherwise(F.col("start")))
        .groupBy("id", "version")
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", "stop")))).alias("covered"))
    )
    source = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))
    joined = source.alias("d").join(
        covered.alias("c"), F.expr("d.id <=> c.id and d.version = c.version"), "left"
    ).select(
        "row", F.split(F.col(f"row.{text_col}"), "\n").alias("lines"),
        F.coalesce("covered", F.array().cast("array<int>")).alias("covered"),
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    cleaned = F.when(F.size("covered") == 0, F.col(f"row.{text_col}")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    )
    added = {text_col: cleaned, "n_lines": F.greatest(F.size("lines"), F.lit(0)), "n_removed": F.size("covered")}
    columns = [added.pop(c).alias(c) if c in added else F.col(f"row.`{c}`") for c in docs.columns]
    return joined.select(*columns, *[v.alias(k) for k, v in added.items()])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents, or its own earlier lines, hold."""
    docs = common.read(spark, folder, "documents")
    return remove_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_removed")
