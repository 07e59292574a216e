"""Writers.  Each replaces its earlier output and is safe to run again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.schemas import TABLES
from ltvforge.sources.tables import cast_to


def write_table(df: DataFrame, path: str) -> None:
    """Stores a DataFrame as Parquet at ``path``, replacing earlier contents."""
    df.write.mode("overwrite").parquet(path)


def write_normalized_table(df: DataFrame, name: str, path: str) -> None:
    """Stores one of the eight normalized tables with its declared schema."""
    write_table(cast_to(df, TABLES[name]), path)


def write_documents(texts: DataFrame, path: str) -> None:
    """JSON Lines export of customer documents, given in pieces by ``documents.document_texts``.

    Pieces are written one after another, with a space behind each, so that no
    task holds a whole document.
    """
    pieces = texts.repartition("customer_id").sortWithinPartitions("customer_id", "place", "seq", "id")
    # The lower 33 bits number the rows of a partition, which is one file.
    later = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) > 0
    line_break = F.when((F.col("place") == 0) & later, "\n").otherwise("")
    pieces.select(F.concat(line_break, "text").alias("value")).write.mode("overwrite").option("lineSep", " ").text(path)


# Keep outer spaces, quotes, line breaks and empty ids as they are; a null is written as \\N.
RANKING_CSV = {
    "header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "escape": '"', "nullValue": "\\N", "multiLine": "true",
}


def write_ranking(ranking: DataFrame, path: str, fmt: str = "csv") -> None:
    """Writes a ranking ``(customer_id, ltv)`` in rank order as one CSV or JSON Lines file.

    The ranking holds at most X rows, so it is written as a single file; its
    row order is the rank order.
    """
    out = ranking.orderBy("rank").select("customer_id", "ltv").coalesce(1)
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**RANKING_CSV).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        raise ValueError(f"unknown ranking format {fmt!r}")


def read_ranking(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Reads a written ranking back, numbering rows in file order as ``rank``."""
    schema = "customer_id string, ltv double"
    if fmt == "csv":
        df = spark.read.schema(schema).options(**RANKING_CSV).csv(path)
    else:
        df = spark.read.schema(schema).json(path)
    # One small file: the scan preserves line order within it.
    numbered = df.withColumn("_line", F.monotonically_increasing_id())
    from pyspark.sql import Window

    return numbered.select(
        F.row_number().over(Window.orderBy("_line")).cast("int").alias("rank"), "customer_id", "ltv"
    )
