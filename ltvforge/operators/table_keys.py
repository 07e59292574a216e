"""Normalized tables made to satisfy their primary and foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ltvforge.schemas import FOREIGN_KEYS, PRIMARY_KEYS

# Parents come before their children, so that the children of a removed row go too.
PARENTS_FIRST = [
    "regions", "cities", "customers", "site_visits", "order_versions", "camera_makers", "camera_models", "images",
]
# An unknown city is a property of a customer, not a broken link.
ENFORCED = [key for key in FOREIGN_KEYS if key[0] != "customers"]


def enforce_keys(name: str, table: DataFrame, kept: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Splits a table into ``(rows that stay, removed)``.

    ``kept`` has the stored tables of the parents' rows that stayed.  A row is an
    orphan if a foreign key that isn't null has no parent there.  Of the others,
    one for each primary key stays.  ``removed`` has ``table_name, reason,
    n_rows, row``: a different row with its reason, ``orphan`` or ``repeated``,
    and how many copies of it went.  Copies are counted before any shuffle, so a
    row repeated very often is one row for each task.
    """
    rows = table.groupBy(*table.columns).agg(F.count("*").alias("n_rows"))
    orphan = F.lit(False)
    for i, (_, column, parent, parent_column) in enumerate(k for k in ENFORCED if k[0] == name):
        parents = kept[parent].select(F.col(parent_column).alias(column), F.lit(True).alias(f"parent_{i}"))
        rows = rows.join(parents.filter(F.col(column).isNotNull()), column, "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"parent_{i}").isNull())
    row = F.struct(*table.columns).alias("row")
    judged = rows.select(row, "n_rows", orphan.alias("orphan"))
    stays = judged.filter("not orphan").groupBy(*[F.col(f"row.{k}").alias(f"key_{k}") for k in PRIMARY_KEYS[name]]).agg(
        F.max("row").alias("row")
    ).select("row", F.lit(1).alias("one"))
    removed = judged.join(stays, "row", "left").withColumn("n_rows", F.col("n_rows") - F.coalesce("one", F.lit(0))).filter("n_rows > 0")
    return stays.select("row.*"), removed.select(
        F.lit(name).alias("table_name"), F.when(F.col("orphan"), "orphan").otherwise("repeated").alias("reason"),
        "n_rows", F.to_json("row", {"ignoreNullFields": "false"}).alias("row"),
    )
