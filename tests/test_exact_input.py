"""Amounts, tags, ids and broken files keep or lose exactly what they should."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ltvforge.functions.columns import time_is_good, typed_tags
from ltvforge.operators import ltv
from ltvforge.sources import sinks

# Bodies made up for the test: only the first two are one valid array of objects.
FILES = [
    ("a", '[{"type":"ORDER","total_amount":100000000.25},{"total_amount": 12.50}]'),
    ("b", '[{"total_amount":"7 USD","key":null}]'),
    ("c", "[{'type':'ORDER'}]"),
    ("d", '[{"type":"ORDER"}] more'),
    ("e", '[{"type":"ORDER"}] [{"type":"ORDER"}]'),
    ("f", '[{"total_amount":NaN}]'),
    ("g", '[null,{"type":"ORDER"}]'),
    ("h", '[{"type":"ORDER"'),
]


def test_large_revenue_has_an_lifetime_value(spark):
    weeks = spark.createDataFrame(
        [("c", Decimal("10000000000.00"), 3), ("c", Decimal("-1.00"), 3), ("c", Decimal("5.00"), 0)],
        "customer string, revenue decimal(18,2), visits bigint",
    )
    row = ltv.customer_week_stats(weeks, "customer").first()
    assert (int(row.s_fixed), row.v) == (3333333333333333333 - 333333333, 6)


def test_times_tags_and_ids(spark):
    times = spark.createDataFrame([("2024-01-01T00:00:00.0Z",), ("2024-01-01T00:00:00.0Z\n",)], "t string")
    assert [r[0] for r in times.select(time_is_good("t")).collect()] == [True, False]
    tags = spark.createDataFrame([('{"a":null,"b":5,"c":"x"}',), ("{'a':'b'}",), ('[{"a":1}] junk',)], "tags string")
    assert [r[0] for r in tags.select(typed_tags("tags")).collect()] == [[{"a": "null", "b": "5", "c": "x"}], None, None]


def test_ranking_keeps_ids(spark, scratch):
    ids = [" a ", "", 'q"u,o', "l\nb", "x"]
    ranking = spark.createDataFrame([(i + 1, c, 5.0 - i) for i, c in enumerate(ids)], "rank int, customer_id string, ltv double")
    sinks.write_ranking(ranking, f"{scratch}/ranking", "csv")
    back = sinks.read_ranking(spark, f"{scratch}/ranking", "csv").orderBy(F.col("rank")).collect()
    assert [r.customer_id for r in back] == ids
