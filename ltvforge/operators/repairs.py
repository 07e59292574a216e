"""Repair of events that were rejected only for the form of their time or amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ltvforge.functions.columns import WHITE_SPACE, amount_is_good, time_is_good
from ltvforge.operators.cleaning import with_reason

# An amount whose commas all set off thousands, with nothing but a currency or sign around it.
THOUSANDS = r"^[^\d,.]*[1-9]\d{0,2}(,\d{3})+(\.\d*)?[^\d,.]*\z"


def repaired_time(event_time: str | Column) -> Column:
    """Without outer white space, with ``T`` for a space before the time, and with a fraction of a second."""
    text = F.btrim(event_time, F.lit(WHITE_SPACE))
    text = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}) (?=\d)", "$1T")
    return F.regexp_replace(text, r"(T\d{2}:\d{2}:\d{2})(?=Z|[+-])", "$1.000")


def repaired_amount(total_amount: str | Column) -> Column:
    """Without outer white space and commas between thousands."""
    text = F.btrim(total_amount, F.lit(WHITE_SPACE))
    return F.when(text.rlike(THOUSANDS), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def repair_log(log: DataFrame) -> DataFrame:
    """The rejected rows of an event log, with the ``reason``, and ``is_repaired`` if new texts make them usable.

    Only texts that break the rules are changed, and only in rows that become
    usable by it; all others stay as they were.
    """
    is_order = F.coalesce(F.col("type") == "ORDER", F.lit(False))
    time = F.when(time_is_good("event_time"), F.col("event_time")).otherwise(repaired_time(F.col("event_time")))
    amount = F.when(~is_order | amount_is_good("total_amount"), F.col("total_amount")).otherwise(
        repaired_amount(F.col("total_amount"))
    )
    tried = with_reason(log).filter(F.col("reason").isNotNull()).withColumns({"new_time": time, "new_amount": amount})
    usable = time_is_good("new_time") & (~is_order | amount_is_good("new_amount"))
    return tried.withColumn("is_repaired", usable).withColumns({
        "event_time": F.when(F.col("is_repaired"), F.col("new_time")).otherwise(F.col("event_time")),
        "total_amount": F.when(F.col("is_repaired"), F.col("new_amount")).otherwise(F.col("total_amount")),
    }).drop("new_time", "new_amount")
