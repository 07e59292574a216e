"""Building small event logs and tables for tests.

All ids, names and amounts here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ltvforge.schemas import EVENT_FIELDS, EVENT_LOG, TABLES


def log(spark: SparkSession, *events: dict, batch: str = "b-000") -> DataFrame:
    """An event log from dicts; ``seq`` defaults to the position (1-based)."""
    rows = []
    for i, e in enumerate(events, start=1):
        rows.append(tuple([e.get("seq", i), e.get("batch", batch)] + [e.get(f) for f in EVENT_FIELDS]))
    return spark.createDataFrame(rows, EVENT_LOG)


def customer(key, t, verb="NEW", last_name="Doe", city="Springfield", state="IL", **kw):
    return dict(type="CUSTOMER", verb=verb, key=key, event_time=t, last_name=last_name,
                adr_city=city, adr_state=state, **kw)


def visit(cust, t, page="p1", tags='[{"k": "v"}]', **kw):
    return dict(type="SITE_VISIT", verb="NEW", key=page, event_time=t, customer_id=cust, tags=tags, **kw)


def order(cust, key, t, amount, verb="NEW", **kw):
    return dict(type="ORDER", verb=verb, key=key, event_time=t, customer_id=cust, total_amount=amount, **kw)


def image(cust, key, t, make="Canon", model="EOS", **kw):
    return dict(type="IMAGE", verb="UPLOAD", key=key, event_time=t, customer_id=cust,
                camera_make=make, camera_model=model, **kw)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TABLES[name])
