"""Removal of rows that break keys, down from parents to children, on made-up tables."""

from __future__ import annotations

import os
from datetime import datetime

from ltvforge.plans.insights import enforce_keys
from ltvforge.schemas import TABLES
from tests.events import table


def test_children_of_removed_rows_go_and_a_second_run_removes_nothing(spark, scratch):
    day = datetime(2024, 3, 1)
    rows = {
        "regions": [(1, "A", "a", "X"), (1, "A", "a", None)],
        "customers": [("c", day, None, None, 99)] * 3 + [(None, day, None, None, 1)],
        "site_visits": [("c", day, "p", None), ("c", day, "q", None), ("C", day, "p", None), (None, day, "p", None)],
        "camera_makers": [(1, "m")],
        # Model 2 has no maker, so the image taken with it goes too.
        "camera_models": [(1, 1, "x"), (2, 7, "y")],
        "images": [("i", "c", day, 1), ("j", "c", day, 2), ("k", "c", day, None)],
    }
    tables = {name: table(spark, name, rows.get(name, [])) for name in TABLES}
    kept, removed = enforce_keys(spark, tables, os.path.join(scratch, "keys"))
    counts = {name: df.count() for name, df in kept.items()}
    assert counts == {
        "regions": 1, "cities": 0, "customers": 2, "site_visits": 2, "order_versions": 0, "camera_makers": 1, "camera_models": 1, "images": 2,
    }
    assert {(r.table_name, r.reason, r.n_rows) for r in removed.collect()} == {
        ("regions", "repeated", 1), ("customers", "repeated", 2), ("site_visits", "repeated", 1), ("site_visits", "orphan", 1),
        ("camera_models", "orphan", 1), ("images", "orphan", 1),
    }
    again, gone = enforce_keys(spark, kept, os.path.join(scratch, "keys-again"))
    assert gone.count() == 0 and {name: df.count() for name, df in again.items()} == counts
