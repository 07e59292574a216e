"""Steps over large logs that must not put many whole rows into one task."""

from __future__ import annotations

import re
import uuid

from ltvforge import session
from ltvforge.operators import quality
from ltvforge.operators.cleaning import typed_events
from ltvforge.sources import store
from tests.events import customer, log, visit

T = "2024-01-03T10:00:00.000Z"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_summary_counts_before_it_looks_up_customers(spark):
    events = log(spark, customer("c1", T), visit("c1", T), visit("c2", T), visit("c2", T), visit("c1", "no time"))
    summary = quality.quality_summary_by_batch(events)
    assert re.search(r"Join LeftOuter, \(customer.*\n\W*Aggregate \[batch#\d+, customer#\d+\]", _plan(summary))
    row = summary.first()
    assert (row["n_rows"], row["n_repeated"], row["n_bad_time"], row["n_unregistered"]) == (5, 0, 1, 2)


def test_a_split_of_a_log_stays_small(spark):
    session.configure(spark)
    assert int(spark.conf.get("spark.sql.files.maxPartitionBytes")) <= 16 << 20


def test_only_rows_that_come_again_are_shuffled(spark, scratch):
    path = f"{scratch}/seen-{uuid.uuid4().hex}"
    first = log(spark, visit("c1", T), visit("c1", T))
    fresh = store.unseen(spark, first, path)
    assert "Aggregate" not in _plan(fresh) and fresh.count() == 2
    store.append(fresh, path)
    later = log(spark, visit("c2", T, seq=3), visit("c2", T, seq=4))
    fresh = store.unseen(spark, later, path)
    assert "Join" not in _plan(fresh) and fresh.count() == 2
    mixed = first.union(later).union(later)
    assert sorted(r["seq"] for r in store.unseen(spark, mixed, path).collect()) == [3, 4]
