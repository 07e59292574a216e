"""Order revenue changes on a stream: previous amounts across micro-batches and restarts."""

from __future__ import annotations

import uuid
from decimal import Decimal

from ltvforge.operators import cleaning
from ltvforge.sources import store
from ltvforge.streaming import orders
from tests.events import log, order

T = "2024-01-03T10:00:00.000Z"


def _arrive(spark, sink, *events):
    store.append(cleaning.type_rows(log(spark, *events)).coalesce(1), sink)


def test_deltas_continue_across_micro_batches_without_python_workers(spark, scratch):
    root = f"{scratch}/order-stream-{uuid.uuid4().hex}"
    clean, sink, checkpoint = f"{root}/clean", f"{root}/deltas", f"{root}/checkpoint"

    def run():
        query = orders.start_order_deltas(spark, clean, sink, checkpoint)
        query.awaitTermination()
        # One Python call for each order would take longer than all else.
        assert "FlatMapGroupsInPandasWithState" not in query._jsq.explainInternal(True)

    _arrive(spark, clean, order("c1", "o1", T, "10.00 USD", seq=1), order("c1", "o1", T, "12.00 USD", verb="UPDATE", seq=2),
            order("c2", "o1", T, "5.00 USD", verb="UPDATE", seq=3))
    run()
    _arrive(spark, clean, order("c2", "o2", T, "1.00 USD", seq=4))
    run()
    _arrive(spark, clean, order("c1", "o1", T, "9.50 USD", verb="UPDATE", seq=5), order("c2", "o1", T, "5.00 USD", verb="UPDATE", seq=6),
            order("c2", "o2", T, "1.00 USD", seq=7))
    run()
    want = {1: "10.00", 2: "2.00", 3: "5.00", 4: "1.00", 5: "-2.50", 7: "1.00"}
    rows = spark.read.parquet(sink).collect()
    assert len(rows) == len(want)
    assert {r["seq"]: r["delta"] for r in rows} == {k: Decimal(v) for k, v in want.items()}

    # The query stopped after its last write, but before Spark noted the micro-batch as done.
    fs, path, jvm = store._fs(spark, f"{checkpoint}/commits")
    fs.delete(jvm.org.apache.hadoop.fs.Path(path, "2"), False)
    fs.delete(jvm.org.apache.hadoop.fs.Path(path, ".2.crc"), False)
    run()
    assert spark.read.parquet(sink).count() == len(want)
