"""Structured Streaming versions of ingestion and the events profile.

Event-log rows arrive as Parquet files in a folder, in seq order.  Every
query has a checkpoint folder, so a stopped query resumes where it left off,
and every sink is idempotent by ``seq`` or by key, so a micro-batch that is
run again after a failure writes nothing twice.

The queries chain through their sinks::

    deliveries ──▶ validate ──▶ clean sink ──┬─▶ order deltas (state per order) ──┐
                        └─▶ quarantine        ├─▶ weekly activity ◀───────────────┘
                                              └─▶ LTV snapshots / changed LTVs
"""
