"""Session settings and storage locations shared by all jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

STORE_DIR_CONF = "ltvforge.store.dir"
SPLIT_BYTES = 16 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library relies on.

    Times are interpreted and printed in UTC, so that instants, UTC dates and
    week labels do not depend on the machine's zone.  Adaptive execution is
    switched on so that Spark re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones (one customer may hold a large
    share of all rows).
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # A tag object that repeats a key keeps its last value instead of failing.
    conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    # Stored logs compress to a few bytes a row, so a split of the default size holds
    # millions of events, more than the task that makes them distinct has memory for.
    conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from the session.

    Uses the folder named by ``spark.checkpoint.dir`` (or one set on the
    context).  Only when neither is set, a folder under the warehouse directory
    is chosen and registered on the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        named = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def store_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for stored tables and exports of this library.

    The root is ``ltvforge.store.dir`` if set; otherwise the shared folder named
    by ``spark.checkpoint.dir``; otherwise the session's warehouse directory.
    """
    root = spark.conf.get(STORE_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "ltvforge")
    return _join(root, *parts)


def dataset_tag(path: str) -> str:
    """A short stable name for an input folder, to keep outputs of inputs apart."""
    base = os.path.basename(os.path.normpath(path)) or "data"
    digest = hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def _join(root: str, *parts: str) -> str:
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out
