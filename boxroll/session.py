"""Session settings and shared working folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from measured sizes, splits skewed partitions (one sensor
# id may hold a large share of all rows) and only broadcasts a side whose
# materialised size is under the threshold. The exact percentile keeps a
# small value-to-count map per window; letting a task hash up to 16384
# windows before it falls back to sorting halves its cost, and the fallback
# still bounds memory.
HASHED_WINDOWS = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
SCALE_SETTINGS = {
    HASHED_WINDOWS: "16384",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "boxroll", **conf: str) -> SparkSession:
    """A session with the settings above plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def hashing_windows(spark: SparkSession) -> Iterator[None]:
    """Lets tasks hash as many windows as above also in a session without these settings.

    A session's own value counts. Otherwise Spark's default of 128 holds again after the ``with`` block.
    """
    own = spark.conf.get(HASHED_WINDOWS, None)
    if own is None:
        spark.conf.set(HASHED_WINDOWS, SCALE_SETTINGS[HASHED_WINDOWS])
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(HASHED_WINDOWS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate or output tables put them here, never in
    a machine-local temporary folder. Without that setting, the folder set
    with ``SparkContext.setCheckpointDir`` is used, and failing that a
    folder inside the SQL warehouse, which a cluster shares like its tables.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_boxroll_work"
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
