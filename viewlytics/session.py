"""Session settings the jobs are tuned for, and the shared scratch folder.

Adaptive query execution re-plans at run time: it coalesces small shuffle partitions, splits skewed join and
rebalance partitions (one hot title or user can hold a large share of the rows), and turns joins whose side proves
small into broadcast joins. All instants are handled in UTC.

The event record has 152 leaves. Spark turns off whole-stage code generation and the vectorized Parquet reader for
plans wider than ``spark.sql.codegen.maxFields`` (100 by default), so jobs that read whole records (field profiles,
duplicate checks, loads) would fall back to row-at-a-time execution; the limit is raised to cover the record.
Compiled code is cached per session; a larger cache keeps a long-running session that serves many different
queries from recompiling them.

Streaming state (running counts per video segment, sketches per video) grows with the number of keys and is never
evicted, so it lives in RocksDB state stores, off the JVM heap, with changelog checkpointing. A query's checkpoint
records its state store provider, so a query keeps the provider it was started with.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.maxFields": "400",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "viewlytics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` and any overrides in ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session (``spark.checkpoint.dir``).

    On a cluster the setting is required: executors on other machines must reach the folder. A local-mode session
    without one (a single machine, as in tests) gets a new temporary folder, set as its checkpoint folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewlytics-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
