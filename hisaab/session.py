"""Spark session settings and the shared working folder.

Jobs that write tables or keep streaming checkpoints need a folder every
executor can reach. It comes from the ``spark.checkpoint.dir`` setting of the
session. Only a local session (tests, a laptop) without that setting gets a
fresh private folder of its own; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from measured sizes, so a small side is broadcast only when
# its shuffle output is measured below the threshold (a sort-merge join
# otherwise), skewed partitions are split, and tiny shuffles are coalesced.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoints go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "hisaab",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for job outputs and streaming checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session
    without it gets a new private folder, recorded in the session so later
    calls agree; any other session must name a shared folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="hisaab-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
