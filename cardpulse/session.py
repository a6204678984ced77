"""Session construction and the shared working folder for written outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORKSPACES: dict[str, str] = {}


def build_session(
    app_name: str = "cardpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution stays on so Spark coalesces small shuffle partitions and
    splits skewed ones (one online marketplace holds a large share of all lines).
    ``shuffle_partitions`` should be sized so one partition fits an executor's
    memory at the target scale; on a laptop it should match the cores.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.compression.codec": "snappy",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """Shared folder for tables, exports and streaming checkpoints.

    It is read from ``spark.checkpoint.dir``, which on a cluster must name a
    folder every executor can reach. Only a local-mode session without that
    setting gets a private temporary folder, which is then also registered as
    the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if configured:
        if not sc.getCheckpointDir():
            # Set after start-up: register it so checkpoint() writes there too.
            sc.setCheckpointDir(configured.rstrip("/") + "/checkpoints")
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    app = sc.applicationId
    if app not in _LOCAL_WORKSPACES:
        folder = tempfile.mkdtemp(prefix="cardpulse-")
        sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _LOCAL_WORKSPACES[app] = folder
    return _LOCAL_WORKSPACES[app]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the workspace for one job's output."""
    return f"{workspace(spark)}/cardpulse/{name}-{uuid.uuid4().hex[:12]}"
