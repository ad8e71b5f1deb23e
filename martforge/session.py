"""Session settings and shared work folders.

Jobs never write to a machine-local temporary folder on a cluster: scratch output and
checkpoints go under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting (a laptop or a test) gets a private one.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session clock, adaptive execution with skew-join
#: splitting, and ANSI arithmetic so that a value too large for its stored type fails.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "martforge", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with :data:`JOB_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply :data:`JOB_CONF` to a session created elsewhere."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing, a local-mode session gets a private folder (as tests do);
    any other session must be configured, since a machine-local folder would not be visible
    to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="martforge-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/martforge/{label}-{uuid.uuid4().hex[:12]}"


def stamp(value: str | datetime) -> datetime:
    """Parse a run stamp such as ``'2025-07-01 03:00:00'``."""
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(value)
