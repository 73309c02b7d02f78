"""Session helpers: building a session for command-line runs and picking work folders.

Jobs that write intermediate or final files put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. A folder is only invented when that
setting is absent, which happens in local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "estate", shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the estate jobs.

    AQE is on so shuffle partition counts, skewed joins and join strategies are
    re-planned from runtime statistics; the session time zone is UTC because all
    captures are in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, from ``spark.checkpoint.dir``.

    When the setting is absent in a local run, a fresh folder is created and set
    on the session and the context, so later calls and ``checkpoint()`` agree;
    on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder every executor can reach; "
                "a folder on the machine running the application would not be shared"
            )
        root = tempfile.mkdtemp(prefix="estate-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unique folder path for one run of the job ``name``."""
    return os.path.join(shared_dir(spark), "estate-runs", f"{name}-{uuid.uuid4().hex[:12]}")
