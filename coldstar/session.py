"""Session settings the jobs rely on.

Jobs that cut lineage or keep progress (factorisation, resumable searches,
streams) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "coldstar", partitions: int = 8) -> SparkSession:
    """A session tuned for these jobs: AQE on, UI off, UTC, Arrow on."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set on the context as well.

    A local session without the setting gets a new folder of its own; a
    cluster session without it is an error, since machine-local folders do
    not survive the loss of an executor.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this job")
        path = tempfile.mkdtemp(prefix="coldstar-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")
