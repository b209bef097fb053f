"""Session settings and shared storage for jobs that persist state.

Iterative and multi-step jobs cut lineage by writing to the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; it is read from the session and only filled in when it is unset
(for example in a local test session).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings recommended for every job of the package.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a SparkContext expose only the setting
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured.

    ``fallback`` is used when the session has none; without it a fresh local folder is
    made on a single machine.  A cluster has to name a shared folder.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    if not fallback and not spark.conf.get("spark.master", "").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = fallback or tempfile.mkdtemp(prefix="socialrank-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return checkpoint_dir(spark) or path


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder for tables a job writes itself."""
    base = ensure_checkpoint_dir(spark)
    parts = tuple(parts) + ((uuid.uuid4().hex,) if unique else ())
    return os.path.join(base, "socialrank", *parts)


def build_session(master: str = "local[*]", app: str = "socialrank", **conf: str) -> SparkSession:
    """A session with the package's recommended settings (for scripts and tests)."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
