"""Session-level helpers: where jobs keep intermediate tables and stream state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, stream checkpoints and job outputs that the caller
    did not place elsewhere live below it, so they survive the loss of any
    executor. The setting must be present; jobs never fall back to a
    machine-local folder.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = _context_checkpoint_dir(spark)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; configure a shared folder for job state"
        )
    return value.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The SparkContext's checkpoint folder, where the session exposes one."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return None


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
