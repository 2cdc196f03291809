"""Session helpers: where jobs put the folders they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their outputs, checkpoints and intermediate tables below it, so an
    executor lost mid-job can be replaced without losing what was written. Only a
    local session without the setting gets a fresh folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        base = tempfile.mkdtemp(prefix="tickflow-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, the last value counting, instead of failing to parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root, one per call."""
    return f"{shared_root(spark)}/tickflow/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reusing the cluster's setting."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/tickflow/rdd-checkpoints")
