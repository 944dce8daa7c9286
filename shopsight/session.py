"""Session settings, the shared checkpoint folder and per-run storage folders."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings the jobs rely on: zone-less times read as written, adaptive
# execution for skewed keys and runtime join choice.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only when it is unset
    does this pick one, and only in local mode, where the driver's disk is the
    only disk; elsewhere it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="shopsight-checkpoints-")
        else:
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _base_of_checkpoints(spark: SparkSession) -> str:
    """The configured checkpoint folder, without the per-application suffix."""
    checkpoint_dir(spark)
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir() or ""
    return current.rstrip("/").rsplit("/", 1)[0]


def store_dir(spark: SparkSession, source_dir: str, name: str = "store") -> str:
    """Storage folder for the tables a job derives from ``source_dir``.

    It sits in the shared checkpoint folder, so every executor sees it, and is
    keyed by the source path so runs over different inputs never mix.
    """
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{_base_of_checkpoints(spark)}/shopsight/{name}-{digest}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partitions as
    earlier ones, such as after a sampled range partitioning.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Tables defined inside give up their shuffle files as soon as an action on them ends.

    For large tables that are frozen once and not computed again: without it
    the files stay on disk beside those of the next steps.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
