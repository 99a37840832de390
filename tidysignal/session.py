"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs need regardless of who built the session: all times are UTC,
# and a JSON object that repeats a key keeps its last value (as Python's json does).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Tuning for the shapes these jobs produce: many small landed files, a few wide
# aggregates and small dimension tables.  Only applied where the cluster left
# the setting unset.
DEFAULT_TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_TUNING.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    return None


def state_folder(spark: SparkSession, name: str) -> str:
    """A new folder for tables a job writes for itself: under the cluster's checkpoint folder, or /tmp when local."""
    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/tidysignal-{name}-{uuid.uuid4().hex}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"tidysignal-{name}-")
    raise ValueError("set spark.checkpoint.dir to a shared folder for the tables that jobs keep")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute a large intermediate table once, as compressed Parquet in a new state folder; later reads take only the columns they need."""
    path = f"{state_folder(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate table once and cut its lineage.

    With a checkpoint folder named by the cluster the table is written there
    (reliable: survives lost executors).  Without one it is persisted to memory
    and disk, and its lineage stays available to recompute lost blocks.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
