"""Spark session settings and the shared work folder of a run.

Jobs that write (the price history, the serving table, exports, stream state)
need a folder every executor can reach. They use the session's
``spark.checkpoint.dir``; on a cluster that setting must name shared storage.
Only a local-mode session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import ctypes
import os
import tempfile
import uuid
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_SHIPPED: set[str] = set()

# Settings every pricing session should carry. Adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ratecraft",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for its checkpoints and outputs")
    local = tempfile.mkdtemp(prefix="ratecraft-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Path of a fresh folder under the shared checkpoint folder; the first write creates it."""
    return f"{ensure_checkpoint_dir(spark)}/ratecraft-{label}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result as Parquet to shared storage and read it back.

    Cuts the lineage at a table that survives the loss of executors, and gives the
    planner the table's real size for its choice of joins.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Functions that run in Python workers refer to their modules by name, so a cluster
    without the package installed could not load them.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED or not os.path.isdir(PACKAGE_DIR):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="ratecraft-package-"), "ratecraft.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(PACKAGE_DIR):
            for name in names:
                if name.endswith(".py"):
                    file = os.path.join(folder, name)
                    out.write(file, os.path.relpath(file, os.path.dirname(PACKAGE_DIR)))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)


def map_arrow(df: DataFrame, function, schema) -> DataFrame:
    """``df.mapInArrow`` with this package available on every executor.

    Spark uses a Python worker for many tasks, so each task hands its freed memory back.
    """
    ship_package(df.sparkSession)

    def task(batches):
        yield from function(batches)
        release_memory()

    return df.mapInArrow(task, schema)


def release_memory() -> None:
    """Return freed memory of this process to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
