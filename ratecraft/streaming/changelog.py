"""Result table of a keyed streaming query in update mode.

Each micro-batch brings the full current rows of the keys it changed. They are
written under ``batch_id=<n>/`` with dynamic partition overwrite: a batch that
is replayed after a restart (Spark re-runs the last uncommitted batch from its
checkpoint) replaces its own partition, so rows are neither lost nor doubled.
The current table holds, per key, the rows of the newest batch that touched it.
``compact`` folds the log into a single plain table when it grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.sinks import fs

BATCH = "batch_id"


class ChangelogTable:
    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: store the batch's rows under its id (idempotent per id)."""
        (batch.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH)
         .parquet(self.path))

    def read(self, columns: list[str]) -> DataFrame:
        """Current rows: per key, the rows written by the newest batch of that key."""
        if not fs.exists(self.spark, self.path):
            return None
        log = self.spark.read.parquet(self.path)
        newest = F.max(BATCH).over(Window.partitionBy(*self.keys))
        return (log.withColumn("_newest", newest)
                .filter(F.col(BATCH) == F.col("_newest"))
                .select(*columns))

    def compact(self, columns: list[str], path: str) -> DataFrame:
        """Write the current rows as one plain table at the new folder ``path`` and return it."""
        self.read(columns).write.parquet(path)
        return self.spark.read.parquet(path)
