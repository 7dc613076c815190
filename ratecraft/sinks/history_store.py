"""The price history: the existing table plus new generations partitioned by version.

Each pricing run appends its records under one version number. New records go
to ``<root>/generations/version=<n>/``; an existing history table (for example
the one the property system kept so far) is read alongside and never written.
Writing uses dynamic partition overwrite, so re-running a run with the same
version replaces that version's records instead of adding them twice, and
other versions are left untouched.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.sinks import fs
from ratecraft.sources.schemas import HISTORY, HISTORY_RECORD


class Taken(NamedTuple):
    """How far a reader has taken up the history: run time in the existing table, version in the generations."""

    base_time: str | None = None
    version: int = 0


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.generations = f"{self.root}/generations"
        self.base = base

    def _parts(self, taken: Taken) -> list[DataFrame]:
        """The existing table and the generations, each after ``taken``; the limits reach their scans."""
        parts = []
        if self.base is not None:
            base = self.base
            if taken.base_time is not None:
                base = base.filter(F.col("created_date") > F.lit(taken.base_time).cast("timestamp_ntz"))
            parts.append(base.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY.fields]))
        if fs.exists(self.spark, self.generations):
            rows = self.spark.read.schema(HISTORY_RECORD).parquet(self.generations)
            parts.append(rows.filter(F.col("version") > F.lit(taken.version)).select(
                F.lit(None).cast("long").alias("id"),
                *[F.col(f.name).cast(f.dataType) for f in HISTORY_RECORD.fields]))
        return parts

    def read_since(self, taken: Taken) -> DataFrame:
        """All rows of the runs stored after ``taken``, in the columns of ``read_full``."""
        return reduce(DataFrame.unionByName, self._parts(taken) or [self.spark.createDataFrame([], HISTORY)])

    def extent(self, taken: Taken = Taken()) -> Taken:
        """How far the history reaches; only runs after ``taken`` are looked at."""
        base_time = taken.base_time
        if self.base is not None:
            newest = self._parts(taken)[0].agg(F.max("created_date").cast("string").alias("t")).first()["t"]
            base_time = newest or base_time
        versions = [int(name.partition("=")[2]) for name in fs.child_dirs(self.spark, self.generations)
                    if name.startswith("version=") and name[8:].isdigit()]
        return Taken(base_time, max(versions, default=taken.version))

    def read_full(self) -> DataFrame:
        """All stored rows with the surrogate id (NULL for rows written by this store)."""
        return self.read_since(Taken())

    def read(self) -> DataFrame:
        """All stored rows in the record columns."""
        return self.read_full().select(*[f.name for f in HISTORY_RECORD.fields])

    def read_version(self, version: int) -> DataFrame:
        return self.read().filter(F.col("version") == F.lit(version))

    def next_version(self) -> int:
        """Greatest stored version + 1 (1 for an empty history); one small aggregation."""
        row = self.read().agg(F.max("version").alias("v")).first()
        return int(row["v"] or 0) + 1

    def append(self, records: DataFrame, version: int) -> None:
        """Write records as generation ``version``, replacing an earlier attempt of it."""
        batch = records.withColumn("version", F.lit(version).cast("long"))
        (batch.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_RECORD.fields])
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("version")
         .parquet(self.generations))
