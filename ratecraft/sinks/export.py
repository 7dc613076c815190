"""Report export: priced rows as header-bearing CSV files, one folder per hotel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def export_report(priced: DataFrame, path: str) -> None:
    """Write ``priced`` under ``path/hotel_id=<id>/`` as CSV with a header line.

    Rows are first gathered by hotel so each hotel folder gets one file rather
    than one per task (a hotel's priced rows are its future stay dates), and each
    file lists its stay dates in order. ``path`` must be new.
    """
    (priced.repartition("hotel_id")
     .sortWithinPartitions("hotel_id", "considered_date")
     .write
     .partitionBy("hotel_id")
     .option("header", True)
     .csv(path))


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back; ``hotel_id`` comes from the folder names."""
    return (spark.read.option("header", True).schema(schema).csv(path)
            .select(*[f.name for f in schema.fields]))
