"""Input validation: counts of missing required values, with the offending rows set aside.

For each input table the pricing jobs need some columns filled. The counts come
from one narrow aggregation per table (only the required columns are read);
rows lacking any required value are written to ``<quarantine>/<table>/`` for
inspection. The quarantine filter is a disjunction of IS NULL tests, which the
Parquet reader can use to skip row groups without NULLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.sources.tables import Tables

# Columns each input table must fill for the pricing jobs, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "hotel_booking_room_analysis": ("company_id", "considered_date", "created_date"),
    "hotel_booking_room_type": ("id", "hotel_id", "capacity"),
    "hotel_booking_base_price": ("room_type_id", "base_date", "base_price", "min_price", "max_price"),
    "hotel_booking_holiday_special_event": ("hotel_id", "start_date", "end_date", "power", "is_imported"),
    "hotel_booking": ("id", "hotel_id", "arrival_date", "departure_date", "room_count"),
    "hotel_booking_guest": ("hotel_booking_id", "night"),
    "hotel_booking_price": ("hotel_booking_id", "total_price"),
    "hotel_dynamic_price": ("created_date", "date_day", "hotel_id", "room_type_id"),
}


def missing_counts(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, total_rows, null_rows) for each required column."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]
    wide = df.agg(*aggs).withColumn("table_name", F.lit(table))
    long = wide.unpivot(["table_name", "total_rows"], list(columns), "column_name", "null_rows")
    return long.select("table_name", "column_name", F.col("total_rows").cast("long"),
                       F.col("null_rows").cast("long"))


def quarantine(df: DataFrame, columns: tuple[str, ...], path: str) -> None:
    """Write rows lacking any of ``columns`` to ``path``, which must be new."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    df.filter(missing).write.parquet(path)


def input_validation(tables: Tables, quarantine_root: str,
                     required: dict[str, tuple[str, ...]] = REQUIRED) -> DataFrame:
    """Counts per table and required column; rows with a missing value are quarantined first."""
    parts = []
    for table, columns in required.items():
        df = tables.read(table)
        quarantine(df, columns, f"{quarantine_root.rstrip('/')}/{table}")
        parts.append(missing_counts(df, table, columns))
    return reduce(lambda a, b: a.unionByName(b), parts)
