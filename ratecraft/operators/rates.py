"""Rate-card operators: master-room rates, their conflicts and the run scope."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.config import MASTER_ROOM


def master_rooms(room_types: DataFrame) -> DataFrame:
    """Room types whose category is exactly the master-room category."""
    return room_types.filter(F.col("category") == F.lit(MASTER_ROOM))


def master_room_rates(rates: DataFrame, room_types: DataFrame) -> DataFrame:
    """Distinct dated base, min and max rates of each hotel's master rooms.

    Re-uploads or several master rooms with different prices keep several rows
    for one date; identical rows collapse.
    """
    masters = master_rooms(room_types).select(F.col("id").alias("room_type_id"), "hotel_id")
    return (rates.join(masters, "room_type_id", "inner")
            .select("hotel_id", "base_date", "base_price", "min_price", "max_price")
            .distinct())


def rate_conflicts(master_rates: DataFrame) -> DataFrame:
    """Hotel dates with more than one distinct master-room rate row."""
    return (master_rates.groupBy("hotel_id", "base_date")
            .agg(F.count(F.lit(1)).alias("rate_rows"),
                 F.min("base_price").alias("min_base"),
                 F.max("base_price").alias("max_base"))
            .filter(F.col("rate_rows") > 1))


def pricing_scope(hotel: DataFrame, room_types: DataFrame) -> DataFrame:
    """Each hotel with its company and pricing room type (lowest-id master room, else NULL)."""
    pricing_rooms = (master_rooms(room_types).groupBy("hotel_id")
                     .agg(F.min("id").alias("room_type_id")))
    return (hotel.select(F.col("id").alias("hotel_id"), "company_id")
            .join(pricing_rooms, "hotel_id", "left"))
