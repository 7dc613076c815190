"""Declared schemas of the input tables and of the two written tables.

Inputs are read with these schemas, never inferred, so a file whose columns
cannot be read as the declared types fails the job instead of yielding rows.
Capture and audit times are naive timestamps (``TimestampNTZType``).
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HOTEL = _schema(("id", LongType()), ("company_id", LongType()), ("name", StringType()),
                ("created_date", TimestampNTZType()))

ROOM_TYPE = _schema(("id", LongType()), ("hotel_id", LongType()), ("name", StringType()),
                    ("category", StringType()), ("capacity", LongType()))

SNAPSHOT = _schema(("company_id", LongType()), ("considered_date", DateType()),
                   ("created_date", TimestampNTZType()), ("hotel_booking_room_type_id", LongType()),
                   ("net_room_revenue", DoubleType()), ("no_rooms", LongType()),
                   ("inventory_rooms", LongType()), ("cf_occ", DoubleType()),
                   ("cf_adr_by_room", DoubleType()))

BASE_PRICE = _schema(("id", LongType()), ("room_type_id", LongType()), ("base_date", DateType()),
                     ("base_price", DoubleType()), ("min_price", DoubleType()), ("max_price", DoubleType()),
                     ("created_date", TimestampNTZType()))

EVENT = _schema(("id", LongType()), ("hotel_id", LongType()), ("name", StringType()),
                ("start_date", DateType()), ("end_date", DateType()), ("power", IntegerType()),
                ("is_imported", BooleanType()))

COEFFICIENT = _schema(("power", IntegerType()), ("coefficient", DoubleType()), ("description", StringType()))

BOOKING = _schema(("id", LongType()), ("hotel_id", LongType()), ("arrival_date", DateType()),
                  ("departure_date", DateType()), ("status", StringType()), ("room_count", IntegerType()),
                  ("created_date", TimestampNTZType()))

GUEST = _schema(("id", LongType()), ("hotel_booking_id", LongType()), ("night", IntegerType()))

BOOKING_PRICE = _schema(("id", LongType()), ("hotel_booking_id", LongType()), ("total_price", DoubleType()),
                        ("currency", StringType()))

FACILITY = _schema(("id", LongType()), ("hotel_booking_id", LongType()), ("special_offer", StringType()))

BOOKING_ROOM_TYPE = _schema(("id", LongType()), ("hotel_booking_id", LongType()),
                            ("hotel_booking_room_type_id", LongType()))

# Columns every price-history record carries, in write order.
HISTORY_RECORD = _schema(
    ("created_by", StringType()), ("created_date", TimestampNTZType()), ("last_modified_by", StringType()),
    ("last_modified_date", TimestampNTZType()), ("adr", DoubleType()), ("current_occupancy", DoubleType()),
    ("current_price", DoubleType()), ("date_day", DateType()), ("dynamic_price", DoubleType()),
    ("source", StringType()), ("status", StringType()), ("previous_week_occupancy", DoubleType()),
    ("version", LongType()), ("building_id", LongType()), ("hotel_id", LongType()),
    ("room_type_id", LongType()), ("hse", IntegerType()), ("price_index", DoubleType()))

# The stored history adds a surrogate id in front of the record columns.
HISTORY = StructType([StructField("id", LongType(), True)] + HISTORY_RECORD.fields)

# The serving table: one row per hotel and stay date with features and the published price.
SERVING = _schema(
    ("hotel_id", LongType()), ("considered_date", DateType()), ("month", IntegerType()), ("year", IntegerType()),
    ("day", IntegerType()), ("day_of_week", IntegerType()), ("week_number", IntegerType()),
    ("net_room_revenue", DoubleType()), ("no_rooms", LongType()), ("inventory_rooms", LongType()),
    ("cf_occ", DoubleType()), ("cf_adr_by_room", DoubleType()), ("revpar", DoubleType()),
    ("days_prior", IntegerType()), ("base_price", DoubleType()), ("min_price", DoubleType()),
    ("max_price", DoubleType()), ("holiday_power", IntegerType()), ("no_rooms_previous_year", LongType()),
    ("cf_occ_previous_year", DoubleType()), ("adr_previous_year", DoubleType()),
    ("cf_occ_previous_week", DoubleType()), ("daily_cagr", DoubleType()), ("new_cluster", IntegerType()),
    ("price_index", DoubleType()), ("dynamic_price", DoubleType()))

# Measure columns a serving update overwrites; the calendar parts stay.
SERVING_MEASURES: tuple[str, ...] = (
    "net_room_revenue", "no_rooms", "inventory_rooms", "cf_occ", "cf_adr_by_room", "revpar", "days_prior",
    "base_price", "min_price", "max_price", "holiday_power", "no_rooms_previous_year", "cf_occ_previous_year",
    "adr_previous_year", "cf_occ_previous_week", "daily_cagr", "new_cluster", "price_index", "dynamic_price")

TABLES: dict[str, StructType] = {
    "hotel": HOTEL,
    "hotel_booking_room_type": ROOM_TYPE,
    "hotel_booking_room_analysis": SNAPSHOT,
    "hotel_booking_base_price": BASE_PRICE,
    "hotel_booking_holiday_special_event": EVENT,
    "hse_coefficient": COEFFICIENT,
    "hotel_booking": BOOKING,
    "hotel_booking_guest": GUEST,
    "hotel_booking_price": BOOKING_PRICE,
    "hotel_booking_room_facility": FACILITY,
    "hotel_booking_and_room_type": BOOKING_ROOM_TYPE,
    "hotel_dynamic_price": HISTORY,
}
