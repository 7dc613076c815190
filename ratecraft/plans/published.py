"""Published prices: the event-adjusted price recomputed from the stored index.

The price history stores the index of each run but no price; the price users
see is recomputed here from the latest stored index, the rate card and the
event calendar, so a rate-card or event change shows without re-running the
demand model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.config import PricingConfig
from ratecraft.functions.pricing import event_price
from ratecraft.operators.history import latest_price_index
from ratecraft.operators.holidays import holiday_calendar

PUBLISHED_COLUMNS = ("hotel_id", "room_type", "date_day", "previous_week_occupancy", "current_occupancy", "hse",
                     "adr", "price_index", "dynamic_price")


def _repricing_rows(history: DataFrame, room_types: DataFrame, rates: DataFrame, events: DataFrame,
                    coefficients: DataFrame, cfg: PricingConfig) -> DataFrame:
    latest = latest_price_index(history, cfg)
    known = latest.join(room_types.select(F.col("id").alias("room_type_id")), "room_type_id", "left_semi")
    card = rates.select("room_type_id", F.col("base_date").alias("date_day"), "base_price", "min_price",
                        "max_price")
    days = holiday_calendar(events, coefficients, cfg).withColumnRenamed("day", "date_day")
    return (known.join(card, ["room_type_id", "date_day"], "inner")
            .join(days, ["hotel_id", "date_day"], "left"))


def history_with_rates(history: DataFrame, room_types: DataFrame, rates: DataFrame, events: DataFrame,
                       coefficients: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Latest stored records joined to their rate card (inner) and event days (left)."""
    return _repricing_rows(history, room_types, rates, events, coefficients, cfg).select(
        "id", "hotel_id", "room_type_id", "date_day", "price_index", "base_price", "min_price", "max_price",
        "power", "coefficient")


def published_prices(history: DataFrame, room_types: DataFrame, rates: DataFrame, events: DataFrame,
                     coefficients: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Distinct event-adjusted, bounded prices per hotel, room type and future stay date."""
    rows = _repricing_rows(history, room_types, rates, events, coefficients, cfg)
    return rows.select(
        "hotel_id", F.col("room_type_id").alias("room_type"), "date_day", "previous_week_occupancy",
        "current_occupancy", F.col("power").alias("hse"), "adr", "price_index",
        event_price(F.col("price_index"), F.col("coefficient")).alias("dynamic_price")).distinct()
