"""Holiday and special-event operators.

Events are closed date intervals with a power; only imported events count.
The range join of events with a calendar is rewritten as ``explode(sequence)``
over the interval clipped to the calendar, which turns a nested-loop join into a
per-row generator. The peak needs no expansion at all: the last covered day of
an event is its clipped end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.config import PricingConfig
from ratecraft.functions.calendar import clipped_days


def imported_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("is_imported") == F.lit(True))


def event_days(events: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row per imported event and covered day within [lo, hi]: (hotel_id, day, power)."""
    days = clipped_days(F.col("start_date"), F.col("end_date"), lo, hi)
    return (imported_events(events)
            .filter((F.col("start_date") <= F.lit(hi)) & (F.col("end_date") >= F.lit(lo)))
            .select("hotel_id", "power", F.explode(days).alias("day")))


def holiday_peak(events: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Per hotel, the last imported-event day of the pricing year and the highest power.

    The two maxima are independent, so the day and the power may come from
    different events.
    """
    lo = max(cfg.calendar_start, cfg.year_start)
    hi = min(cfg.calendar_end, cfg.year_end)
    first = F.greatest(F.col("start_date"), F.lit(lo))
    last = F.least(F.col("end_date"), F.lit(hi))
    covering = imported_events(events).filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (first <= last))
    return covering.groupBy("hotel_id").agg(F.max(last).alias("date_actual"), F.max("power").alias("power"))


def holiday_calendar(events: DataFrame, coefficients: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Per hotel, each remaining day of the year under an imported event, with power and coefficient.

    Powers without a coefficient drop out; overlapping events of different power
    give one row per power.
    """
    lo = max(cfg.calendar_start, cfg.as_of)
    hi = min(cfg.calendar_end, cfg.year_end)
    days = event_days(events, lo, hi)
    coef = coefficients.select("power", "coefficient")
    return (days.join(coef, "power", "inner")
            .select("hotel_id", "day", "power", "coefficient")
            .distinct())


def event_overlaps(events: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Hotel days covered by imported events of at least two distinct powers."""
    days = event_days(events, cfg.calendar_start, cfg.calendar_end).filter(F.col("power").isNotNull())
    return (days.groupBy("hotel_id", "day")
            .agg(F.count_distinct("power").alias("powers"),
                 F.min("power").alias("min_power"),
                 F.max("power").alias("max_power"))
            .filter(F.col("powers") >= 2))
