"""Booking states: what was on the books for a stay date, and on which days that was the newest capture.

Snapshots say what a company had booked for a stay date at a capture time. Many questions ask for
the books of a stay date on some other day: today, a week ago, 60 days before the stay, a year ago.
``state_intervals`` turns the captures into closed intervals of days without gaps, so each of these is a
filter on ``valid_from`` and ``valid_to`` and needs no search for the newest capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.snapshots import hotel_total

STATE_KEY = ("company_id", "considered_date")
MEASURES = ("no_rooms", "net_room_revenue", "cf_occ")


def newest(measure: str, when: Column | None = None) -> Column:
    """Aggregate: the measure at the greatest capture time, the greatest non-NULL one of tied rows."""
    point = F.struct("created_date", measure)
    return F.max(point if when is None else F.when(when, point))[measure]


def state_intervals(snapshots: DataFrame) -> DataFrame:
    """One row per company, stay date and capture day, with the days on which it was the newest state.

    ``valid_to`` is NULL for the last one. Rows of a room type and rows without a capture time do not
    count. The captures of a day are first reduced to one row inside the map tasks, so hourly captures
    of a large company never gather in one place.
    """
    captured = hotel_total(snapshots).filter(F.col("created_date").isNotNull())
    days = (captured.groupBy(*STATE_KEY, F.to_date("created_date").alias("valid_from"))
            .agg(*[newest(m).alias(m) for m in MEASURES]))
    following = F.lead("valid_from").over(Window.partitionBy(*STATE_KEY).orderBy("valid_from"))
    return days.select(*STATE_KEY, "valid_from", F.date_sub(following, 1).alias("valid_to"), *MEASURES)


def in_force(day: Column) -> Column:
    """Whether an interval holds the state of the given day."""
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))
