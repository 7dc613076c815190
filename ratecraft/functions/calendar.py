"""Calendar parts of a stay date and day ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_calendar_parts(df: DataFrame, date_col: str = "considered_date") -> DataFrame:
    """Add month, year, day, day_of_week (Monday = 0) and ISO week_number.

    The ISO week is kept with the calendar year, so 2024-12-30 is week 1 of 2024.
    """
    d = F.col(date_col)
    return df.withColumns({
        "month": F.month(d),
        "year": F.year(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.weekday(d),
        "week_number": F.weekofyear(d),
    })


def clipped_days(start: Column, end: Column, lo: dt.date, hi: dt.date) -> Column:
    """Array of the days of the closed interval [start, end] that fall in [lo, hi].

    Empty for a reversed interval, a NULL bound or no overlap, so that
    ``explode`` of it yields nothing; ``sequence`` alone would count down.
    """
    first = F.greatest(start, F.lit(lo))
    last = F.least(end, F.lit(hi))
    return (F.when(start.isNotNull() & end.isNotNull() & (first <= last),
                   F.sequence(first, last, F.expr("INTERVAL 1 DAY")))
            .otherwise(F.array().cast("array<date>")))
