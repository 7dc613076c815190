"""Feature operators of the pricing year.

All per-hotel steps are windows partitioned by ``hotel_id``; Spark shuffles the
daily rows by hotel once and every later window reuses that partitioning. A
hotel's partition holds its daily rows of two years, which does not grow with
the number of captures, hotels or companies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.config import PricingConfig

# Order of rows that share a hotel and stay date (duplicates from tied captures or
# several rate rows): these columns ascending, NULL first.
SAME_DAY_ORDER = ("no_rooms", "cf_occ", "cf_adr_by_room", "base_price", "min_price", "max_price",
                  "net_room_revenue", "inventory_rooms", "revpar", "holiday_power")


def day_order(df: DataFrame) -> list[Column]:
    """Stay date, then the same-day tie order over the columns present."""
    return [F.col("considered_date").asc()] + [F.col(c).asc_nulls_first() for c in SAME_DAY_ORDER
                                                if c in df.columns]


def filter_year(df: DataFrame, year: int) -> DataFrame:
    """Rows whose stay date lies in ``year``, as a date range so it can reach the scan."""
    return df.filter(F.col("considered_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))


def filter_future(df: DataFrame, cfg: PricingConfig, date_col: str = "considered_date") -> DataFrame:
    """Rows whose stay date is on or after the as-of date."""
    return df.filter(F.col(date_col) >= F.lit(cfg.as_of))


def prior_year_lookup(df: DataFrame) -> DataFrame:
    """Add rooms, occupancy and ADR of the same ISO week and weekday one calendar year earlier.

    The candidate is the earliest-dated row of the hotel with equal week_number and
    day_of_week and year - 1 (same-day ties by ``SAME_DAY_ORDER``). Implemented as
    one range-framed window per hotel over the key (week, weekday, year): the frame
    [key - 1, key - 1] holds exactly the rows of the previous year, so no self-join
    and no second pass over the input is needed. Needs the calendar parts.
    """
    key = (F.col("week_number") * 7 + F.col("day_of_week")) * 10000 + F.col("year")
    w = Window.partitionBy("hotel_id").orderBy("_yk").rangeBetween(-1, -1)
    tie_cols = [c for c in SAME_DAY_ORDER if c in df.columns]
    candidate = F.struct(F.col("considered_date"), *[F.col(c) for c in tie_cols])
    return (df.withColumn("_yk", key)
            .withColumn("_prev", F.min(candidate).over(w))
            .withColumns({"no_rooms_previous_year": F.col("_prev.no_rooms"),
                          "cf_occ_previous_year": F.col("_prev.cf_occ"),
                          "adr_previous_year": F.col("_prev.cf_adr_by_room")})
            .drop("_yk", "_prev"))


def prior_year_override(features: DataFrame, override: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Replace the prior-year columns with an external dated table, for future dates only.

    ``override`` has hotel_id, considered_date and the three prior-year columns.
    Unmatched rows, past dates included, get NULL with no fallback; several
    override rows for a key multiply the row.
    """
    cols = ["no_rooms_previous_year", "cf_occ_previous_year", "adr_previous_year"]
    ovr = (override.filter(F.col("considered_date") >= F.lit(cfg.as_of))
           .select("hotel_id", "considered_date", *cols))
    order = features.columns
    return (features.drop(*cols)
            .join(ovr, ["hotel_id", "considered_date"], "left")
            .select(*order))


def daily_growth(df: DataFrame) -> DataFrame:
    """Add ``daily_cagr``: rooms / rooms of the previous row of the hotel - 1.

    Rows are taken in stay-date order with the same-day tie order; date gaps are
    ignored. The first row, and any row after a zero, get 0.
    """
    w = Window.partitionBy("hotel_id").orderBy(*day_order(df))
    prev = F.lag("no_rooms").over(w)
    growth = (F.when(prev.isNull() | (prev == 0), F.lit(0.0))
              .otherwise(F.col("no_rooms") / prev - F.lit(1.0)))
    return df.withColumn("daily_cagr", growth)


def minmax_scale(df: DataFrame, features: tuple[str, ...], by: str | tuple[str, ...] = "hotel_id",
                 prefix: str = "s_") -> DataFrame:
    """Add ``s_<x>`` = (x - min) / (max - min) per ``by`` group for each feature.

    Min and max skip NULL; NULL stays NULL; a constant feature scales to 0. One
    unordered window computes every min and max in a single pass.
    """
    w = Window.partitionBy(*([by] if isinstance(by, str) else by))
    cols = {}
    for name in features:
        x = F.col(name)
        lo, hi = F.min(x).over(w), F.max(x).over(w)
        cols[f"{prefix}{name}"] = (F.when(x.isNull(), F.lit(None).cast("double"))
                                   .when(hi == lo, F.lit(0.0))
                                   .otherwise((x - lo) / (hi - lo)))
    return df.withColumns(cols)


def scaling_stats(df: DataFrame, features: tuple[str, ...], by: str = "hotel_id") -> DataFrame:
    """Per ``by`` group: min and range of each feature (range 0 when constant), as ``<x>_min``/``<x>_range``."""
    aggs = []
    for name in features:
        aggs += [F.min(name).alias(f"{name}_min"), (F.max(name) - F.min(name)).alias(f"{name}_range")]
    return df.groupBy(by).agg(*aggs)


def minmax_unscale(scaled: DataFrame, stats: DataFrame, features: tuple[str, ...], by: str = "hotel_id",
                   prefix: str = "s_") -> DataFrame:
    """Turn ``s_<x>`` back into original units: s * range + min, with the group's ``scaling_stats``.

    Pipelines keep the original columns next to the scaled ones, so this is for
    consumers that receive only scaled features.
    """
    out = scaled.join(stats, by, "left")
    cols = {name: F.col(f"{prefix}{name}") * F.col(f"{name}_range") + F.col(f"{name}_min") for name in features}
    drop = [f"{name}_{part}" for name in features for part in ("min", "range")]
    return out.withColumns(cols).drop(*drop)
