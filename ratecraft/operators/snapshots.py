"""Operators over booking snapshots.

A snapshot row is a company's bookings for one stay date as known at a capture
time (``created_date``); a NULL room type marks the hotel total. Companies own
hotels, and all hotels of a company share its snapshots.

Scale notes: every reduction here is keyed by (company_id, considered_date),
never by company alone, so even a company holding a large share of the rows is
spread over many keys. The latest-capture selection is a ``rank() == 1`` filter,
which Spark turns into a partial per-partition group limit before the shuffle,
and the as-of selections are partially aggregated before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.config import PricingConfig
from ratecraft.functions.kpis import days_until, occupancy_fraction, snapshot_revpar

SNAPSHOT_COLUMNS = ("company_id", "considered_date", "created_date", "hotel_booking_room_type_id",
                    "net_room_revenue", "no_rooms", "inventory_rooms", "cf_occ", "cf_adr_by_room")


def hotel_total(snapshots: DataFrame) -> DataFrame:
    """Hotel-total rows only (room type NULL)."""
    return snapshots.filter(F.col("hotel_booking_room_type_id").isNull())


def snapshot_scope(snapshots: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Hotel-total snapshots whose stay date lies in the pricing year or the one before.

    Written as a date range so the filter reaches the Parquet scan.
    """
    return hotel_total(snapshots).filter(
        F.col("considered_date").between(F.lit(cfg.scope_start), F.lit(cfg.year_end)))


def hotel_snapshots(snapshots: DataFrame, hotel: DataFrame) -> DataFrame:
    """Each snapshot row once per hotel of its company, with that hotel's id."""
    hotels = hotel.select(F.col("id").alias("hotel_id"), "company_id")
    return snapshots.join(hotels, "company_id", "inner").select("hotel_id", *SNAPSHOT_COLUMNS)


def latest_snapshot(snapshots: DataFrame, keys: tuple[str, ...] = ("company_id", "considered_date")) -> DataFrame:
    """Rows at the greatest non-NULL capture time of each key; ties and repeats all kept."""
    w = Window.partitionBy(*keys).orderBy(F.col("created_date").desc())
    return (snapshots.filter(F.col("created_date").isNotNull())
            .withColumn("_rank", F.rank().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def snapshot_kpis(snapshots: DataFrame) -> DataFrame:
    """Occupancy as a fraction and rounded RevPAR for every snapshot row."""
    return snapshots.select("company_id", "considered_date", "created_date", "hotel_booking_room_type_id",
                            occupancy_fraction("cf_occ").alias("cf_occ"),
                            snapshot_revpar().alias("revpar"))


def lead_time(snapshots: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Signed and absolute days from the as-of date, per company and stay date."""
    keys = snapshots.select("company_id", "considered_date").distinct()
    signed = days_until("considered_date", cfg.as_of)
    return keys.select("company_id", "considered_date", signed.alias("days_before"),
                       F.abs(signed).alias("days_prior"))


def _known_by(cutoff) -> F.Column:
    """Hotel-total capture whose calendar date is on or before the cutoff."""
    return (F.col("hotel_booking_room_type_id").isNull()
            & (F.to_date(F.col("created_date")) <= F.lit(cutoff)))


def snapshot_as_of(snapshots: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Latest hotel-total capture known on the as-of date and ``lag_days`` earlier, per future stay date."""
    future = snapshots.filter(F.col("considered_date") >= F.lit(cfg.as_of))
    return future.groupBy("company_id", "considered_date").agg(
        F.max(F.when(_known_by(cfg.as_of), F.col("created_date"))).alias("max_created_current"),
        F.max(F.when(_known_by(cfg.lagged_as_of), F.col("created_date"))).alias("max_created_previous"))


def captured_occupancy(snapshots: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Occupancy at the current and the week-old capture, for future stay dates with a hotel-total capture.

    One scan of the hotel-total rows. The maximum of struct(capture time, occupancy)
    picks the latest qualifying capture and, among rows tied at that time, the highest
    occupancy (NULL occupancy sorts lowest).
    """
    known = hotel_total(snapshots).filter((F.col("considered_date") >= F.lit(cfg.as_of))
                                          & (F.to_date(F.col("created_date")) <= F.lit(cfg.as_of)))
    point = F.struct(F.col("created_date").alias("t"), F.col("cf_occ").alias("occ"))
    lagged = F.to_date(F.col("created_date")) <= F.lit(cfg.lagged_as_of)
    return (known.groupBy("company_id", "considered_date")
            .agg(F.max(point).alias("_now"), F.max(F.when(lagged, point)).alias("_past"))
            .select("company_id", "considered_date",
                    (F.col("_now.occ") / 100).alias("occupancy_rates"),
                    (F.col("_past.occ") / 100).alias("occupancy_rates_past")))


def snapshot_occupancy(snapshots: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Occupancy per company and future stay date at the current and the week-old capture.

    Keys come from every future row (any room type) through a hash ``distinct`` that
    reads two columns, the occupancies from hotel-total rows only. Room-type rows, which
    outnumber hotel totals, therefore never enter the sort-based aggregation.
    """
    keys = (snapshots.filter(F.col("considered_date") >= F.lit(cfg.as_of))
            .select("company_id", "considered_date").distinct())
    return keys.join(captured_occupancy(snapshots, cfg), ["company_id", "considered_date"], "left")
