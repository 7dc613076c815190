"""Reconciliation of snapshot KPIs with KPIs rebuilt from reservations.

Shows per hotel and stay date where the property system's snapshots and the raw
reservations disagree on rooms sold and occupancy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.config import PricingConfig


def kpi_reconciliation(daily: DataFrame, kpis: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Full outer join of one snapshot row per hotel and date with the reservation KPIs.

    The snapshot side keeps the row with the most rooms, then the highest
    occupancy; reservation KPIs are restricted to the years of the snapshot scope.
    """
    snap = (daily.groupBy("hotel_id", "considered_date")
            .agg(F.max(F.struct(F.col("no_rooms"), F.col("cf_occ"))).alias("_s"))
            .select("hotel_id", "considered_date", F.col("_s.no_rooms").alias("snapshot_rooms"),
                    F.col("_s.cf_occ").alias("snapshot_occ")))
    booked = (kpis.filter(F.col("considered_date").between(F.lit(cfg.scope_start), F.lit(cfg.year_end)))
              .select("hotel_id", "considered_date", F.col("no_rooms").alias("booking_rooms"),
                      F.col("cf_occ").alias("booking_occ")))
    return (snap.join(booked, ["hotel_id", "considered_date"], "full_outer")
            .withColumn("rooms_gap", (F.col("booking_rooms") - F.col("snapshot_rooms")).cast("long"))
            .select("hotel_id", "considered_date", "snapshot_rooms", "snapshot_occ", "booking_rooms",
                    "booking_occ", "rooms_gap"))
