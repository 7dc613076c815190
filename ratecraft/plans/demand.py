"""Daily demand per hotel from booking snapshots, and the occupancy pace.

``daily_demand`` answers "for every hotel and stay date of last and this year,
what are the latest occupancy, ADR, RevPAR and rate limits?". It reduces the
snapshots to the latest capture per company and stay date *before* fanning
them out to the company's hotels, so the expensive step runs once per company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.config import PricingConfig
from ratecraft.functions.kpis import days_until, occupancy_fraction, snapshot_revpar
from ratecraft.operators.holidays import holiday_peak
from ratecraft.operators.rates import master_room_rates, pricing_scope
from ratecraft.operators.snapshots import captured_occupancy, latest_snapshot, snapshot_scope

DAILY_DEMAND_COLUMNS = ("hotel_id", "considered_date", "net_room_revenue", "no_rooms", "inventory_rooms",
                        "cf_occ", "cf_adr_by_room", "revpar", "days_prior", "base_price", "min_price",
                        "max_price", "holiday_power")


def daily_demand_base(snapshots: DataFrame, hotel: DataFrame, room_types: DataFrame, rates: DataFrame,
                      events: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Daily demand without the lead time: everything that depends on the pricing year only.

    The as-of date enters daily demand only through ``days_prior``, so replays of
    several as-of dates in one year can share this table.
    """
    latest = latest_snapshot(snapshot_scope(snapshots, cfg))
    kpis = latest.select(
        "company_id", "considered_date", "net_room_revenue", "no_rooms", "inventory_rooms",
        occupancy_fraction("cf_occ").alias("cf_occ"), "cf_adr_by_room",
        snapshot_revpar().alias("revpar"))
    hotels = hotel.select(F.col("id").alias("hotel_id"), "company_id")
    per_hotel = kpis.join(hotels, "company_id", "inner")

    day_rates = master_room_rates(rates, room_types).withColumnRenamed("base_date", "considered_date")
    peak = (holiday_peak(events, cfg)
            .select("hotel_id", F.col("date_actual").alias("considered_date"),
                    F.col("power").alias("holiday_power")))
    return (per_hotel
            .join(day_rates, ["hotel_id", "considered_date"], "left")
            .join(peak, ["hotel_id", "considered_date"], "left")
            .select(*[c for c in DAILY_DEMAND_COLUMNS if c != "days_prior"]))


def with_lead_time(base: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Daily demand from its base: add the signed days from the as-of date to each stay date."""
    return base.withColumn("days_prior", days_until("considered_date", cfg.as_of)).select(*DAILY_DEMAND_COLUMNS)


def daily_demand(snapshots: DataFrame, hotel: DataFrame, room_types: DataFrame, rates: DataFrame,
                 events: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Latest hotel-total KPIs per hotel and stay date, with master-room rates and peak event power.

    Several master-room rate rows for a date, or tied captures, give several rows
    for that date. ``holiday_power`` is set only on the single date the hotel's
    peak names.
    """
    return with_lead_time(daily_demand_base(snapshots, hotel, room_types, rates, events, cfg), cfg)


def occupancy_pace(snapshots: DataFrame, hotel: DataFrame, room_types: DataFrame, rates: DataFrame,
                   cfg: PricingConfig) -> DataFrame:
    """Current and week-old occupancy per hotel on its pricing room type's future rate dates.

    The spine is the distinct rate-card dates on or after the as-of date of the
    hotel's pricing room type; dates without a snapshot get NULL occupancy.
    """
    scope = pricing_scope(hotel, room_types).filter(F.col("room_type_id").isNotNull())
    spine = (rates.filter(F.col("base_date") >= F.lit(cfg.as_of))
             .select("room_type_id", F.col("base_date").alias("date_day"))
             .distinct()
             .join(scope, "room_type_id", "inner")
             .select("hotel_id", "company_id", "date_day"))
    occ = captured_occupancy(snapshots, cfg).withColumnRenamed("considered_date", "date_day")
    return (spine.join(occ, ["company_id", "date_day"], "left")
            .select("hotel_id", "date_day", "occupancy_rates", "occupancy_rates_past"))


def attach_previous_week(daily: DataFrame, pace: DataFrame) -> DataFrame:
    """Add ``cf_occ_previous_week``: the week-old occupancy of the pace on the stay date."""
    past = pace.select("hotel_id", F.col("date_day").alias("considered_date"),
                       F.col("occupancy_rates_past").alias("cf_occ_previous_week"))
    return daily.join(past, ["hotel_id", "considered_date"], "left")
