"""Reservation operators: lines, eligibility, nights and daily KPIs.

A reservation line is one combination of a reservation with one guest, price,
special-offer and room-type record. All child joins share the reservation id,
so Spark shuffles each input once by that id and chains the sort-merge joins
on the same partitioning. Reservation ids are unique, so a hotel holding many
reservations does not skew these joins; the daily aggregation is keyed by
(hotel, day) and partially aggregated before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.config import CANCELED, COMPLIMENTARY, NO_SHOW, PricingConfig
from ratecraft.functions.calendar import clipped_days
from ratecraft.functions.kpis import nightly_rate, revenue_share

# Exact type of summed reservation money values.
MONEY = "decimal(38,18)"

LINE_KEY = ("booking_id", "guest_id", "price_id", "facility_id", "room_type_id")
LINE_COLUMNS = ("booking_id", "hotel_id", "arrival_date", "departure_date", "status", "room_count", "guest_id",
                "night", "price_id", "total_price", "facility_id", "special_offer", "room_type_id", "category")
KPI_COLUMNS = ("hotel_id", "considered_date", "cf_occ", "no_rooms", "cf_adr_by_room", "net_room_revenue",
               "revpar", "inventory_rooms")


def booking_lines(bookings: DataFrame, guests: DataFrame, prices: DataFrame, facilities: DataFrame,
                  links: DataFrame, room_types: DataFrame) -> DataFrame:
    """Inner combination of each reservation with its children and linked room type."""
    b = bookings.select(F.col("id").alias("booking_id"), "hotel_id", "arrival_date", "departure_date", "status",
                        "room_count")
    g = guests.select(F.col("hotel_booking_id").alias("booking_id"), F.col("id").alias("guest_id"), "night")
    p = prices.select(F.col("hotel_booking_id").alias("booking_id"), F.col("id").alias("price_id"),
                      "total_price")
    f = facilities.select(F.col("hotel_booking_id").alias("booking_id"), F.col("id").alias("facility_id"),
                          "special_offer")
    lk = links.select(F.col("hotel_booking_id").alias("booking_id"),
                      F.col("hotel_booking_room_type_id").alias("room_type_id"))
    rt = room_types.select(F.col("id").alias("room_type_id"), "category")
    return (b.join(g, "booking_id").join(p, "booking_id").join(f, "booking_id").join(lk, "booking_id")
            .join(rt, "room_type_id")
            .select(*LINE_COLUMNS))


def eligible_bookings(lines: DataFrame) -> DataFrame:
    """Lines that count towards occupancy.

    Drops status exactly CANCELED (NULL stays), a NULL or exactly Complimentary
    offer, and the no-show room category (NULL stays). Matches are case-sensitive.
    """
    return lines.filter(
        ~F.col("status").eqNullSafe(F.lit(CANCELED))
        & F.col("special_offer").isNotNull()
        & (F.col("special_offer") != F.lit(COMPLIMENTARY))
        & ~F.col("category").eqNullSafe(F.lit(NO_SHOW)))


def stay_nights(lines: DataFrame, cfg: PricingConfig) -> DataFrame:
    """One row per line and calendar night in [arrival, departure); day use counts its day.

    A departure before arrival gives nothing, as do nights outside the calendar.
    """
    arrival, departure = F.col("arrival_date"), F.col("departure_date")
    last_night = F.when(arrival == departure, arrival).otherwise(F.date_sub(departure, 1))
    nights = clipped_days(arrival, last_night, cfg.calendar_start, cfg.calendar_end)
    # The two bounds on single columns reach the reservation scan, ahead of the joins.
    return (lines.filter((arrival <= F.lit(cfg.calendar_end)) & (departure >= F.lit(cfg.calendar_start)))
            .filter(arrival <= departure)
            .withColumn("stay_date", F.explode(nights)))


def nightly_rates(lines: DataFrame) -> DataFrame:
    """Rate per night and revenue share of each line."""
    return lines.select(*LINE_KEY, nightly_rate().alias("rate"), revenue_share().alias("revenue_share"))


def hotel_capacity(room_types: DataFrame) -> DataFrame:
    """Summed capacity of each hotel's room types that are not no-show pseudo types."""
    return (room_types.filter(~F.col("category").eqNullSafe(F.lit(NO_SHOW)))
            .groupBy("hotel_id").agg(F.sum("capacity").alias("capacity")))


def booking_kpis(lines: DataFrame, room_types: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Daily rooms, occupancy, ADR, revenue and RevPAR per hotel from reservation lines.

    Rooms count lines (several guests multiply a reservation). Rounding is half
    away from zero and a zero capacity yields NULL ratios.
    """
    return with_kpis(daily_booking_sums(lines, cfg), hotel_capacity(room_types))


def daily_booking_sums(lines: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Per hotel and night: line count and exact sums of rates and revenue shares."""
    nights = stay_nights(eligible_bookings(lines), cfg).select(
        "hotel_id", "stay_date", nightly_rate().alias("rate"), revenue_share().alias("share"))
    return nights.groupBy("hotel_id", "stay_date").agg(
        F.count(F.lit(1)).alias("no_rooms"),
        (exact_sum(F.col("rate")) / F.count("rate")).alias("avg_rate"),
        exact_sum(F.col("rate")).alias("sum_rate"),
        exact_sum(F.col("share")).alias("sum_share"))


def exact_sum(c: F.Column) -> F.Column:
    """Sum of money values that does not depend on the order of the rows.

    Rates such as a price split over three nights are not exact doubles, and
    adding them in partition order can land a total just below a .5 boundary and
    flip a rounded ADR or revenue. The values are summed as 18-place decimals,
    which is exact and order-free, and the total is rounded to 9 places, which
    removes the representation error of the inputs (a third summed three times
    gives a whole number again). The result is a double.
    """
    return F.round(F.sum(c.cast(MONEY)), 9).cast("double")


def with_kpis(daily: DataFrame, capacity: DataFrame) -> DataFrame:
    """Final KPI columns from per-day sums and the hotel capacity."""
    cap = F.col("capacity")
    return (daily.join(capacity, "hotel_id", "left")
            .select("hotel_id", F.col("stay_date").alias("considered_date"),
                    F.try_divide(F.col("no_rooms").cast("double"), cap.cast("double")).alias("cf_occ"),
                    "no_rooms",
                    F.round(F.col("avg_rate"), 0).alias("cf_adr_by_room"),
                    F.round(F.col("sum_share"), 0).alias("net_room_revenue"),
                    F.round(F.try_divide(F.round(F.col("sum_rate"), 0), cap.cast("double")), 0).alias("revpar"),
                    cap.alias("inventory_rooms")))
