"""Booking pace and forecast: how the books of a stay date fill up until the stay.

* ``occupancy_forecast``: final rooms per future stay date, from today's books and the usual pickup.
* ``booking_pace_curve``: rooms on the books at fixed distances before each stay.
* ``on_the_books_last_year``: the rest of the year against the same point a year ago, by month.

All results are computed per company, whose hotels share the snapshots, and given to its hotels last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.config import PricingConfig
from ratecraft.operators.snapshots import hotel_total
from ratecraft.operators.states import STATE_KEY, in_force, newest

#: A year of whole weeks: the same weekday one year earlier.
YEAR_OF_WEEKS = 364
CURVE_DAYS = (90, 60, 30, 14, 7)


def _per_hotel(rows: DataFrame, hotel: DataFrame) -> DataFrame:
    return rows.join(hotel.select(F.col("id").alias("hotel_id"), "company_id"), "company_id")


def usual_pickup(states: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Per company and lead in days: rooms that past stay dates still gained from that lead on.

    A past date counts for a lead if it has the weekday of the future date at that lead, a known state
    that many days before the stay, and a final state captured on the stay date or later. Each
    interval of a past date covers a run of leads, of which every seventh has the right weekday; those
    are spelled out directly, so past and future dates are never paired.
    """
    today = F.lit(cfg.as_of)
    stay, first = F.col("considered_date"), F.lit(cfg.as_of - dt.timedelta(days=YEAR_OF_WEEKS))
    final = F.max(F.when(in_force(today) & (F.col("valid_from") >= stay), F.col("no_rooms"))).over(
        Window.partitionBy(*STATE_KEY))
    past = states.filter((stay >= first) & (stay < today)).withColumn("final", final).filter(
        F.col("final").isNotNull() & F.col("no_rooms").isNotNull() & (F.col("valid_from") <= stay))
    least = F.datediff(stay, F.least(stay, F.coalesce("valid_to", stay)))
    least = least + F.pmod(F.weekday(stay) - F.weekday(today) - least, F.lit(7))
    most = F.datediff(stay, "valid_from")
    leads = F.when(least <= most, F.sequence(least, most, F.lit(7)))
    return (past.select("company_id", (F.col("final") - F.col("no_rooms")).alias("gained"), F.explode(leads).alias("lead"))
            .groupBy("company_id", "lead").agg(F.count(F.lit(1)).alias("compared"), F.avg("gained").alias("pickup")))


def occupancy_forecast(states: DataFrame, hotel: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Final rooms sold per hotel and future stay date: rooms on the books plus the usual pickup.

    ``states`` are booking states (``state_intervals``). Without a comparable past date the forecast is NULL.
    """
    today = F.lit(cfg.as_of)
    books = states.filter((F.col("considered_date") >= today) & in_force(today) & F.col("no_rooms").isNotNull()).select(
        *STATE_KEY, F.datediff("considered_date", today).alias("lead"), F.col("no_rooms").alias("rooms_now"))
    found = _per_hotel(books.join(usual_pickup(states, cfg), ["company_id", "lead"], "left"), hotel)
    total = F.when(F.col("pickup").isNotNull(), F.greatest(F.col("rooms_now") + F.col("pickup"), F.lit(0.0)))
    return found.select("hotel_id", "considered_date", "lead", "rooms_now",
                        F.coalesce("compared", F.lit(0)).cast("long").alias("compared"), "pickup",
                        total.alias("forecast_rooms"))


def booking_pace_curve(snapshots: DataFrame, hotel: DataFrame, cfg: PricingConfig,
                       days: tuple[int, ...] = CURVE_DAYS) -> DataFrame:
    """Rooms on the books ``days`` before each stay, per hotel and stay date.

    Every distance is a conditional maximum in one aggregation, so the snapshots are read once and
    combined inside the map tasks. Distances that the as-of date has not reached yet are NULL.
    """
    cut = lambda n: F.date_sub("considered_date", n)
    known = lambda n: (F.to_date("created_date") <= cut(n)) & (cut(n) <= F.lit(cfg.as_of))
    curve = hotel_total(snapshots).groupBy(*STATE_KEY).agg(
        *[newest("no_rooms", known(n)).alias(f"rooms_{n}") for n in days])
    return _per_hotel(curve, hotel).select("hotel_id", "considered_date", *[f"rooms_{n}" for n in days])


def on_the_books_last_year(states: DataFrame, hotel: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Rooms and revenue booked for the rest of the year, against the same weekdays a year ago.

    Each stay date is paired with the one 364 days earlier, whose books are taken as they stood 364 days
    ago. Only pairs with all four values count.
    """
    def books(years_back: int) -> DataFrame:
        back = dt.timedelta(days=YEAR_OF_WEEKS * years_back)
        held = states.filter(F.col("considered_date").between(F.lit(cfg.as_of - back), F.lit(cfg.year_end - back))
                             & in_force(F.lit(cfg.as_of - back)))
        return held.select("company_id", F.date_add("considered_date", back.days).alias("stay"),
                           "no_rooms", "net_room_revenue").dropna()

    now, then = books(0), books(1).withColumnsRenamed({"no_rooms": "rooms_then", "net_room_revenue": "revenue_then"})
    months = now.join(then, ["company_id", "stay"]).groupBy("company_id", F.trunc("stay", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("no_rooms").alias("rooms_now"),
        F.sum("net_room_revenue").alias("revenue_now"), F.sum("rooms_then").alias("rooms_last_year"),
        F.sum("revenue_then").alias("revenue_last_year"))
    return _per_hotel(months, hotel).select("hotel_id", "month", "days", "rooms_now", "revenue_now", "rooms_last_year",
                                            "revenue_last_year")
