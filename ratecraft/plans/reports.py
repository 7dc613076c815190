"""Revenue-manager reports built from the same tables as the pricing run.

* ``price_changes``: how the last run moved each stored index against the run before.
* ``occupancy_pickup``: occupancy gained per future stay date over the last week.
* ``booking_lead_times``: how far ahead reservations are made, per hotel and arrival month.
* ``rate_card_gaps``: future stay dates missing from the pricing room type's rate card.
* ``unpriced_dates``: future stay dates that the run cannot price properly, with the missing inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.config import PricingConfig
from ratecraft.operators.history import HISTORY_KEY, history_horizon
from ratecraft.operators.snapshots import snapshot_scope


def price_changes(history: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Latest and previous stored index per hotel, room type and stay date of the horizon.

    Runs are ordered by their capture time; rows tied at one time (double writes)
    count as one run, represented by their highest index. The previous run is
    the latest earlier capture; keys with a single run get NULL for it. The
    ``dense_rank() <= 2`` filter is limited per partition before the shuffle.
    """
    valid = history_horizon(history, cfg)
    runs = valid.withColumn("_run", F.dense_rank().over(
        Window.partitionBy(*HISTORY_KEY).orderBy(F.col("created_date").desc())))
    last_two = runs.filter(F.col("_run") <= 2)
    agg = last_two.groupBy(*HISTORY_KEY).agg(
        F.max(F.when(F.col("_run") == 1, F.col("created_date"))).alias("latest_created"),
        F.max(F.when(F.col("_run") == 1, F.col("price_index"))).alias("latest_index"),
        F.max(F.when(F.col("_run") == 2, F.col("created_date"))).alias("previous_created"),
        F.max(F.when(F.col("_run") == 2, F.col("price_index"))).alias("previous_index"))
    return agg.select("hotel_id", "room_type_id", "date_day", "latest_created", "latest_index",
                      "previous_created", "previous_index",
                      (F.col("latest_index") - F.col("previous_index")).alias("index_change"))


def occupancy_pickup(pace: DataFrame) -> DataFrame:
    """Occupancy gained since the week-old capture, ranked within each hotel (1 = largest gain)."""
    pickup = F.col("occupancy_rates") - F.col("occupancy_rates_past")
    rank = F.when(pickup.isNull(), F.lit(None).cast("int")).otherwise(
        F.rank().over(Window.partitionBy("hotel_id").orderBy(pickup.desc_nulls_last())))
    return pace.select("hotel_id", "date_day", "occupancy_rates", "occupancy_rates_past",
                       pickup.alias("pickup"), rank.alias("pickup_rank"))


def booking_lead_times(bookings: DataFrame) -> DataFrame:
    """Reservations with a booking time: count, mean, median and 90th percentile of lead days.

    Lead days = arrival date - calendar date of the booking time (negative when
    booked after arrival). The exact percentiles keep a count per distinct lead
    value, so their state stays small however many reservations a hotel has.
    """
    lead = F.datediff(F.col("arrival_date"), F.to_date(F.col("created_date")))
    dated = bookings.filter(F.col("created_date").isNotNull()).select(
        "hotel_id", F.trunc("arrival_date", "month").alias("arrival_month"), lead.alias("lead_days"))
    return dated.groupBy("hotel_id", "arrival_month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("lead_days").alias("avg_lead_days"),
        F.percentile("lead_days", 0.5).alias("median_lead_days"),
        F.percentile("lead_days", 0.9).alias("p90_lead_days"))


def rate_card_gaps(scope: DataFrame, rates: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Future stay dates of the pricing year whose pricing room type has no rate-card row.

    Such dates price at 0, so revenue managers fill them before the run. The
    days come from a per-row generator over each pricing room type (one row per
    hotel, at most a year of days each), not from a join with a calendar.
    """
    from ratecraft.functions.calendar import clipped_days

    rooms = scope.filter(F.col("room_type_id").isNotNull())
    days = rooms.select("hotel_id", "room_type_id",
                        F.explode(clipped_days(F.lit(cfg.as_of), F.lit(cfg.year_end), cfg.as_of, cfg.year_end))
                        .alias("date_day"))
    card = rates.select("room_type_id", F.col("base_date").alias("date_day"))
    return days.join(card, ["room_type_id", "date_day"], "left_anti").select("hotel_id", "room_type_id", "date_day")


def unpriced_dates(snapshots: DataFrame, hotel: DataFrame, master_rates: DataFrame, pace: DataFrame,
                   cfg: PricingConfig) -> DataFrame:
    """Each hotel's dates from the as-of date to year end that lack an input of the price, one flag per input.

    ``no_snapshot``: no capture of the stay date; ``no_rate``: no master-room rate, so the price would be 0;
    ``no_previous_year``: no capture of the same ISO week and weekday a calendar year earlier;
    ``no_previous_week``: no week-old occupancy. Captures are reduced to the dates of a company before its
    hotels join them.
    """
    day = F.col("considered_date")
    captured = (snapshot_scope(snapshots, cfg).filter(F.col("created_date").isNotNull())
                .select("company_id", "considered_date").distinct())
    same_week = lambda df: df.withColumns({"_week": F.weekofyear(day), "_weekday": F.weekday(day)})
    a_year_ago = (same_week(captured.filter(day < F.lit(cfg.year_start)))
                  .select("company_id", "_week", "_weekday").distinct())
    rated = master_rates.select("hotel_id", F.col("base_date").alias("considered_date")).distinct()
    paced = (pace.filter(F.col("occupancy_rates_past").isNotNull())
             .select("hotel_id", F.col("date_day").alias("considered_date")).distinct())

    dates = same_week(hotel.select(F.col("id").alias("hotel_id"), "company_id", F.explode(
        F.sequence(F.lit(cfg.as_of), F.lit(cfg.year_end))).alias("considered_date")))
    inputs = {"no_snapshot": (captured, ["company_id", "considered_date"]),
              "no_rate": (rated, ["hotel_id", "considered_date"]),
              "no_previous_year": (a_year_ago, ["company_id", "_week", "_weekday"]),
              "no_previous_week": (paced, ["hotel_id", "considered_date"])}
    for flag, (found, key) in inputs.items():
        dates = (dates.join(found.withColumn("_found", F.lit(True)), key, "left")
                 .withColumn(flag, F.col("_found").isNull()).drop("_found"))
    return dates.filter(" OR ".join(inputs)).select("hotel_id", "considered_date", *inputs)
