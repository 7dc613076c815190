"""Looking back: how good past prices were, whether guests paid them, and what moved rates and rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.config import PricingConfig
from ratecraft.functions.kpis import nightly_rate
from ratecraft.functions.pricing import event_price
from ratecraft.operators.bookings import eligible_bookings, stay_nights
from ratecraft.operators.history import HISTORY_KEY, stored_indexes
from ratecraft.operators.holidays import event_days
from ratecraft.operators.snapshots import hotel_total
from ratecraft.operators.states import STATE_KEY, newest


def final_occupancy(snapshots: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Occupancy (fraction) of each past stay date at its last capture made from the stay date to the as-of date."""
    final = hotel_total(snapshots).filter(
        (F.col("considered_date") < F.lit(cfg.as_of))
        & F.to_date("created_date").between(F.col("considered_date"), F.lit(cfg.as_of)))
    return (final.groupBy(*STATE_KEY).agg((newest("cf_occ") / 100).alias("final_occupancy"))
            .filter(F.col("final_occupancy").isNotNull()))


def price_index_backtest(history: DataFrame, hotel: DataFrame, snapshots: DataFrame, cfg: PricingConfig) -> DataFrame:
    """How well each run's stored index ranked stay dates by the occupancy that they finally reached.

    One row per hotel, room type and run. The correlation is NULL where the index or the occupancy has a
    single value only. The final occupancies are reduced per company before the priced rows join them.
    """
    priced = stored_indexes(history).filter(
        (F.col("date_day") < F.lit(cfg.as_of)) & (F.col("date_day") >= F.to_date("created_date"))).select(
        "hotel_id", "room_type_id", "version", F.col("date_day").alias("considered_date"), "price_index",
        "current_occupancy")
    reached = final_occupancy(snapshots, cfg).join(hotel.select(F.col("id").alias("hotel_id"), "company_id"), "company_id")
    rows = priced.join(reached.drop("company_id"), ["hotel_id", "considered_date"])
    varies = lambda c: F.min(c) != F.max(c)
    return rows.groupBy("hotel_id", "room_type_id", "version").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("price_index").alias("mean_index"),
        F.avg("final_occupancy").alias("mean_occupancy"),
        F.avg(F.col("final_occupancy") - F.col("current_occupancy")).alias("occupancy_gain"),
        F.when(varies("price_index") & varies("final_occupancy"), F.try_divide(
            F.covar_pop("price_index", "final_occupancy"),
            F.stddev_pop("price_index") * F.stddev_pop("final_occupancy"))).alias("index_correlation"))


def event_uplift(lines: DataFrame, events: DataFrame, coefficients: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Room rate and rooms sold on event days against normal days, per event power.

    An event day is compared with the hotel's normal days of the same year, month and weekday. Days
    without such a day to compare with are left out, as are days whose events have no power.
    """
    nights = stay_nights(eligible_bookings(lines), cfg).filter(F.col("stay_date") < F.lit(cfg.as_of))
    days = nights.select("hotel_id", F.col("stay_date").alias("day"), nightly_rate().alias("rate")).groupBy(
        "hotel_id", "day").agg(F.count(F.lit(1)).alias("rooms"), F.avg("rate").alias("adr"))
    covered = event_days(events, cfg.calendar_start, cfg.as_of).groupBy("hotel_id", "day").agg(
        F.max("power").alias("power"), F.lit(True).alias("covered"))
    alike = Window.partitionBy("hotel_id", F.trunc("day", "month"), F.weekday("day"))
    normal = lambda c: F.avg(F.when(F.col("covered").isNull(), F.col(c))).over(alike)
    compared = days.join(covered, ["hotel_id", "day"], "left").select(
        "power", F.try_divide(F.col("adr"), normal("adr")).alias("adr_ratio"),
        F.try_divide(F.col("rooms").cast("double"), normal("rooms")).alias("rooms_ratio")).dropna()
    ratios = compared.groupBy("power").agg(F.count(F.lit(1)).alias("event_days"), F.avg("adr_ratio").alias("adr_ratio"),
                                           F.avg("rooms_ratio").alias("rooms_ratio"))
    return ratios.join(coefficients.select("power", "coefficient"), "power", "left").select(
        "power", "coefficient", "event_days", "adr_ratio", "rooms_ratio")


def booked_vs_recommended(lines: DataFrame, bookings: DataFrame, history: DataFrame, rates: DataFrame,
                          events: DataFrame, coefficients: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Mean room rate paid against the mean price recommended at booking time, per hotel and stay month.

    A night's recommendation is the last stored index before its reservation was made, priced as published
    prices are; the highest price counts where a run, the rate card or the events give several. Nights without
    a recommendation are left out.

    Reservations and runs meet in one ordered pass over each room type and stay date, not in a join of all
    nights with all runs. Only the least and greatest index of a run can give its highest price.
    """
    booked = bookings.select(F.col("id").alias("booking_id"), F.col("created_date").alias("at")).filter("at IS NOT NULL")
    nights = (stay_nights(eligible_bookings(lines), cfg)
              .select("booking_id", "hotel_id", "room_type_id", F.col("stay_date").alias("date_day"),
                      nightly_rate().alias("paid"))
              .filter(F.col("paid").isNotNull()).join(booked, "booking_id").drop("booking_id"))
    runs = stored_indexes(history).groupBy(*HISTORY_KEY, F.col("created_date").alias("at")).agg(
        F.struct(F.min("price_index").alias("low"), F.max("price_index").alias("high")).alias("run"))
    so_far = Window.partitionBy(*HISTORY_KEY).orderBy("at")  # rows of the same time included
    seen = nights.unionByName(runs, allowMissingColumns=True).withColumn(
        "run", F.last("run", ignorenulls=True).over(so_far))
    stays = (seen.filter(F.col("paid").isNotNull() & F.col("run").isNotNull())
             .groupBy(*HISTORY_KEY, "run.low", "run.high")
             .agg(F.count(F.lit(1)).alias("nights"), F.sum("paid").alias("paid")))

    card = rates.select("room_type_id", F.col("base_date").alias("date_day"), "base_price", "min_price", "max_price")
    factors = (event_days(events, cfg.calendar_start, cfg.calendar_end)
               .join(coefficients.select("power", "coefficient"), "power")
               .select("hotel_id", F.col("day").alias("date_day"), "coefficient").distinct())
    price = F.greatest(*[event_price(F.col(index), F.col("coefficient")) for index in ("low", "high")])
    priced = (stays.join(card, ["room_type_id", "date_day"]).join(factors, ["hotel_id", "date_day"], "left")
              .groupBy(*HISTORY_KEY, "low", "high", "nights", "paid").agg(F.max(price).alias("price"))
              .filter(F.col("price").isNotNull()))
    months = priced.groupBy("hotel_id", F.trunc("date_day", "month").alias("month")).agg(
        F.sum("nights").alias("nights"), (F.sum("paid") / F.sum("nights")).alias("paid_rate"),
        (F.sum(F.col("price") * F.col("nights")) / F.sum("nights")).alias("recommended_price"))
    return months.withColumn("gap", F.try_divide("paid_rate", "recommended_price") - 1)


def rate_response(lines: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Price elasticity of rooms sold per hotel, with its standard error, over the days before the as-of date.

    Logarithms of rooms and mean room rate are compared with their means over the hotel's days of the same
    year, month and weekday, so season and weekday play no part. Both figures are NULL where no two such days
    differ in their rate; the error also where too few days are left to judge it.
    """
    nights = stay_nights(eligible_bookings(lines), cfg).filter(F.col("stay_date") < F.lit(cfg.as_of))
    days = (nights.select("hotel_id", F.col("stay_date").alias("day"), nightly_rate().alias("rate"))
            .groupBy("hotel_id", "day").agg(F.count(F.lit(1)).alias("rooms"), F.avg("rate").alias("adr"))
            .filter((F.col("adr") > 0) & ~F.isnan("adr")))
    alike = Window.partitionBy("hotel_id", F.trunc("day", "month"), F.weekday("day"))
    apart = lambda c: F.log(c) - F.avg(F.log(c)).over(alike)
    # Means of equal rates may differ in their last digits.
    varies = F.max("adr").over(alike) > F.min("adr").over(alike) * (1 + 1e-12)
    centred = days.select("hotel_id", apart("adr").alias("x"), apart("rooms").alias("y"), varies.alias("varies"),
                          (1 / F.count(F.lit(1)).over(alike)).alias("share_of_group"))
    hotel = Window.partitionBy("hotel_id")
    fitted = centred.withColumn("slope", F.when(F.max("varies").over(hotel), F.try_divide(
        F.sum(F.col("x") * F.col("y")).over(hotel), F.sum(F.col("x") * F.col("x")).over(hotel))))
    freedom = F.count(F.lit(1)) - F.round(F.sum("share_of_group")) - 1
    residual = F.col("y") - F.col("slope") * F.col("x")
    return fitted.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("days"), F.first("slope").alias("elasticity"),
        F.when(freedom > 0, F.sqrt(F.try_divide(
            F.sum(residual * residual), freedom * F.sum(F.col("x") * F.col("x"))))).alias("std_error"))
