"""The pricing pipeline: feature table, demand index and bounded dynamic price.

Step order matters; moving a filter changes prices:

1. daily demand (both years) with calendar parts, the week-old occupancy and a
   zero fill of every other missing value;
2. prior-year values, looked up over both years;
3. restriction to the pricing year, then room growth and demand tiers;
4. per-hotel min-max scaling over the whole pricing year (past dates included);
5. index and price, and only then the restriction to future stay dates.

Shuffle plan: the daily rows arrive hash-partitioned by (hotel_id, stay date)
from their last join, which the week-old occupancy join reuses; one shuffle by
``hotel_id`` then feeds every per-hotel window, the tier fit and the scaling.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.config import SCALED_FEATURES, PricingConfig
from ratecraft.functions.calendar import with_calendar_parts
from ratecraft.functions.cleaning import fill_missing, zero_infinities
from ratecraft.functions.pricing import bounded_price, damped_index, demand_index, uplift
from ratecraft.operators.features import daily_growth, filter_future, filter_year, minmax_scale, prior_year_lookup
from ratecraft.operators.rates import pricing_scope
from ratecraft.operators.states import in_force, state_intervals
from ratecraft.operators.tiers import assign_tiers, hotel_tier_model
from ratecraft.plans.demand import (DAILY_DEMAND_COLUMNS, attach_previous_week, daily_demand_base, occupancy_pace,
                                    with_lead_time)
from ratecraft.session import ensure_checkpoint_dir
from ratecraft.sources.tables import Tables

FEATURE_COLUMNS = DAILY_DEMAND_COLUMNS + (
    "month", "year", "day", "day_of_week", "week_number", "no_rooms_previous_year", "cf_occ_previous_year",
    "adr_previous_year", "cf_occ_previous_week", "daily_cagr", "new_cluster")

PRICED_COLUMNS = FEATURE_COLUMNS + ("price_index", "dynamic_price")


def demand_base(tables: Tables, cfg: PricingConfig, latest_snapshots: DataFrame | None = None) -> DataFrame:
    """The year-level daily demand (no lead time), checkpointed to the shared checkpoint folder.

    ``latest_snapshots`` may be a table that already holds only the latest
    captures (such as the one the snapshot stream maintains); the reduction then
    has almost nothing left to do, and the result is the same.

    The daily table feeds two branches of the pricing plan, the features and the
    tier fit, and Spark does not share a sub-plan between branches; without a
    checkpoint the snapshot reduction, the costliest step, would run twice. The
    checkpoint holds only the reduced rows: one per hotel and stay date.
    """
    ensure_checkpoint_dir(tables.spark)
    snapshots = latest_snapshots if latest_snapshots is not None else tables.snapshots
    base = daily_demand_base(snapshots, tables.hotel, tables.room_types, tables.rates, tables.events, cfg)
    return base.checkpoint(eager=True)


def demand_inputs(tables: Tables, cfg: PricingConfig, base: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Daily demand and occupancy pace of a portfolio; ``base`` reuses a year's ``demand_base``."""
    daily = with_lead_time(base if base is not None else demand_base(tables, cfg), cfg)
    pace = occupancy_pace(tables.snapshots, tables.hotel, tables.room_types, tables.rates, cfg)
    return daily, pace


def clean_daily(daily: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Calendar parts, zero fill (except ``keep``) and absolute lead time."""
    parts = with_calendar_parts(daily)
    filled = fill_missing(parts, exclude=keep)
    return filled.withColumn("days_prior", F.abs(F.col("days_prior")))


def pricing_features(daily: DataFrame, pace: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Feature table of the pricing year per hotel and stay date.

    Infinite measures count as zero in the features and in the tier fit alike.
    """
    daily = zero_infinities(daily)
    with_week = attach_previous_week(daily, zero_infinities(pace))
    cleaned = clean_daily(with_week, keep=("cf_occ_previous_week",))
    looked_up = prior_year_lookup(cleaned)
    year_rows = filter_year(looked_up, cfg.year)
    grown = daily_growth(year_rows)
    # The tier fit needs only each row's RevPAR, which the joins and windows above do not
    # change; fitting on the zero-filled daily rows keeps that branch of the plan short.
    points = filter_year(fill_missing(daily), cfg.year).select("hotel_id", "revpar")
    tiered = assign_tiers(grown, hotel_tier_model(points, cfg), cfg)
    return tiered.select(*FEATURE_COLUMNS)


def with_price(features: DataFrame, by: tuple[str, ...] = ("hotel_id",)) -> DataFrame:
    """Add ``price_index`` and ``dynamic_price`` from features scaled per ``by`` group, usually a hotel."""
    scaled = minmax_scale(features, SCALED_FEATURES, by)
    s = {name: F.col(f"s_{name}") for name in SCALED_FEATURES}
    index = demand_index(s, {"new_cluster": F.col("new_cluster"), "daily_cagr": F.col("daily_cagr")})
    return (scaled.withColumn("price_index", index)
            .withColumn("dynamic_price", bounded_price(F.col("price_index")))
            .drop(*[f"s_{name}" for name in SCALED_FEATURES]))


def price_index(features: DataFrame) -> DataFrame:
    """Index and price of every pricing-year row, past dates included."""
    return with_price(features).select("hotel_id", "considered_date", "price_index", "dynamic_price")


def dynamic_prices(features: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Demand index and bounded room price per hotel and future stay date (the flagship)."""
    return filter_future(with_price(features), cfg).select(*PRICED_COLUMNS)


def dynamic_prices_from_tables(tables: Tables, cfg: PricingConfig, base: DataFrame | None = None) -> DataFrame:
    """The flagship from input tables; ``base`` reuses a checkpointed year-level daily demand."""
    daily, pace = demand_inputs(tables, cfg, base)
    return dynamic_prices(pricing_features(daily, pace, cfg), cfg)


def damp_index(priced: DataFrame, cfg: PricingConfig) -> DataFrame:
    """The index and its damped value for each priced row."""
    return priced.select("hotel_id", "considered_date", "price_index",
                         damped_index(F.col("price_index"), cfg.damp).alias("damped_index"))


def damped_prices(priced: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Priced rows with the index damped toward the band's target and the price recomputed."""
    damped = damped_index(F.col("price_index"), cfg.damp)
    return (priced.withColumn("price_index", damped)
            .withColumn("dynamic_price", bounded_price(F.col("price_index")))
            .select(*PRICED_COLUMNS))


def price_uplift(priced: DataFrame) -> DataFrame:
    """Relative difference between each price and its base rate."""
    return priced.select("hotel_id", "considered_date", "base_price", "dynamic_price",
                         uplift(F.col("dynamic_price"), F.col("base_price")).alias("base_vs_dynamic"))


def backfill_dates(start: dt.date = dt.date(2024, 5, 6), end: dt.date = dt.date(2024, 7, 1),
                   step_days: int = 7) -> list[dt.date]:
    """As-of dates from ``start`` to ``end`` every ``step_days`` (weekly Mondays by default)."""
    out, d = [], start
    while d <= end:
        out.append(d)
        d += dt.timedelta(days=step_days)
    return out


def week_old_occupancy(tables: Tables, cfg: PricingConfig, dates: Column) -> DataFrame:
    """Occupancy known ``lag_days`` before each as-of date, per hotel, stay date and as-of date (``as_of``).

    ``dates`` is an array of as-of dates. The booking states say on which days each one was in force, so
    a state is given to the as-of dates it answers and the snapshots are read once for all of them.
    """
    answers = lambda a: (F.col("considered_date") >= a) & in_force(F.date_sub(a, cfg.lag_days))
    known = state_intervals(tables.snapshots.filter(F.col("considered_date") >= F.array_min(dates))).select(
        "company_id", "considered_date", F.explode(F.filter(dates, answers)).alias("as_of"),
        (F.col("cf_occ") / 100).alias("cf_occ_previous_week"))
    scope = pricing_scope(tables.hotel, tables.room_types)
    spine = (tables.rates.select("room_type_id", F.col("base_date").alias("considered_date")).distinct()
             .join(scope, "room_type_id").select("hotel_id", "company_id", "considered_date"))
    return zero_infinities(spine.join(known, ["company_id", "considered_date"]).drop("company_id"))


def price_backfill(tables: Tables, cfg: PricingConfig, as_of_dates: Iterable[dt.date]) -> DataFrame:
    """Replay the flagship pricing for several as-of dates, one priced set per date (``as_of``).

    Only the lead time and the week-old occupancy depend on the date within a year. All other features
    are computed once per pricing year, and the as-of date is then a column that they are repeated for:
    neither the scans nor the tier fits grow with the number of dates.
    """
    years: dict[int, list[dt.date]] = {}
    for as_of in sorted(set(as_of_dates)):
        years.setdefault(as_of.year, []).append(as_of)
    parts = []
    for days in years.values():
        c, dates = cfg.at(days[0]), F.array(*[F.lit(day) for day in days])
        no_pace = tables.spark.createDataFrame([], "hotel_id long, date_day date, occupancy_rates_past double")
        features = pricing_features(with_lead_time(demand_base(tables, c), c), no_pace, c)
        dated = (features.drop("cf_occ_previous_week").withColumn("as_of", F.explode(dates))
                 .withColumn("days_prior", F.abs(F.datediff("considered_date", "as_of")))
                 .join(week_old_occupancy(tables, c, dates), ["hotel_id", "considered_date", "as_of"], "left"))
        priced = with_price(dated, ("hotel_id", "as_of"))
        parts.append(priced.filter("considered_date >= as_of").select(*PRICED_COLUMNS, "as_of"))
    return reduce(DataFrame.unionByName, parts)
