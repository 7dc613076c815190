"""Jobs: one function per query, each taking a session and a folder of tables.

Every job reads ``<tables_dir>/<table>.parquet`` lazily and returns a DataFrame
(nothing is collected). ``as_of`` is the run's "today"; it defaults to the
as-of date of the sample portfolio, and production runs pass their run date.
Jobs that write take an output folder; without one they write into a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ratecraft.config import SCALED_FEATURES, PricingConfig, resolve
from ratecraft.functions.calendar import with_calendar_parts
from ratecraft.functions.cleaning import fill_missing, zero_infinities as _zero_infinities
from ratecraft.operators import bookings as bk
from ratecraft.operators import features as ft
from ratecraft.operators import history as hs
from ratecraft.operators import holidays as hol
from ratecraft.operators import rates as rt
from ratecraft.operators import serving as sv
from ratecraft.operators import snapshots as sn
from ratecraft.operators import states as st
from ratecraft.operators import tiers as tr
from ratecraft.plans import cancellations as cn
from ratecraft.plans import demand as dm
from ratecraft.plans import pickup as pk
from ratecraft.plans import pricing as pr
from ratecraft.plans import published as pb
from ratecraft.plans import reconciliation as rc
from ratecraft.plans import review as rv
from ratecraft.sources.tables import Tables

AsOf = dt.date | str | None


def _ctx(spark: SparkSession, tables_dir: str, as_of: AsOf = None,
         config: PricingConfig | None = None) -> tuple[Tables, PricingConfig]:
    return Tables(spark, tables_dir), resolve(config, as_of)


# --- sources and snapshots -------------------------------------------------------------------

def source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking snapshots read with their declared schema, NaN as NULL."""
    return Tables(spark, tables_dir).snapshots


def zero_infinities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots with +/-infinity in floating columns replaced by 0."""
    return _zero_infinities(Tables(spark, tables_dir).snapshots)


def snapshot_scope(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Hotel-total snapshots of last and this year."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return sn.snapshot_scope(t.snapshots, cfg)


def hotel_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company snapshots given to each hotel of the company."""
    t = Tables(spark, tables_dir)
    return sn.hotel_snapshots(t.snapshots, t.hotel)


def latest_snapshot(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Hotel-total rows at the latest capture per company and stay date, last and this year."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return sn.latest_snapshot(sn.snapshot_scope(t.snapshots, cfg))


def snapshot_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy fraction and rounded RevPAR of every snapshot row."""
    return sn.snapshot_kpis(Tables(spark, tables_dir).snapshots)


def lead_time(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Signed and absolute days to each stay date, per company."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return sn.lead_time(t.snapshots, cfg)


def snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Latest hotel-total capture known today and a week earlier, per future stay date."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return sn.snapshot_as_of(t.snapshots, cfg)


def snapshot_occupancy(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Current and week-old occupancy per company and future stay date."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return sn.snapshot_occupancy(t.snapshots, cfg)


# --- rates, scope and events -----------------------------------------------------------------

def master_room_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated rates of each hotel's master rooms."""
    t = Tables(spark, tables_dir)
    return rt.master_room_rates(t.rates, t.room_types)


def rate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel dates whose master-room rates disagree."""
    t = Tables(spark, tables_dir)
    return rt.rate_conflicts(rt.master_room_rates(t.rates, t.room_types))


def pricing_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hotel with its company and pricing room type."""
    t = Tables(spark, tables_dir)
    return rt.pricing_scope(t.hotel, t.room_types)


def holiday_peak(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Last imported-event day and highest power of the year, per hotel."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return hol.holiday_peak(t.events, cfg)


def holiday_calendar(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Remaining event days of the year with power and coefficient, per hotel."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return hol.holiday_calendar(t.events, t.coefficients, cfg)


def event_overlaps(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Hotel days where imported events of different power overlap."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return hol.event_overlaps(t.events, cfg)


# --- daily demand and features ---------------------------------------------------------------

def daily_demand(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Latest KPIs per hotel and stay date of last and this year, with rates and peak power."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return dm.daily_demand(t.snapshots, t.hotel, t.room_types, t.rates, t.events, cfg)


def occupancy_pace(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Current and week-old occupancy per hotel and future rate-card date."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return dm.occupancy_pace(t.snapshots, t.hotel, t.room_types, t.rates, cfg)


def attach_previous_week(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily demand with the week-old occupancy of each stay date."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    daily, pace = pr.demand_inputs(t, cfg)
    return dm.attach_previous_week(daily, pace)


def calendar_features(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Calendar parts of each hotel stay date."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    daily = dm.daily_demand(t.snapshots, t.hotel, t.room_types, t.rates, t.events, cfg)
    keys = daily.select("hotel_id", "considered_date").distinct()
    return with_calendar_parts(keys)


def fill_missing_demand(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily demand with every missing value replaced by zero."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return fill_missing(dm.daily_demand(t.snapshots, t.hotel, t.room_types, t.rates, t.events, cfg))


def filter_year(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily demand of the pricing year only."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return ft.filter_year(dm.daily_demand(t.snapshots, t.hotel, t.room_types, t.rates, t.events, cfg), cfg.year)


def filter_future(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily demand from the as-of date on."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return ft.filter_future(dm.daily_demand(t.snapshots, t.hotel, t.room_types, t.rates, t.events, cfg), cfg)


def prior_year_lookup(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rooms, occupancy and ADR of the same ISO week and weekday a year earlier."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    daily = dm.daily_demand(t.snapshots, t.hotel, t.room_types, t.rates, t.events, cfg)
    looked = ft.prior_year_lookup(pr.clean_daily(daily))
    return (looked.select("hotel_id", "considered_date", "no_rooms_previous_year", "cf_occ_previous_year",
                          "adr_previous_year")
            .dropDuplicates(["hotel_id", "considered_date"]))


def daily_growth(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Day-over-day change in rooms sold per hotel over the pricing year."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    daily = dm.daily_demand(t.snapshots, t.hotel, t.room_types, t.rates, t.events, cfg)
    rows = ft.filter_year(fill_missing(daily), cfg.year)
    return ft.daily_growth(rows).select("hotel_id", "considered_date", "no_rooms", "daily_cagr")


def pricing_features(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Feature table of the pricing year."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    daily, pace = pr.demand_inputs(t, cfg)
    return pr.pricing_features(daily, pace, cfg)


def minmax_scale(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per-hotel min-max scaled demand features of the pricing year."""
    feats = pricing_features(spark, tables_dir, as_of)
    scaled = ft.minmax_scale(feats, SCALED_FEATURES)
    return scaled.select("hotel_id", "considered_date", *[f"s_{c}" for c in SCALED_FEATURES])


def minmax_unscale(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Original units of the scaled demand features, from the least value and range of each hotel."""
    from ratecraft.session import materialise
    feats = materialise(pricing_features(spark, tables_dir, as_of).select(
        "hotel_id", "considered_date", *SCALED_FEATURES), "features")
    scaled = ft.minmax_scale(feats, SCALED_FEATURES).select(
        "hotel_id", "considered_date", *[f"s_{c}" for c in SCALED_FEATURES])
    back = ft.minmax_unscale(scaled, ft.scaling_stats(feats, SCALED_FEATURES), SCALED_FEATURES)
    return back.select("hotel_id", "considered_date", *SCALED_FEATURES)


def demand_tiers(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Up to three RevPAR tiers per hotel over the pricing year."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    daily = dm.daily_demand(t.snapshots, t.hotel, t.room_types, t.rates, t.events, cfg)
    rows = ft.filter_year(fill_missing(daily), cfg.year).select("hotel_id", "considered_date", "revpar")
    return tr.demand_tiers(rows, cfg)


def tier_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Size and RevPAR range of each hotel's demand tiers."""
    return tr.tier_summary(demand_tiers(spark, tables_dir, as_of))


def demand_tiers_pooled(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Portfolio-wide multi-feature demand tiers."""
    feats = pricing_features(spark, tables_dir, as_of)
    scaled = ft.minmax_scale(feats, SCALED_FEATURES)
    tiered = tr.demand_tiers_pooled(scaled)
    return tiered.select("hotel_id", "considered_date", *tr.POOLED_FEATURES, "pooled_tier")


# --- prices -----------------------------------------------------------------------------------

def dynamic_prices(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Demand index and bounded price per hotel and future stay date (the flagship)."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return pr.dynamic_prices_from_tables(t, cfg)


def price_index(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Index and price of every pricing-year stay date, past dates included."""
    return pr.price_index(pricing_features(spark, tables_dir, as_of))


def damp_index(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Flagship index with its damped value."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return pr.damp_index(pr.dynamic_prices_from_tables(t, cfg), cfg)


def damped_prices(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Flagship prices recomputed from the damped index."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return pr.damped_prices(pr.dynamic_prices_from_tables(t, cfg), cfg)


def price_uplift(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Relative difference between each flagship price and its base rate."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return pr.price_uplift(pr.dynamic_prices_from_tables(t, cfg))


def price_backfill(spark: SparkSession, tables_dir: str, as_of_dates: list[dt.date] | None = None) -> DataFrame:
    """Flagship prices replayed for a list of past as-of dates (weekly by default)."""
    t, cfg = _ctx(spark, tables_dir)
    return pr.price_backfill(t, cfg, as_of_dates or pr.backfill_dates())


# --- price history and published prices -------------------------------------------------------

def history_horizon(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Stored price records from today to year end with a version and an index."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return hs.history_horizon(t.history, cfg)


def latest_price_index(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Most recent stored price records per hotel, room type and stay date."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return hs.latest_price_index(t.history, cfg)


def latest_index_table(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Latest valid stored index per hotel, room type and stay date, kept in ``store_dir`` from run to run.

    Call it after each stored run: the runs since the last call are folded in, older ones are not read.
    """
    from ratecraft.sinks.history_store import HistoryStore
    from ratecraft.sinks.index_store import LatestIndexStore
    root = _out(spark, store_dir, "latest-index")
    store = LatestIndexStore(spark, f"{root}/latest-index")
    store.take_up(HistoryStore(spark, root, base=Tables(spark, tables_dir).history))
    return store.read()


def history_with_rates(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Latest stored records with their rate card and event calendar."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return pb.history_with_rates(t.history, t.room_types, t.rates, t.events, t.coefficients, cfg)


def published_prices(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Event-adjusted price recomputed from the latest stored index."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return pb.published_prices(t.history, t.room_types, t.rates, t.events, t.coefficients, cfg)


def next_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of the next price-history version."""
    return hs.next_version(Tables(spark, tables_dir).history)


def published_overlay(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Fresh rows with price and index from the previous run's published prices, by date."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    priced = pr.dynamic_prices_from_tables(t, cfg)
    published = pb.published_prices(t.history, t.room_types, t.rates, t.events, t.coefficients, cfg)
    return sv.published_overlay(priced, published)


def published_overlay_by_position(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Fresh rows with published prices copied by row position within each hotel."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    priced = pr.dynamic_prices_from_tables(t, cfg)
    published = pb.published_prices(t.history, t.room_types, t.rates, t.events, t.coefficients, cfg)
    return sv.published_overlay_by_position(priced, published)


def price_records(spark: SparkSession, tables_dir: str, as_of: AsOf = None,
                  run_time: dt.datetime | None = None) -> DataFrame:
    """Priced rows shaped as price-history records of the next version (nothing written)."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    priced = pr.dynamic_prices_from_tables(t, cfg)
    scope = rt.pricing_scope(t.hotel, t.room_types)
    version = hs.next_version(t.history)
    return hs.price_records(priced, scope, version, hs.default_run_time(cfg, run_time))


# --- reservations -----------------------------------------------------------------------------

def _lines(t: Tables) -> DataFrame:
    return bk.booking_lines(t.bookings, t.guests, t.booking_prices, t.facilities, t.booking_room_types,
                            t.room_types)


def booking_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservations combined with their guest, price, offer and room-type records."""
    return _lines(Tables(spark, tables_dir))


def eligible_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reservation lines that count towards occupancy."""
    return bk.eligible_bookings(_lines(Tables(spark, tables_dir)))


def stay_nights(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """One row per eligible line and night stayed."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    nights = bk.stay_nights(bk.eligible_bookings(_lines(t)), cfg)
    return nights.select("booking_id", "guest_id", "price_id", "facility_id", "room_type_id", "hotel_id",
                         "stay_date")


def nightly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room rate per night of each reservation line."""
    return bk.nightly_rates(_lines(Tables(spark, tables_dir)))


def hotel_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sellable room capacity per hotel."""
    return bk.hotel_capacity(Tables(spark, tables_dir).room_types)


def booking_kpis(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily KPIs per hotel rebuilt from raw reservations."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return bk.booking_kpis(_lines(t), t.room_types, cfg)


def kpi_reconciliation(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Snapshot KPIs against reservation KPIs per hotel and stay date."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    daily = dm.daily_demand(t.snapshots, t.hotel, t.room_types, t.rates, t.events, cfg)
    kpis = bk.booking_kpis(_lines(t), t.room_types, cfg)
    return rc.kpi_reconciliation(daily, kpis, cfg)




# --- writes: history, serving table, exports, validation --------------------------------------

def _out(spark: SparkSession, path: str | None, label: str) -> str:
    from ratecraft.session import new_run_dir
    return path.rstrip("/") if path else new_run_dir(spark, label)


def history_append(spark: SparkSession, tables_dir: str, store_dir: str | None = None, as_of: AsOf = None,
                   run_time: dt.datetime | None = None) -> DataFrame:
    """Append this run's price records to the history under the next version; return the history."""
    from ratecraft.sinks.history_store import HistoryStore
    t, cfg = _ctx(spark, tables_dir, as_of)
    store = HistoryStore(spark, _out(spark, store_dir, "history"), base=t.history)
    version = store.next_version()
    priced = pr.dynamic_prices_from_tables(t, cfg)
    records = hs.price_records(priced, rt.pricing_scope(t.hotel, t.room_types), version,
                               hs.default_run_time(cfg, run_time))
    store.append(records, version)
    return store.read()


def serving_append(spark: SparkSession, tables_dir: str, serving_dir: str | None = None,
                   as_of: AsOf = None) -> DataFrame:
    """Append overlaid priced rows to a new (empty) serving table; return the table."""
    from ratecraft.sinks.serving_store import ServingStore
    store = ServingStore(spark, _out(spark, serving_dir, "serving"))
    store.append(published_overlay(spark, tables_dir, as_of))
    return store.read()


def report_export(spark: SparkSession, tables_dir: str, export_dir: str | None = None,
                  as_of: AsOf = None) -> DataFrame:
    """Export the priced rows as CSV with a header, one folder per hotel; return the export read back."""
    from ratecraft.sinks.export import export_report, read_report
    from ratecraft.sources.schemas import SERVING
    from pyspark.sql.types import StructType
    path = _out(spark, export_dir, "export")
    priced = dynamic_prices(spark, tables_dir, as_of)
    export_report(priced, path)
    types = {f.name: f for f in SERVING.fields}
    schema = StructType([types[c] for c in pr.PRICED_COLUMNS if c != "hotel_id"] + [types["hotel_id"]])
    return read_report(spark, path, schema).select(*pr.PRICED_COLUMNS)


def pricing_run(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None, as_of: AsOf = None,
                run_time: dt.datetime | None = None) -> DataFrame:
    """The nightly run; returns the history records it appended.

    ``warehouse_dir`` holds ``history/``, ``serving/`` and ``export/``; the given
    price-history table is read as the history's existing part.
    """
    from ratecraft.plans.run import pricing_run as run
    from ratecraft.sinks.history_store import HistoryStore
    from ratecraft.sinks.serving_store import ServingStore
    t, cfg = _ctx(spark, tables_dir, as_of)
    root = _out(spark, warehouse_dir, "warehouse")
    result = run(spark, t, HistoryStore(spark, f"{root}/history", base=t.history),
                 ServingStore(spark, f"{root}/serving"), f"{root}/export", cfg, run_time)
    return result.records


def input_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Missing required values per table and column; offending rows written to a quarantine folder."""
    from ratecraft.sources.validation import input_validation as validate
    return validate(Tables(spark, tables_dir), _out(spark, quarantine_dir, "quarantine"))


# --- streams -----------------------------------------------------------------------------------

def snapshot_stream_latest(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the snapshot files to completion and return the latest rows per company and stay date."""
    from ratecraft.streaming.snapshots import read_latest_snapshots, start_latest_snapshots
    t = Tables(spark, tables_dir)
    root = _out(spark, work_dir, "snapshot-stream")
    from ratecraft.sinks.fs import stream_source
    query = start_latest_snapshots(spark, stream_source(spark, t.path("hotel_booking_room_analysis")), f"{root}/table",
                                   f"{root}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return read_latest_snapshots(spark, f"{root}/table")


def booking_stream_kpis(spark: SparkSession, tables_dir: str, work_dir: str | None = None, as_of: AsOf = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the reservation files to completion and return the daily KPIs per hotel."""
    from ratecraft.streaming.bookings import read_booking_kpis, start_booking_kpis
    t, cfg = _ctx(spark, tables_dir, as_of)
    root = _out(spark, work_dir, "booking-stream")
    from ratecraft.sinks.fs import stream_source
    query = start_booking_kpis(spark, stream_source(spark, t.path("hotel_booking")), t, f"{root}/table",
                               f"{root}/checkpoint", cfg, max_files_per_trigger)
    query.awaitTermination()
    return read_booking_kpis(spark, f"{root}/table")


# --- reports -----------------------------------------------------------------------------------

def price_changes(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Latest against previous stored index per hotel, room type and stay date."""
    from ratecraft.plans.reports import price_changes as changes
    t, cfg = _ctx(spark, tables_dir, as_of)
    return changes(t.history, cfg)


def occupancy_pickup(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Occupancy gained over the last week per hotel and future stay date, ranked per hotel."""
    from ratecraft.plans.reports import occupancy_pickup as pickup
    return pickup(occupancy_pace(spark, tables_dir, as_of))


def booking_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead-time statistics of reservations per hotel and arrival month."""
    from ratecraft.plans.reports import booking_lead_times as lead_times
    return lead_times(Tables(spark, tables_dir).bookings)


def booking_state_intervals(spark: SparkSession, tables_dir: str, states_dir: str | None = None) -> DataFrame:
    """Every booking state with the days it was in force, written as a table."""
    from ratecraft.sinks.fs import materialize
    return materialize(st.state_intervals(Tables(spark, tables_dir).snapshots), _out(spark, states_dir, "states"))


def occupancy_forecast(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Final rooms sold per hotel and future stay date: today's books plus the usual pickup."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return pk.occupancy_forecast(booking_state_intervals(spark, tables_dir), t.hotel, cfg)


def on_the_books_last_year(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rooms and revenue on the books for the rest of the year, against a year ago, per hotel and month."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return pk.on_the_books_last_year(booking_state_intervals(spark, tables_dir), t.hotel, cfg)


def booking_pace_curve(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rooms on the books 90, 60, 30, 14 and 7 days before each stay."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return pk.booking_pace_curve(t.snapshots, t.hotel, cfg)


def price_index_backtest(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """How well each run's stored index ranked stay dates by their final occupancy."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return rv.price_index_backtest(t.history, t.hotel, t.snapshots, cfg)


def event_uplift(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Room rates and rooms sold on event days against normal days, per event power."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return rv.event_uplift(_lines(t), t.events, t.coefficients, cfg)


def booked_vs_recommended(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Room rates that guests paid against the prices recommended when they booked, per hotel and month."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return rv.booked_vs_recommended(_lines(t), t.bookings, t.history, t.rates, t.events, t.coefficients, cfg)


def rate_response(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """How rooms sold respond to the room rate, per hotel."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    return rv.rate_response(_lines(t), cfg)


def cancellation_risk(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Estimated probability of cancellation of every reservation."""
    t, cfg = _ctx(spark, tables_dir, as_of)
    known = cn.known_at_booking(t.bookings, t.guests, t.booking_prices, t.facilities, t.booking_room_types, t.room_types)
    return cn.cancellation_risk(known, cfg)


def unpriced_dates(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Future stay dates that lack an input of their price, with what is missing."""
    from ratecraft.plans.reports import unpriced_dates as unpriced
    t, cfg = _ctx(spark, tables_dir, as_of)
    pace = dm.occupancy_pace(t.snapshots, t.hotel, t.room_types, t.rates, cfg)
    return unpriced(t.snapshots, t.hotel, rt.master_room_rates(t.rates, t.room_types), pace, cfg)


def rate_card_gaps(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Future stay dates of the pricing year missing from the pricing room type's rate card."""
    from ratecraft.plans.reports import rate_card_gaps as gaps
    t, cfg = _ctx(spark, tables_dir, as_of)
    return gaps(rt.pricing_scope(t.hotel, t.room_types), t.rates, cfg)


__all__ = [name for name, obj in list(globals().items())
           if callable(obj) and not name.startswith("_") and getattr(obj, "__module__", "") == __name__]
