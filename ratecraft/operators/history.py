"""Price-history operators: horizon, latest records, next version and record shaping.

The history holds one row per pricing run, hotel, room type and stay date. The
latest-record selection is one window keyed by (hotel, stay date, room type),
whose partitions hold at most one row per stored run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.config import CALCULATED, PricingConfig
from ratecraft.sources.schemas import HISTORY_RECORD

HISTORY_KEY = ("hotel_id", "date_day", "room_type_id")


def in_horizon(history: DataFrame, cfg: PricingConfig) -> DataFrame:
    """History rows whose stay date lies from the as-of date to year end."""
    return history.filter(F.col("date_day").between(F.lit(cfg.as_of), F.lit(cfg.year_end)))


def _valid() -> Column:
    return F.col("version").isNotNull() & F.col("price_index").isNotNull()


def stored_indexes(history: DataFrame) -> DataFrame:
    """Rows of all stay dates that carry a version and a price index."""
    return history.filter(_valid())


def history_horizon(history: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Rows of the horizon that carry a version and a price index."""
    return in_horizon(history, cfg).filter(_valid())


def latest_price_index(history: DataFrame, cfg: PricingConfig) -> DataFrame:
    """Rows at the latest valid capture time of each (hotel, stay date, room type) in the horizon.

    The time comes from valid rows only, but every row tied at that time returns,
    valid or not. Keys without a valid row give nothing.
    """
    rows = in_horizon(history, cfg)
    newest_first = Window.partitionBy(*HISTORY_KEY).orderBy(F.col("created_date").desc())
    # Spark limits the rank inside the map tasks, so earlier runs are dropped before the shuffle.
    latest = (rows.filter(_valid() & F.col("created_date").isNotNull()).withColumn("_rank", F.rank().over(newest_first))
              .filter(F.col("_rank") == 1).drop("_rank"))
    key = [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in HISTORY_KEY]
    tied = rows.filter(~_valid()).alias("r").join(
        latest.select(*HISTORY_KEY, "created_date").alias("l"),
        [F.col("r.created_date") == F.col("l.created_date"), *key], "left_semi")
    return latest.unionByName(tied)


def fold_latest(rows: DataFrame) -> DataFrame:
    """Reduce history rows to what later runs can still need, with the flag ``current``.

    Current rows are those at the latest valid capture time of their key, valid or not: the result of
    ``latest_price_index`` over all stay dates. Invalid rows newer than that are kept beside them, as a
    valid row of the same time may still arrive and would make them current. Valid rows are limited to
    the newest of each key inside the map tasks, so the first call over a long history shuffles little.
    """
    newest_first = Window.partitionBy(*HISTORY_KEY).orderBy(F.col("created_date").desc())
    valid = rows.filter(_valid()).withColumn("_rank", F.rank().over(newest_first)).filter("_rank = 1").drop("_rank")
    rows = valid.unionByName(rows.filter(~_valid()))
    key = Window.partitionBy(*HISTORY_KEY)
    valid_at, newest = F.max(F.when(_valid(), F.col("created_date"))).over(key), F.max("created_date").over(key)
    return (rows.withColumns({"_valid_at": valid_at, "_newest": newest})
            .filter(F.col("created_date").isin(F.col("_valid_at"), F.col("_newest")))
            .withColumn("current", F.col("created_date").eqNullSafe(F.col("_valid_at")))
            .drop("_valid_at", "_newest"))


def next_version(history: DataFrame) -> DataFrame:
    """One row: the greatest stored version over all hotels plus one, or 1 for an empty history."""
    return history.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).cast("long").alias("version"))


def default_run_time(cfg: PricingConfig, run_time: dt.datetime | None = None) -> dt.datetime:
    """The run time stamped on records: the given one, else 03:00 on the as-of date (the nightly slot)."""
    return run_time or dt.datetime.combine(cfg.as_of, dt.time(3, 0))


def _ntz(ts: dt.datetime) -> Column:
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def price_records(priced: DataFrame, scope: DataFrame, version: DataFrame | int, run_time: dt.datetime) -> DataFrame:
    """Shape priced rows into the typed price-history record columns.

    Only hotels with a pricing room type produce records; the stored price is
    left NULL (it is recomputed from the index when published). ``version`` is a
    number or a one-row DataFrame from ``next_version``, used as a scalar subquery.
    """
    v = F.lit(version).cast("long") if isinstance(version, int) else version.select("version").scalar()
    rooms = scope.filter(F.col("room_type_id").isNotNull()).select("hotel_id", "room_type_id")
    joined = priced.join(rooms, "hotel_id", "inner")
    null = {f.name: F.lit(None).cast(f.dataType) for f in HISTORY_RECORD.fields}
    values = {
        **null,
        "created_date": _ntz(run_time),
        "adr": F.col("cf_adr_by_room"),
        "current_occupancy": F.col("cf_occ"),
        "date_day": F.col("considered_date"),
        "status": F.lit(CALCULATED),
        "previous_week_occupancy": F.col("cf_occ_previous_week"),
        "version": v,
        "hotel_id": F.col("hotel_id"),
        "room_type_id": F.col("room_type_id"),
        "price_index": F.col("price_index"),
    }
    return joined.select(*[values[f.name].cast(f.dataType).alias(f.name) for f in HISTORY_RECORD.fields])
