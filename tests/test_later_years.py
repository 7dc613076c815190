"""Runs in any year, infinite measures and incomplete tables, by hand-computed cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ratecraft.config import PricingConfig
from ratecraft.functions.pricing import bounded_price
from ratecraft.operators.bookings import stay_nights
from ratecraft.operators.history import latest_price_index
from ratecraft.operators.holidays import holiday_calendar, holiday_peak
from ratecraft.session import new_run_dir
from ratecraft.sources.schemas import HISTORY, TABLES
from ratecraft.sources.tables import Tables

CFG = PricingConfig(as_of=dt.date(2025, 7, 1))
DAY = dt.date(2025, 8, 10)


def test_events_and_stays_of_a_later_year_count(spark):
    events = spark.createDataFrame([(1, DAY, DAY + dt.timedelta(1), 2, True)],
                                   "hotel_id long, start_date date, end_date date, power int, is_imported boolean")
    coefficients = spark.createDataFrame([(2, 1.2)], "power int, coefficient double")
    days = {(r.hotel_id, r.day, r.coefficient) for r in holiday_calendar(events, coefficients, CFG).collect()}
    assert days == {(1, DAY, 1.2), (1, DAY + dt.timedelta(1), 1.2)}
    assert [tuple(r) for r in holiday_peak(events, CFG).collect()] == [(1, DAY + dt.timedelta(1), 2)]
    stays = spark.createDataFrame([(1, DAY, DAY + dt.timedelta(2)), (2, dt.date(2023, 5, 1), dt.date(2023, 5, 3))],
                                  "hotel_id long, arrival_date date, departure_date date")
    assert {(r.hotel_id, r.stay_date) for r in stay_nights(stays, CFG).collect()} == {(1, DAY), (1, DAY + dt.timedelta(1))}


def test_an_index_that_is_no_number_gives_no_price(spark):
    rows = spark.createDataFrame([(math.nan,), (None,), (1.0,)], "price_index double").selectExpr(
        "*", "100D base_price", "80D min_price", "120D max_price")
    prices = [r.p for r in rows.select(bounded_price(F.col("price_index")).alias("p")).collect()]
    assert prices == [None, None, 108.0]  # 0.4 * 100 + 0.5 * 120 + 0.1 * 80


def test_a_missing_column_fails_by_name(spark):
    root = new_run_dir(spark, "tables")
    schema = TABLES["hotel_booking_room_analysis"]
    spark.createDataFrame([], schema).drop("hotel_booking_room_type_id").write.parquet(
        f"{root}/hotel_booking_room_analysis.parquet")
    with pytest.raises(ValueError, match="hotel_booking_room_type_id"):
        Tables(spark, root).snapshots


def test_latest_index_keeps_rows_tied_with_the_latest_valid_one(spark):
    early, late, later = (dt.datetime(2024, 6, d, 3) for d in (1, 2, 3))
    given = [(early, 1, 0.8), (late, 2, 0.9), (late, None, 0.7), (later, None, 0.5)]
    rows = [{"hotel_id": 1, "room_type_id": 5, "date_day": dt.date(2024, 8, 1), "created_date": t, "version": v,
             "price_index": i} for t, v, i in given]
    history = spark.createDataFrame([tuple(r.get(f.name) for f in HISTORY.fields) for r in rows],
                                    "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in HISTORY.fields) + ">")
    found = {(r.version, r.price_index) for r in latest_price_index(history, PricingConfig()).collect()}
    assert found == {(2, 0.9), (None, 0.7)}
