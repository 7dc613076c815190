"""Hand cases and laws of the reports on what guests paid, how rates move rooms, and cancellations."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from ratecraft import jobs
from ratecraft.config import PricingConfig
from ratecraft.plans.cancellations import cancellation_risk
from ratecraft.plans.review import booked_vs_recommended, rate_response
from ratecraft.sources import schemas as S

D, TS = dt.date, dt.datetime
CFG = PricingConfig()
LINES = ("booking_id long, hotel_id long, arrival_date date, departure_date date, status string, room_count int, "
         "night int, total_price double, special_offer string, room_type_id long, category string")


def line(booking, day, price, hotel=1, nights=1, status="CONFIRMED"):
    return (booking, hotel, day, day + dt.timedelta(nights), status, 1, nights, float(price), "None", 10, "master_room")


def record(created, index, day, version=1):
    values = dict.fromkeys(S.HISTORY.names) | dict(id=1, created_date=created, price_index=index, version=version,
                                                   date_day=day, hotel_id=1, room_type_id=10)
    return tuple(values[name] for name in S.HISTORY.names)


def frame(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def test_the_last_run_before_booking_recommends(spark):
    day = D(2024, 5, 10)
    lines = spark.createDataFrame([line(1, day, 120), line(2, day, 90), line(3, day, 70), line(4, day, 80)], LINES)
    bookings = frame(spark, S.BOOKING, *[dict(id=i, hotel_id=1, created_date=at) for i, at in (
        (1, TS(2024, 4, 2, 3)),  # made at the very time of a double write: its higher index counts
        (2, TS(2024, 4, 2, 2)), (3, TS(2024, 3, 1)), (4, None))])  # the last two saw no run
    history = spark.createDataFrame([
        record(TS(2024, 4, 1, 3), 0.9, day), record(TS(2024, 4, 2, 3), 1.0, day), record(TS(2024, 4, 2, 3), 1.1, day),
        record(TS(2024, 4, 2, 1), 5.0, day, version=None)], S.HISTORY)
    rates = frame(spark, S.BASE_PRICE, dict(id=1, room_type_id=10, base_date=day, base_price=100.0, min_price=100.0, max_price=100.0),
                  dict(id=2, room_type_id=10, base_date=day, base_price=100.0, min_price=50.0, max_price=210.0))
    events = frame(spark, S.EVENT)
    out = booked_vs_recommended(lines, bookings, history, rates, events, frame(spark, S.COEFFICIENT), CFG).collect()
    recommended = (165 + 135) / 2  # the second rate row blends to 150
    assert [(r.hotel_id, r.month, r.nights, r.paid_rate) for r in out] == [(1, D(2024, 5, 1), 2, 105.0)]
    assert out[0].recommended_price == recommended and out[0].gap == pytest.approx(105 / recommended - 1)


def test_rate_response_recovers_a_known_elasticity(spark):
    mondays = [D(2024, 4, 1) + dt.timedelta(7 * i) for i in range(4)]
    rows = []
    for hotel, prices in ((1, (100, 50, 100, 50)), (2, (80, 80, 80, 80))):
        for day, price in zip(mondays, prices):
            rows += [line(1, day, price, hotel)] * (2 if price == 100 else 4)
    lines = spark.createDataFrame(rows, LINES)
    found = {r.hotel_id: r for r in rate_response(lines, CFG).collect()}
    assert found[1].elasticity == pytest.approx(-1) and found[1].std_error == pytest.approx(0, abs=1e-9)
    assert (found[2].days, found[2].elasticity, found[2].std_error) == (4, None, None)
    dearer = rate_response(lines.withColumn("total_price", F.col("total_price") * 0.07), CFG).collect()
    assert {r.hotel_id: r.elasticity for r in dearer}[1] == pytest.approx(-1)


KNOWN = ("booking_id long, hotel_id long, arrival_date date, room_count int, status string, lead_days int, stay_nights int, "
         "rooms int, guest_nights int, price double, special_offer string, category string")


def reservation(booking, lead, status, day=D(2024, 3, 1), hotel=1):
    return (booking, hotel, day, 1, status, lead, 2, 1, 2, 100.0, "None", None)


def test_risk_follows_what_past_cancellations_had_in_common(spark):
    rows = [reservation(i, 100 if i % 2 else 3, "CANCELED" if i % 2 and i % 10 else "CONFIRMED") for i in range(200)]
    rows += [reservation(900, 100, "CONFIRMED", D(2024, 9, 1)), reservation(901, 3, None, D(2024, 9, 1), hotel=77),
             reservation(902, None, "canceled", D(2024, 9, 1))]
    out = {r.booking_id: r for r in cancellation_risk(spark.createDataFrame(rows, KNOWN), CFG).collect()}
    assert len(out) == 203 and all(0 <= r.cancel_risk <= 1 for r in out.values())
    assert out[900].cancel_risk > 0.9 and out[901].cancel_risk < 0.1
    assert out[900].cancel_risk == out[1].cancel_risk and not out[902].cancelled and not out[900].arrived


@pytest.mark.parametrize("status, day, risk", [("CANCELED", D(2024, 3, 1), 1.0), ("CONFIRMED", D(2024, 3, 1), 0.0),
                                               ("CANCELED", D(2024, 9, 1), None)])
def test_risk_without_two_outcomes(spark, status, day, risk):
    rows = [reservation(1, 5, status, day), reservation(2, 5, "CONFIRMED", D(2024, 9, 1))]
    assert [r.cancel_risk for r in cancellation_risk(spark.createDataFrame(rows, KNOWN), CFG).collect()] == [risk] * 2


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_risk_is_calibrated_on_past_reservations(spark, tables):
    folder = data_dir(tables)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    rows = jobs.cancellation_risk(spark, folder).collect()
    assert len(rows) == spark.read.parquet(os.path.join(folder, "hotel_booking.parquet")).count()
    past = [(r.cancel_risk, r.cancelled) for r in rows if r.arrived]
    share = sum(c for _, c in past) / len(past)
    loss = lambda p, c: -math.log(max(p if c else 1 - p, 1e-300))
    assert abs(sum(p for p, _ in past) / len(past) - share) < 0.02
    assert sum(loss(p, c) for p, c in past) <= sum(loss(share, c) for _, c in past) + 0.01 * len(past)
