"""Hand-computed cases for the revenue-manager reports."""

import datetime as dt

import pytest

from ratecraft.config import PricingConfig
from ratecraft.plans import reports as rp
from ratecraft.sources import schemas as S

D, TS = dt.date, dt.datetime
CFG = PricingConfig()


def record(rid, created, index, version=1, day=D(2024, 8, 1), hotel=1, room=10):
    values = {f.name: None for f in S.HISTORY.fields}
    values.update(id=rid, created_date=created, price_index=index, version=version, date_day=day,
                  hotel_id=hotel, room_type_id=room, adr=100.0, current_occupancy=0.5, status="CALCULATED")
    return tuple(values[f.name] for f in S.HISTORY.fields)


def test_price_changes_counts_tied_writes_as_one_run(spark):
    rows = [record(1, TS(2024, 6, 1, 3), 0.8), record(2, TS(2024, 6, 2, 3), 0.9),
            record(3, TS(2024, 6, 2, 3), 0.95), record(4, TS(2024, 6, 3, 3), None),
            record(5, TS(2024, 6, 1, 3), 1.1, day=D(2024, 8, 2))]
    out = {r.date_day: r for r in rp.price_changes(spark.createDataFrame(rows, S.HISTORY), CFG).collect()}
    first = out[D(2024, 8, 1)]
    assert (first.latest_created, first.latest_index, first.previous_created, first.previous_index) == \
        (TS(2024, 6, 2, 3), 0.95, TS(2024, 6, 1, 3), 0.8)
    assert first.index_change == pytest.approx(0.15)
    single = out[D(2024, 8, 2)]
    assert single.previous_index is None and single.index_change is None


def test_booking_lead_times(spark):
    rows = [(1, 1, D(2024, 3, 10), D(2024, 3, 12), "CONFIRMED", 1, TS(2024, 3, 1, 23, 59)),
            (2, 1, D(2024, 3, 20), D(2024, 3, 21), "CONFIRMED", 1, TS(2024, 3, 21, 8)),
            (3, 1, D(2024, 3, 5), D(2024, 3, 6), "CONFIRMED", 1, None),
            (4, 1, D(2024, 3, 30), D(2024, 3, 31), None, 1, TS(2024, 1, 30))]
    out = rp.booking_lead_times(spark.createDataFrame(rows, S.BOOKING)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.arrival_month, r.bookings) == (D(2024, 3, 1), 3)
    assert r.avg_lead_days == pytest.approx((9 - 1 + 60) / 3)
    assert r.median_lead_days == 9.0


def test_occupancy_pickup_ranks_within_each_hotel(spark):
    pace = spark.createDataFrame([(1, D(2024, 7, 2), 0.5, 0.2), (1, D(2024, 7, 3), 0.6, 0.1),
                                  (1, D(2024, 7, 4), 0.6, None), (2, D(2024, 7, 2), 0.3, 0.3)],
                                 "hotel_id long, date_day date, occupancy_rates double, "
                                 "occupancy_rates_past double")
    out = {(r.hotel_id, r.date_day): (r.pickup, r.pickup_rank) for r in rp.occupancy_pickup(pace).collect()}
    assert out[(1, D(2024, 7, 3))] == (pytest.approx(0.5), 1)
    assert out[(1, D(2024, 7, 2))] == (pytest.approx(0.3), 2)
    assert out[(1, D(2024, 7, 4))] == (None, None)
    assert out[(2, D(2024, 7, 2))] == (0.0, 1)


def test_rate_card_gaps(spark):
    scope = spark.createDataFrame([(1, 1001, 10), (2, 1002, None)], "hotel_id long, company_id long, "
                                                                    "room_type_id long")
    days = [D(2024, 7, 1) + dt.timedelta(days=i) for i in range(184)]
    card = [(i, 10, d, 100.0, 80.0, 200.0, None) for i, d in enumerate(days) if d != D(2024, 9, 1)]
    gaps = rp.rate_card_gaps(scope, spark.createDataFrame(card, S.BASE_PRICE), CFG).collect()
    assert [(r.hotel_id, r.room_type_id, r.date_day) for r in gaps] == [(1, 10, D(2024, 9, 1))]
