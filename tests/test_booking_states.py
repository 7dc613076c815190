"""Booking states and what is built on them, on small invented captures that include late and repeated ones."""

import datetime as dt

import pytest

from helpers import data_dir
from ratecraft import jobs
from ratecraft.config import PricingConfig
from ratecraft.operators.states import state_intervals
from ratecraft.plans.pickup import booking_pace_curve, occupancy_forecast, on_the_books_last_year
from ratecraft.plans.pricing import price_backfill
from ratecraft.plans.review import event_uplift, price_index_backtest
from ratecraft.sources import schemas as S
from ratecraft.sources.tables import Tables

D, T = dt.date, dt.datetime
CFG = PricingConfig(as_of=D(2024, 7, 1))


def snap(stay, created, rooms, revenue=100.0, occ=50.0, room_type=None, company=1):
    return (company, stay, created, room_type, revenue, rooms, 100, occ, 80.0)


def snapshots(spark, rows):
    return spark.createDataFrame(rows + rows[:1], S.SNAPSHOT)


@pytest.fixture(scope="module")
def hotel(spark):
    return spark.createDataFrame([(10, 1, "a", None), (11, 1, "b", None), (20, 2, "c", None)], S.HOTEL)


def test_intervals_have_no_gaps(spark):
    stay = D(2024, 7, 9)
    rows = [snap(stay, T(2024, 6, 1, 8), 5), snap(stay, T(2024, 6, 1, 9), 3), snap(stay, T(2024, 6, 1, 9), 4),
            snap(stay, T(2024, 6, 10, 9), None), snap(stay, T(2024, 7, 20), 9), snap(stay, T(2024, 6, 5), 99, room_type=3),
            snap(stay, None, 77)]
    found = sorted((r.valid_from, r.valid_to, r.no_rooms) for r in state_intervals(snapshots(spark, rows)).collect())
    assert found == [(D(2024, 6, 1), D(2024, 6, 9), 4), (D(2024, 6, 10), D(2024, 7, 19), None), (D(2024, 7, 20), None, 9)]


def test_forecast_adds_the_usual_pickup(spark, hotel):
    # 2024-07-03 is a Wednesday two days ahead; the Wednesdays before it gained 10 and 20 rooms in their last two days.
    rows = [snap(D(2024, 7, 3), T(2024, 6, 30), 50), snap(D(2024, 7, 3), T(2024, 7, 2), 500),  # known too late
            snap(D(2024, 6, 26), T(2024, 6, 20), 40), snap(D(2024, 6, 26), T(2024, 6, 27), 50),
            snap(D(2024, 6, 19), T(2024, 6, 17), 30), snap(D(2024, 6, 19), T(2024, 6, 18), 45), snap(D(2024, 6, 19), T(2024, 6, 19), 50),
            snap(D(2024, 6, 12), T(2024, 6, 1), 5),  # never captured on the stay date or later
            snap(D(2024, 6, 5), T(2024, 6, 4), 5), snap(D(2024, 6, 5), T(2024, 6, 6), 90),  # unknown two days before
            snap(D(2024, 6, 25), T(2024, 6, 1), 0), snap(D(2024, 6, 25), T(2024, 6, 25), 90),  # another weekday
            snap(D(2024, 7, 5), T(2024, 6, 1), 7)]
    found = {(r.hotel_id, r.considered_date.day): tuple(r)[2:] for r in
             occupancy_forecast(state_intervals(snapshots(spark, rows)), hotel, CFG).collect()}
    assert found == {(h, day): row for h in (10, 11) for day, row in
                     ((3, (2, 50, 2, 15.0, 65.0)), (5, (4, 7, 0, None, None)))}


def test_pace_curve_moves_its_cut_with_the_stay(spark, hotel):
    stay = D(2024, 7, 20)
    rows = [snap(stay, T(2024, 5, 1), 10), snap(stay, T(2024, 6, 20, 9), 20), snap(stay, T(2024, 7, 9), 30)]
    found = booking_pace_curve(snapshots(spark, rows), hotel, CFG)
    assert sorted(map(tuple, found.collect())) == [(h, stay, None, 10, 20, None, None) for h in (10, 11)]
    plan = jobs.booking_pace_curve(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hotel_booking_room_analysis.parquet") == 1


def test_only_complete_pairs_count_against_last_year(spark, hotel):
    rows = [snap(D(2024, 7, 8), T(2024, 6, 1), 10, 1000.0), snap(D(2023, 7, 10), T(2023, 6, 1), 8, 700.0),
            snap(D(2023, 7, 10), T(2023, 7, 9), 99, 9900.0),  # later than this day a year ago
            snap(D(2024, 7, 9), T(2024, 6, 1), 10, None), snap(D(2023, 7, 11), T(2023, 6, 1), 8, 700.0),
            snap(D(2024, 7, 10), T(2024, 6, 1), 10, 5.0)]
    found = on_the_books_last_year(state_intervals(snapshots(spark, rows)), hotel, CFG).collect()
    assert sorted(map(tuple, found)) == [(h, D(2024, 7, 1), 1, 10, 1000.0, 8, 700.0) for h in (10, 11)]


def test_backtest_counts_double_writes_and_leaves_correlation_open(spark, hotel):
    def price(number, day, index, version=1, created=T(2024, 6, 1)):
        values = {"id": number, "created_date": created, "date_day": day, "version": version, "hotel_id": 10, "room_type_id": 5,
                  "price_index": index, "current_occupancy": 0.2}
        return tuple(values.get(f.name) for f in S.HISTORY.fields)
    days = [D(2024, 6, 3), D(2024, 6, 4), D(2024, 6, 5)]
    rows = [snap(d, T(2024, 6, 6), 1, occ=o) for d, o in zip(days, (40.0, 60.0, 80.0))]
    rows += [snap(days[0], T(2024, 6, 2), 1, occ=99.0), snap(days[0], T(2024, 7, 2), 1, occ=99.0)]  # before the stay, after today
    history = [price(i, d, x) for i, (d, x) in enumerate(zip(days, (1.0, 2.0, 3.0)))] + [
        price(3, days[2], 3.0), price(4, days[0], 1.0, 2), price(5, days[1], 1.0, 2), price(6, D(2024, 6, 20), 9.0),
        price(7, days[0], 9.0, 3, T(2024, 6, 9)), price(8, days[0], None)]
    found = {r.version: r for r in price_index_backtest(
        spark.createDataFrame(history, S.HISTORY), hotel, snapshots(spark, rows), CFG).collect()}
    assert set(found) == {1, 2} and found[1].stays == 4 and found[2].index_correlation is None
    assert found[1].index_correlation == pytest.approx(1) and found[1].occupancy_gain == pytest.approx(0.45)


def test_events_are_compared_with_normal_days_alike(spark):
    days = {D(2024, 6, 4): [100.0], D(2024, 6, 11): [200.0], D(2024, 6, 18): [300.0, 330.0], D(2024, 6, 6): [50.0]}
    lines = [(i, 10, day, day, None, 1, i, 1, i, rate, i, "None", 1, "standard")
             for i, (day, rate) in enumerate((d, r) for d, rates in days.items() for r in rates)]
    lines = spark.createDataFrame(lines, "booking_id long, hotel_id long, arrival_date date, departure_date date, status string, "
                                  "room_count int, guest_id long, night int, price_id long, total_price double, facility_id long, "
                                  "special_offer string, room_type_id long, category string")
    events = spark.createDataFrame([(1, 10, "fair", D(2024, 6, 17), D(2024, 6, 18), 2, True),
                                    (2, 10, "lone", D(2024, 6, 6), D(2024, 6, 6), 3, True),  # no normal day to compare with
                                    (3, 10, "own", D(2024, 6, 4), D(2024, 6, 4), 4, False)], S.EVENT)
    found = event_uplift(lines, events, spark.createDataFrame([(3, 1.2, "")], S.COEFFICIENT), CFG).collect()
    assert [tuple(r) for r in found] == [(2, None, 1, pytest.approx(315 / 150), 2.0)]


def test_backfill_does_not_scan_more_for_more_dates(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    scans = [price_backfill(tables, CFG, [D(2024, 5, 6) + dt.timedelta(days=k) for k in range(n)])
             ._jdf.queryExecution().optimizedPlan().toString().count("Relation [") for n in (1, 20)]
    assert scans[0] == scans[1]
