"""Hand-computed cases for the operators, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.config import PricingConfig
from ratecraft.functions.calendar import with_calendar_parts
from ratecraft.functions.pricing import bounded_price, damped_index, event_price
from ratecraft.operators import bookings as bk
from ratecraft.operators import features as ft
from ratecraft.operators import history as hs
from ratecraft.operators import holidays as hol
from ratecraft.operators import serving as sv
from ratecraft.operators import snapshots as sn
from ratecraft.operators import tiers as tr
from ratecraft.plans.demand import daily_demand
from ratecraft.sources import schemas as S

D = dt.date
TS = dt.datetime
CFG = PricingConfig()


def snap(company, day, created, occ=None, room_type=None, revenue=None, rooms=None, inventory=None, adr=None):
    return (company, day, created, room_type, revenue, rooms, inventory, occ, adr)


def test_latest_snapshot_keeps_tied_captures(spark):
    rows = [snap(1, D(2024, 8, 1), TS(2024, 6, 1, 9), 10.0),
            snap(1, D(2024, 8, 1), TS(2024, 6, 1, 10), 20.0),
            snap(1, D(2024, 8, 1), TS(2024, 6, 1, 10), 30.0),
            snap(1, D(2024, 8, 2), None, 40.0)]
    df = spark.createDataFrame(rows, S.SNAPSHOT)
    out = sn.latest_snapshot(df).collect()
    assert sorted(r.cf_occ for r in out) == [20.0, 30.0]


def test_snapshot_as_of_uses_calendar_date_of_capture(spark):
    day = D(2024, 7, 10)
    rows = [snap(1, day, TS(2024, 6, 23, 23, 59), 40.0), snap(1, day, TS(2024, 6, 24), 50.0),
            snap(1, day, TS(2024, 7, 1, 12), 60.0), snap(1, day, TS(2024, 7, 2), 70.0),
            snap(1, day, TS(2024, 7, 1, 23), 99.0, room_type=5)]
    df = spark.createDataFrame(rows, S.SNAPSHOT)
    occ = sn.snapshot_occupancy(df, CFG).collect()[0]
    assert occ.occupancy_rates == pytest.approx(0.6)
    assert occ.occupancy_rates_past == pytest.approx(0.4)
    cut = sn.snapshot_as_of(df, CFG).collect()[0]
    assert cut.max_created_current == TS(2024, 7, 1, 12)
    assert cut.max_created_previous == TS(2024, 6, 23, 23, 59)


def test_snapshot_revpar_cases(spark):
    rows = [snap(1, D(2024, 1, 1), TS(2024, 1, 1), revenue=1000.0, inventory=0),
            snap(1, D(2024, 1, 2), TS(2024, 1, 1), revenue=0.0, inventory=50),
            snap(1, D(2024, 1, 3), TS(2024, 1, 1), revenue=1025.0, inventory=50),
            snap(1, D(2024, 1, 4), TS(2024, 1, 1), revenue=0.0, inventory=None),
            snap(1, D(2024, 1, 5), TS(2024, 1, 1), revenue=None, inventory=10)]
    out = {r.considered_date: r.revpar for r in sn.snapshot_kpis(spark.createDataFrame(rows, S.SNAPSHOT)).collect()}
    assert out == {D(2024, 1, 1): 1000.0, D(2024, 1, 2): 0.0, D(2024, 1, 3): 21.0, D(2024, 1, 4): 0.0,
                   D(2024, 1, 5): None}


def event(hotel, start, end, power, imported=True, eid=1):
    return (eid, hotel, "made-up event", start, end, power, imported)


def test_holiday_peak_takes_independent_maxima(spark):
    ev = spark.createDataFrame([event(7, D(2024, 3, 1), D(2024, 3, 2), 3),
                                event(7, D(2024, 8, 10), D(2024, 8, 11), 1, eid=2),
                                event(7, D(2024, 9, 1), D(2024, 9, 3), 5, imported=False, eid=3),
                                event(7, D(2024, 10, 5), D(2024, 10, 1), 4, eid=4),
                                event(7, D(2024, 11, 1), None, 4, eid=5)], S.EVENT)
    out = hol.holiday_peak(ev, CFG).collect()
    assert [(r.hotel_id, r.date_actual, r.power) for r in out] == [(7, D(2024, 8, 11), 3)]


def test_holiday_calendar_overlaps_and_missing_coefficient(spark):
    ev = spark.createDataFrame([event(7, D(2024, 8, 10), D(2024, 8, 11), 1),
                                event(7, D(2024, 8, 11), D(2024, 8, 11), 2, eid=2),
                                event(7, D(2024, 8, 12), D(2024, 8, 12), 5, eid=3),
                                event(7, D(2024, 6, 29), D(2024, 7, 1), 1, eid=4)], S.EVENT)
    coef = spark.createDataFrame([(1, 1.125, "x"), (2, 1.25, "y")], S.COEFFICIENT)
    out = sorted((r.day, r.power) for r in hol.holiday_calendar(ev, coef, CFG).collect())
    assert out == [(D(2024, 7, 1), 1), (D(2024, 8, 10), 1), (D(2024, 8, 11), 1), (D(2024, 8, 11), 2)]
    overlaps = hol.event_overlaps(ev, CFG).collect()
    assert [(r.day, r.powers, r.min_power, r.max_power) for r in overlaps] == [(D(2024, 8, 11), 2, 1, 2)]


def line(booking, arrival, departure, status="CONFIRMED", rooms=1, night=None, total=100.0, offer="None",
         category="standard", guest=None, room_type=10):
    return {"booking_id": booking, "hotel_id": 1, "arrival_date": arrival, "departure_date": departure,
            "status": status, "room_count": rooms, "guest_id": guest or booking, "night": night,
            "price_id": booking, "total_price": total, "facility_id": booking, "special_offer": offer,
            "room_type_id": room_type, "category": category}


LINE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("booking_id", T.LongType()), ("hotel_id", T.LongType()), ("arrival_date", T.DateType()),
    ("departure_date", T.DateType()), ("status", T.StringType()), ("room_count", T.IntegerType()),
    ("guest_id", T.LongType()), ("night", T.IntegerType()), ("price_id", T.LongType()),
    ("total_price", T.DoubleType()), ("facility_id", T.LongType()), ("special_offer", T.StringType()),
    ("room_type_id", T.LongType()), ("category", T.StringType())]])


def lines_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in LINE_SCHEMA.fields) for r in rows], LINE_SCHEMA)


def test_stay_nights_half_open_with_day_use(spark):
    rows = [line(1, D(2024, 1, 1), D(2024, 1, 3)), line(2, D(2024, 1, 5), D(2024, 1, 5)),
            line(3, D(2024, 1, 9), D(2024, 1, 8))]
    out = sorted((r.booking_id, r.stay_date) for r in bk.stay_nights(lines_df(spark, rows), CFG).collect())
    assert out == [(1, D(2024, 1, 1)), (1, D(2024, 1, 2)), (2, D(2024, 1, 5))]


def test_eligibility_rules(spark):
    rows = [line(1, D(2024, 1, 1), D(2024, 1, 2), status=None), line(2, D(2024, 1, 1), D(2024, 1, 2), category=None),
            line(3, D(2024, 1, 1), D(2024, 1, 2), offer=None), line(4, D(2024, 1, 1), D(2024, 1, 2), status="CANCELED"),
            line(5, D(2024, 1, 1), D(2024, 1, 2), status="canceled"),
            line(6, D(2024, 1, 1), D(2024, 1, 2), offer="Complimentary"),
            line(7, D(2024, 1, 1), D(2024, 1, 2), offer="complimentary"),
            line(8, D(2024, 1, 1), D(2024, 1, 2), category="no_show")]
    kept = sorted(r.booking_id for r in bk.eligible_bookings(lines_df(spark, rows)).collect())
    assert kept == [1, 2, 5, 7]


def test_booking_kpis_hand_case(spark):
    rows = [line(1, D(2024, 1, 1), D(2024, 1, 3), rooms=1, night=2, total=200.0),
            line(2, D(2024, 1, 2), D(2024, 1, 3), rooms=2, night=1, total=300.0)]
    room_types = spark.createDataFrame([(10, 1, "r", "standard", 10), (11, 1, "n", "no_show", 5)], S.ROOM_TYPE)
    out = {r.considered_date: r for r in bk.booking_kpis(lines_df(spark, rows), room_types, CFG).collect()}
    day = out[D(2024, 1, 2)]
    assert (day.no_rooms, day.cf_occ, day.cf_adr_by_room, day.net_room_revenue, day.revpar, day.inventory_rooms) == \
        (2, pytest.approx(0.2), 125.0, 250.0, 25.0, 10)


def test_booking_sums_do_not_depend_on_row_order(spark):
    # Thirds of a price summed across lines must give the whole number back.
    rows = [line(i, D(2024, 1, 24), D(2024, 1, 27), night=3, total=313.0) for i in range(1, 3)]
    rows += [line(3, D(2024, 1, 24), D(2024, 1, 25), night=1, total=115.0),
             line(4, D(2024, 1, 24), D(2024, 1, 30), night=6, total=662.0)]
    room_types = spark.createDataFrame([(10, 1, "r", "standard", 114)], S.ROOM_TYPE)
    for parts in (1, 3):
        df = lines_df(spark, rows).repartition(parts)
        day = [r for r in bk.booking_kpis(df, room_types, CFG).collect() if r.considered_date == D(2024, 1, 24)][0]
        assert day.cf_adr_by_room == 109.0


def test_calendar_parts_iso_week(spark):
    df = spark.createDataFrame([(D(2024, 12, 30),), (D(2024, 12, 29),)], "considered_date date")
    out = {r.considered_date: r for r in with_calendar_parts(df).collect()}
    assert (out[D(2024, 12, 30)].year, out[D(2024, 12, 30)].day_of_week, out[D(2024, 12, 30)].week_number) == (2024, 0, 1)
    assert (out[D(2024, 12, 29)].day_of_week, out[D(2024, 12, 29)].week_number) == (6, 52)


def _feature_rows(spark, days):
    rows = [(1, d, float(d.toordinal() % 97), d.toordinal() % 13, 0.5, 100.0, 1.0, 100.0) for d in days]
    df = spark.createDataFrame(rows, "hotel_id long, considered_date date, revpar double, no_rooms long, "
                                     "cf_occ double, cf_adr_by_room double, base_price double, x double")
    return with_calendar_parts(df)


def test_prior_year_lookup_pairs_iso_week_with_calendar_year(spark):
    days = [D(2023, 1, 1), D(2023, 1, 2), D(2023, 7, 5), D(2023, 12, 31), D(2024, 7, 3), D(2024, 12, 29),
            D(2024, 12, 30), D(2020, 12, 31)]
    out = {r.considered_date: r.no_rooms_previous_year
           for r in ft.prior_year_lookup(_feature_rows(spark, days)).collect()}
    rooms = {d: d.toordinal() % 13 for d in days}
    assert out[D(2024, 7, 3)] == rooms[D(2023, 7, 5)]
    assert out[D(2024, 12, 29)] == rooms[D(2023, 1, 1)]
    assert out[D(2024, 12, 30)] == rooms[D(2023, 1, 2)]
    assert out[D(2020, 12, 31)] is None


def test_daily_growth_zero_rules(spark):
    rooms = [0, 0, 4, 0, 2, 3]
    rows = [(1, D(2024, 1, i + 1), r) for i, r in enumerate(rooms)]
    df = spark.createDataFrame(rows, "hotel_id long, considered_date date, no_rooms long")
    out = [r.daily_cagr for r in ft.daily_growth(df).orderBy("considered_date").collect()]
    assert out == [0.0, 0.0, 0.0, -1.0, 0.0, 0.5]


def test_minmax_scale_nulls_and_constants(spark):
    rows = [(1, 10.0, 7.0), (1, 20.0, 7.0), (1, None, 7.0), (1, 30.0, 7.0)]
    df = spark.createDataFrame(rows, "hotel_id long, x double, y double")
    out = ft.minmax_scale(df, ("x", "y")).collect()
    assert sorted((r.s_x is None, r.s_x) for r in out) == [(False, 0.0), (False, 0.5), (False, 1.0), (True, None)]
    assert {r.s_y for r in out} == {0.0}


def test_demand_tiers_hand_case(spark):
    values = [10, 12, 50, 52, 100, 104]
    df = spark.createDataFrame([(1, D(2024, 1, i + 1), float(v)) for i, v in enumerate(values)],
                               "hotel_id long, considered_date date, revpar double")
    out = [r.new_cluster for r in tr.demand_tiers(df, CFG).orderBy("revpar").collect()]
    assert out == [1, 1, 2, 2, 3, 3]


def test_demand_tiers_small_hotels_get_fewer_tiers(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), 5.0), (1, D(2024, 1, 2), 5.0), (2, D(2024, 1, 1), 1.0),
                                (2, D(2024, 1, 2), 9.0)], "hotel_id long, considered_date date, revpar double")
    out = sorted((r.hotel_id, r.revpar, r.new_cluster) for r in tr.demand_tiers(df, CFG).collect())
    assert out == [(1, 5.0, 1), (1, 5.0, 1), (2, 1.0, 1), (2, 9.0, 2)]


def test_index_and_price_hand_case(spark):
    from ratecraft.functions.pricing import demand_index
    half = F.lit(0.5)
    scaled = {n: half for n in ("cf_adr_by_room", "adr_previous_year", "cf_occ", "revpar", "cf_occ_previous_year",
                                "cf_occ_previous_week", "no_rooms", "no_rooms_previous_year")}
    scaled["days_prior"] = F.lit(0.0)
    idx = demand_index(scaled, {"new_cluster": F.lit(2), "daily_cagr": F.lit(0.0)})
    df = spark.createDataFrame([(100.0, 80.0, 200.0)], "base_price double, min_price double, max_price double")
    r = df.select(idx.alias("i"), bounded_price(idx).alias("p")).collect()[0]
    assert r.i == pytest.approx(1.085)
    assert r.p == 161.0


def test_price_rounding_and_clamps(spark):
    df = spark.createDataFrame(
        [(100.0, 0.0, 1000.0, 100.5 / 148), (100.0, 0.0, 1000.0, 101.5 / 148), (100.0, 0.0, 1000.0, None),
         (100.0, 200.0, 80.0, 1.0)],
        "base_price double, min_price double, max_price double, i double")
    out = [r.p for r in df.select(bounded_price(F.col("i")).alias("p")).collect()]
    assert out[2] is None and out[3] == 80.0
    card = spark.createDataFrame([(1.0, None), (1.0, 1.2), (1.0, 1.5), (0.4, None)], "i double, c double")
    card = card.withColumn("base_price", F.lit(100.0)).withColumn("min_price", F.lit(80.0)) \
        .withColumn("max_price", F.lit(200.0))
    assert [r.p for r in card.select(event_price(F.col("i"), F.col("c")).alias("p")).collect()] == \
        [148.0, 178.0, 200.0, 80.0]
    flipped = spark.createDataFrame([(1.0,)], "i double").select(
        F.lit(100.0).alias("base_price"), F.lit(200.0).alias("min_price"), F.lit(80.0).alias("max_price"), "i")
    assert flipped.select(event_price(F.col("i"), F.lit(None)).alias("p")).collect()[0].p == 200.0


def test_price_half_to_even(spark):
    # With base and min at 0 the blend is half the max, so index 1 gives exactly 100.5 and 101.5.
    df = spark.createDataFrame([(0.0, 0.0, 201.0, 1.0), (0.0, 0.0, 203.0, 1.0), (0.0, 0.0, 201.0, None)],
                               "base_price double, min_price double, max_price double, i double")
    assert [r.p for r in df.select(bounded_price(F.col("i")).alias("p")).collect()] == [100.0, 102.0, None]


def test_damped_index_values(spark):
    df = spark.createDataFrame([(0.5,), (0.7,), (1.13,), (1.14,), (2.0,), (None,)], "v double")
    out = [r.d for r in df.select(damped_index(F.col("v")).alias("d")).collect()]
    assert out[:5] == pytest.approx([0.76, 0.7, 1.13, 1.008, 1.395]) and out[5] is None


def test_overlay_by_date_and_by_position(spark):
    priced = spark.createDataFrame([(1, D(2024, 7, 1), 0.0, 0.0), (1, D(2024, 7, 2), 0.0, 0.0),
                                    (1, D(2024, 7, 3), 0.0, 0.0)],
                                   "hotel_id long, considered_date date, price_index double, dynamic_price double")
    published = spark.createDataFrame(
        [(1, 5, D(2024, 7, 1), None, None, None, None, 0.9, 90.0),
         (1, 5, D(2024, 7, 3), None, None, None, None, 1.1, 110.0)],
        "hotel_id long, room_type long, date_day date, previous_week_occupancy double, current_occupancy double, "
        "hse int, adr double, price_index double, dynamic_price double")
    by_date = [r.dynamic_price for r in sv.published_overlay(priced, published).orderBy("considered_date").collect()]
    by_pos = [r.dynamic_price for r in
              sv.published_overlay_by_position(priced, published).orderBy("considered_date").collect()]
    assert by_date == [90.0, None, 110.0]
    assert by_pos == [90.0, 110.0, None]


def serving_row(hotel, day, price):
    values = {f.name: None for f in S.SERVING.fields}
    values.update(hotel_id=hotel, considered_date=day, month=day.month, dynamic_price=price, no_rooms=1)
    return tuple(values[f.name] for f in S.SERVING.fields)


def test_serving_publish_routes_per_hotel(spark):
    target = spark.createDataFrame([serving_row(1, D(2024, 7, 1), 0.0), serving_row(2, D(2024, 7, 1), 0.0)],
                                   S.SERVING)
    batch = spark.createDataFrame([serving_row(1, D(2024, 7, 1), 150.0), serving_row(1, D(2024, 7, 2), 160.0),
                                   serving_row(3, D(2024, 7, 1), 170.0)], S.SERVING)
    out = sorted((r.hotel_id, r.considered_date, r.dynamic_price) for r in sv.serving_publish(target, batch).collect())
    assert out == [(1, D(2024, 7, 1), 150.0), (2, D(2024, 7, 1), 0.0), (3, D(2024, 7, 1), 170.0)]
    present = {r.hotel_id: r.present for r in sv.hotel_exists(batch, target).collect()}
    assert present == {1: True, 3: False}


def test_serving_update_overwrites_with_nulls_and_keeps_calendar(spark):
    target = spark.createDataFrame([serving_row(1, D(2024, 7, 1), 99.0)], S.SERVING)
    batch = spark.createDataFrame([serving_row(1, D(2024, 7, 1), None)], S.SERVING).withColumn("month", F.lit(12))
    r = sv.serving_update(target, batch).collect()[0]
    assert r.dynamic_price is None and r.month == 7


def test_next_version(spark):
    hist = spark.createDataFrame([(1, 3), (2, 7), (3, None)], "id long, version long")
    assert hs.next_version(hist).collect()[0].version == 8
    empty = spark.createDataFrame([], "id long, version long")
    assert hs.next_version(empty).collect()[0].version == 1


def test_price_records_of_hotels_with_a_pricing_room(spark):
    priced = spark.createDataFrame(
        [(1, D(2024, 7, 5), 120.0, 0.6, 0.4, 0.95), (2, D(2024, 7, 5), 80.0, 0.5, None, 0.7)],
        "hotel_id long, considered_date date, cf_adr_by_room double, cf_occ double, cf_occ_previous_week double, "
        "price_index double")
    scope = spark.createDataFrame([(1, 10), (2, None)], "hotel_id long, room_type_id long")
    [r] = hs.price_records(priced, scope, 8, TS(2024, 7, 1, 3)).collect()
    assert (r.hotel_id, r.room_type_id, r.date_day, r.version) == (1, 10, D(2024, 7, 5), 8)
    assert (r.adr, r.current_occupancy, r.previous_week_occupancy, r.price_index) == (120.0, 0.6, 0.4, 0.95)
    assert (r.created_date, r.status, r.dynamic_price) == (TS(2024, 7, 1, 3), "CALCULATED", None)


def test_daily_demand_joins_rates_and_peak(spark):
    snaps = spark.createDataFrame([snap(1001, D(2024, 8, 11), TS(2024, 7, 1), 50.0, revenue=500.0, rooms=5,
                                        inventory=10, adr=100.0)], S.SNAPSHOT)
    hotel = spark.createDataFrame([(1, 1001, "made-up hotel", None), (2, 1001, "made-up hotel", None)], S.HOTEL)
    room_types = spark.createDataFrame([(10, 1, "a", "master_room", 5), (11, 1, "b", "Master_Room", 5),
                                        (20, 2, "c", "master_room ", 5)], S.ROOM_TYPE)
    rates = spark.createDataFrame([(1, 10, D(2024, 8, 11), 100.0, 80.0, 200.0, None),
                                   (2, 11, D(2024, 8, 11), 999.0, 80.0, 200.0, None)], S.BASE_PRICE)
    ev = spark.createDataFrame([event(1, D(2024, 8, 10), D(2024, 8, 11), 3)], S.EVENT)
    out = {r.hotel_id: r for r in daily_demand(snaps, hotel, room_types, rates, ev, CFG).collect()}
    assert out[1].base_price == 100.0 and out[1].holiday_power == 3 and out[1].cf_occ == 0.5
    assert out[1].revpar == 50.0 and out[1].days_prior == 41
    assert out[2].base_price is None and out[2].holiday_power is None


def test_minmax_unscale_round_trip(spark):
    rows = [(1, 10.0, 3), (1, 25.0, 3), (1, None, 3), (2, 7.0, 1), (2, 9.5, 4)]
    df = spark.createDataFrame(rows, "hotel_id long, x double, y long")
    scaled = ft.minmax_scale(df, ("x", "y")).select("hotel_id", "s_x", "s_y", F.col("x").alias("x0"),
                                                     F.col("y").alias("y0"))
    back = ft.minmax_unscale(scaled, ft.scaling_stats(df, ("x", "y")), ("x", "y")).collect()
    for r in back:
        assert (r.x is None) == (r.x0 is None)
        assert r.x is None or r.x == pytest.approx(r.x0)
        assert r.y == pytest.approx(r.y0)
