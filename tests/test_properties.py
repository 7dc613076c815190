"""Properties: the tier fit against a plain reference, partition independence, price bounds, hotel isolation."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import data_dir
from ratecraft.config import PricingConfig
from ratecraft.functions.pricing import bounded_price
from ratecraft.operators.tiers import demand_tiers, lloyd_1d
from ratecraft.plans import demand as dm
from ratecraft.plans import pricing as pr
from ratecraft.sources.tables import Tables

CFG = PricingConfig()


def plain_kmeans(points, n_tiers=3):
    """Lloyd iteration over the raw points, written out step by step."""
    k = min(n_tiers, len(set(points)))
    lo, hi = min(points), max(points)
    cents = [lo + ((2 * i - 1) / (2 * k)) * (hi - lo) for i in range(1, k + 1)]
    labels = None
    while True:
        fresh = []
        for p in points:
            best = 0
            for j in range(1, k):
                if abs(p - cents[j]) < abs(p - cents[best]):
                    best = j
            fresh.append(best)
        if fresh == labels:
            break
        labels = fresh
        for j in range(k):
            members = [p for p, lab in zip(points, labels) if lab == j]
            if members:
                cents[j] = sum(members) / len(members)
    mins = {}
    for p, lab in zip(points, labels):
        mins[lab] = min(mins.get(lab, p), p)
    rank = {lab: r + 1 for r, lab in enumerate(sorted(mins, key=mins.get))}
    return [rank[lab] for lab in labels]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=400), min_size=1, max_size=60))
def test_weighted_fit_equals_plain_kmeans(points):
    values, counts = np.unique(np.array(points, dtype=np.float64), return_counts=True)
    cents, labels, tiers = lloyd_1d(values, counts.astype(np.float64), 3)
    tier_of = {v: int(tiers[lab]) for v, lab in zip(values, labels)}
    assert [tier_of[float(p)] for p in points] == plain_kmeans([float(p) for p in points])
    ordered = [tier_of[v] for v in sorted(tier_of)]
    assert ordered == sorted(ordered) and ordered[0] == 1


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 50)), min_size=3, max_size=40),
       st.integers(1, 5))
def test_tiers_do_not_depend_on_partitioning(spark, rows, parts):
    data = [(h, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(v)) for i, (h, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "hotel_id long, considered_date date, revpar double")
    one = {(r.hotel_id, r.considered_date): r.new_cluster for r in demand_tiers(df.coalesce(1), CFG).collect()}
    many = {(r.hotel_id, r.considered_date): r.new_cluster
            for r in demand_tiers(df.repartition(parts).orderBy(F.rand(7)), CFG).collect()}
    assert one == many


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 400), st.integers(0, 400),
                          st.floats(0, 3, allow_nan=False)), min_size=1, max_size=30))
def test_price_within_whole_bounds(spark, rows):
    data = [(float(b), float(min(lo, hi)), float(max(lo, hi)), i) for b, lo, hi, i in rows]
    df = spark.createDataFrame(data, "base_price double, min_price double, max_price double, i double")
    for r in df.select("min_price", "max_price", bounded_price(F.col("i")).alias("p")).collect():
        assert r.min_price <= r.p <= r.max_price


def test_removing_a_hotel_leaves_other_prices_unchanged(spark):
    t = Tables(spark, data_dir("sf0.01"))
    everyone = pr.dynamic_prices(pr.pricing_features(*pr.demand_inputs(t, CFG), CFG), CFG)
    dropped = t.hotel.select("id").orderBy("id").first()["id"]
    hotels = t.hotel.filter(F.col("id") != dropped)
    daily = dm.daily_demand(t.snapshots, hotels, t.room_types, t.rates, t.events, CFG)
    pace = dm.occupancy_pace(t.snapshots, hotels, t.room_types, t.rates, CFG)
    others = pr.dynamic_prices(pr.pricing_features(daily, pace, CFG), CFG)
    expected = everyone.filter(F.col("hotel_id") != dropped)
    assert others.exceptAll(expected).count() == 0 and expected.exceptAll(others).count() == 0


def test_backfill_equals_single_date_runs(spark):
    from ratecraft import jobs
    tables = data_dir("sf0.001")
    dates = [dt.date(2024, 6, 24), dt.date(2024, 7, 1)]
    filled = jobs.price_backfill(spark, tables, dates)
    for d in dates:
        one = jobs.dynamic_prices(spark, tables, as_of=d)
        part = filled.filter(F.col("as_of") == F.lit(d)).drop("as_of")
        assert part.exceptAll(one).count() == 0 and one.exceptAll(part).count() == 0


def test_prices_do_not_depend_on_input_order_or_partitioning(spark):
    t = Tables(spark, data_dir("sf0.01"))
    base = pr.dynamic_prices(pr.pricing_features(*pr.demand_inputs(t, CFG), CFG), CFG)

    def shuffled(df, n):
        return df.repartition(n).orderBy(F.rand(n))

    daily = dm.daily_demand(shuffled(t.snapshots, 5), shuffled(t.hotel, 3), shuffled(t.room_types, 2),
                            shuffled(t.rates, 7), shuffled(t.events, 2), CFG).checkpoint(eager=True)
    pace = dm.occupancy_pace(shuffled(t.snapshots, 3), t.hotel, t.room_types, shuffled(t.rates, 4), CFG)
    other = pr.dynamic_prices(pr.pricing_features(daily, pace, CFG), CFG)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_pooled_tiers_rise_with_revpar(spark):
    from ratecraft import jobs
    pooled = jobs.demand_tiers_pooled(spark, data_dir("sf0.001"))
    stats = {r.pooled_tier: r.m for r in pooled.groupBy("pooled_tier").agg(F.avg("s_revpar").alias("m")).collect()}
    assert sorted(stats) == [1, 2, 3]
    assert stats[1] < stats[2] < stats[3]
    complete = pooled.dropna(subset=["s_revpar", "s_cf_occ", "s_cf_adr_by_room", "s_no_rooms"])
    assert complete.filter(F.col("pooled_tier").isNull()).count() == 0
