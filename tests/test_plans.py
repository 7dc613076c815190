"""Plan checks: the physical plans use the shapes the jobs are designed around."""

import pytest

from helpers import data_dir
from ratecraft import jobs


def plan_text(df) -> str:
    """The physical plan with scan details written out in full."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    text = df._jdf.queryExecution().toString()
    return text[text.index("== Physical Plan =="):]


CORE = ["daily_demand", "occupancy_pace", "pricing_features", "dynamic_prices", "published_prices", "booking_kpis",
        "kpi_reconciliation", "holiday_calendar", "stay_nights"]


@pytest.mark.parametrize("name", CORE)
def test_no_cartesian_or_row_udf(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["daily_demand", "occupancy_pace", "booking_kpis", "published_prices"])
def test_no_python_at_all(spark, name):
    assert "Python" not in plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_tier_fit_is_the_only_python_step(spark):
    text = plan_text(jobs.dynamic_prices(spark, data_dir("sf0.001")))
    assert text.count("FlatMapGroupsInPandas") == 1


def test_snapshot_filters_reach_the_scan(spark):
    text = plan_text(jobs.daily_demand(spark, data_dir("sf0.001")))
    assert "IsNull(hotel_booking_room_type_id)" in text
    assert "GreaterThanOrEqual(considered_date,2023-01-01)" in text
    assert "LessThanOrEqual(considered_date,2024-12-31)" in text


def test_latest_capture_is_limited_before_the_shuffle(spark):
    text = plan_text(jobs.daily_demand(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_occupancy_reads_only_needed_columns(spark):
    text = plan_text(jobs.snapshot_occupancy(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("net_room_revenue" not in s and "cf_adr_by_room" not in s for s in schemas)


def test_no_single_partition_windows(spark):
    for name in ("pricing_features", "dynamic_prices", "latest_price_index"):
        text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "SinglePartition" not in text, name


def test_history_horizon_reaches_the_scan(spark):
    text = plan_text(jobs.published_prices(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date_day,2024-07-01)" in text
    assert "LessThanOrEqual(date_day,2024-12-31)" in text


def test_reservation_joins_shuffle_by_reservation(spark):
    text = plan_text(jobs.booking_lines(spark, data_dir("sf0.001")))
    assert "hashpartitioning(booking_id" in text or "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text
