"""Streams: results equal the batch jobs, and a restart from the checkpoint neither loses nor repeats rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from helpers import data_dir
from ratecraft import jobs
from ratecraft.config import PricingConfig
from ratecraft.sources import schemas as S
from ratecraft.sources.tables import Tables
from ratecraft.streaming.bookings import read_booking_kpis, start_booking_kpis
from ratecraft.streaming.snapshots import read_latest_snapshots, start_latest_snapshots


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split(spark, df, folder, parts, order_col):
    """Write df as ``parts`` files in ``order_col`` order, oldest first."""
    ordered = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql").sql.Window.orderBy(F.col(order_col).asc_nulls_first())))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _move_in(src_dirs, landing):
    for d in src_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.rename(os.path.join(d, f), os.path.join(landing, f"{os.path.basename(d)}-{f}"))


def test_snapshot_stream_late_rows_and_restart(spark):
    work = tempfile.mkdtemp(prefix="ratecraft-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    d, t = dt.date(2024, 8, 1), dt.datetime
    # Made-up captures: a newer capture, then a late older one, then a tie at the newest time.
    batches = [
        [(1, d, t(2024, 6, 1, 9), None, 100.0, 1, 10, 10.0, 50.0)],
        [(1, d, t(2024, 6, 2, 9), None, 200.0, 2, 10, 20.0, 50.0), (2, d, None, None, 1.0, 1, 1, 1.0, 1.0)],
        [(1, d, t(2024, 6, 1, 12), None, 300.0, 3, 10, 30.0, 50.0), (1, d, t(2024, 6, 2, 9), 7, 9.0, 9, 9, 9.0, 9.0)],
        [(1, d, t(2024, 6, 2, 9), None, 400.0, 4, 10, 40.0, 50.0)],
    ]
    staged = []
    for i, rows in enumerate(batches):
        p = os.path.join(work, f"stage-{i}")
        spark.createDataFrame(rows, S.SNAPSHOT).coalesce(1).write.parquet(p)
        staged.append(p)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    _move_in(staged[:2], landing)
    start_latest_snapshots(spark, landing, table, ckpt).awaitTermination()
    _move_in(staged[2:], landing)
    start_latest_snapshots(spark, landing, table, ckpt).awaitTermination()
    out = sorted((r.company_id, r.net_room_revenue) for r in read_latest_snapshots(spark, table).collect())
    assert out == [(1, 200.0), (1, 400.0)]


def test_snapshot_stream_keeps_a_year_of_stay_dates_in_one_state_entry(spark):
    work = tempfile.mkdtemp(prefix="ratecraft-stream-")
    landing, table, ckpt = (os.path.join(work, name) for name in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    # Made-up captures: every day of a leap year, then a newer one without a room count for its last day.
    days, t = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(366)], dt.datetime
    batches = [[(1, d, t(2023, 6, 1), None, 100.0, n, 400, 10.0, 50.0) for n, d in enumerate(days)],
               [(1, days[-1], t(2023, 6, 2, 9, 30, 0, 123456), None, 200.0, None, 400, None, 50.0)]]
    for i, rows in enumerate(batches):
        staged = os.path.join(work, f"stage-{i}")
        spark.createDataFrame(rows, S.SNAPSHOT).coalesce(1).write.parquet(staged)
        _move_in([staged], landing)
        query = start_latest_snapshots(spark, landing, table, ckpt)
        query.awaitTermination()
        assert query.recentProgress[0].stateOperators[0].numRowsTotal == 1
    assert sorted(map(tuple, read_latest_snapshots(spark, table).collect())) == batches[0][:-1] + batches[1]
    # A micro-batch writes the stay dates that it changed, not the whole year.
    assert spark.read.parquet(table).count() == 367


def test_snapshot_stream_matches_batch_after_restart(spark):
    work = tempfile.mkdtemp(prefix="ratecraft-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    snaps = Tables(spark, data_dir("sf0.001")).snapshots
    staged = _split(spark, snaps, os.path.join(work, "stage"), 4, "created_date")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    _move_in(staged[:2], landing)
    start_latest_snapshots(spark, landing, table, ckpt).awaitTermination()
    _move_in(staged[2:], landing)
    start_latest_snapshots(spark, landing, table, ckpt).awaitTermination()
    from ratecraft.operators.snapshots import hotel_total, latest_snapshot
    expected = latest_snapshot(hotel_total(snaps))
    assert _same(read_latest_snapshots(spark, table), expected)


def test_booking_stream_matches_batch_after_restart(spark):
    work = tempfile.mkdtemp(prefix="ratecraft-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    tables = Tables(spark, data_dir("sf0.001"))
    staged = _split(spark, tables.bookings, os.path.join(work, "stage"), 3, "id")
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    cfg = PricingConfig()
    _move_in(staged[:1], landing)
    start_booking_kpis(spark, landing, tables, table, ckpt, cfg).awaitTermination()
    _move_in(staged[1:], landing)
    start_booking_kpis(spark, landing, tables, table, ckpt, cfg).awaitTermination()
    expected = jobs.booking_kpis(spark, tables.root)
    assert _same(read_booking_kpis(spark, table), expected)


def test_daily_demand_from_the_stream_table_equals_the_batch(spark):
    # The latest capture of a table that already holds only latest captures is the table itself,
    # so the stream's result can stand in for the raw snapshots in daily demand.
    from ratecraft.plans.demand import daily_demand
    tables = Tables(spark, data_dir("sf0.001"))
    latest = jobs.snapshot_stream_latest(spark, tables.root)
    cfg = PricingConfig()
    from_stream = daily_demand(latest, tables.hotel, tables.room_types, tables.rates, tables.events, cfg)
    from_raw = daily_demand(tables.snapshots, tables.hotel, tables.room_types, tables.rates, tables.events, cfg)
    assert _same(from_stream, from_raw)


def test_prices_from_the_stream_table_equal_the_batch(spark):
    from ratecraft.plans import pricing as pr
    tables = Tables(spark, data_dir("sf0.001"))
    latest = jobs.snapshot_stream_latest(spark, tables.root)
    cfg = PricingConfig()
    via_stream = pr.dynamic_prices_from_tables(tables, cfg, pr.demand_base(tables, cfg, latest))
    assert _same(via_stream, jobs.dynamic_prices(spark, tables.root))


def test_changelog_keeps_the_newest_batch_per_key_and_compacts(spark):
    from ratecraft.streaming.changelog import ChangelogTable
    work = tempfile.mkdtemp(prefix="ratecraft-log-")
    log = ChangelogTable(spark, os.path.join(work, "log"), ("k",))
    schema = "k long, v double"
    log.write_batch(spark.createDataFrame([(1, 1.0), (2, 2.0)], schema), 0)
    log.write_batch(spark.createDataFrame([(1, 10.0), (1, 11.0)], schema), 1)
    log.write_batch(spark.createDataFrame([(1, 10.0), (1, 11.0)], schema), 1)   # a replayed batch
    current = sorted(tuple(r) for r in log.read(["k", "v"]).collect())
    assert current == [(1, 10.0), (1, 11.0), (2, 2.0)]
    compacted = log.compact(["k", "v"], os.path.join(work, "compact"))
    assert sorted(tuple(r) for r in compacted.collect()) == current
