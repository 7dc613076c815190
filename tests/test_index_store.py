"""The kept table of latest price indexes: run by run it equals a rebuild, and reads new runs only."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, rows_of_spark, same_rows
from ratecraft import jobs
from ratecraft.config import PricingConfig
from ratecraft.operators.history import latest_price_index
from ratecraft.sinks.history_store import HistoryStore
from ratecraft.sinks.index_store import LatestIndexStore
from ratecraft.sources.schemas import HISTORY
from ratecraft.sources.tables import Tables

DAY = dt.date(2024, 8, 1)


def at(day):
    return dt.datetime(2024, 6, day, 3)


def record(number, created, version=1, index=1.0, day=DAY, room=7):
    values = {"id": number, "created_date": created, "date_day": day, "version": version, "hotel_id": 1,
              "room_type_id": room, "price_index": index}
    return tuple(values.get(f.name) for f in HISTORY.fields)


def kept_ids(store):
    return sorted(r.id for r in store.read().select("id").collect())


def test_ties_stay_and_leave_together(spark, tmp_path):
    store, runs = LatestIndexStore(spark, f"{tmp_path}/index"), []

    def after(*rows):
        runs.extend(rows)
        store.take_up(HistoryStore(spark, f"{tmp_path}/history", base=spark.createDataFrame(runs, HISTORY)))
        return kept_ids(store)

    assert after(record(1, at(1)), record(2, at(1), index=2.0), record(3, at(1), version=None)) == [1, 2, 3]
    assert after(record(4, at(2), index=None), record(5, at(2), version=None)) == [1, 2, 3]  # only invalid rows
    assert after(record(6, at(3), room=8, index=None)) == [1, 2, 3]  # a key without a valid row is absent
    assert after(record(7, at(4)), record(8, at(4), index=None)) == [7, 8]
    newest = store.latest()
    assert after() == [7, 8] and store.latest() == newest  # nothing new: nothing is written
    assert len(store.superseded()) == newest - 1


def test_versions_that_share_a_run_time_are_kept_whole(spark, tmp_path):
    history, store = HistoryStore(spark, f"{tmp_path}/history"), LatestIndexStore(spark, f"{tmp_path}/index")
    for version, index in ((1, None), (2, 1.5), (3, 1.7)):
        history.append(spark.createDataFrame([record(None, at(1), version, index)], HISTORY), version)
        store.take_up(history)
    assert sorted(r.version for r in store.read().collect()) == [1, 2, 3]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_run_by_run_equals_a_rebuild(spark, tmp_path, scale):
    full = Tables(spark, data_dir(scale)).history
    times = [r.t for r in full.groupBy(F.to_date("created_date").alias("t")).count().orderBy("t").collect()]
    store = LatestIndexStore(spark, f"{tmp_path}/steps")
    for day in [times[0], times[len(times) // 2], times[-2], times[-1]]:
        store.take_up(HistoryStore(spark, f"{tmp_path}/history", base=full.filter(F.to_date("created_date") <= F.lit(day))))
    rebuilt = jobs.latest_index_table(spark, data_dir(scale), f"{tmp_path}/once")
    columns = rebuilt.columns
    assert same_rows(rows_of_spark(store.read(), columns), rows_of_spark(rebuilt, columns)) == (True, "")
    cfg = PricingConfig()
    horizon = store.read().filter(F.col("date_day").between(F.lit(cfg.as_of), F.lit(cfg.year_end)))
    assert same_rows(rows_of_spark(horizon, columns), rows_of_spark(latest_price_index(full, cfg), columns)) == (True, "")


def test_only_new_runs_are_read(spark, tmp_path):
    history = HistoryStore(spark, f"{tmp_path}/history")
    for version in (1, 2, 3):
        history.append(spark.createDataFrame([record(None, at(version), version)], HISTORY), version)
    store = LatestIndexStore(spark, f"{tmp_path}/index")
    store.take_up(history)
    history.append(spark.createDataFrame([record(None, at(4), 4)], HISTORY), 4)
    files = history.read_since(store.taken()).inputFiles()
    pruned = history.read_since(store.taken())._jdf.queryExecution().executedPlan().toString()
    assert files and "PartitionFilters: [isnotnull(version" in pruned and "(version#" in pruned
    assert [r.version for r in history.read_since(store.taken()).collect()] == [4]
