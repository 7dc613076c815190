"""Writers: history generations, serving generations, export round trip and successive runs."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from ratecraft import jobs
from ratecraft.config import PricingConfig
from ratecraft.plans.run import pricing_run
from ratecraft.sinks.history_store import HistoryStore
from ratecraft.sinks.run_log import RunLog
from ratecraft.sinks.serving_store import ServingStore
from ratecraft.sources.tables import Tables


def _fresh():
    return tempfile.mkdtemp(prefix="ratecraft-test-")


def test_history_append_is_idempotent_per_version(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    store = HistoryStore(spark, _fresh(), base=tables.history)
    before = store.read().count()
    version = store.next_version()
    records = jobs.price_records(spark, tables.root)
    n = records.count()
    store.append(records, version)
    store.append(records, version)
    after = store.read()
    assert after.count() == before + n
    assert after.filter(F.col("version") == version).count() == n
    assert store.next_version() == version + 1
    assert os.path.isdir(os.path.join(store.generations, f"version={version}"))


def test_serving_generations_are_never_overwritten_when_read(spark):
    store = ServingStore(spark, _fresh())
    batch = jobs.published_overlay(spark, data_dir("sf0.001"))
    assert store.append(batch) == 1
    first = store.read(1).count()
    assert store.update(batch.withColumn("dynamic_price", F.lit(1.0))) == 2
    assert store.generations() == [1, 2]
    assert store.read(1).count() == first
    assert store.read().filter(F.col("dynamic_price") != 1.0).count() == 0


def test_report_export_round_trip(spark):
    out = _fresh() + "/export"
    back = jobs.report_export(spark, data_dir("sf0.001"), export_dir=out)
    priced = jobs.dynamic_prices(spark, data_dir("sf0.001"))
    assert back.exceptAll(priced).count() == 0 and priced.exceptAll(back).count() == 0
    folders = sorted(d for d in os.listdir(out) if d.startswith("hotel_id="))
    assert len(folders) == priced.select("hotel_id").distinct().count()
    first_file = next(f for f in os.listdir(os.path.join(out, folders[0])) if f.endswith(".csv"))
    with open(os.path.join(out, folders[0], first_file)) as fh:
        assert fh.readline().startswith("considered_date,")


def test_two_runs_give_successive_versions_and_lagged_prices(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    root = _fresh()
    history = HistoryStore(spark, f"{root}/history")
    serving = ServingStore(spark, f"{root}/serving")
    cfg = PricingConfig()
    first = pricing_run(spark, tables, history, serving, f"{root}/export", cfg, dt.datetime(2024, 7, 1, 3))
    second = pricing_run(spark, tables, history, serving, f"{root}/export", cfg, dt.datetime(2024, 7, 2, 3))
    assert (first.version, second.version) == (1, 2)
    assert serving.generations() == [1, 2]
    # With no earlier history the first run has nothing to publish yet.
    assert serving.read(1).filter(F.col("dynamic_price").isNotNull()).count() == 0
    # The second run publishes the index the first run stored: the serving price lags one run.
    stored = first.records.select("hotel_id", F.col("date_day").alias("considered_date"), "price_index")
    served = serving.read(second.version).select("hotel_id", "considered_date",
                                                 F.col("price_index").alias("served"))
    # A duplicated stay date stores several indexes; the overlay serves one of them.
    options = stored.groupBy("hotel_id", "considered_date").agg(F.collect_set("price_index").alias("stored"))
    joined = options.join(served, ["hotel_id", "considered_date"]).filter(F.col("served").isNotNull())
    assert joined.count() > 0
    assert joined.filter(~F.array_contains("stored", F.col("served"))).count() == 0


def test_rerun_of_a_version_leaves_one_generation(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    root = _fresh()
    history = HistoryStore(spark, f"{root}/history", base=tables.history)
    serving = ServingStore(spark, f"{root}/serving")
    version = history.next_version()
    batch = jobs.published_overlay(spark, tables.root)
    serving.publish(batch, run=version)
    serving.publish(batch, run=version)
    assert len(serving.generations()) == 1 and serving.of_run(version) == serving.latest()
    assert serving.read().count() == batch.count()


def test_input_validation_quarantines_rows(spark):
    root = _fresh()
    counts = jobs.input_validation(spark, data_dir("sf0.001"), quarantine_dir=root)
    rows = {(r.table_name, r.column_name): r for r in counts.collect()}
    snap = rows[("hotel_booking_room_analysis", "created_date")]
    quarantined = spark.read.parquet(f"{root}/hotel_booking_room_analysis")
    assert quarantined.count() >= snap.null_rows
    assert quarantined.filter(F.col("created_date").isNull()).count() == snap.null_rows


def _one_hotel(batch, hotel_id):
    return batch.limit(1).withColumn("hotel_id", F.lit(hotel_id).cast("long"))


def test_rows_appended_between_two_runs_stay(spark):
    tables, root = Tables(spark, data_dir("sf0.001")), _fresh()
    history, serving = HistoryStore(spark, f"{root}/history"), ServingStore(spark, f"{root}/serving")
    overlay = jobs.published_overlay(spark, tables.root)
    for _ in range(3):  # a table that others have kept so far
        serving.append(_one_hotel(overlay, 900_001))
    pricing_run(spark, tables, history, serving, f"{root}/export", PricingConfig())
    assert serving.latest() == 4 and serving.read().filter("hotel_id != 900001").count() > 0
    serving.append(_one_hotel(overlay, 900_002))
    pricing_run(spark, tables, history, serving, f"{root}/export", PricingConfig())
    assert serving.read().filter("hotel_id = 900002").count() == 1
    assert serving.read().filter("hotel_id = 900001").count() == 3


def test_a_run_stopped_before_the_history_append_publishes_once(spark, monkeypatch):
    tables, root = Tables(spark, data_dir("sf0.001")), _fresh()
    history, serving = HistoryStore(spark, f"{root}/history"), ServingStore(spark, f"{root}/serving")
    with monkeypatch.context() as stopped:
        stopped.setattr(history, "append", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            pricing_run(spark, tables, history, serving, f"{root}/export", PricingConfig())
    result = pricing_run(spark, tables, history, serving, f"{root}/export", PricingConfig())
    assert result.version == 1 and serving.generations() == [1]


def test_the_next_day_replaces_what_a_stopped_run_published(spark, monkeypatch):
    tables, root = Tables(spark, data_dir("sf0.001")), _fresh()
    history, serving = HistoryStore(spark, f"{root}/history"), ServingStore(spark, f"{root}/serving")
    monday, tuesday = PricingConfig(), PricingConfig().at("2024-07-02")
    pricing_run(spark, tables, history, serving, f"{root}/export", monday.at("2024-06-30"))
    with monkeypatch.context() as stopped:
        stopped.setattr(history, "append", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            pricing_run(spark, tables, history, serving, f"{root}/export", monday)
    result = pricing_run(spark, tables, history, serving, f"{root}/export", tuesday)
    assert result.version == 2 and serving.generations() == [1, 2] and serving.of_run(2) == 2
    # Lead times of the rows served are counted from Tuesday, as in the history and the export.
    served = serving.read().filter(F.col("considered_date") >= F.lit(tuesday.as_of))
    assert served.filter(F.datediff("considered_date", F.lit(tuesday.as_of)) != F.col("days_prior")).count() == 0
    log = RunLog(spark, f"{history.root}/runs")
    assert [(a["version"], a["as_of"], a["step"]) for a in log.attempts()] == [
        (1, "2024-06-30", "recorded"), (2, "2024-07-01", "exported"), (2, "2024-07-02", "recorded")]
    left = log.leftovers()
    assert len(left) == 2 and all(os.path.isdir(path) for path in left)  # what the stopped run has left
    assert len(os.listdir(f"{history.root}/staging")) == 1 and len(serving.superseded()) == 2


def test_publishing_again_under_a_run_takes_the_new_prices(spark):
    serving = ServingStore(spark, _fresh())
    batch = jobs.published_overlay(spark, data_dir("sf0.001"))
    for price in (100.0, 150.0):
        serving.publish(batch.withColumn("dynamic_price", F.lit(price)), run=7)
    assert {r.dynamic_price for r in serving.read().select("dynamic_price").distinct().collect()} == {150.0}
