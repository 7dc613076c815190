"""The nightly pricing run: price every hotel, publish, export and record the history.

Order of a run, chosen so that a stopped run can simply be started again:

1. fix the next history version ``V`` (one small aggregation);
2. take up any stored run that the table of latest indexes lacks, compute the published prices
   from that table and the fresh prices from the inputs, as two concurrent Spark jobs, and write
   both as staging tables, so later steps reuse them and none of them sees the rows this run is
   about to write;
3. publish a new generation of the serving table (fresh features, prices from
   the previous run: the serving price lags one run) and, concurrently, export
   the priced rows;
4. append the history records as version ``V``; this is the commit point;
5. take the new version up into the table of latest indexes, and remove the staging tables.

A run stopped before step 4 leaves ``V`` free, so the next start, on the same day or a later one, is a
new attempt at ``V``. It computes everything anew and replaces the serving generation and the history
partition of the stopped attempt: serving table, export and history always come from one attempt.
A run stopped in step 5 is complete; the next one catches up in step 2. The run log records each
attempt's steps and names the folders that stopped attempts have left.
Generations are numbered by the serving table itself: rows that others append between two runs stay.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratecraft.config import PricingConfig
from ratecraft.operators import history as hs
from ratecraft.operators import rates as rt
from ratecraft.operators import serving as sv
from ratecraft.plans import pricing as pr
from ratecraft.plans import published as pb
from ratecraft.sinks.export import export_report
from ratecraft.sinks.fs import materialize, remove_folder
from ratecraft.sinks import run_log
from ratecraft.sinks.history_store import HistoryStore
from ratecraft.sinks.index_store import LatestIndexStore
from ratecraft.sinks.serving_store import ServingStore
from ratecraft.sources.tables import Tables


@dataclass(frozen=True)
class RunResult:
    version: int
    serving_generation: int
    export_path: str
    records: DataFrame


def pricing_run(spark: SparkSession, tables: Tables, history: HistoryStore, serving: ServingStore,
                export_root: str, cfg: PricingConfig, run_time: dt.datetime | None = None,
                staging_root: str | None = None, latest_snapshots: DataFrame | None = None) -> RunResult:
    """Run one night; ``latest_snapshots`` optionally replaces the snapshot reduction (see ``demand_base``)."""
    version = history.next_version()
    # A stopped run is started anew under the same version; each attempt has folders of its own.
    attempt = f"version={version}-{uuid.uuid4().hex[:12]}"
    staging = f"{(staging_root or history.root + '/staging').rstrip('/')}/{attempt}"
    export_path = f"{export_root.rstrip('/')}/{attempt}"
    log = run_log.RunLog(spark, f"{history.root}/runs")
    record = lambda step, **paths: log.write(attempt, step, version, cfg.as_of, **paths)
    record(run_log.STARTED, staging=staging, export=export_path)
    index = LatestIndexStore(spark, f"{history.root}/latest-index")

    def published_prices() -> DataFrame:
        index.take_up(history)
        return materialize(pb.published_prices(index.read(), tables.room_types, tables.rates, tables.events,
                                               tables.coefficients, cfg), f"{staging}/published")

    # Independent steps run as concurrent Spark jobs so small stages do not leave cores idle.
    with ThreadPoolExecutor(max_workers=2) as pool:
        published_job = pool.submit(published_prices)
        priced_job = pool.submit(lambda: materialize(
            pr.dynamic_prices_from_tables(tables, cfg, pr.demand_base(tables, cfg, latest_snapshots)),
            f"{staging}/priced"))
        published, priced = published_job.result(), priced_job.result()

        publish_job = pool.submit(serving.publish, sv.published_overlay(priced, published), run=version)
        export_job = pool.submit(export_report, priced, export_path)
        generation = publish_job.result()
        record(run_log.PUBLISHED, serving=serving.path(generation))
        export_job.result()
        record(run_log.EXPORTED)

    scope = rt.pricing_scope(tables.hotel, tables.room_types)
    records = hs.price_records(priced, scope, version, hs.default_run_time(cfg, run_time))
    history.append(records, version)
    record(run_log.RECORDED)
    index.take_up(history)
    remove_folder(spark, staging)
    return RunResult(version, generation, export_path, history.read_version(version))
