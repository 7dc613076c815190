"""Latest hotel-total snapshot per company and stay date, maintained over a stream.

Snapshots arrive as files. Spark's fault-tolerant state store keeps, for every
company and stay date, the rows taken at the latest capture time. A late capture
older than those changes nothing, one at the same time joins the tied rows, a
newer one replaces them. Each micro-batch emits the current rows of the keys it
changed into a changelog table.

The stay dates of one company and year share a state entry, so that one call of
the state function, a small numpy helper, updates up to 366 of them. It sees only
the new rows of that year and the rows kept so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ratecraft.session import ship_package
from ratecraft.sources.schemas import SNAPSHOT
from ratecraft.sources.tables import nan_to_null
from ratecraft.streaming.changelog import ChangelogTable

KEYS = ("company_id", "considered_date")
COLUMNS = [f.name for f in SNAPSHOT.fields]
#: Rows kept in the state; ``day`` is the day of the year, 0 for a missing stay date.
KEPT = pa.schema([("day", pa.int32()), ("created_date", pa.timestamp("us")), ("net_room_revenue", pa.float64()),
                  ("no_rooms", pa.int64()), ("inventory_rooms", pa.int64()), ("cf_occ", pa.float64()),
                  ("cf_adr_by_room", pa.float64())])
STATE_OUTPUT = ("company_id long, year int, day int, created_date timestamp_ntz, net_room_revenue double, "
                "no_rooms long, inventory_rooms long, cf_occ double, cf_adr_by_room double")


def keep_latest(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """State update for one company and year: keep each day's rows at the greatest capture time seen so far."""
    rows = pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), KEPT).to_pandas() if state.exists else None
    fresh = np.zeros(0 if rows is None else len(rows), bool)
    for new in batches:
        new = new[KEPT.names]
        rows = new if rows is None else pd.concat([rows, new], ignore_index=True)
        fresh = np.append(fresh, np.ones(len(new), bool))
        day, taken = rows["day"].to_numpy(), rows["created_date"].to_numpy().astype("datetime64[us]").astype(np.int64)
        newest = np.full(367, np.iinfo(np.int64).min)
        np.maximum.at(newest, day, taken)
        latest = taken == newest[day]
        rows, fresh = rows[latest], fresh[latest]
    if not fresh.any():
        return
    state.update((pa.RecordBatch.from_pandas(rows, KEPT, preserve_index=False).serialize().to_pybytes(),))
    day, changed = rows["day"].to_numpy(), np.zeros(367, bool)
    changed[day[fresh]] = True
    out = rows[changed[day]]
    company_id, year = (pd.array([part] * len(out), "Int64") for part in key)
    yield out.assign(company_id=company_id, year=year)


def latest_snapshot_stream(stream: DataFrame) -> DataFrame:
    """Streaming rows: the current latest hotel-total rows of every key changed in a batch."""
    rows = nan_to_null(stream).filter(F.col("hotel_booking_room_type_id").isNull()
                                      & F.col("created_date").isNotNull())
    year = F.unix_date(F.trunc("considered_date", "year")).alias("year")
    day = F.coalesce(F.dayofyear("considered_date"), F.lit(0)).alias("day")
    latest = rows.select("company_id", year, day, *KEPT.names[1:]).groupBy("company_id", "year").applyInPandasWithState(
        keep_latest, outputStructType=STATE_OUTPUT, stateStructType="rows binary", outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout)
    return (latest.withColumn("considered_date", F.date_from_unix_date(F.col("year") + F.col("day") - 1))
            .withColumn("hotel_booking_room_type_id", F.lit(None).cast("long")).select(*COLUMNS))


def start_latest_snapshots(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from a folder (or file pattern) of snapshot Parquet files.

    A batch takes all files that have arrived, or ``max_files_per_trigger`` of them.
    """
    ship_package(spark)
    reader = spark.readStream.schema(SNAPSHOT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    sink = ChangelogTable(spark, table_path, KEYS)
    writer = (latest_snapshot_stream(stream).writeStream.outputMode("update")
              .foreachBatch(sink.write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_snapshots(spark: SparkSession, table_path: str) -> DataFrame:
    out = ChangelogTable(spark, table_path, KEYS).read(COLUMNS)
    return out if out is not None else spark.createDataFrame([], SNAPSHOT)
