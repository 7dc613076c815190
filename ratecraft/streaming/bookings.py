"""Daily reservation KPIs per hotel, maintained while reservations arrive as a stream.

Reservations stream in; their guests, prices, offers and room-type links are
joined from the tables as they stand (stream-static joins), so children that
were stored before their reservation arrives are found when it does. Spark's
streaming aggregation keeps the per-(hotel, night) sums in its state store;
each micro-batch emits the updated days into a changelog table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratecraft.config import PricingConfig
from ratecraft.operators import bookings as bk
from ratecraft.sources.schemas import BOOKING
from ratecraft.sources.tables import Tables, nan_to_null
from ratecraft.streaming.changelog import ChangelogTable

KEYS = ("hotel_id", "considered_date")
KPI_SCHEMA = ("hotel_id long, considered_date date, cf_occ double, no_rooms long, cf_adr_by_room double, "
              "net_room_revenue double, revpar double, inventory_rooms long")


def booking_kpi_stream(reservations: DataFrame, tables: Tables, cfg: PricingConfig) -> DataFrame:
    """Streaming KPI rows from a stream of reservations and the static child tables."""
    lines = bk.booking_lines(nan_to_null(reservations), tables.guests, tables.booking_prices, tables.facilities,
                             tables.booking_room_types, tables.room_types)
    return bk.with_kpis(bk.daily_booking_sums(lines, cfg), bk.hotel_capacity(tables.room_types))


def start_booking_kpis(spark: SparkSession, source: str, tables: Tables, table_path: str, checkpoint: str,
                       cfg: PricingConfig, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(BOOKING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sink = ChangelogTable(spark, table_path, KEYS)
    writer = (booking_kpi_stream(reader.parquet(source), tables, cfg).writeStream.outputMode("update")
              .foreachBatch(sink.write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_booking_kpis(spark: SparkSession, table_path: str) -> DataFrame:
    """Current KPI rows of the stream's result table (empty before the first batch)."""
    out = ChangelogTable(spark, table_path, KEYS).read(list(bk.KPI_COLUMNS))
    if out is None:
        return spark.createDataFrame([], KPI_SCHEMA)
    return out
