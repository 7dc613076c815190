"""Serving-table operators: price overlay, hotel presence, keyed update and publish.

The serving table has one row per hotel and stay date. Plain Parquet has no
in-place update, so an update is a set-based join of the current table with the
batch that produces the next table; the caller writes it as a new generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.features import day_order
from ratecraft.sources.schemas import SERVING, SERVING_MEASURES

SERVING_KEY = ("hotel_id", "considered_date")


def _best_published(published: DataFrame) -> DataFrame:
    """One published price per hotel and date: highest price, then highest index, NULL lowest."""
    best = F.max(F.struct(F.col("dynamic_price"), F.col("price_index"))).alias("_best")
    return (published.groupBy("hotel_id", F.col("date_day").alias("considered_date")).agg(best)
            .select("hotel_id", "considered_date", F.col("_best.dynamic_price").alias("_pub_price"),
                    F.col("_best.price_index").alias("_pub_index")))


def published_overlay(priced: DataFrame, published: DataFrame) -> DataFrame:
    """Fresh rows with ``price_index`` and ``dynamic_price`` taken from published prices, by date.

    Rows without a published price get NULL for both.
    """
    order = priced.columns
    return (priced.join(_best_published(published), list(SERVING_KEY), "left")
            .withColumn("price_index", F.col("_pub_index"))
            .withColumn("dynamic_price", F.col("_pub_price"))
            .select(*order))


def published_overlay_by_position(priced: DataFrame, published: DataFrame) -> DataFrame:
    """Copy published prices onto fresh rows by row position within each hotel.

    Both sides are numbered per hotel in stay-date order (ties broken by the
    remaining columns); row n of the fresh rows takes the price and index of row n
    of the published prices. A missing or duplicated date shifts every later row,
    which is what this mode is for: reproducing a positional copy exactly.
    """
    order = priced.columns
    left = priced.withColumn("_pos", F.row_number().over(Window.partitionBy("hotel_id").orderBy(*day_order(priced))))
    pub_order = [F.col(c).asc_nulls_first() for c in ("date_day", "room_type", "dynamic_price", "price_index",
                                                      "hse", "adr", "current_occupancy",
                                                      "previous_week_occupancy")]
    right = (published.withColumn("_pos", F.row_number().over(Window.partitionBy("hotel_id").orderBy(*pub_order)))
             .select("hotel_id", "_pos", F.col("price_index").alias("_pub_index"),
                     F.col("dynamic_price").alias("_pub_price")))
    return (left.join(right, ["hotel_id", "_pos"], "left")
            .withColumn("price_index", F.col("_pub_index"))
            .withColumn("dynamic_price", F.col("_pub_price"))
            .select(*order))


def hotel_exists(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Per distinct hotel of the batch, whether the target holds any row of it."""
    present = target.select("hotel_id").distinct().withColumn("_present", F.lit(True))
    return (batch.select("hotel_id").distinct()
            .join(present, "hotel_id", "left")
            .select("hotel_id", F.coalesce(F.col("_present"), F.lit(False)).alias("present")))


def to_serving(df: DataFrame) -> DataFrame:
    """Project and cast rows to the serving table's columns."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERVING.fields])


def serving_update(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Overwrite the measure columns of target rows that match the batch on hotel and date.

    NULLs in the batch overwrite too; calendar parts stay. With several batch rows
    for one key the greatest by the measure columns in order wins (NULL lowest).
    Nothing is inserted: unmatched batch rows are dropped.
    """
    best = F.max(F.struct(*[F.col(c) for c in SERVING_MEASURES])).alias("_new")
    updates = batch.groupBy(*SERVING_KEY).agg(best).withColumn("_hit", F.lit(True))
    joined = target.join(updates, list(SERVING_KEY), "left")
    cols = []
    for f in SERVING.fields:
        if f.name in SERVING_MEASURES:
            cols.append(F.when(F.col("_hit"), F.col(f"_new.{f.name}")).otherwise(F.col(f.name))
                        .cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return joined.select(*cols)


def serving_publish(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Update hotels already in the target, append hotels that are new to it.

    Routing is decided per hotel: dates of a known hotel that the target lacks are
    not inserted.
    """
    known = target.select("hotel_id").distinct()
    updated = serving_update(target, batch.join(known, "hotel_id", "left_semi"))
    appended = to_serving(batch.join(known, "hotel_id", "left_anti"))
    return updated.unionByName(appended)
