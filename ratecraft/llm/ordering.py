"""Running totals over a whole table in key order, without a single task that sees all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from ratecraft.session import map_arrow

#: Rows per key range when the caller knows the table's size.
RANGE_ROWS = 1_000_000


def local_offsets(df: DataFrame, ranges: int, keys: list[str], value: str) -> DataFrame:
    """Sort ``df`` by ``keys`` over ``ranges`` key ranges and add two columns.

    ``key_range`` numbers the ranges in key order, ``first`` is the sum of ``value`` over the
    earlier rows of the same range. Write the result before using ``global_offsets``.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, key_range = 0, TaskContext.get().partitionId()
        for batch in batches:
            amounts = batch.column(batch.schema.get_field_index(value)).to_numpy().astype(np.int64)
            ends = total + np.cumsum(amounts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(amounts), key_range, np.int32)), pa.array(ends - amounts)],
                [*batch.schema.names, "key_range", "first"])
            total = int(ends[-1]) if len(ends) else total

    schema = StructType([*df.schema.fields]).add("key_range", IntegerType()).add("first", LongType())
    ordered = df.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    return map_arrow(ordered, number, schema)


def global_offsets(numbered: DataFrame, value: str) -> DataFrame:
    """Turn the written result of ``local_offsets`` into table-wide offsets in ``start``.

    The totals that are broadcast hold one row per key range.
    """
    totals = numbered.groupBy("key_range").agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("key_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    return (numbered.join(F.broadcast(bases), "key_range")
            .withColumn("start", (F.col("_base") + F.col("first")).cast("long"))
            .drop("_base", "first", "key_range"))
