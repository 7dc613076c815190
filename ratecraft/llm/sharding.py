"""Reproducible shuffle of a table into equal shards.

Rows are numbered in key order. A keyed Feistel network permutes the numbers; cycle walking
keeps the permutation within the row count. The permuted number p gives shard ``p % shards``
and slot ``p // shards``, so anyone can compute a row's place from its number, the row count
and the seed. Shard sizes differ by one row at most.

Null keys come first. Rows with equal keys are ordered by their other columns, so repeated
rows share no slot and swapping them changes nothing. An empty table gives an empty result.

``write_shards`` writes whole documents at their places, each shard in slot order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructType

from ratecraft.llm.joins import join_small
from ratecraft.llm.ordering import RANGE_ROWS, global_offsets, local_offsets
from ratecraft.llm.text import mix
from ratecraft.session import map_arrow, materialise

ROUNDS = 6
FILE_BYTES = 256 << 20


def permute(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Places of row numbers below ``count`` in the permutation that ``seed`` selects."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed], np.uint64)))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while walking.size:
        left, right = out[walking] >> shift, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to narrow rows, one per document.

    Pass the key and small columns only; ``write_shards`` joins the texts.
    """
    rows = materialise(rows.selectExpr("*", "1 AS _one"), "shard-rows")
    count = rows.count()
    keys = [key, *(c for c in rows.columns if c not in (key, "_one"))]
    numbered = materialise(local_offsets(rows, 1 + count // RANGE_ROWS, keys, "_one"), "row-numbers")
    numbered = global_offsets(numbered, "_one").drop("_one")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = permute(batch.column(batch.num_columns - 1).to_numpy(), count, seed)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array((places % shards).astype(np.int32)), pa.array(places // shards)],
                [*batch.schema.names[:-1], "shard", "slot"])

    schema = StructType(numbered.schema.fields[:-1]).add("shard", IntegerType()).add("slot", LongType())
    return map_arrow(numbered, place, schema)


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", shards: int = 16, seed: int = 0,
                 file_bytes: int = FILE_BYTES) -> None:
    """Write all rows of ``docs`` to the new folder ``path``, with their ``slot``.

    Each folder ``shard=<number>/file=<number>`` holds one Parquet file in slot order, and a shard's
    files follow each other by number. The rows of a file, without its last one, have less than
    ``file_bytes`` bytes before compression; nested columns count as 8.
    """
    # Two hashes of the whole row stand for it, so that repeated keys find their own places.
    content, row = [x for c in docs.columns for x in (F.col(c), F.col(c).isNull())], ["_a", "_b"]
    rows = docs.select("*", F.xxhash64(*content).alias("_a"), F.xxhash64(F.lit(1), *content).alias("_b"))
    size = F.lit(0).cast("long")
    for field in docs.schema:
        text = isinstance(field.dataType, (StringType, BinaryType))
        size += F.coalesce(F.octet_length(field.name), F.lit(0)) if text else F.lit(8)
    places = materialise(assign_shards(rows.select(key, *row, size.alias("_size")), key, shards, seed), "places")
    ranges = 1 + places.count() // RANGE_ROWS
    numbered = materialise(local_offsets(places.drop(key), ranges, ["shard", "slot"], "_size"), "shard-offsets")
    places = global_offsets(numbered, "_size").select(
        *row, "shard", "slot", F.floor(F.col("start") / file_bytes).cast("int").alias("file"))

    # Equal rows have several places; one of them is written to all.
    repeated = materialise(places.groupBy(*row).count().filter("count > 1").select(*row), "repeated-rows")
    if not repeated.isEmpty():
        single = join_small(rows, repeated, row, "left_semi").groupBy(*row).agg(
            F.min(F.struct(*docs.columns)).alias("first")).select(*row, "first.*")
        rows = join_small(rows, repeated, row, "left_anti").unionByName(single)
    (rows.join(places, row).drop(*row).repartition("shard", "file").sortWithinPartitions("shard", "file", "slot")
     .write.partitionBy("shard", "file").parquet(path))
