"""Exact duplicates of whole texts by composable polynomial fingerprints.

A text's bytes are cut into chunks. Each chunk is hashed as a polynomial modulo two primes,
all chunks at once, and the chunk hashes combine by shifting each one by the length of what
follows it. Texts with equal length and fingerprint are then compared chunk by chunk: Spark
keeps the least and the greatest chunk of each position, which it combines inside the map
tasks, so a group of any size sends one chunk per position and task. Groups whose chunks
differ (fingerprint collisions) are divided by SHA-256.

A null text counts as empty. Rows that repeat an id count as rows of their own in the group
size; the row with the largest id stays, and rows sharing that id stay together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ratecraft.llm.joins import join_small
from ratecraft.llm.text import blocks, utf8
from ratecraft.session import map_arrow, materialise

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525)
CHUNK_BYTES = 256
COMPARED_BYTES = 1 << 16


def powers(base: int, count: int, prime: int) -> np.ndarray:
    """``base`` to the powers 0 to count - 1, modulo ``prime``."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out[:count]


def combine(left: int, right: int, right_bytes: int, which: int = 0, primes=PRIMES) -> int:
    """Hash of two adjoining byte strings from their hashes."""
    return (left * pow(BASES[which], right_bytes, primes[which]) + right) % primes[which]


def fingerprints(data: np.ndarray, bounds: np.ndarray, primes=PRIMES) -> np.ndarray:
    """62-bit polynomial fingerprint of each document's bytes."""
    out = np.zeros(len(bounds) - 1, np.int64)
    weights = np.stack([powers(b, CHUNK_BYTES, p)[::-1] for b, p in zip(BASES, primes)], axis=1).astype(np.float64)
    for i, j in blocks(bounds):
        sizes = np.diff(bounds[i:j + 1])
        chunks = -(-sizes // CHUNK_BYTES)
        ends = np.cumsum(chunks)
        # Zero bytes in front leave a polynomial's value unchanged, so each text is set flush right.
        flat = np.zeros(int(ends[-1]) * CHUNK_BYTES, np.uint8)
        for end, start, size in zip((ends * CHUNK_BYTES).tolist(), bounds[i:j].tolist(), sizes.tolist()):
            flat[end - size:end] = data[start:start + size]
        hashes = flat.reshape(-1, CHUNK_BYTES).astype(np.float64) @ weights  # below 2**53, so exact
        following = np.repeat(ends, chunks) - 1 - np.arange(ends[-1])
        full = np.flatnonzero(chunks)
        for which, prime in enumerate(primes):
            shift = powers(pow(BASES[which], CHUNK_BYTES, prime), int(chunks.max(initial=0)) + 1, prime)
            moved = hashes[:, which].astype(np.uint64) % np.uint64(prime) * shift[following] % np.uint64(prime)
            if full.size:
                total = np.add.reduceat(moved, (ends - chunks)[full]) % np.uint64(prime)
                out[i + full] = (out[i + full] << 31) | total.astype(np.int64)
    return out


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", primes=PRIMES) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    whole = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    whole = whole.withColumn("content", F.xxhash64("body"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.diff(bounds)),
                 pa.array(fingerprints(data, bounds, primes)), pa.array(digests, pa.string())],
                ["doc", "content", "n_bytes", "fingerprint", "text_sha256"])

    schema = StructType([whole.schema["doc"], StructField("content", LongType()), StructField("n_bytes", LongType()),
                         StructField("fingerprint", LongType()), StructField("text_sha256", StringType())])
    prints = materialise(map_arrow(whole, describe, schema), "fingerprints")
    key = ["n_bytes", "fingerprint"]
    groups = prints.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    suspects = materialise(prints.join(groups, key).select("doc", "content", *key).distinct(), "same-fingerprint")

    # Chunkwise comparison of all texts that share a fingerprint.
    body = F.col("body").cast("binary")
    pieces = F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.length(body) - 1, F.lit(0)) / COMPARED_BYTES)),
                         lambda i: F.substring(body, (i * COMPARED_BYTES + 1).cast("int"), F.lit(COMPARED_BYTES)))
    chunks = join_small(whole, suspects, ["doc", "content"]).select(*key, F.posexplode(pieces).alias("part", "chunk"))
    differing = (chunks.groupBy(*key, "part").agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
                 .filter("least != greatest").select(*key, F.lit(True).alias("collision")).distinct())
    differing = materialise(differing, "collisions")

    classed = prints.join(differing, key, "left").withColumn(
        "part_of", F.when(F.col("collision"), F.col("text_sha256")).otherwise("")).drop("collision", "content")
    key = [*key, "part_of"]
    kept = classed.groupBy(*key).agg(F.max("doc").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return classed.join(kept, key).select(
        F.col("doc").alias(doc_id), "keep_id", "group_size", F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
