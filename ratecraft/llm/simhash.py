"""Near duplicates by SimHash: 64-bit fingerprints, joined with themselves through binary tries.

1. A text's three-word shingles are hashed (XXH64), repeats included. A bit of the fingerprint is set if
   more than half of the hashes have it.
2. Fingerprints within three differing bits agree in one quarter of their bits at least. Distinct
   fingerprints meet in one group for each of their quarters, so a link is found in some group.
3. Within groups, a binary trie over the fingerprints is joined with itself: pairs of nodes are
   followed down together, their differing bits add up, and pairs beyond three are dropped with all
   that lies below them. Thousands of groups are followed at once.
4. Groups too large for a task are divided by those of their bits that halve them best. Parts that differ
   in three or fewer of these bits still meet, two at a time.

Links leave a task as one link from each fingerprint to its lowest relative there, never as all pairs.
A null, empty or blank text has the fingerprint zero, and is linked like any other. A text with fewer
than three words is one shingle. Rows that repeat an id are judged by their own texts. An empty table
gives no rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratecraft.llm.components import components
from ratecraft.llm.joins import join_counted, join_small
from ratecraft.session import map_arrow, materialise

SHINGLE_WORDS, SEED, MOST_BITS = 3, 42, 3
GROUP_SIZE = 50_000
TASK_VALUES = 200_000
NODE_PAIRS = 1 << 20
_TOP = np.uint64(1 << 63)


def fingerprint(text: str | None) -> int:
    """64-bit SimHash of a text, as a signed integer."""
    from xxhash import xxh64_intdigest
    words = (text or "").encode().lower().split()  # both act on ASCII only
    shingles = zip(*(words[k:] for k in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words] * bool(words)
    hashes = map(partial(xxh64_intdigest, seed=SEED), map(b" ".join, shingles))
    counts, n = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(itertools.islice(hashes, 1 << 16), np.uint64)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def trie_pairs(values: np.ndarray, nodes: np.ndarray, most: int = MOST_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of ``values`` within ``most`` differing bits, below the given pairs of trie nodes.

    A node is a range of sorted values. ``nodes`` has the columns first start, first end, second start and
    second end; a node beside itself gives the pairs within it.
    """
    ones: dict[int, np.ndarray] = {}
    todo = [(63, nodes, np.zeros(len(nodes), np.int8))]
    while todo:
        depth, nodes, differing = todo.pop()
        if len(nodes) > NODE_PAIRS:  # deepest first, so that few pairs of nodes wait at a time
            half = len(nodes) // 2
            todo += [(depth, nodes[:half], differing[:half]), (depth, nodes[half:], differing[half:])]
            continue
        single = (nodes[:, 1] - nodes[:, 0] == 1) & (nodes[:, 3] - nodes[:, 2] == 1)
        if single.any() or depth < 0:
            a, b = nodes[single, 0], nodes[single, 2]
            near = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= most)
            if near.any():
                yield a[near], b[near]
            nodes, differing = nodes[~single], differing[~single]
        if not len(nodes):
            continue
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum((values >> np.uint64(depth)) & np.uint64(1), dtype=np.int64)])
        start, end, start2, end2 = nodes.T
        middle, middle2 = end - (ones[depth][end] - ones[depth][start]), end2 - (ones[depth][end2] - ones[depth][start2])
        same = start == start2
        children = [(start, middle, start2, middle2, differing), (middle, end, middle2, end2, differing),
                    (start, middle, middle2, end2, differing + 1),
                    (middle, end, np.where(same, middle2, start2), middle2, differing + 1)]  # within a node, once is enough
        below = np.concatenate([np.stack(child[:4], axis=1) for child in children])
        differing = np.concatenate([child[4] for child in children])
        live = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (differing <= most)
        todo.append((depth - 1, below[live], differing[live]))


def lowest_relatives(values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each value, the place of the first one that it reaches over near pairs."""
    label = np.arange(len(values))
    for a, b in trie_pairs(values, nodes):
        while True:
            a, b = label[a], label[b]
            apart = a != b
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    return label


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within groups, many groups at a time.

    Rows are sorted by group (``quarter``, ``low``, ``high``), ``side`` and ``print``. Rows of a group are
    compared with each other if its two parts are one, else with those of the other side.
    """
    def begins(keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))

    def solve(rows: np.ndarray) -> pa.RecordBatch:
        starts, sides = begins(rows[:, :3]), begins(rows[:, :4])
        ends, side_ends = np.append(starts[1:], len(rows)), np.append(sides[1:], len(rows))
        first_end = side_ends[np.searchsorted(sides, starts)]
        within = rows[starts, 1] == rows[starts, 2]
        nodes = np.stack([starts, first_end, np.where(within, starts, first_end), ends], axis=1)
        values = rows[:, 4].copy().view(np.uint64) ^ _TOP  # signed integers in order, as unsigned ones
        label = lowest_relatives(values, nodes[nodes[:, 2] < nodes[:, 3]])
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(rows[linked, 4]), pa.array(rows[label[linked], 4])], ["a", "b"])

    held, n, enough = [], 0, TASK_VALUES
    for batch in batches:
        held.append(np.stack([column.to_numpy().astype(np.int64) for column in batch.columns], axis=1))
        n += batch.num_rows
        if n >= enough:
            rows = np.concatenate(held)
            last = begins(rows[:, :3])[-1]  # this group may go on in the next batch
            if last:
                yield solve(rows[:last])
            held, n = [rows[last:]], len(rows) - last
            enough = max(TASK_VALUES, 2 * n)
    if n:
        yield solve(np.concatenate(held))


def groups(prints: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """Each fingerprint in the group of each of its quarters; large groups are divided into parts that meet in pairs."""
    quarters = F.array(*[F.expr(f"{k << 16} + (shiftrightunsigned(print, {16 * k}) & 65535)").cast("int") for k in range(4)])
    rows = prints.select(F.explode(quarters).alias("quarter"), "print")
    sizes = materialise(rows.groupBy("quarter").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > group_size), "large-groups")
    whole = lambda df: df.select("quarter", *(F.lit(0).cast("long").alias(c) for c in ("low", "high", "side")), "print")
    if sizes.isEmpty():
        return whole(rows)
    large, small = join_small(rows, sizes, ["quarter"]), join_small(rows, sizes.select("quarter"), ["quarter"], "left_anti")
    ones = F.array(*[F.sum(F.expr(f"shiftrightunsigned(print, {b}) & 1")) for b in range(64)])
    split = large.groupBy("quarter", "n").agg(ones.alias("ones")).selectExpr(
        "quarter", f"least(16, cast(ceil(log2(n / {group_size})) AS int)) AS size",
        "transform(array_sort(transform(ones, (c, i) -> struct(abs(2 * c - n) AS off, i AS bit))), x -> x.bit) AS bits").selectExpr(
        "quarter", "slice(bits, 1, size) AS bits",
        f"filter(sequence(0L, shiftleft(1L, size) - 1), m -> bit_count(m) <= {MOST_BITS}) AS changes")
    parts = join_small(large, materialise(split, "split-bits"), ["quarter"]).withColumn(
        "part", F.expr("aggregate(bits, 0L, (code, b) -> 2 * code + (shiftrightunsigned(print, b) & 1))"))
    met = parts.select("quarter", "print", "part", F.explode("changes").alias("change")).withColumn(
        "other", F.col("part").bitwiseXOR(F.col("change")))
    divided = met.select("quarter", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                         (F.col("part") > F.col("other")).cast("long").alias("side"), "print")
    return whole(small).unionByName(divided)


def similar_prints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", group_size: int = GROUP_SIZE) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest linked id."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc", "print"])

    own = StructType([StructField("doc", docs.schema[doc_id].dataType), StructField("print", LongType())])
    prints = materialise(map_arrow(docs.select(doc_id, text), sketch, own), "fingerprints")
    classes = materialise(prints.groupBy("print").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n")), "distinct-prints")

    key = ["quarter", "low", "high"]
    together = groups(classes.select("print"), group_size).repartition(*key).sortWithinPartitions(*key, "side", "print")
    found = components(map_arrow(together, _link, "a long, b long"))
    labelled = classes.join(found.withColumnRenamed("doc", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    lowest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = materialise(labelled.join(lowest, "component").select("print", "component_id", "n"), "components")
    return join_counted(prints, labelled, "print").select(
        F.col("doc").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
