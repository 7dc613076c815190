"""Near duplicates: circulant MinHash, banding, and exact Jaccard similarity of whole shingle sets.

1. Each text becomes a set of hashed word shingles. Equal sets are one class from here on.
2. Two fixed permutations give all signature coordinates: the first places a shingle on a
   circle, the second ranks the places, and coordinate k reads the second one shifted by k.
   The ranks of one shingle for all k are thus one contiguous slice of a table.
3. Signatures are cut into bands. Classes that agree on a band are candidates. With 48 bands of
   6 coordinates, a pair at similarity 0.8 is missed with probability 5e-7, a closer one less.
4. The classes of a bucket gather around its pivot, the class that agrees with the most others.
   The star around a pivot is cut into tiles of bounded size that all hold the pivot, and every
   pair in a tile is compared exactly by one matrix product. No pair becomes a row.
5. Classes of a star of several tiles that stay apart from the pivot's component are compared
   with the star's other tiles as well, so no link is lost.

A null or empty text has no shingles and is linked with nothing. A text shorter than a shingle
counts as one shingle. Rows that share an id share a component. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ratecraft.llm.components import components
from ratecraft.llm.joins import join_small
from ratecraft.llm.text import BETWEEN_BLANKS, blocks, mix, scan_words, utf8, word_runs
from ratecraft.session import map_arrow, materialise

BANDS, ROWS = 48, 6
CIRCLE_BITS = 22
TILE_DOCS, TILE_SHINGLES = 1_000, 1_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashed shingles of ``width`` words, document by document."""
    for i, j in blocks(bounds):
        words = scan_words(data, bounds[i:j + 1], BETWEEN_BLANKS)
        first, rolled = words.first, word_runs(words.hashes, width)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            n = b - a
            if n == 0:
                yield words.hashes[:0]
            elif n < width:
                yield rolled[n - 1][a:a + 1]
            else:
                own = np.sort(rolled[-1][a:b - width + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]


class Circulant:
    """Signatures from two permutations, the second one shifted by each coordinate's number."""

    def __init__(self, coordinates: int, seed: int = 1):
        rng, size = np.random.default_rng(seed), 1 << CIRCLE_BITS
        self.place = rng.permutation(size).astype(np.uint32)
        rank = rng.permutation(size).astype(np.uint32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([rank, rank[:coordinates]]), coordinates)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = self.place[shingles >> np.uint64(64 - CIRCLE_BITS)]
        parts = [self.shifted[places[i:i + 1024]].min(axis=0) for i in range(0, len(places), 1024)]
        return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    rows = signature.reshape(bands, -1).astype(np.uint64)
    key = np.arange(bands, dtype=np.uint64)
    for k in range(rows.shape[1]):
        key = mix(key * _ODD + rows[:, k])
    return key.view(np.int64)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches by links of ``percent`` % Jaccard similarity or more."""
    n, sizes = len(sets), np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    use = counts[shingle] > 1
    owner, column = owner[use], shared[shingle[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, step = np.zeros((n, n), np.float32), 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [at, at + step])
        member = np.zeros((n, step), np.float32)
        member[owner[a:b], column[a:b] - at] = 1
        common += member @ member.T
    common = common.astype(np.int64)
    link = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    label = np.arange(n)
    while True:
        lower = np.minimum(label, np.where(link, label[None, :], n).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def by_key(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows of each key from batches sorted by their first ``keys`` columns."""
    held, last = [], None
    for batch in batches:
        names = list(zip(*(batch.column(k).to_pylist() for k in range(keys))))
        at = 0
        for i, name in enumerate(names):
            if name != last:
                if i > at:
                    held.append(batch.slice(at, i - at))
                if held:
                    yield pa.Table.from_batches(held)
                held, last, at = [], name, i
        if len(names) > at:
            held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)


def _exact_links(whole: DataFrame, tiles: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the documents of each tile (columns ``doc``, ``pivot``, ``tile``)."""
    places = materialise(tiles.groupBy("doc").agg(F.collect_set(F.struct("pivot", "tile")).alias("places")), "tiles")
    texts = join_small(whole, places, ["doc"]).select("doc", "places", "body")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(*utf8(part.column(2)), width))
                offsets = np.cumsum([0, *map(len, sets)])
                flat = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)],
                    ["doc", "places", "shingles"])

    schema = StructType([texts.schema["doc"], texts.schema["places"], StructField("shingles", ArrayType(LongType()))])
    rows = map_arrow(texts, shingle, schema).select(F.explode("places").alias("place"), "doc", "shingles")
    rows = rows.select("place.pivot", "place.tile", "doc", "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in by_key(batches, 2):
            docs = tile.column(2).combine_chunks()
            docs = docs.chunk(0) if isinstance(docs, pa.ChunkedArray) else docs
            sets = [x.values.to_numpy() for x in (y for chunk in tile.column(3).chunks for y in chunk)]
            label = linked(sets, percent)
            joined = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([docs.take(pa.array(joined)), docs.take(pa.array(label[joined]))], ["a", "b"])

    ids = whole.schema["doc"].dataType
    return map_arrow(rows.repartition("pivot", "tile").sortWithinPartitions("pivot", "tile"), compare,
                     StructType([StructField("a", ids), StructField("b", ids)]))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` (smallest linked id) and ``kept``."""
    whole = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("body"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Circulant(BANDS * ROWS)
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(*utf8(batch.column(1)), width):
                sizes.append(len(shingles))
                digests.append((int(mix(shingles).sum()), int(mix(shingles ^ _ODD).sum())))
                keys.append(band_keys(hasher.signature(shingles), BANDS) if len(shingles) else shingles.view(np.int64))
            a, b = np.array(digests, np.uint64).reshape(-1, 2).T.view(np.int64) if digests else ([], [])
            offsets = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(flat))], ["doc", "n_shingles", "set_a", "set_b", "bands"])

    ids = whole.schema["doc"]
    schema = StructType([ids, *(StructField(c, LongType()) for c in ("n_shingles", "set_a", "set_b")),
                         StructField("bands", ArrayType(LongType()))])
    sketches = materialise(map_arrow(whole, sketch, schema), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = materialise(sketches.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc").alias("member"))
                          .filter("member IS NOT NULL"), "shingle-sets")

    # Buckets of two classes or more.
    unique = sketches.join(classes.select(F.col("member").alias("doc")), "doc", "left_semi")
    rows = unique.select("doc", "n_shingles", F.explode("bands").alias("key"))
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = materialise(rows.join(sizes, "key"), "buckets")
    popular = members.groupBy("doc").agg(F.sum("n").alias("agreements"))
    pivots = (members.join(popular, "doc").groupBy("key")
              .agg(F.max(F.struct("agreements", "doc")).alias("best")).select("key", F.col("best.doc").alias("pivot")))
    stars = members.join(pivots, "key").select("pivot", "doc", "n_shingles").distinct()
    stars = materialise(stars, "stars")

    extent = stars.groupBy("pivot").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / TILE_DOCS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("doc"), F.col("tiles")).cast("int")
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    stars = materialise(stars.join(extent, "pivot").withColumn("own", own), "stars")
    tiles = stars.select("doc", "pivot", F.explode(F.when(F.col("doc") == F.col("pivot"), every)
                                                   .otherwise(F.array("own"))).alias("tile"))
    links = materialise(_exact_links(whole, tiles, width, percent), "links")
    found = materialise(components(links), "components")

    # Large stars: what stayed apart from the pivot's component meets the star's other tiles.
    large = stars.filter("tiles > 1")
    if not large.isEmpty():
        label = found.select("doc", "component")
        pivot_label = found.select(F.col("doc").alias("pivot"), F.col("component").alias("centre"))
        large = large.join(label, "doc", "left").join(pivot_label, "pivot", "left").withColumn(
            "apart", F.coalesce("component", "doc") != F.coalesce("centre", "pivot"))
        strays = large.groupBy("pivot").agg(F.ceil(F.sum(F.col("apart").cast("int")) / TILE_DOCS).cast("int").alias("more"))
        large = large.join(strays.filter("more > 0"), "pivot")
        stray_tile = F.pmod(F.xxhash64("doc", F.lit(1)), F.col("more")).cast("int")
        crossed = large.select("doc", "pivot", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("more") - 1), lambda k: k * F.col("tiles") + F.col("own"))).alias("tile"))
        crossing = large.filter("apart").select("doc", "pivot", F.explode(F.transform(
            every, lambda k: stray_tile * F.col("tiles") + k)).alias("tile"))
        links = links.union(_exact_links(whole, crossed.union(crossing).distinct(), width, percent))
        found = materialise(components(links), "components")

    classed = sketches.drop("bands").join(classes, same_set, "left").join(
        found.select(F.col("doc").alias("member"), "component"), "member", "left")
    component = F.coalesce("component", "member", "doc")
    return classed.select(F.col("doc").alias(doc_id), "n_shingles", component.alias("component_id"),
                          F.col("doc").eqNullSafe(component).alias("kept"))
