"""Finds passages of benchmark items in training documents, and removes them or their documents.

The windows of ``width`` consecutive words of all items go to every worker as a set of hashes.
Tasks hash the word windows of whole documents, look them up, and compare the words of each hit.
An item shorter than a window is one window of its own length.

Only ``MAX_INDEX_BYTES`` of item texts are broadcast at a time. A larger benchmark is divided
into blocks; the documents are scanned once a block and the findings merged.

Letters A to Z count as lower case; words consist of digits, letters and all characters beyond
ASCII. A null text has no words, and an item without words hits nothing. Items that share an id
count once; an item without an id has the empty id. Repeated documents each keep their row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ratecraft.llm.text import ALPHANUMERIC, Words, blocks, scan_words, utf8, word_runs
from ratecraft.session import map_arrow, materialise

MAX_INDEX_BYTES = 32 << 20
KNOWN_WINDOWS = 50_000


class WindowIndex:
    """Word windows of benchmark items as sorted hashes, with the items' words to verify a hit.

    It takes some 30 bytes a word, and is built once and sent to the workers. What a worker adds is not sent.
    """

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.names, self.width, self.known = [name for name, _ in items], width, {}
        data, bounds = utf8(pa.array([text for _, text in items], pa.string()))
        parts, n_words, n_bytes = [], 0, 0
        for i, j in blocks(bounds):
            words = scan_words(data, bounds[i:j + 1], ALPHANUMERIC)
            runs, counts = np.stack(word_runs(words.hashes, width)), np.diff(words.first)
            length, at = np.repeat(np.minimum(counts, width), counts), np.arange(len(words.hashes))
            at = at[at + length <= np.repeat(words.first[1:], counts)]
            parts.append((runs[length[at] - 1, at], at + n_words, words.starts + n_bytes, words.ends + n_bytes,
                          words.first[:-1] + n_words, words.text))
            n_words, n_bytes = n_words + len(words.hashes), n_bytes + len(words.text)
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.uint64)] * 6
        hashes, at, starts, ends, first, self.text = columns
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.at = hashes[order], at[order].astype(np.uint32)
        self.starts, self.ends = starts.astype(np.uint32), ends.astype(np.uint32)
        self.first = np.append(first, n_words).astype(np.int64)
        self.lengths = sorted({min(width, n) for n in np.unique(np.diff(self.first)).tolist()} - {0})

    @cached_property
    def maybe(self) -> np.ndarray:
        """Marks the low bits of all hashes, to pass over most other windows at once."""
        marks = np.zeros(1 << min(26, max(16, (16 * len(self.hashes)).bit_length())), bool)
        marks[self.hashes & np.uint64(len(marks) - 1)] = True
        return marks

    def holders(self, low: int) -> dict[tuple[int, bytes], set[str]]:
        """Items by length and words of the windows whose hash stands at ``low`` and after it."""
        if low not in self.known:
            if len(self.known) >= KNOWN_WINDOWS:
                self.known.clear()
            found = self.known[low] = {}
            for at in self.at[low:np.searchsorted(self.hashes, self.hashes[low], "right")].tolist():
                item = int(np.searchsorted(self.first, at, "right")) - 1
                length = min(self.width, int(self.first[item + 1] - self.first[item]))
                found.setdefault((length, spelled(self, at, length)), set()).add(self.names[item])
        return self.known[low]

    def find(self, words: Words, runs: list[np.ndarray]) -> Iterator[tuple[int, int, set[str]]]:
        """Position, length and items of each window that occurs within one document."""
        for length in self.lengths:
            hashes = runs[length - 1]
            places = np.flatnonzero(self.maybe[hashes & np.uint64(len(self.maybe) - 1)])
            document = np.searchsorted(words.first, places, "right")
            places = places[places + length <= words.first[document]]
            low = np.searchsorted(self.hashes, hashes[places])
            same = self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes[places]
            for at, key in zip(places[same].tolist(), low[same].tolist()):
                if items := self.holders(key).get((length, spelled(words, at, length))):
                    yield at, length, items


def spelled(words: Words | WindowIndex, at: int, length: int) -> bytes:
    """The words of a window, joined by blanks."""
    return b" ".join(words.text[a:b].tobytes() for a, b in
                     zip(words.starts[at:at + length].tolist(), words.ends[at:at + length].tolist()))


def merged(spans: list[int]) -> list[int]:
    """Union of half-open spans given as start, end, start, end, ..."""
    out: list[int] = []
    for start, end in sorted(zip(spans[::2], spans[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text",
                   max_index_bytes: int = MAX_INDEX_BYTES) -> DataFrame:
    """One row per document: id, ``n_words``, ``spans`` and ``items``.

    ``spans`` lists the start and end word of each hit passage in turn, ``items`` the ids of the
    benchmark items whose windows occur.
    """
    whole = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    whole = whole.withColumn("content", F.xxhash64("body"))
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                             F.coalesce(F.col(item_text), F.lit("")).alias("words"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("words") + F.octet_length("item")), F.lit(0))).first()[0]
    passes = 1 + size // max_index_bytes
    schema = StructType([whole.schema["doc"], StructField("content", LongType()), StructField("n_words", LongType()),
                         StructField("spans", ArrayType(LongType())), StructField("items", ArrayType(StringType()))])

    def scan(block: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == block).collect()  # bounded by size
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex([tuple(x) for x in rows], width))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = index.value
            for batch in batches:
                data, bounds = utf8(batch.column(1))
                n_words, spans, names = [], [[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)]
                for i, j in blocks(bounds):
                    words = scan_words(data, bounds[i:j + 1], ALPHANUMERIC)
                    n_words.extend(np.diff(words.first).tolist())
                    for at, length, found in windows.find(words, word_runs(words.hashes, width)):
                        document = int(np.searchsorted(words.first, at, "right")) - 1
                        start = at - int(words.first[document])
                        spans[i + document] += [start, start + length]
                        names[i + document] |= found
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(n_words, pa.int64()),
                     pa.array([merged(x) for x in spans], pa.list_(pa.int64())),
                     pa.array([sorted(x) for x in names], pa.list_(pa.string()))], schema.names)

        return map_arrow(whole, find, schema)

    if passes == 1:
        return scan(0).drop("content").withColumnRenamed("doc", doc_id)

    found = materialise(scan(0), "benchmark-hits")
    for block in range(1, passes):
        found = found.union(materialise(scan(block), "benchmark-hits"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([merged(x) for x in batch.column(3).to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], spans, batch.column(4)], schema.names)

    rows = found.groupBy("doc", "content", "n_words").agg(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count(F.lit(1)) / passes).cast("int").alias("copies"))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies", "copy")
    return map_arrow(rows, merge, schema).drop("content").withColumnRenamed("doc", doc_id)


def remove_passages(docs: DataFrame, hits: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words in ``spans`` of ``hits``; ids must be unique."""
    joined = docs.join(hits.filter(F.size("spans") > 0).select(doc_id, F.col("spans").alias("_spans")), doc_id, "left")
    names = docs.columns
    at, hit = names.index(text), len(names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for row, spans in enumerate(batch.column(hit).to_pylist()):
                if spans:
                    words = scan_words(*utf8(pa.array([texts[row]])), ALPHANUMERIC)
                    raw, left, kept = texts[row].encode(), 0, []
                    for first, last in zip(spans[::2], spans[1::2]):
                        kept.append(raw[left:words.starts[first]])
                        left = int(words.ends[last - 1])
                    texts[row] = b"".join([*kept, raw[left:]]).decode()
            columns = [*batch.columns[:hit]]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return map_arrow(joined.select(*names, "_spans"), cut, docs.schema)
