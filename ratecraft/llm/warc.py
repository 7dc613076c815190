"""Web archives of captured pages, and an index of all captures in global order.

Writing: each page becomes a WARC record with its HTTP header. Of pages with equal payloads, the
one with the smallest id is a ``response`` record; the others are ``revisit`` records that name it
and leave the payload out. A record ends in two line breaks, so Spark's text writer with that
separator writes valid archives to any store, gzip-compressed, and repeats them if a task is lost.

Index: the archives are read back record by record. Every task sorts its captures into runs by
URL key, capture time and page id. The runs are cut at sampled key boundaries, and each key range
merges its pieces of all runs with a loser tree. Ranges follow one another in key order, and
``key_range`` and ``position`` give the global order. A URL with very many captures spans several
ranges, as page ids are part of the order.

A null payload counts as empty, a null URL as an empty one. Line breaks in URLs are written as
percent codes. Repeated rows give records of their own. An empty table gives an empty index.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from ratecraft.session import map_arrow, materialise

RECORDS_PER_FILE = 4_000
RUN_CAPTURES = 50_000
RANGE_CAPTURES = 100_000
SAMPLES_PER_RANGE = 30

CAPTURE = ("url_key string, captured_at string, page_id string, url string, record_type string, refers_to string, "
           "payload_bytes long, payload_digest string, archive string, record long")
_LINE = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a string as upper-case base32: each 10 hex digits are 8 base-32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: str | Column, page_id: str = "page_id",
                   url: str = "url", payload: str = "html") -> None:
    """Write one record per page below ``path``; ``captured_at`` is a time like 2024-01-01T00:00:00Z or a column."""
    rows = pages.select(
        F.col(page_id).alias("page"), F.coalesce(F.col(payload), F.lit("")).alias("body"),
        F.replace(F.replace(F.coalesce(F.col(url), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        (F.lit(captured_at) if isinstance(captured_at, str) else captured_at).alias("date"))
    digests = materialise(rows.select("page", F.sha1("body").alias("sha1")), "page-digests")
    copies = (digests.groupBy("sha1").agg(F.min("page").alias("original"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    revisits = materialise(digests.join(copies, "sha1").filter("page != original").select("page", "original").distinct(),
                           "revisits")
    rows = rows.join(revisits, "page", "left") if not revisits.isEmpty() else rows.withColumn("original", F.lit(None))
    revisit = F.col("original").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
                    F.octet_length("body").cast("string"), F.lit(_LINE * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("body")))
    record = F.concat(
        F.lit(f"WARC/1.1{_LINE}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{_LINE}WARC-Record-ID: "), name("page"), F.lit(f"{_LINE}WARC-Date: "), F.coalesce("date", F.lit("")),
        F.lit(f"{_LINE}WARC-Target-URI: "), F.col("url"),
        F.lit(f"{_LINE}WARC-Payload-Digest: sha1:"), base32_sha1(F.col("body")),
        F.when(revisit, F.concat(F.lit(
            f"{_LINE}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_LINE}WARC-Refers-To: "),
            name("original"))).otherwise(""),
        F.lit(f"{_LINE}Content-Type: application/http; msgtype=response{_LINE}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(_LINE * 2), block)
    (rows.select(record.alias("value")).write.option("lineSep", _LINE * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def url_key(url: str) -> str:
    """Sort-friendly form of a URL: reversed host, then path and query, in lower case without ``www``."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def records(archive) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an open, uncompressed archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := archive.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def describe(fields: dict[str, str], block: bytes) -> tuple:
    """Index entry of a record, without its place. Checks the digest of a stored payload."""
    head, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    size = len(payload)
    if kind == "revisit":
        size = next(int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
    page = lambda field: fields[field][len("<urn:page:"):-1] if field in fields else None
    url = fields["warc-target-uri"]
    return (url_key(url), fields["warc-date"], page("warc-record-id"), url, kind, page("warc-refers-to"), size, digest)


def order(capture: tuple) -> tuple:
    """Captures sort by URL key, time and page id (numbers by value)."""
    return capture[0], capture[1], len(capture[2]), capture[2]


class LoserTree:
    """Merges sorted runs: every inner node holds the loser of its match, so a step replays one path."""

    def __init__(self, runs: list[Iterator[tuple]], key):
        self.runs, self.key, n = runs, key, len(runs)
        self.heads = [next(run, None) for run in runs]
        self.keys = [None if x is None else key(x) for x in self.heads]
        self.losers = [-1] * max(n, 1)
        self.winner = -1
        for run in range(n):
            self._replay(run)

    def _beats(self, a: int, b: int) -> bool:
        if self.keys[a] is None or self.keys[b] is None:
            return self.keys[b] is None and self.keys[a] is not None
        return (self.keys[a], a) < (self.keys[b], b)

    def _replay(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:  # while building: wait here for the opponent
                self.losers[node] = run
                return
            if self._beats(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator[tuple]:
        while self.winner >= 0 and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = following = next(self.runs[run], None)
            self.keys[run] = None if following is None else self.key(following)
            self._replay(run)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema.names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema.names)


_ENTRY = pa.schema([(part.split()[0], pa.int64() if part.endswith("long") else pa.string()) for part in CAPTURE.split(", ")])


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives below ``path`` in global order of URL key, time and page id."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _ENTRY.append(pa.field("run", pa.int64())).append(pa.field("place", pa.int64()))
        run, held = TaskContext.get().partitionId() << 32, []

        def close() -> Iterator[pa.RecordBatch]:
            held.sort(key=order)
            yield from _batches(((*entry, run, place) for place, entry in enumerate(held)), schema)

        for batch in batches:
            for row in range(batch.num_rows):
                name = batch.column(0)[row].as_py()
                with gzip.open(pa.BufferReader(batch.column(1)[row].as_buffer())) as archive:
                    for number, (fields, block) in enumerate(records(archive)):
                        held.append((*describe(fields, block), name, number))
                        if len(held) == RUN_CAPTURES:
                            yield from close()
                            run, held = run + 1, []
        yield from close()

    runs = materialise(map_arrow(files, sorted_runs, CAPTURE + ", run long, place long"), "capture-runs")
    ranges = 1 + runs.count() // RANGE_CAPTURES
    keys = runs.select("url_key", "captured_at", F.length("page_id"), "page_id")
    # The sample only balances the ranges; its size depends on their number, not on the rows between.
    # It is written first, as collecting a limit would have each task send that many rows.
    drawn = keys.orderBy(F.xxhash64("url_key", "page_id")).limit(ranges * SAMPLES_PER_RANGE)
    sample = sorted(tuple(x) for x in materialise(drawn, "capture-sample").collect())
    bounds = [sample[len(sample) * i // ranges] for i in range(1, ranges)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = zip(*(batch.column(i).to_pylist() for i in range(3)))
            places = [bisect.bisect_right(bounds, order(entry)) for entry in entries]
            yield batch.append_column("key_range", pa.array(places, pa.int64()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _ENTRY.append(pa.field("key_range", pa.int64())).append(pa.field("position", pa.int64()))
        pieces: dict[int, dict[int, list[tuple]]] = {}
        for batch in batches:  # rows come by range, run and place
            for *entry, run, _, key_range in zip(*(c.to_pylist() for c in batch.columns)):
                if key_range not in pieces:
                    for done, own in pieces.items():
                        yield from _batches(merged(done, own), schema)
                    pieces = {key_range: {}}
                pieces[key_range].setdefault(run, []).append(tuple(entry))
        for done, own in pieces.items():
            yield from _batches(merged(done, own), schema)

    def merged(key_range: int, own: dict[int, list[tuple]]) -> Iterator[tuple]:
        for position, entry in enumerate(LoserTree([iter(run) for run in own.values()], order)):
            yield *entry, key_range, position

    ranged = map_arrow(runs, cut, StructType([*runs.schema.fields]).add("key_range", LongType()))
    return map_arrow(ranged.repartition(ranges, "key_range").sortWithinPartitions("key_range", "run", "place"), merge,
                     CAPTURE + ", key_range long, position long")


def typed_ids(index: DataFrame, kind: DataType) -> DataFrame:
    """The index with page ids in the type of the page table."""
    text = lambda c: F.when(F.col(c) != "", F.col(c)).cast(kind)
    return index.withColumns({"page_id": text("page_id"), "refers_to": text("refers_to")})
