"""How two tokenizers cut the same texts: linked tokens, and how often each pair is linked corpus-wide.

One side is a byte-level BPE tokenizer (A), the other a SentencePiece model (B). Both spell a space
and the text. Where tokens of both sides end at the same byte, they are linked, and such places cut
the text into groups of tokens that cover the same bytes.

Pairs are counted outside memory:

1. Each block of texts is encoded once. Its records (pair, document, number of links) are sorted,
   dealt into radix partitions by the B id and stored as runs that zstd compresses.
2. The pairs of all runs, without their documents, meet in k-way heap merges that add up their
   counts, several runs at a time, until each partition has one list. Lists are in order of the B id,
   so the largest count of each B id comes out of the same pass.
3. The counts then stream back over the runs. Each run gives its documents their share, whatever
   the number of runs; frequent pairs never gather in one task.

A null or empty text has no tokens, nor has one that B doesn't spell byte for byte, such as a text with
the character that stands for a space. Names of special tokens in a text are ordinary text. Every row
gives one row, also where ids repeat or are missing. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from ratecraft.llm.text import blocks, utf8
from ratecraft.llm.token_files import Encoder
from ratecraft.session import map_arrow, materialise

RADIXES = 16
FAN_IN = 16
BLOCK_BYTES = 1 << 22
CACHED_PIECES = 200_000
JOINED_PIECES = 500
ID_BITS, DOC_BITS = 20, 23
_SPACE = "▁"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_PAIRS = np.dtype([("pair", "<i8"), ("count", "<i8"), ("docs", "<i4")])
_DOCS = np.dtype([("doc", "<i4"), ("count", "<i4")])


def pack(records: np.ndarray) -> bytes:
    """Records as a run; its fields lie one after the other, which compresses better."""
    raw = b"".join(np.ascontiguousarray(records[name]).tobytes() for name in records.dtype.names)
    return zstandard.ZstdCompressor(level=1).compress(raw)


def unpack(run: bytes, kind: np.dtype) -> dict[str, np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(run)
    n, at, out = len(raw) // kind.itemsize, 0, {}
    for name in kind.names:
        out[name] = np.frombuffer(raw, kind[name], n, at)
        at += n * kind[name].itemsize
    return out


class Aligner:
    """Linked tokens of texts, with those of frequent pieces kept.

    Neither tokenizer joins text across a space that follows a printing character, so texts are cut
    there and each distinct piece is aligned once, many at a time. Vocabularies that do so are refused.
    """

    def __init__(self, tokenizer: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.a, self.b = Encoder(tokenizer, "<i4"), SentencePieceProcessor(model_proto=model)
        ids = range(self.b.get_piece_size())
        pieces = [self.b.id_to_piece(i) for i in ids]
        if not self.a.cut or any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("alignment needs a byte-level tokenizer, and pieces that don't reach across words")
        if max(len(pieces), len(self.a.n_bytes)) > 1 << ID_BITS:
            raise ValueError(f"vocabularies may have {1 << ID_BITS} ids at most")
        self.spelled = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(_SPACE, " ").encode()
                        for i, piece in zip(ids, pieces)]
        self.b_bytes = np.array([len(x) for x in self.spelled])
        self.known: dict[str, tuple[str, bytes, int, int]] = {}

    def _align(self, texts: list[list[str]]) -> None:
        """Learn the pieces of texts, each given as the pieces that it consists of."""
        joined = ["".join(pieces) for pieces in texts]
        a_ids = [x.ids for x in self.a.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        b_ids = self.b.encode([text[1:] for text in joined], num_threads=1)
        sound = [b"".join(map(self.spelled.__getitem__, ids)) == text.encode() for ids, text in zip(b_ids, joined)]
        for pieces, good in zip(texts, sound):
            if not good and len(pieces) == 1:
                self.known[pieces[0]] = ("", b"", -1, -1)
            elif not good:
                self._align([[piece] for piece in pieces])
        a = np.array([i for ids, good in zip(a_ids, sound) if good for i in ids], np.int64)
        b = np.array([i for ids, good in zip(b_ids, sound) if good for i in ids], np.int64)
        pieces = [piece for own, good in zip(texts, sound) if good for piece in own]
        a_ends, b_ends = np.cumsum(self.a.n_bytes[a]), np.cumsum(self.b_bytes[b])
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, shared), np.searchsorted(b_ends, shared)
        links = ((b[b_last] << ID_BITS) | a[a_last]).tobytes()
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        i, k, groups = 0, 0, []
        for j, m in zip((a_last + 1).tolist(), (b_last + 1).tolist()):
            groups.append(f"{a_text[i] if j - i == 1 else ','.join(a_text[i:j])}|{b_text[k] if m - k == 1 else ','.join(b_text[k:m])}")
            i, k = j, m
        cuts = np.cumsum([len(piece.encode()) for piece in pieces])
        first_a = second_a = first_b = second_b = at = 0
        for piece, end, second_a, second_b in zip(pieces, (np.searchsorted(shared, cuts) + 1).tolist(),
                                                  (np.searchsorted(a_ends, cuts) + 1).tolist(),
                                                  (np.searchsorted(b_ends, cuts) + 1).tolist()):
            self.known[piece] = (";".join(groups[at:end]), links[8 * at:8 * end], second_a - first_a, second_b - first_b)
            at, first_a, first_b = end, second_a, second_b

    def learn(self, pieces: list[str]) -> None:
        if len(self.known) > CACHED_PIECES:
            self.known = {}
        missing = [piece for piece in pieces if piece not in self.known]
        joinable = [piece for piece in missing if "!" <= piece[-1] <= "~"]
        batches = [joinable[at:at + JOINED_PIECES] for at in range(0, len(joinable), JOINED_PIECES)]
        batches += [[piece] for piece in missing if not "!" <= piece[-1] <= "~"]
        for at in range(0, len(batches), 64):
            self._align(batches[at:at + 64])

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
        """Counts and digest of each text (all with a space in front), and the pair and text number of all links."""
        before = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        before[1:] |= (data[1:-1] >= 0x80) & (data[:-2] > 0xC2) & (data[:-2] < 0xE0)  # two-byte letters
        cut = np.zeros(len(data), bool)
        cut[1:] = before & (data[1:] == 0x20)
        cut[bounds[1:] - 1] = False  # SentencePiece has no tokens for a lone space
        cut[bounds[:-1]] = True
        starts = np.flatnonzero(cut)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        distinct, number = pieces.dictionary.to_pylist(), pieces.indices.to_numpy()
        self.learn(distinct)
        spelled, links, n_a, n_b = zip(*map(self.known.__getitem__, distinct))
        n_a, n_b, sizes = np.array(n_a)[number], np.array(n_b)[number], np.array([len(x) // 8 for x in links])
        firsts = np.searchsorted(starts, bounds[:-1])
        numbers, edges = number.tolist(), np.append(firsts, len(starts)).tolist()
        # A text that is only the space in front has no tokens, like one with a piece that isn't spelled alike.
        sound = (np.minimum.reduceat(n_a, firsts) >= 0) & (np.diff(bounds) > 1)
        digests = [hashlib.sha256(";".join(map(spelled.__getitem__, numbers[i:j])).encode()).hexdigest() if good else ""
                   for i, j, good in zip(edges, edges[1:], sound.tolist())]
        text = np.repeat(np.arange(len(firsts)), np.diff(edges))
        use = np.flatnonzero(sound[text])
        n_links = sizes[number[use]]
        ends = np.cumsum(n_links)
        places = np.repeat((np.cumsum(sizes) - sizes)[number[use]] - (ends - n_links), n_links) + np.arange(ends[-1] if len(ends) else 0)
        total = lambda counts: np.where(sound, np.add.reduceat(counts, firsts), 0)
        counted = total(sizes[number])
        return ({"n_a": total(n_a), "n_b": total(n_b), "n_groups": counted, "n_links": counted, "groups_sha256": digests},
                np.frombuffer(b"".join(links), "<i8")[places], np.repeat(text[use], n_links))


def to_runs(pairs: np.ndarray, docs: np.ndarray, radixes: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Sorted runs of one block: partition, pairs with their counts, and the documents of each pair in turn."""
    codes, counts = np.unique(pairs << DOC_BITS | docs, return_counts=True)
    pairs, docs = codes >> DOC_BITS, codes & (1 << DOC_BITS) - 1
    radix = (pairs >> ID_BITS) % radixes
    for own in np.unique(radix).tolist():
        mine = np.flatnonzero(radix == own)
        first = np.flatnonzero(np.diff(pairs[mine], prepend=-1))
        found, records = np.empty(len(first), _PAIRS), np.empty(len(mine), _DOCS)
        found["pair"], found["count"] = pairs[mine][first], np.add.reduceat(counts[mine], first)
        found["docs"] = np.diff(first, append=len(mine))
        records["doc"], records["count"] = docs[mine], counts[mine]
        yield own, pack(found), pack(records)


def merge_runs(runs: Iterable[bytes]) -> np.ndarray:
    """Add up the counts of each pair over sorted runs, in order of the pairs."""
    def records(run: bytes) -> Iterator[tuple[int, int]]:
        found = unpack(run, _PAIRS)
        for at in range(0, len(found["pair"]), 4096):
            yield from zip(found["pair"][at:at + 4096].tolist(), found["count"][at:at + 4096].tolist())

    merged = ((pair, sum(map(itemgetter(1), own)), 0)
              for pair, own in itertools.groupby(heapq.merge(*map(records, runs)), key=itemgetter(0)))
    return np.fromiter(merged, _PAIRS)


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One run per partition from all runs (``radix``, ``run``, ``pairs``) that a task holds."""
    task, held = TaskContext.get().partitionId(), {}

    def merge(radix: int) -> None:
        if len(held[radix]) > 1:
            held[radix] = [pack(merge_runs(held[radix]))]

    for batch in batches:
        for radix, pairs in zip(batch.column(0).to_pylist(), batch.column(2)):
            held.setdefault(radix, []).append(pairs.as_py())
            if len(held[radix]) == FAN_IN:
                merge(radix)
    for radix in sorted(held):
        merge(radix)
        yield pa.RecordBatch.from_arrays([pa.array([radix], pa.int32()), pa.array([task], pa.int32()),
                                          pa.array(held[radix], pa.binary())], ["radix", "run", "pairs"])


def pair_counts(runs: DataFrame) -> DataFrame:
    """Corpus-wide counts: one sorted list of pairs per partition.

    Runs of one input task are merged there. What remains is merged in rounds of up to ``FAN_IN`` runs a task.
    """
    schema = "radix int, run int, pairs binary"
    merged = materialise(map_arrow(runs.select("radix", F.lit(0).alias("run"), "pairs"), _merge_batches, schema), "pair-runs")
    left = merged.select("run").distinct().count()
    while left > 1:
        left = -(-left // FAN_IN)
        own = merged.withColumn("run", F.pmod(F.hash("run"), F.lit(left)))
        merged = materialise(map_arrow(own.repartition("radix", "run"), _merge_batches, schema), "pair-runs")
        left = merged.groupBy("radix").count().agg(F.max("count")).first()[0]
    return merged


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of each document in the counts of its pairs; a partition's counts come before its runs."""
    counts, best = {}, np.zeros(0, np.int64)
    for batch in batches:
        for first, pairs, docs in zip(*(batch.column(k) for k in (3, 4, 5))):
            pairs = unpack(pairs.as_py(), _PAIRS)
            if not docs.is_valid:
                counts, side = pairs, pairs["pair"] >> ID_BITS
                starts = np.flatnonzero(np.diff(side, prepend=-1))
                highest = np.repeat(np.maximum.reduceat(pairs["count"], starts), np.diff(starts, append=len(side)))
                best = (pairs["count"] == highest).astype(np.int64)
                continue
            docs, place = unpack(docs.as_py(), _DOCS), np.repeat(np.searchsorted(counts["pair"], pairs["pair"]), pairs["docs"])
            sums, tops = np.zeros((2, int(docs["doc"].max()) + 1), np.int64)
            np.add.at(sums, docs["doc"], docs["count"] * counts["count"][place])
            np.add.at(tops, docs["doc"], docs["count"] * best[place])
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used + first.as_py()), pa.array(sums[used]), pa.array(tops[used])],
                                             ["row", "count_sum", "n_best"])


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes, doc_id: str = "doc_id", text: str = "text",
                 radixes: int = RADIXES) -> DataFrame:
    """One row per document: its tokens on both sides, their groups and links, and how usual the links are.

    ``n_best`` counts the links whose pair is the most frequent one of its B id, ``count_sum`` adds up the
    corpus-wide counts of all links. ``groups_sha256`` is the digest of the groups, spelled
    ``a1,a2|b1;a3|b2,b3``. ``tokenizer`` is a tokenizer's JSON text, ``model`` a SentencePiece file's content.
    """
    own = docs.schema[doc_id]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(tokenizer, model), TaskContext.get().partitionId() << 36
        for batch in batches:
            spaced = pc.binary_join_element_wise("", pc.fill_null(batch.column(1), ""), " ")
            data, bounds = utf8(spaced)
            for i, j in blocks(bounds, BLOCK_BYTES):
                found, pairs, numbers = aligner(data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i])
                columns = [batch.column(0).slice(i, j - i), pa.array(np.arange(row, row + j - i)),
                           *(pa.array(found[name]) for name in (*_COUNTS, "groups_sha256"))]
                rows = pa.StructArray.from_arrays(columns, fields=[
                    pa.field(f, c.type) for f, c in zip(("doc", "row", *_COUNTS, "groups_sha256"), columns)])
                radix, run, places = zip(*to_runs(pairs, numbers, radixes)) if len(pairs) else ((), (), ())
                runs = pa.StructArray.from_arrays([pa.array(radix, pa.int32()), pa.array(run, pa.binary()), pa.array(places, pa.binary())],
                                                  ["radix", "pairs", "docs"])
                whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                yield pa.RecordBatch.from_arrays([pa.array([row]), whole(rows), whole(runs)], ["first", "rows", "runs"])
                row += j - i

    rows = StructType([StructField("doc", own.dataType), StructField("row", LongType()),
                       *(StructField(name, LongType()) for name in _COUNTS), StructField("groups_sha256", StringType())])
    runs = StructType([StructField("radix", IntegerType()), StructField("pairs", BinaryType()), StructField("docs", BinaryType())])
    schema = StructType([StructField("first", LongType()), StructField("rows", ArrayType(rows)), StructField("runs", ArrayType(runs))])
    encoded = materialise(map_arrow(docs.select(doc_id, text), encode, schema), "aligned")
    runs = encoded.select("first", F.explode("runs").alias("run")).select("first", "run.*")
    counts = pair_counts(runs)

    # Each partition's counts meet its runs in several tasks, so that all cores share the work.
    spark = docs.sparkSession
    copies = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // radixes)
    dealt = runs.select("radix", F.pmod(F.xxhash64("first"), F.lit(copies)).cast("int").alias("copy"), F.lit(1).alias("kind"),
                        "first", "pairs", "docs")
    given = counts.select("radix", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), F.lit(0).alias("kind"),
                          F.lit(0).cast("long").alias("first"), "pairs", F.lit(None).cast("binary").alias("docs"))
    together = given.unionByName(dealt).repartition("radix", "copy").sortWithinPartitions("radix", "copy", "kind")
    shares = map_arrow(together, _shares, "row long, count_sum long, n_best long").groupBy("row").agg(
        F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    each = encoded.select(F.explode("rows").alias("own")).select("own.*").join(shares, "row", "left")
    return each.select(F.col("doc").alias(doc_id), *_COUNTS, *(F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                               for c in ("n_best", "count_sum")), "groups_sha256")
