"""Token ids of a corpus in compressed binary files, in id order.

The ids of all documents are counted, and a canonical Huffman code of at most 18 bits a code
is built from the global counts. Files are Parquet, so Spark's writers and readers carry them
on any store and a lost task is simply written again:

* ``code``: one row per token id in use, with its code length. Codes of one length follow the
  order of the ids.
* ``ids``: one row per document, sorted by document id: ``n_ids``, ``bits`` (codes from the
  highest bit down, filled up to a byte) and ``checkpoints``, the bit offset of every 256th id.
  ``key_range`` and ``first`` give its place among all ids.

Every document is a block of its own. Its checkpoints let a reader decode all stretches of 256
ids side by side with a lookup table.

A null text counts as empty and holds the end id only. Repeated rows are written as often as
they occur. An empty table gives files without rows.
"""

from __future__ import annotations

import functools
import json
import os
import re
import string
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from ratecraft.llm.ordering import global_offsets, local_offsets
from ratecraft.llm.text import blocks, utf8
from ratecraft.session import map_arrow, materialise

MAX_BITS = 18
STRETCH = 256
RANGE_IDS = 16_000_000
CACHED_PIECES = 250_000
JOINED_PIECES = 1024
BLOCK_BYTES = 1 << 22

# Blanks beyond ASCII and separator controls, which tokenizers may or may not count as blanks.
_RARE = "\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff"
_BLANK_LED = re.compile(f" [^ \\t-\\r{_RARE}]+")
_BLANK, _LETTER, _ACCENTED, _PUNCTUATION = (np.isin(np.arange(256), list(own)) for own in (
    b" \t\n\v\f\r", string.ascii_letters.encode(), {*range(0x80, 0xC0)} - {0x97, 0xB7},
    string.punctuation.replace("'", "").encode()))


def piece_starts(data: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where the pieces of UTF-8 texts begin; those marked in ``whole`` are one piece each.

    Pieces begin at a blank behind other characters, behind a lone tab or line break, and at
    punctuation behind a Latin letter.
    """
    blank, cut = _BLANK[data], np.zeros(len(data) + 1, bool)
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & _ACCENTED[data[1:]]
    cut[1:-1] = (blank[1:] & ~blank[:-1]) | (letter[:-1] & _PUNCTUATION[data[1:]])
    cut[2:-1] |= ~blank[:-2] & blank[1:-1] & (data[1:-1] != 0x20) & ~blank[2:]
    for i in np.flatnonzero(whole):
        cut[bounds[i]:bounds[i + 1]] = False
    cut[bounds[:-1]] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Token ids of texts, with the ids of frequent pieces kept.

    Byte-level tokenizers never join text across the start of a blank-led word or between a letter
    and punctuation, so such texts are cut there and each distinct piece is encoded once. New
    pieces with a leading blank are encoded many at a time and told apart by the bytes that each
    token stands for. Other tokenizers, and texts with rare blanks, are encoded whole. Pieces not
    met for a while are forgotten. Names of special tokens in a text are ordinary text with ``plain_names``,
    else they give the special tokens, as is the library's habit.
    """

    def __init__(self, tokenizer: str, dtype: str, plain_names: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = plain_names
        self.dtype, self.known, self.older = np.dtype(dtype), {}, {}
        rules = json.loads(tokenizer)
        names = [] if plain_names else [re.escape(token["content"]) for token in rules.get("added_tokens", [])]
        self.encoded_whole = "|".join([f"[{_RARE}]", *names])
        before, model = rules.get("pre_tokenizer") or {}, rules["model"]
        self.cut = (rules.get("normalizer") is None and before.get("type") == "ByteLevel"
                    and before.get("use_regex", True) and not before.get("add_prefix_space")
                    and all(token["special"] for token in rules.get("added_tokens", []))
                    and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
                    and sum(len(token) == 1 for token in model["vocab"]) >= 256)
        if self.cut:  # byte-level tokens are spelled with one character a byte
            self.n_bytes = np.zeros(max(model["vocab"].values()) + 1, np.int64)
            self.n_bytes[list(model["vocab"].values())] = list(map(len, model["vocab"]))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _encode_joined(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that each begin with a blank and hold no other."""
        joined = ["".join(pieces[at:at + JOINED_PIECES]) for at in range(0, len(pieces), JOINED_PIECES)]
        raw = b"".join(self._encode(joined))
        token_ends = np.cumsum(self.n_bytes[np.frombuffer(raw, self.dtype)])
        piece_ends = np.cumsum([len(piece.encode()) for piece in pieces])
        ends = ((np.searchsorted(token_ends, piece_ends) + 1) * self.dtype.itemsize).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, pieces: list[str]) -> None:
        """Keep the ids of these distinct pieces."""
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        missing = list(filterfalse(self.known.__contains__, pieces))
        self.known.update((piece, self.older[piece]) for piece in missing if piece in self.older)
        missing = list(filterfalse(self.older.__contains__, missing))
        if led := list(filter(_BLANK_LED.fullmatch, missing)):
            self.known.update(zip(led, self._encode_joined(led)))
        if rest := list(filterfalse(_BLANK_LED.fullmatch, missing)):
            self.known.update(zip(rest, self._encode(rest)))

    def _encode_block(self, data: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> list[bytes]:
        starts = piece_starts(data, bounds, whole)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        distinct, number = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices
        self._learn(distinct)
        found = pa.array(list(map(self.known.__getitem__, distinct)), pa.large_binary()).take(number)
        _, ends, ids = found.buffers()
        first = np.frombuffer(ends, np.int64, len(found) + 1)[np.searchsorted(starts, bounds)].tolist()
        ids = memoryview(ids)
        return [bytes(ids[a:b]) for a, b in zip(first, first[1:])]

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text of a column; a null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.cut:
            yield from self._encode(texts.to_pylist())
            return
        data, bounds = utf8(texts)
        whole = pc.match_substring_regex(texts, self.encoded_whole).to_numpy(zero_copy_only=False)
        for a, b in blocks(bounds, BLOCK_BYTES):
            yield from self._encode_block(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a], whole[a:b])


@functools.lru_cache(maxsize=1)
def shared_encoder(tokenizer: str, dtype: str) -> Encoder:
    """The encoder of this process, so that a worker's later tasks know the pieces of its earlier ones."""
    return Encoder(tokenizer, dtype, plain_names=False)


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths up to ``limit`` bits for symbols with these counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = merged = counts[order].astype(np.int64)
    single = [np.ones(n, bool)]
    for _ in range(limit - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        places = np.argsort(both, kind="stable")
        merged = both[places]
        single.append(places < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for own in reversed(single):
        chosen = int(own[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


def canonical_code(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids by code length and id, their lengths, and their codes set flush left in MAX_BITS bits."""
    order = np.lexsort((ids, lengths))
    ids, lengths = ids[order], lengths[order]
    spans = np.left_shift(1, MAX_BITS - lengths)
    return ids, lengths, np.cumsum(spans) - spans


def compress(ids: np.ndarray, first: np.ndarray, code: np.ndarray, length: np.ndarray):
    """Bits of documents ``ids[first[i]:first[i + 1]]``: bytes, byte offsets, checkpoints, their offsets."""
    sizes = length[ids]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    document_bytes = (ends[first[1:]] - ends[first[:-1]] + 7) // 8
    byte_offsets = np.concatenate([[0], np.cumsum(document_bytes)])
    n_ids = np.diff(first)
    own = ends[:-1] - np.repeat(ends[first[:-1]], n_ids)
    at = own + np.repeat(byte_offsets[:-1] * 8, n_ids)
    window = (code[ids].astype(np.uint64) << np.uint64(64 - MAX_BITS)) >> (at & 31).astype(np.uint64)
    words, n_words = at >> 5, int(byte_offsets[-1]) // 4 + 2
    # Codes don't overlap, so sums are unions of bits; below 2**32 they are exact.
    packed = np.bincount(words, (window >> np.uint64(32)).astype(np.float64), n_words + 1)
    packed += np.bincount(words + 1, (window & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words + 1)
    marks = (np.arange(len(ids)) - np.repeat(first[:-1], n_ids)) % STRETCH == 0
    return packed.astype(">u4").tobytes(), byte_offsets, own[marks], np.concatenate([[0], np.cumsum(-(-n_ids // STRETCH))])


def decompress(bits: np.ndarray, at: np.ndarray, counts: np.ndarray, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ids of stretches that begin at bits ``at`` and hold ``counts`` ids; ``bits`` has 8 spare bytes."""
    eights = np.ndarray(len(bits) - 7, "<u8", bits, strides=(1,))
    out = np.empty(int(counts.sum()), np.uint32)
    order = np.argsort(-counts, kind="stable")
    at, places, ordered = at[order], (np.cumsum(counts) - counts)[order], counts[order]
    for step in range(int(counts.max(initial=0))):
        live = int(np.searchsorted(-ordered, -step))
        at, places = at[:live], places[:live]
        window = eights[at >> 3].byteswap() << (at & 7).astype(np.uint64)
        window = (window >> np.uint64(64 - MAX_BITS)).astype(np.int64)
        out[places + step] = symbols[window]
        at = at + sizes[window]
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode whole texts and write them below ``path``; ``tokenizer`` is the tokenizer's JSON text.

    Up to 262,144 different ids can be in use, which is what codes of 18 bits tell apart.
    """
    spark = docs.sparkSession
    id_field = docs.schema[doc_id]
    rules = json.loads(tokenizer)
    largest = max([end_id, *rules["model"]["vocab"].values(), *(token["id"] for token in rules.get("added_tokens", []))])
    dtype = "<u2" if largest < 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(tokenizer, dtype), np.array([end_id], dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids = [x + end for x in encoder(part.column(1))]
                n_ids = pa.array([len(x) // len(end) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), n_ids, pa.array(ids, pa.binary())], [doc_id, "n_ids", "ids"])

    plain = StructType([id_field, StructField("n_ids", LongType()), StructField("ids", BinaryType())])
    encoded = materialise(map_arrow(docs.select(doc_id, text), encode, plain), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(largest + 1, np.int64)
        for batch in batches:
            totals += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype), minlength=largest + 1)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(totals[used])], ["id", "n"])

    # One row per token id of the vocabulary at most.
    counts = map_arrow(encoded.select("ids"), count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    if len(counts) > 1 << MAX_BITS:
        raise ValueError(f"the texts use {len(counts)} different ids, but codes of {MAX_BITS} bits tell apart {1 << MAX_BITS} only")
    ids, lengths, codes = canonical_code(counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64)))
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id int, length int").coalesce(1) \
        .write.parquet(f"{path}/code")
    code, length = np.zeros(largest + 1, np.int64), np.zeros(largest + 1, np.int64)
    code[ids], length[ids] = codes, lengths

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = part.column(2).to_pylist()
                first = np.concatenate([[0], np.cumsum([len(x) for x in texts])]) // np.dtype(dtype).itemsize
                bits, offsets, marks, mark_offsets = compress(np.frombuffer(b"".join(texts), dtype), first, code, length)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(3), part.column(4),
                     pa.array([bits[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(mark_offsets, pa.int32()), pa.array(marks))],
                    packed.names)

    packed = StructType([id_field, *(StructField(c, kind) for c, kind in (
        ("n_ids", LongType()), ("key_range", IntegerType()), ("first", LongType()), ("bits", BinaryType()),
        ("checkpoints", ArrayType(LongType()))))])
    ranges = max(1 + int(counts["n"].sum()) // RANGE_IDS, spark.sparkContext.defaultParallelism)
    # Rows that share an id follow a hash of their ids; the sample that sets the ranges holds no texts.
    ordered = local_offsets(encoded.withColumn("_tie", F.xxhash64("ids")), ranges, [doc_id, "_tie"], "n_ids").drop("_tie")
    map_arrow(ordered, pack, packed).write.parquet(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: its id, ``start`` (number of ids before it) and ``ids``, as little-endian 32-bit integers."""
    code = spark.read.parquet(f"{path}/code").toPandas()
    ids, lengths, _ = canonical_code(code["id"].to_numpy(np.int64), code["length"].to_numpy(np.int64))
    rows = global_offsets(spark.read.parquet(f"{path}/ids"), "n_ids")
    id_field = rows.schema[0]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = np.left_shift(1, MAX_BITS - lengths)
        symbols, sizes = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.int64)
        symbols[:spans.sum()], sizes[:spans.sum()] = np.repeat(ids, spans), np.repeat(lengths, spans)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                n_ids, marks = part.column(1).to_numpy(), part.column(3)
                blobs = part.column(2).to_pylist()
                begins = np.cumsum([0, *map(len, blobs)])[:-1] * 8
                stretches = -(-n_ids // STRETCH)
                counts = np.full(int(stretches.sum()), STRETCH)
                counts[np.cumsum(stretches) - 1] = n_ids - (stretches - 1) * STRETCH
                found = decompress(np.frombuffer(b"".join(blobs) + bytes(8), np.uint8),
                                   marks.flatten().to_numpy() + np.repeat(begins, stretches), counts, symbols, sizes)
                ends = np.cumsum(n_ids)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(4),
                     pa.array([found[a:b].tobytes() for a, b in zip((ends - n_ids).tolist(), ends.tolist())], pa.binary())],
                    [id_field.name, "start", "ids"])

    schema = StructType([id_field, StructField("start", LongType()), StructField("ids", BinaryType())])
    return map_arrow(rows.select(id_field.name, "n_ids", "bits", "checkpoints", "start"), unpack, schema)
