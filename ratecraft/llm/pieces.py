"""SentencePiece encoding with the N best segmentations, and decoding.

A text's segmentations are the paths through the lattice of vocabulary pieces. A forward Viterbi
pass gives the best score from the start to every position. That score is an exact heuristic for
an A-star search from the end backwards, which therefore meets the paths in order of their total
score and looks at nothing else.

No piece of the usual vocabularies reaches across the start of a word, so the lattice falls apart
into words. The Viterbi passes run once per distinct word, over thousands of words side by side,
and also give the loss of a word's second choice. A text's N best segmentations differ only in
those N - 1 words that lose least, so only these are searched. With other vocabularies the whole
text is one lattice.

Scores are log-probabilities. Vocabularies made by pair merging hold merge ranks instead; a rank r
then counts as a probability in proportion to 1 / (r + 1), as word frequencies fall. Characters
without a piece are spelled in byte pieces, or as the unknown piece if there are none.

A null or empty text has one empty segmentation. Every input row gives one row, repeated ones too.
"""

from __future__ import annotations

import bisect
import heapq
import itertools
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StringType, StructField, StructType

from ratecraft.session import map_arrow, release_memory

CACHED_WORDS = 100_000
LONGEST_SIDE_BY_SIDE = 32
UNKNOWN_PENALTY = 10.0
_BLANK = "▁"


def model_type(model: bytes) -> int:
    """How a SentencePiece model was made, from the file's trainer settings: 1 unigram, 2 pair merging."""
    def fields(raw: bytes) -> Iterator[tuple[int, int | bytes]]:
        """Numbers and values of the fields of a protocol buffer; values of fixed size are passed over."""
        at = 0

        def number() -> int:
            nonlocal at
            value = shift = 0
            while True:
                value |= (raw[at] & 127) << shift
                at, shift = at + 1, shift + 7
                if raw[at - 1] < 128:
                    return value

        while at < len(raw):
            field, kind = divmod(number(), 8)
            if kind == 0:
                yield field, number()
            elif kind == 2:
                size = number()
                at += size
                yield field, raw[at - size:at]
            else:
                at += {1: 8, 5: 4}[kind]

    trainer = next((value for field, value in fields(model) if field == 2), b"")
    return next((value for field, value in fields(trainer) if field == 3), 1)


class Speller:
    """Text of piece ids."""

    def __init__(self, processor):
        sp, unknown = processor, " ⁇ "
        self.spelled = [
            bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i)
            else (unknown if sp.is_unknown(i) else sp.id_to_piece(i).replace(_BLANK, " ")).encode() for i in range(sp.get_piece_size())]
        self.lead = sp.normalize("a").startswith(_BLANK)

    def __call__(self, ids: bytes) -> str:
        raw = b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<i4").tolist()))
        return (raw[1:] if self.lead and raw.startswith(b" ") else raw).decode(errors="replace")


class Segmenter:
    """N best segmentations under one vocabulary."""

    def __init__(self, model: bytes, best: int):
        from sentencepiece import SentencePieceProcessor
        self.processor, self.best = SentencePieceProcessor(model_proto=model), best
        sp = self.processor
        self.forget()
        ids = range(sp.get_piece_size())
        self.byte_ids = [i for i in ids if sp.is_byte(i)]
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        scores = np.array([sp.get_score(i) for i in plain])
        if model_type(model) == 2:  # merge ranks
            scores = -np.log1p(np.maximum(-scores, 0)) - math.log(math.log(len(scores)) + 1)
        self.pieces = {sp.id_to_piece(i): (i, s) for i, s in zip(plain, scores.tolist())}
        self.beginnings = {piece[:k] for piece in self.pieces for k in range(1, len(piece))}
        self.unknown = float(scores.min(initial=0.0)) - UNKNOWN_PENALTY
        # Characters that no piece holds, such as line breaks, always stand alone.
        absent = "".join(set(map(chr, range(128))).difference(*self.pieces)) or "\0"
        alone = f"[{re.escape(absent)}]"
        across = any(_BLANK in piece.lstrip(_BLANK) for piece in self.pieces)
        self.split = re.compile(f"{alone}|[^{alone[1:]}+" if across else
                                f"{alone}|{_BLANK}*[^{_BLANK}{alone[1:]}+|{_BLANK}+").findall

        self.by_length = {}
        for size in sorted({len(piece) for piece in self.pieces if len(piece) <= LONGEST_SIDE_BY_SIDE}):
            own = [piece for piece in self.pieces if len(piece) == size]
            letters = np.array(own).view(np.uint32).reshape(len(own), size)
            hashes = np.zeros(len(own), np.uint64)
            for k in range(size):
                hashes = _extend(hashes, letters[:, k])
            order = np.argsort(hashes)
            maybe = np.zeros(1 << 18, bool)
            maybe[hashes >> np.uint64(46)] = True
            found = [self.pieces[own[i]] for i in order]
            self.by_length[size] = (hashes[order], maybe, np.array([x[0] for x in found]), np.array([x[1] for x in found]))

    def spelled(self, character: str) -> tuple[int, ...]:
        if self.byte_ids:
            return tuple(self.byte_ids[b] for b in character.encode())
        return (self.processor.unk_id(),)

    def search(self, word: str) -> list[tuple[float, bytes]]:
        """Scores and ids of the best segmentations of a word, best first."""
        n, pieces, beginnings = len(word), self.pieces, self.beginnings
        forward = [0.0] + [-math.inf] * n
        into: list[list] = [[] for _ in range(n + 1)]
        for i in range(n):
            base, single = forward[i], False
            for j in range(i + 1, n + 1):
                part = word[i:j]
                if piece := pieces.get(part):
                    into[j].append((i, piece[0], piece[1]))
                    single |= j == i + 1
                    if base + piece[1] > forward[j]:
                        forward[j] = base + piece[1]
                if part not in beginnings:
                    break
            if not single:
                into[i + 1].append((i, self.spelled(word[i]), self.unknown))
                forward[i + 1] = max(forward[i + 1], base + self.unknown)
        out, count = [], 0
        queue = [(-forward[n], 0, n, 0.0, None)]
        while queue and len(out) < self.best:
            cost, _, at, behind, path = heapq.heappop(queue)
            if at == 0:
                ids = []
                while path:
                    ids.extend(path[0] if isinstance(path[0], tuple) else (path[0],))
                    path = path[1]
                out.append((-cost, np.array(ids, "<i4").tobytes()))
                continue
            for start, piece, score in into[at]:
                count -= 1  # of equal costs, the newest goes first: straight on to the start
                heapq.heappush(queue, (-(forward[start] + behind + score), count, start, behind + score, (piece, path)))
        return out

    def viterbi(self, words: list[str]) -> None:
        """Learn the best ids, their score and the loss of the second choice for words of similar length."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        longest, n = int(lengths.max()), len(words)
        letters = np.ascontiguousarray(np.array(words, f"<U{longest}").view(np.uint32).reshape(n, longest).T)
        arcs, hashes = [], np.zeros((longest, n), np.uint64)
        for size in range(1, min(longest, max(self.by_length, default=0)) + 1):
            hashes = _extend(hashes[:longest - size + 1], letters[size - 1:])
            if size in self.by_length:
                keys, maybe, ids, scores = self.by_length[size]
                at, word = np.nonzero(maybe[hashes >> np.uint64(46)])
                number = np.minimum(np.searchsorted(keys, hashes[at, word]), len(keys) - 1)
                real = (keys[number] == hashes[at, word]) & (at + size <= lengths[word])
                piece, score = np.full(hashes.shape, -1, np.int32), np.full(hashes.shape, -np.inf)
                piece[at[real], word[real]], score[at[real], word[real]] = ids[number[real]], scores[number[real]]
                arcs.append((size, piece, score))
        forward, backward = np.full((longest + 1, n), -np.inf), np.full((longest + 1, n), -np.inf)
        step, last = np.zeros((longest + 1, n), np.int64), np.zeros((longest + 1, n), np.int32)
        every = np.arange(n)
        forward[0], backward[lengths, every] = 0, 0
        for start in range(longest):
            for size, piece, score in arcs:
                if start + size <= longest:
                    total = forward[start] + score[start]
                    better = total > forward[start + size]
                    np.copyto(forward[start + size], total, where=better)
                    np.copyto(step[start + size], size, where=better)
                    np.copyto(last[start + size], piece[start], where=better)
        for start in range(longest - 1, -1, -1):
            for size, _, score in arcs:
                if start + size <= longest:
                    np.maximum(backward[start], score[start] + backward[start + size], out=backward[start])
        ids, taken = np.zeros((n, longest), "<i4"), np.zeros((longest + 1, n), np.int64)
        at, used, live = lengths.copy(), np.zeros(n, np.int64), np.flatnonzero(np.isfinite(forward[lengths, every]))
        reachable = live
        while live.size:
            here, size = at[live], step[at[live], live]
            used[live] += 1
            ids[live, longest - used[live]] = last[here, live]
            at[live] = here - size
            taken[here - size, live] = size
            live = live[at[live] > 0]
        second = np.full(n, -np.inf)
        for start in range(longest):
            for size, _, score in arcs:
                if start + size <= longest:
                    through = forward[start] + score[start] + backward[start + size]
                    np.maximum(second, np.where(taken[start] == size, -np.inf, through), out=second)
        total, raw, width = forward[lengths, every], ids.tobytes(), 4 * longest
        for i, end in zip(reachable.tolist(), ((reachable + 1) * width).tolist()):
            self.number[words[i]] = len(self.blobs)
            self.blobs.append(raw[end - 4 * int(used[i]):end])
        self.scores.append(total[reachable])
        self.losses.append(np.maximum(total[reachable] - second[reachable], 0))

    def forget(self) -> None:
        self.number, self.blobs, self.scores, self.losses, self.searched = {}, [], [np.zeros(0)], [np.zeros(0)], {}

    def learn(self, words: set[str]) -> None:
        short = sorted((word for word in words if len(word) <= LONGEST_SIDE_BY_SIDE), key=len)
        at = 0
        while at < len(short):
            end = min(at + 4096, bisect.bisect_right(short, len(short[at]) + 2, key=len))
            self.viterbi(short[at:end])
            at = end
        rest = [self.search(word) for word in sorted(words.difference(self.number))]  # long, or without a piece
        self.number.update(zip(sorted(words.difference(self.number)), range(len(self.blobs), len(self.blobs) + len(rest))))
        self.blobs += [found[0][1] for found in rest]
        self.scores.append(np.array([found[0][0] for found in rest]))
        self.losses.append(np.array([found[0][0] - found[1][0] if len(found) > 1 else math.inf for found in rest]))
        self.scores, self.losses = [np.concatenate(self.scores)], [np.concatenate(self.losses)]

    def __call__(self, texts: list[str]) -> Iterator[list[tuple[float, bytes]]]:
        """Scores and ids of the best segmentations of each text."""
        split = [self.split(self.processor.normalize(text)) for text in texts]
        words = set().union(*split)
        if len(self.number) + len(self.searched) > CACHED_WORDS:
            self.forget()
        self.learn(words.difference(self.number))
        return map(self.mixed, split)

    def mixed(self, words: list[str]) -> list[tuple[float, bytes]]:
        """Best segmentations of a text from those of its words."""
        numbers = list(map(self.number.__getitem__, words))
        best, losses = list(map(self.blobs.__getitem__, numbers)), self.losses[0][numbers]
        total, least = float(self.scores[0][numbers].sum()), np.arange(len(losses))
        if len(losses) >= self.best:
            least = np.argpartition(losses, self.best - 2)[:self.best - 1] if self.best > 1 else least[:0]
        mixes: list[tuple[float, tuple]] = [(0.0, ())]
        for place in sorted(least.tolist()):
            if losses[place] < math.inf:
                word = words[place]
                if word not in self.searched:
                    self.searched[word] = self.search(word)
                (top, best[place]), *others = self.searched[word]
                mixes += [(lost + top - score, (*changes, (place, ids))) for lost, changes in mixes for score, ids in others]
                mixes = heapq.nsmallest(self.best, mixes, key=lambda x: x[0])
        out = []
        for lost, changes in mixes:
            own = best.copy() if changes else best
            for place, ids in changes:
                own[place] = ids
            out.append((total - lost, b"".join(own)))
        return out


def _extend(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes of strings that are one letter longer."""
    return (hashes ^ (letters.astype(np.uint64) + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15) ^ (hashes >> np.uint64(29))


def encode_pieces(docs: DataFrame, model: bytes, best: int = 3, doc_id: str = "doc_id", text: str = "text",
                  checksum: str | None = None) -> DataFrame:
    """One row per document: id, and ``scores`` and ``segmentations``, both best first.

    A segmentation holds piece ids as little-endian 32-bit integers. ``model`` is the content of a
    SentencePiece model file. ``checksum`` names a further column for the CRC-32 of the text that the best one decodes to.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = Segmenter(model, best)  # not kept between tasks: its words take some 200 MB
        spell = Speller(segment.processor) if checksum else None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = list(segment([x or "" for x in part.column(1).to_pylist()]))
                sums = [pa.array([zlib.crc32(spell(x[0][1]).encode()) for x in rows], pa.int64())] if spell else []
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([[s for s, _ in x] for x in rows], pa.list_(pa.float64())),
                     pa.array([[ids for _, ids in x] for x in rows], pa.list_(pa.binary())), *sums], schema.names)
                del rows
                release_memory()

    schema = StructType([docs.schema[doc_id], StructField("scores", ArrayType(DoubleType())),
                         StructField("segmentations", ArrayType(BinaryType()))])
    if checksum:
        schema.add(checksum, LongType())
    return map_arrow(docs.select(doc_id, text), encode, schema)


def decode_pieces(rows: DataFrame, model: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``rows`` with the text of the piece ids in column ``ids``, which is replaced by ``out``."""
    at, names = rows.columns.index(ids), [out if c == ids else c for c in rows.columns]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor
        spell = Speller(SentencePieceProcessor(model_proto=model))
        for batch in batches:
            columns = [*batch.columns]
            columns[at] = pa.array([spell(ids.as_py() or b"") for ids in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = StructType([StructField(out, StringType()) if f.name == ids else f for f in rows.schema])
    return map_arrow(rows, decode, schema)
