"""Vectorised scanning of text columns inside Spark tasks.

Arrow hands a text column to Python as one UTF-8 buffer with offsets. The functions here
find and hash the words of that buffer with numpy, so no word becomes a Python object.
A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer document is a block of its own.
BLOCK_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Words that blanks separate: everything but space and the controls 9 to 13.
BETWEEN_BLANKS = np.ones(256, dtype=bool)
BETWEEN_BLANKS[[0x20, *range(0x09, 0x0E)]] = False

#: Words of digits, lower-case letters and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Words of several documents: ``first[i]:first[i + 1]`` are those of document i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of a text column."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def blocks(bounds: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of at most ``limit`` bytes together, or of one longer document."""
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield at, end
        at = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def scan_words(data: np.ndarray, bounds: np.ndarray, alphabet: np.ndarray) -> Words:
    """Words of each document after lower-casing A to Z, as maximal runs of ``alphabet`` bytes.

    Positions are relative to the first document's start. A word never spans two documents.
    """
    base, size = int(bounds[0]), int(bounds[-1] - bounds[0])
    bounds = bounds - base
    text = np.zeros(size + 8, np.uint8)
    text[:size] = LOWER[data[base:base + size]]
    inside = alphabet[text[:size]]
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][bounds[:-1] < size]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(hash_spans(text, starts, ends), starts, ends, np.searchsorted(starts, bounds), text)


def hash_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; ``text`` has 8 spare bytes at its end."""
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64)
    live, at = np.arange(len(starts)), starts
    while live.size:
        out[live] = mix((out[live] ^ (eights[at] & _LOW_BYTES[np.minimum(left, 8)]))
                        + np.uint64(0x9E3779B97F4A7C15))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def word_runs(hashes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of runs of words: item k has the run of k + 1 words from each position on.

    Runs that reach past a document's last word mean nothing; the caller leaves them out.
    """
    padded, runs = np.concatenate([hashes, np.zeros(longest, np.uint64)]), [hashes]
    for k in range(1, longest):
        runs.append(mix(runs[-1] * np.uint64(0x9E3779B97F4A7C15) + padded[k:k + len(hashes)] + np.uint64(k)))
    return runs
