"""Vectorised word hashing over the byte buffers of Arrow string columns.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  Texts are UTF-8, so splitting at these ASCII bytes equals
splitting the decoded text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Text bytes worked on at once.  A longer single text is still taken whole.
CHUNK_BYTES = 1 << 18

#: Bytes of rows that Spark hands to a Python worker at once.  A longer single row still comes whole.
BATCH_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: near inputs get unrelated outputs."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


#: Byte classes: white space, letters, digits, punctuation, and the rest, which may join what stands beside it.
_SPACE, _LETTER, _DIGIT, _MARK, _OTHER = range(5)
_CLASS = np.full(256, _OTHER, dtype=np.uint8)
_CLASS[33:127] = _MARK
_CLASS[[*range(65, 91), *range(97, 123)]] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[ord("'")] = _OTHER
_CLASS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = _SPACE


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer texts arrive."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:n], cls.down[:n]


def unit_breaks(data: np.ndarray) -> np.ndarray:
    """Bytes at which letters, single digits and punctuation part, as ``breaks`` of ``split_words``.

    Apostrophes and characters beyond accented Latin letters stay with their neighbours.
    """
    kind = _CLASS[data]
    # Accented Latin letters, two bytes each.
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[~np.isin(data[lead + 1], [0x97, 0xB7])]
    kind[lead] = kind[lead + 1] = _LETTER
    breaks = np.zeros(len(data), dtype=bool)
    breaks[1:] = ((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)) & (kind[1:] != _OTHER) & (kind[:-1] != _OTHER)
    return breaks


def limit_batches(spark: SparkSession) -> None:
    """Bound the rows sent to Python workers by bytes, for this session.

    A batch is held several times over, in the JVM and in Python, so Spark's default of
    64 MB costs each core a few hundred MB when texts are long.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


class Words(NamedTuple):
    """The words of a run of texts, in order."""

    hashes: np.ndarray  # one 64-bit hash per word
    starts: np.ndarray  # byte position of each word's first byte
    ends: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's start offset, plus the end.  Nulls are empty texts."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32) if offsets else np.zeros(1, dtype=np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if len(offsets) == 0:
        offsets = np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each."""
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def split_words(
    data: np.ndarray, offsets: np.ndarray, lower: bool = False, breaks: np.ndarray | None = None
) -> Words:
    """Find and hash every word.  ``lower`` folds A-Z to a-z first.

    ``breaks`` marks bytes at which a new word starts even without white space before.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = ~_IS_SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    if breaks is not None:
        cut[:-1] |= breaks
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    up, down = _Powers.upto(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * up, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of each text, as sorted hashes.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.  Returns the hashes of all texts and the bounds
    of each text's run.
    """
    hashes, bounds = words.hashes, words.bounds
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(width):
        rolled[:len(hashes) - k] += mix(hashes[k:] + np.uint64(k + 1))
    rolled = mix(rolled)
    found, sizes = [], np.zeros(len(bounds), dtype=np.int64)
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b - a >= width:
            own = np.sort(rolled[a:b - width + 1])
            keep = np.empty(len(own), dtype=bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            own = own[keep]
        elif b > a:
            order = np.arange(1, b - a + 1, dtype=np.uint64)
            own = mix(mix(hashes[a:b] + order).sum(keepdims=True) + np.uint64(b - a))
        else:
            continue
        found.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)), np.cumsum(sizes)
