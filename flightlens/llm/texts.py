"""Vectorized scans of the UTF-8 bytes in Arrow text columns.

Texts are processed in slices of about a megabyte, so the arrays built from
them stay small however many rows an Arrow batch has. A text is never cut: a
longer one makes a slice of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
#: For scans that hold many numbers for each word: their arrays fit a core's cache, and a worker process stays small.
SMALL_SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

_every_byte = np.arange(256, dtype=np.uint8)
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.where((_every_byte >= 65) & (_every_byte <= 90), _every_byte + 32, _every_byte).astype(np.uint8)
#: Bytes of words between white space: all but space and the controls 9 to 13.
SPACED = ~np.isin(_every_byte, [32, 9, 10, 11, 12, 13])
#: Bytes of words of letters and digits: ASCII ones and all non-ASCII bytes.
ALPHANUMERIC = ((_every_byte >= 48) & (_every_byte <= 57)) | ((_every_byte >= 97) & (_every_byte <= 122)) | (
    _every_byte >= 128)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def alphanumeric_words(text: Column) -> Column:
    """The lower-case words of ASCII letters, digits and non-ASCII characters; null has none.

    The pattern lists a word's characters, most frequent first: Java tests them in this order, and
    takes several times as long for a class that lists the characters between words instead.
    """
    return F.regexp_extract_all(F.coalesce(lower_ascii(text), F.lit("")),
                                F.lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), F.lit(0))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, each with the bytes of its texts and their offsets; null counts as empty."""
    for batch in batches:
        if not len(batch):
            continue
        data, offsets = utf8(batch.column(column))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and the ``len + 1`` offsets of its values."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts, and each text's first word (``len + 1`` indexes).

    A word is a longest run of bytes that ``members`` marks, within one text.
    """
    inside = members[data]
    before = np.empty_like(inside)
    after = np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer, a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def digest(values: np.ndarray) -> bytes:
    """A 128-bit key of an array; equal arrays have equal keys."""
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


class Fingerprints:
    """64-bit hashes of any byte spans of ``data``, by polynomial prefix sums modulo 2^64."""

    def __init__(self, data: np.ndarray):
        global _powers, _inverses
        if len(_powers) < len(data) + 1:
            size = 1 << len(data).bit_length()
            _powers, _inverses = (np.cumprod(np.append(np.uint64(1), np.full(size - 1, x, np.uint64)), dtype=np.uint64)
                                  for x in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal spans have equal hashes, wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * _inverses[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hashes of all spans of ``size`` bytes, by start."""
        last = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:last]) * _inverses[:last]) if last > 0 else np.empty(0, np.uint64)
