"""Vectorised hashing of the words and substrings of whole Arrow string columns.

A column's UTF-8 bytes are hashed where they lie, without making a Python string
for each word.  A hash joins two polynomials over the bytes, with different bases modulo
the prime 2^31-1.  They are taken from running sums, so the hash of any substring costs two
look-ups in each.  (Modulo a power of two, some pairs of long words clash for every base.)
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(x for x in range(0x21, 0x7F) if not chr(x).isalnum())
PRIME = 2**31 - 1
BASES = (1_291_394_886, 742_938_285)
BLOCK_BYTES = 1 << 20
PART = 1 << 13


def small_arrow_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of at most 8 MB, which bounds the memory beside the JVM's heap for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def free_memory() -> None:
    """Give memory that isn't in use back to the system, which neither Arrow nor the C library does by itself."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def freeing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, with its memory freed at the end: Python workers stay for later tasks, beside the JVM's heap."""
    def run(batches):
        yield from task(batches)
        free_memory()

    return run


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its values in them; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    width = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
    bounds = np.frombuffer(column.buffers()[1], width, len(column) + 1, column.offset * width.itemsize)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[bounds[0]:bounds[-1]], bounds.astype(np.int64) - int(bounds[0])


def blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of values with up to ``size`` bytes together, or one longer value, so that memory stays bounded."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


class Hasher:
    """Hashes words and substrings of byte arrays; keeps the powers of its base between calls.

    Words are the runs between ``separators``.  With ``fold_case``, A-Z count as a-z.
    """

    def __init__(self, fold_case: bool = True, separators: bytes = WHITE_SPACE):
        self.codes = np.random.default_rng(20).integers(1, PRIME, (len(BASES), 256), dtype=np.uint64)
        if fold_case:
            self.codes[:, 0x41:0x5B] = self.codes[:, 0x61:0x7B]
        self.space = np.zeros(256, bool)
        self.space[list(separators)] = True
        self.powers = self.inverses = np.ones((len(BASES), 1), np.uint64)

    def _grow(self, size: int) -> None:
        if self.powers.shape[1] <= size:
            size = max(size + 1, BLOCK_BYTES + 1)
            self.powers = np.stack([powers(base, size) for base in BASES])
            self.inverses = np.stack([powers(pow(base, -1, PRIME), size) for base in BASES])

    def _running(self, size: int, values: Callable[[int, slice], np.ndarray]) -> np.ndarray:
        self._grow(size)
        out = np.zeros((len(BASES), size + 1), np.uint64)
        for part in parts(size):
            for k, row in enumerate(out):
                row[part.start + 1:part.stop + 1] = np.cumsum(folded(values(k, part) * self.powers[k, part])) + row[part.start]
        return out

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums from which ``between`` takes the hash of any substring."""
        return self._running(len(data), lambda k, part: self.codes[k].take(data[part]))

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hashes of the substrings from each start to its end (exclusive)."""
        out = np.empty(len(start), np.uint64)
        for part in parts(len(start)):
            a, b = start[part], end[part]
            high, low = (remainder(folded(row.take(b) - row.take(a)) * inverse.take(a)) for row, inverse in zip(sums, self.inverses))
            out[part] = mixed(high << np.uint64(31) | low)
        return out

    def word_spans(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where every word begins and ends; no word reaches from one value into the next."""
        if not len(data):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        inside = ~self.space[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1] | edge[1:-1]
        end[:-1] &= ~inside[1:] | edge[1:-1]
        return np.flatnonzero(start), np.flatnonzero(end) + 1

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word of these values in order, and the bounds of each value's words."""
        start, end = self.word_spans(data, bounds)
        return self.between(self.sums(data), start, end), np.searchsorted(start, bounds)

    def word(self, text: str) -> int:
        """The hash that ``words`` gives this word."""
        data = np.frombuffer(text.encode(), np.uint8)
        return int(self.between(self.sums(data), np.array([0]), np.array([len(data)]))[0])

    def sequences(self, words: np.ndarray) -> np.ndarray:
        """Running sums over word hashes, from which ``between`` takes the hash of any word sequence."""
        return self._running(len(words), lambda k, part: words[part] >> np.uint64(33) if k else words[part] & np.uint64(PRIME))


def parts(size: int) -> Iterator[slice]:
    """Slices that stay in a processor's cache while several steps pass over them."""
    return (slice(k, min(k + PART, size)) for k in range(0, size, PART))


def folded(x: np.ndarray) -> np.ndarray:
    """A number below 2^33 with the same remainder modulo the prime."""
    return (x & np.uint64(PRIME)) + (x >> np.uint64(31))


def remainder(x: np.ndarray) -> np.ndarray:
    x = folded(folded(x))
    return np.minimum(x, x - np.uint64(PRIME))  # below the prime the difference wraps around to a large number


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of a number modulo the prime."""
    out = np.ones(size, np.uint64)
    done = 1
    while done < size:
        more = min(done, size - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, PRIME)) % np.uint64(PRIME)
        done += more
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
