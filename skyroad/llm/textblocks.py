"""Word, line and n-gram arithmetic on Arrow batches of texts.

Spark hands a task its texts as Arrow batches. The functions here work on the
bytes of many texts at once with numpy, so that no Python code runs per word.
A word is a run of bytes other than space and the controls 0x09 to 0x0D.
Hashes are 64-bit polynomial hashes with a final mix: equal words have equal
hashes, and two different words share one with a chance of about 2**-62.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLOCK_BYTES = 1_000_000

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(10, int(n - 1).bit_length())
        have = np.empty(size, dtype=np.uint64)
        have[0] = 1
        done = 1
        while done < size:
            have[done:2 * done] = have[:done] * np.uint64(pow(base, done, 2**64))
            done *= 2
        _powers[base] = have
    return have[:n]


class Rolling:
    """Hashes of any spans of 64-bit values, from one pass over the values."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * powers(_INVERSE, len(self.total))[starts])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; ``values`` are 64-bit."""
    return Rolling(values)(starts, ends)


def byte_rolling(data: np.ndarray) -> Rolling:
    return Rolling(_BYTE_VALUES[data])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span."""
    return span_hashes(_BYTE_VALUES[data], starts, ends)


class TextBlock:
    """The texts of several documents as one byte array; a null text is empty.

    ``offsets`` has the first byte of each text and the end of the last.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "TextBlock":
        """A-Z in lower case; other letters stay."""
        return TextBlock(LOWER[self.data], self.offsets)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of true bytes that do not cross documents.

        Returns starts, ends, and the number of the first run of each document
        (with the number of runs at the end).
        """
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(~SPACE[self.data])

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and the number of each document's first word."""
        starts, ends, bounds = self.words()
        return byte_hashes(self.data, starts, ends), bounds

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """Per document, how many bytes are true."""
        return sums(chosen, self.offsets)


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` neighbouring values, the place of the first least one.

    Equal runs of hashes have it at the same place, wherever they stand. Values are
    told apart by 32 of their bits.
    """
    best = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        best = np.minimum(best[:-span], best[span:]) if len(best) > span else best[:0]
        span *= 2
    if span < width:
        best = np.minimum(best[:span - width], best[width - span:]) if len(best) > width - span else best[:0]
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column."""
    differs = np.ones(len(columns[0]), dtype=bool)
    if len(differs):
        differs[1:] = False
        for column in columns:
            differs[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differs)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each group of neighbouring values; groups may be empty."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """The group number of each value, from the groups' bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def text_array(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column, nulls as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
                                  else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Cut batches into runs of rows with about ``size`` bytes of text.

    A longer text is a block of its own; no text is cut.
    """
    for batch in batches:
        data, offsets = text_array(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows, at + 60_000)
            yield batch.slice(at, to - at), TextBlock(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
            at = to


def ids(batch: pa.RecordBatch, column: str = "doc_id") -> np.ndarray:
    """An id column as 64-bit integers; a null id counts as the largest."""
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.int64())
    return values.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
