"""Vectorised access to the words and bytes of Arrow text batches.

Words are runs of bytes other than the space and the ASCII controls tab to
carriage return. These bytes never occur inside a longer UTF-8 character, so
all work can be done on the raw UTF-8 bytes.

Hashes are polynomials modulo 2**64 over random symbol values. With running
sums of ``symbol * BASE**i`` the hash of any stretch costs one subtraction and
one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i below ``n``, grown as needed."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, factor in enumerate((BASE, INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def running_sums(symbols: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``starts[i]:ends[i]``; equal stretches hash alike."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` symbols from every position on."""
    n = len(sums) - width
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((sums[width:] - sums[:-width]) * powers(len(sums))[1][:n])


def sliding(values: np.ndarray, width: int, extreme: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = extreme(values[:-step], values[step:])
        done += step
    return values


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that are the minimum of some ``width`` neighbouring hashes.

    The choice depends on content alone: two equal stretches that hold at
    least ``width`` hashes contain an anchor at the same offset.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    lowest = sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, lowest, edge]), width, np.maximum) == hashes)


@dataclass
class TextBatch:
    """The UTF-8 bytes of some rows, with the bounds of every row."""

    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def byte_sums(self) -> np.ndarray:
        return running_sums(BYTE_VALUES[self.data])

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~IS_SPACE[self.data]
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < n)]
        first[cuts] = inside[cuts + 1]
        last[cuts - 1] = inside[cuts]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def starts(self) -> np.ndarray:
        return self._words[0]

    @property
    def ends(self) -> np.ndarray:
        return self._words[1]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """For every row its range of words, as ``bounds`` has its bytes."""
        return np.searchsorted(self.starts, self.bounds)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.byte_sums, self.starts, self.ends)

    @cached_property
    def word_rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(self.rows), np.diff(self.word_bounds))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all ``width``-word windows within a row."""
        hashes = window_hashes(running_sums(self.word_hashes), width)
        starts = np.flatnonzero(self.word_rows[:len(hashes)] == self.word_rows[width - 1:][:len(hashes)])
        return starts, hashes[starts]

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per row of one value for each byte."""
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.bounds])

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row]:self.bounds[row + 1]].tobytes()


def kept_text(chunk: TextBatch, removed: np.ndarray) -> pa.Array:
    """The words that stay, joined by single spaces, row by row."""
    stay = np.flatnonzero(~removed)
    row = np.searchsorted(chunk.word_bounds, stay, "right") - 1
    joined = np.zeros(len(stay), bool)
    joined[:-1] = row[:-1] == row[1:]
    starts, ends = chunk.starts[stay], chunk.ends[stay]
    data = chunk.data.copy()
    data[ends[joined]] = 0x20
    change = np.zeros(len(data) + 2, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends + joined, -1)
    keep = np.cumsum(change[:len(data)]) > 0
    before = np.concatenate([[0], np.cumsum(keep)])
    offsets = before[chunk.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(chunk.rows, pa.py_buffer(offsets), pa.py_buffer(data[keep]))


def text_batch(column: pa.Array | pa.ChunkedArray) -> TextBatch:
    """The whole column as one batch; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return TextBatch(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return TextBatch(data[bounds[0]:bounds[-1]], bounds - bounds[0])


def text_chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES,
                rows: int = 1 << 20) -> Iterator[tuple[int, TextBatch]]:
    """Consecutive rows of about ``size`` bytes, each with its first row's number.

    A longer text is a chunk of its own, whole. No chunk has more than ``rows`` rows.
    """
    whole = text_batch(column)
    row = 0
    while row < whole.rows:
        end = int(np.searchsorted(whole.bounds, whole.bounds[row] + size, "right")) - 1
        end = min(max(end, row + 1), row + rows, whole.rows)
        start, stop = whole.bounds[row], whole.bounds[end]
        yield row, TextBatch(whole.data[start:stop], whole.bounds[row:end + 1] - start)
        row = end
