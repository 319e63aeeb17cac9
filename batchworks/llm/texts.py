"""Texts as byte arrays: what the operators that run numpy inside Spark tasks share.

Spark hands a task its rows as Arrow batches. ``text_chunks`` cuts them into pieces of bounded
size, so that the arrays built from a piece stay small however large the partition is; only a
single text longer than the bound makes a piece of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# The white space that separates words: space and U+0009 to U+000D, as in bytes.split().
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

CHUNK_BYTES = 1 << 20


class Chunk(NamedTuple):
    """Some rows of a batch: the text bytes end to end, and where each row's text starts.

    ``starts`` has one entry more than there are rows; the last is the length of ``data``.
    """

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray


def text_chunks(
    batches: Iterator[pa.RecordBatch],
    text: str = "text",
    max_bytes: int = CHUNK_BYTES,
    order_by: str | None = None,
) -> Iterator[Chunk]:
    """Cut batches into chunks of about ``max_bytes`` of text. Null texts count as empty.

    With ``order_by``, the rows of each batch are put in ascending order of that column first.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        if order_by is not None:
            batch = batch.take(pc.sort_indices(batch.column(order_by)))
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield Chunk(
                batch.slice(first, last - first),
                content[bounds[first] : bounds[last]],
                bounds[first : last + 1] - bounds[first],
            )
            first = last


def add_columns(docs: DataFrame, schema: str, compute: Callable[[Chunk], list[pa.Array]]) -> DataFrame:
    """Every row and column of ``docs`` plus the columns of ``schema``, which ``compute`` makes from a
    chunk of rows. A column of ``docs`` with the name of a new one is replaced."""
    added = StructType.fromDDL(schema)
    docs = docs.drop(*added.names)
    names = [*docs.columns, *added.names]

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([*chunk.rows.columns, *compute(chunk)], names=names)

    return docs.mapInArrow(extended, StructType([*docs.schema.fields, *added.fields]))


def word_bounds(data: np.ndarray, starts: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the first word of each text.

    Words end at the bytes marked in ``breaks``, and never run from one text into the next. The
    third array has one entry more than there are texts.
    """
    letter = ~breaks[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[starts] = True
    begins, ends = letter.copy(), letter
    begins[1:] &= ~letter[:-1] | edge[1:-1]
    word_starts = np.flatnonzero(begins)
    stops = ends.copy()
    stops[:-1] &= ~ends[1:] | edge[1:-1]
    return word_starts, np.flatnonzero(stops) + 1, np.searchsorted(word_starts, starts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """Rabin-Karp hashes modulo 2**64 of any range of a sequence, from one prefix sum.

    The base is odd and so has an inverse; a range's hash does not depend on where it stands.
    """

    def __init__(self, base: int = 0x9E3779B97F4A7C15):
        self._base, self._inverse = base, pow(base, -1, 1 << 64)
        self._powers = self._inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, length: int) -> None:
        if len(self._powers) < length:
            size = max(length, 2 * len(self._powers))
            for name, factor in (("_powers", self._base), ("_inverses", self._inverse)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def prefix(self, values: np.ndarray) -> np.ndarray:
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=sums[1:])
        return sums

    def windows(self, values: np.ndarray, length: int) -> np.ndarray:
        """The hash of every window of ``length`` values."""
        if len(values) < length:
            return np.zeros(0, dtype=np.uint64)
        sums = self.prefix(values)
        return mixed((sums[length:] - sums[:-length]) * self._inverses[: len(values) - length + 1])

    def ranges(self, values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each range from ``begins`` up to ``ends``."""
        sums = self.prefix(values)
        return mixed((sums[ends] - sums[begins]) * self._inverses[begins])


# One 64-bit value for each byte, so that short strings already differ in many bits.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def spread(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions begin, begin + 1, ... of every range, end to end."""
    if not len(begins):
        return np.zeros(0, dtype=np.int64)
    shift = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return np.repeat(begins - shift, lengths) + np.arange(int(lengths.sum()))


def packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Binary cells that hold ``counts`` values each, taken in order."""
    bounds = np.concatenate(([0], np.cumsum(counts))) * values.dtype.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(values.tobytes())]
    )


def unpacked(column: pa.ChunkedArray | pa.Array, dtype) -> np.ndarray:
    """All values of the binary cells of a column, end to end."""
    cells = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    parts = []
    for cell in cells:
        width = np.int64 if pa.types.is_large_binary(cell.type) else np.int32
        if len(cell):
            bounds = np.frombuffer(cell.buffers()[1], dtype=width)[cell.offset : cell.offset + len(cell) + 1]
            data = cell.buffers()[2]
            if data is not None:
                parts.append(np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]])
    return np.concatenate(parts).view(dtype) if parts else np.zeros(0, dtype=dtype)


def code_points(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Unicode code points of UTF-8 bytes, and where each text starts among them."""
    lead = (data & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    points = data[at].astype(np.uint32)
    wide = np.flatnonzero(points >= 0xC0)
    if len(wide):
        first, after = points[wide], np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint32) & 63
        place = at[wide]
        two = (first & 31) << 6 | after[place + 1]
        three = (first & 15) << 12 | after[place + 1] << 6 | after[place + 2]
        four = (first & 7) << 18 | after[place + 1] << 12 | after[place + 2] << 6 | after[place + 3]
        points[wide] = np.where(first < 0xE0, two, np.where(first < 0xF0, three, four))
    return points, np.searchsorted(at, starts)
