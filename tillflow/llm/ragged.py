"""Ragged arrays: variable-length sequences stored in one flat NumPy array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`. Offsets run from 0 to `len(values)`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray) -> RaggedArray:
        """Split `values` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]]) -> RaggedArray:
        """Build a ragged array from lists of 32-bit integers."""
        return cls.of(
            np.fromiter(chain.from_iterable(rows), np.int32), [len(row) for row in rows]
        )

    @classmethod
    def of_bytes(
        cls, rows: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> RaggedArray:
        """View an Arrow string or binary array as rows of `dtype` values. The array must not contain nulls."""
        rows = rows.cast(pa.large_binary())
        _, offsets, data = rows.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            rows.offset : rows.offset + len(rows) + 1
        ]
        values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build rows of consecutive integers with the given starts and lengths."""
        ends = np.cumsum(lengths, dtype=np.int64)
        values = np.repeat(starts - ends + lengths, lengths)
        values += np.arange(len(values))
        return cls(values, np.concatenate([[0], ends]))

    @classmethod
    def stacked(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of the given arrays. At least one array is required."""
        values = [array.values for array in arrays]
        lengths = [array.lengths() for array in arrays]
        return cls.of(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of `per_row` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths())

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the given values and the same row offsets."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index."""
        value_indices = RaggedArray.ranges(
            self.offsets[row_indices], self.lengths()[row_indices]
        )
        return value_indices.holding(self.values[value_indices.values])

    def expanded(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the entire row of `lookup` at that index."""
        gathered = lookup.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with a ufunc such as `np.add` or `np.minimum`. Empty rows reduce to 0."""
        nonempty_rows = np.flatnonzero(self.lengths())
        reduced = ufunc.reduceat(self.values, self.offsets[nonempty_rows])
        result = np.zeros(len(self), reduced.dtype)
        result[nonempty_rows] = reduced
        return result

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.BinaryArray:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key changes. The key arrays must have equal lengths."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def runs(values: np.ndarray, is_start: np.ndarray) -> RaggedArray:
    """Split `values` into rows that begin wherever `is_start` is true."""
    return RaggedArray(values, np.append(np.flatnonzero(is_start), len(values)))


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into one or more slices, each with a total size of at most `limit` excluding its first item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def find_sorted_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.searchsorted(sorted_keys, query_keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)
