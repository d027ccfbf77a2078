"""Flat NumPy views of Arrow columns, with vectorized indexing and hashing utilities."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: ArrowColumn, dtype: type = np.uint8) -> RaggedArray:
        """Build a ragged array from a string or binary column. Nulls become empty rows."""
        column = to_single_chunk(column).cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(
            values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
        )

    @classmethod
    def of_lists(cls, column: ArrowColumn) -> RaggedArray:
        """Build a ragged array from a list column. Nulls become empty rows."""
        column = to_single_chunk(column)
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.rows), self.lengths)

    def take(self, indices: np.ndarray | pa.Array) -> RaggedArray:
        return RaggedArray.of_bytes(
            self.to_binary().take(indices), self.values.dtype.type
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.rows, buffers)

    def to_lists(self) -> pa.Array:
        return to_list_array(pa.array(self.values), self.offsets)


def to_single_chunk(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def python_values(column: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def find_true_runs(
    mask: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal true runs, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[row_offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any range. Ranges may overlap."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer. Different seeds give uncorrelated results."""
    mixed = (
        values + np.uint64((seed + 1) * int(_MIX_MULTIPLIER) % 2**64)
    ) * _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def ngram_hashes(tokens: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each full window of tokens, doubling the span on each pass."""
    hashes, span = tokens.astype(np.uint64), 1
    while span < window_size:
        step = min(span, window_size - span)
        head = hashes[: max(len(hashes) - step, 0)] * _GOLDEN_GAMMA
        head ^= head >> np.uint64(31)
        head *= _MIX_MULTIPLIER
        hashes, span = head + hashes[step:], span + step
    return mix64(hashes)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each full window of values, doubling the span on each pass."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[: max(len(values) - step, 0)], values[step:])
        span = span + step
    return values
