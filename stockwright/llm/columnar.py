"""Vectorized operations on text columns as flat NumPy arrays, avoiding per-byte or word loops."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Process texts in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray, dtype=np.int64) -> np.ndarray:
        """Reduce each row of an array aligned with `self.values`. Empty rows reduce to 0."""
        non_empty = self.lengths > 0
        result = np.zeros(len(self), dtype)
        result[non_empty] = ufunc.reduceat(
            values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged.of_lengths(self.values[mask], self.lengths - self.count(~mask))

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        mask = np.ones(len(self.values) + 1, bool)
        mask[1:-1] = self.values[1:] != self.values[:-1]
        mask[self.offsets] = True
        return mask[:-1]

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(sorted_rows.changes())

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate `parts[offsets[i]:offsets[i + 1]]` into one binary value for each `i`."""
    part_bytes = Ragged.of_bytes(parts)
    return Ragged(part_bytes.values, part_bytes.offsets[offsets]).to_binary()


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Return sliding 8-byte windows as little-endian integers, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about `slice_bytes`, splitting the column only at row boundaries.

    Unused Arrow memory is released afterwards, because an idle worker would otherwise retain it.
    """
    overhead_per_row = 64
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + overhead_per_row
    splits = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // slice_bytes)) + 1
    )
    yield from (
        column[start:end] for start, end in pairwise([0, *splits.tolist(), len(column)])
    )
    pa.default_memory_pool().release_unused()


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_slices(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
    only_once: bool = False,
) -> Column:
    """Apply a vectorized function to each slice of a string or binary column as an Arrow UDF.

    Spark re-evaluates a Python UDF inside every other UDF that uses its result. Set `only_once` to
    prevent this by marking the UDF as nondeterministic.
    """

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(part) for part in slices(values, slice_bytes)])

    udf = F.arrow_udf(apply, return_type)
    return (udf.asNondeterministic() if only_once else udf)(column)
