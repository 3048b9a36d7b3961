"""Store variable-length sequences in one NumPy array so that a task can vectorize over a block of documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer, and its odd increment.
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values with SplitMix64; distinct inputs never collide."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


class RaggedArray(NamedTuple):
    """Variable-length sequences, where sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(
        cls, lists: pa.ListArray | pa.ChunkedArray, null: int = 0
    ) -> RaggedArray:
        """Convert Arrow lists, treating null lists as empty and filling null elements with ``null``."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(null).to_numpy(), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_bytes(cls, strings: pa.StringArray | pa.BinaryArray) -> RaggedArray:
        """Return a zero-copy view of each string's bytes."""
        _, offset_buffer, data = strings.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
        ).astype(np.int64)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def reduced(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each sequence with ``ufunc`` (sum by default), returning 0 for empty sequences."""
        result = np.zeros(len(self.bounds) - 1, self.values[:0].sum().dtype)
        is_nonempty = self.lengths > 0
        result[is_nonempty] = ufunc.reduceat(
            self.values, self.bounds[:-1][is_nonempty], dtype=result.dtype
        )
        return result

    def tallied(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each sequence's distinct values in ascending order, and their counts."""
        sorted_values = self.values.copy()
        offsets = self.bounds.tolist()
        for start, end in zip(offsets, offsets[1:]):
            sorted_values[start:end].sort()
        is_first = np.ones(len(sorted_values) + 1, bool)
        is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
        is_first[self.bounds] = True
        return self.with_values(sorted_values).where(is_first[:-1]), np.diff(
            np.flatnonzero(is_first)
        )

    def expanded(self, lookup: pa.BinaryArray, dtype=np.uint8) -> RaggedArray:
        """Replace each value with the ``lookup`` entry at that index, interpreted as an array of ``dtype``."""
        entries = RaggedArray.from_bytes(lookup.take(self.values))
        return RaggedArray(
            entries.values.view(dtype),
            entries.bounds[self.bounds] // np.dtype(dtype).itemsize,
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return each sequence's raw bytes as an Arrow binary value."""
        offset_buffer = pa.array(
            self.bounds * self.values.itemsize, pa.int32()
        ).buffers()[1]
        buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)
