"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Hashing makes many passes over the data, so process it in blocks small enough to stay in the CPU cache.
_HASHED_AT_ONCE = 2**15


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array. A null list becomes an empty row."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def from_strings(cls, strings: pa.Array) -> RaggedArray:
        """Build one row of bytes per string. A null string becomes an empty row."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if not len(strings):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert flat indices to row indices and positions within those rows."""
        rows = np.searchsorted(self.offsets, indices, "right") - 1
        return rows, indices - self.offsets[rows]

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def heads(self, lengths: np.ndarray) -> RaggedArray:
        """Return the first ``lengths[i]`` values of each row ``i``."""
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[:-1], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values in each row by a boolean mask, keeping all rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an array aligned with ``self.values``."""
        nonempty_rows = np.flatnonzero(self.lengths)
        totals = np.zeros(
            self.n_rows, np.int64 if values.dtype == bool else values.dtype
        )
        totals[nonempty_rows] = np.add.reduceat(
            values, self.offsets[nonempty_rows], dtype=totals.dtype
        )
        return totals

    def sorted(self) -> RaggedArray:
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            values[start:end].sort()
        return RaggedArray(values, self.offsets)

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        changed = np.ones(len(self.values) + 1, bool)
        changed[1:-1] = self.values[1:] != self.values[:-1]
        changed[self.offsets] = True
        return changed[:-1]

    def sets(self) -> RaggedArray:
        """Return the distinct values of each row in ascending order."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.changes())

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(values)
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), self.n_rows, [None, offsets, pa.py_buffer(self.values)]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` via floor division, as NumPy uses SIMD for the quotient but not the remainder."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64).ravel()
    for start in range(0, len(hashes), _HASHED_AT_ONCE):
        block = hashes[start : start + _HASHED_AT_ONCE]
        block += _GOLDEN_RATIO_64
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            block ^= block >> shift
            block *= multiplier
        block ^= block >> 31
    return hashes.reshape(values.shape)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    windows = np.empty(max(len(hashes) - width + 1, 0), np.uint64)
    for start in range(0, len(windows), _HASHED_AT_ONCE):
        end = start + _HASHED_AT_ONCE
        windows[start:end] = mix64(
            _polynomial_window_sums(hashes[start : end + width - 1], width)
        )
    return windows


def _polynomial_window_sums(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window, doubling the window size once per bit of ``width``."""
    sums, current_width = hashes, 1
    for bit in f"{width:b}"[1:]:
        extended_sums = sums[:-current_width] * np.uint64(
            pow(int(_GOLDEN_RATIO_64), current_width, 2**64)
        )
        extended_sums += sums[current_width:]
        sums = extended_sums
        current_width = 2 * current_width
        if bit == "1":
            sums = sums[:-1]
            sums *= _GOLDEN_RATIO_64
            sums += hashes[current_width:]
            current_width += 1
    return sums


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def find_duplicate_candidates(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate 64-bit keys, plus rare false positives that match only in the low bits."""
    index_bits = len(keys).bit_length()
    # Packing the indices into the keys and sorting them is several times faster than argsort.
    packed = keys.view(np.uint64) << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    matches_previous = np.zeros(len(keys) + 1, bool)
    matches_previous[1:-1] = (packed[1:] ^ packed[:-1]) < 2**index_bits
    return (
        packed[matches_previous[:-1] | matches_previous[1:]] & (2**index_bits - 1)
    ).view(np.int64)


def group_indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Map each label to its indices in ascending order."""
    order = np.argsort(labels, kind="stable")
    starts, _ = find_runs(labels[order])
    return dict(zip(labels[order[starts]].tolist(), np.split(order, starts[1:])))


def argsort_groups(columns: Sequence[np.ndarray]) -> RaggedArray:
    """Group record indices by signed integer key columns, returning one row per key in ascending key order."""
    key = columns[0]
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (
            min(key.min(initial=0), column.min(initial=0)) < 0
            or (int(key.max(initial=0)) + 1) * base >= 2**63
        ):
            key, column = (
                np.unique(array, return_inverse=True)[1] for array in (key, column)
            )
            base = len(column)
        key = key * base + column
    order = np.argsort(key)
    return RaggedArray.of_lengths(order, find_runs(key[order])[1])


def sum_by_key(
    keys: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Group by ``keys`` and sum ``values``, returning the key columns and then the sums, in ascending key order."""
    groups = argsort_groups(keys)
    first_indices = groups.values[groups.offsets[:-1]]
    return [
        *(key[first_indices] for key in keys),
        *(groups.sums(value[groups.values]) for value in values),
    ]
