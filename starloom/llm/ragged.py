"""Ragged arrays: variable-length rows stored in one flat array for vectorized NumPy operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True, eq=False)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets run from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Split values into consecutive rows of the given lengths."""
        return cls(values, offsets_from_lengths(lengths))

    @classmethod
    def from_texts(cls, texts: pa.Array | Iterable[str | bytes | None]) -> Ragged:
        """Build rows of bytes from strings or binary values. Nulls become empty rows."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.large_binary())
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Ragged:
        """Build rows from Arrow lists. Null lists become empty rows and null elements become -1."""
        values = lists.flatten()
        lengths = pc.list_value_length(lists).fill_null(0)
        values = values.fill_null(-1) if values.null_count else values
        return cls.from_lengths(values.to_numpy(), lengths.to_numpy())

    @classmethod
    def concatenate(cls, parts: list[Ragged]) -> Ragged:
        """Concatenate the rows of all parts, in order."""
        values = np.concatenate([part.values for part in parts])
        return cls.from_lengths(
            values, np.concatenate([part.lengths for part in parts])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers or booleans."""
        totals = np.zeros(len(self), np.int64)
        non_empty = np.flatnonzero(self.lengths)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[non_empty], dtype=np.int64
        )
        return totals

    def with_values(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with new values and the same offsets."""
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        value_indices = ranges(starts, self.offsets[1:][row_indices] - starts)
        return value_indices.with_values(self.values[value_indices.values])

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values within each row by a boolean mask."""
        return Ragged.from_lengths(self.values[mask], self.with_values(mask).sums())

    def joined(self, boundaries: np.ndarray) -> Ragged:
        """Merge the rows between consecutive boundaries into a single row."""
        return Ragged(self.values, self.offsets[boundaries])

    def appended(self, value: int) -> Ragged:
        """Return a copy with ``value`` appended to every row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def distinct(self) -> tuple[Ragged, np.ndarray]:
        """Dictionary-encode rows of bytes, returning the distinct rows and indices into them."""
        encoded = self.to_binary().dictionary_encode()
        return Ragged.from_texts(encoded.dictionary), encoded.indices.to_numpy()

    def slices(self, size: int) -> Iterator[tuple[slice, Ragged]]:
        """Yield batches of whole rows with up to ``size`` values. A longer row is its own batch."""
        first = 0
        while first < len(self):
            start = self.offsets[first]
            stop = max(
                int(np.searchsorted(self.offsets, start + size, "right")) - 1, first + 1
            )
            offsets = self.offsets[first : stop + 1]
            yield slice(first, stop), Ragged(
                self.values[start : offsets[-1]], offsets - start
            )
            first = stop

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
    """Build rows of consecutive integers with the given starts and lengths."""
    offsets = offsets_from_lengths(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(len(values))
    return Ragged(values, offsets)
