"""Serialize features for transfer from the JVM to Python and encode them as batches of token ids."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING_ID, UNKNOWN_ID, FIRST_TOKEN_ID = 0, 1, 2

# One string per review is cheaper to transfer than an array. Features never contain tabs.
_SEPARATOR = "\t"


def pack_features(features: Column | str) -> Column:
    """Serialize a feature array as a tab-delimited string for transfer to Python."""
    return F.array_join(features, _SEPARATOR)


def unpack_features(packed: str) -> Column:
    """Split the output of ``pack_features`` back into an array; null if the array was empty."""
    return F.split(F.nullif(packed, F.lit("")), _SEPARATOR)


@dataclass(frozen=True)
class TokenIdBatch:
    """Flattened token ids for a batch of reviews within a task; review ``i`` spans ``offsets[i:i + 2]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, id_lists: pa.ListArray) -> Self:
        offsets = id_lists.offsets.to_numpy()
        return cls(id_lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def look_up(cls, packed: pa.Array, vocab: pa.Array) -> Self:
        """Map each feature from ``pack_features`` to its last index in ``vocab``, or ``UNKNOWN_ID`` if absent."""
        features = pc.split_pattern(
            pc.if_else(pc.equal(packed, ""), None, packed), _SEPARATOR
        )
        reverse_indices = pc.index_in(features.flatten(), value_set=vocab[::-1])
        ids = pc.subtract(len(vocab) - 1, reverse_indices).fill_null(UNKNOWN_ID)
        return cls(ids.to_numpy().astype(np.int32), features.offsets.to_numpy())

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.ids)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self, start: int, stop: int) -> Self:
        """Slice the batch from review ``start`` (inclusive) to ``stop`` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        return type(self)(self.ids[offsets[0] : offsets[-1]], offsets - offsets[0])

    def chunks(self, size: int) -> Iterator[Self]:
        return (self.rows(start, start + size) for start in range(0, len(self), size))

    def known(self) -> Self:
        """Return the batch with out-of-vocabulary ids removed from each review."""
        is_known = self.ids != UNKNOWN_ID
        return type(self)(
            self.ids[is_known], np.append(0, np.cumsum(is_known))[self.offsets]
        )

    def owners(self) -> np.ndarray:
        """Return the review index for each entry in ``ids``."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def sum_of(self, table: np.ndarray) -> np.ndarray:
        """Sum the rows of ``table`` indexed by each review's token ids.

        Reviews are sorted longest first, so each iteration adds one token position for all reviews that have it.
        """
        lengths = np.diff(self.offsets)
        order = np.argsort(-lengths)
        starts = self.offsets[order]
        sums = np.zeros((len(self), *table.shape[1:]), table.dtype)
        for position, n_active in enumerate(
            len(self) - np.cumsum(np.bincount(lengths))
        ):
            sums[:n_active] += table.take(
                self.ids[starts[:n_active] + position], axis=0
            )
        return sums[np.argsort(order)]

    def max_of(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` (one entry per id) for each review, or zero for an empty review."""
        maxima = np.zeros((len(self), *values.shape[1:]), values.dtype)
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        maxima[nonempty_rows] = np.maximum.reduceat(values, self.offsets[nonempty_rows])
        return maxima

    def padded(self, length: int) -> np.ndarray:
        """Return a matrix with one row of ids per review, right-padded to ``length``."""
        matrix = np.full((len(self), length), PADDING_ID, np.int64)
        row_indices = self.owners()
        matrix[row_indices, np.arange(len(self.ids)) - self.offsets[row_indices]] = (
            self.ids
        )
        return matrix
