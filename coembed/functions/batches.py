"""Helpers for dense linear algebra on Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of doubles per working array; small enough to fit in a CPU core's cache.
WORKING_SET_SIZE = 1 << 17


def to_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert a column of vectors of length ``dim`` to a matrix with one row per vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), dim)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def find_indices(ids: pa.ChunkedArray, lookup_ids: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each of ``ids`` in ``lookup_ids``, or -1 if it is not found."""
    return pc.index_in(ids, lookup_ids).fill_null(-1).to_numpy()


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce a stream of batches into non-empty tables of about ``WORKING_SET_SIZE`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= WORKING_SET_SIZE:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


class RunningSums:
    """Per-key running sums with low memory overhead. ``keys`` is kept sorted."""

    def __init__(self, width: int):
        self.keys = np.empty(0, np.int64)
        self._places = np.empty(0, np.int64)
        self._sums = np.zeros((0, width))

    def add(self, keys: np.ndarray, sums: np.ndarray) -> None:
        """Accumulate one row of ``sums`` per key. ``keys`` must be sorted and distinct."""
        positions = np.searchsorted(self.keys, keys)
        is_new = positions == np.searchsorted(self.keys, keys, "right")
        if is_new.any():
            new_indices = len(self.keys) + np.arange(is_new.sum())
            self.keys = np.insert(self.keys, positions[is_new], keys[is_new])
            self._places = np.insert(self._places, positions[is_new], new_indices)
            self._sums.resize((len(self.keys), sums.shape[1]), refcheck=False)
        self._sums[self._places[positions + np.cumsum(is_new) - is_new]] += sums

    def pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(keys, sums)`` in chunks of up to ``WORKING_SET_SIZE`` keys."""
        for start in range(0, len(self.keys), WORKING_SET_SIZE):
            chunk = slice(start, start + WORKING_SET_SIZE)
            yield self.keys[chunk], self._sums[self._places[chunk]]


def split_by_key_range(table: pa.Table, key: str) -> Iterator[pa.Table]:
    """Split a table into chunks of about ``WORKING_SET_SIZE`` rows without splitting any key."""
    boundaries = np.unique(np.sort(table[key].to_numpy())[::WORKING_SET_SIZE]).tolist()
    for low, high in zip(boundaries, [*boundaries[1:], None]):
        mask = pc.greater_equal(table[key], low)
        yield table.filter(
            mask if high is None else pc.and_(mask, pc.less(table[key], high))
        )


def padded_groups(
    keys: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group row indices by key into padded blocks for batched matrix multiplication.

    Yields ``(row_indices, mask)``, both with one row per key. ``row_indices`` holds the key's row
    indices, padded with the first one, and ``mask`` is false on the padding. Groups of similar
    size share a block, which is kept small enough to gather ``width`` doubles per entry.
    """
    order = np.argsort(keys, kind="stable")
    _, starts, sizes = np.unique(keys[order], return_index=True, return_counts=True)
    size_classes = np.ceil(2 * np.log2(sizes))
    for size_class in np.unique(size_classes):
        groups = np.flatnonzero(size_classes == size_class)
        offsets = np.arange(sizes[groups].max())
        groups_per_block = max(1, WORKING_SET_SIZE // (len(offsets) * width))
        for block_start in range(0, len(groups), groups_per_block):
            block_groups = groups[block_start : block_start + groups_per_block, None]
            mask = offsets < sizes[block_groups]
            yield order[starts[block_groups] + offsets * mask], mask


def chunk_rows(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """Split ``rows`` so that each chunk's matrix product with ``n_columns`` columns stays small."""
    return np.array_split(
        rows, max(1, min(len(rows), len(rows) * n_columns // WORKING_SET_SIZE))
    )
