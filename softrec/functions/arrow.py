"""Conversions between Arrow list columns and NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one list per row."""
    rows, width = matrix.shape
    return to_list_array(pa.array(matrix.ravel()), np.full(rows, width))


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut a flat column into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """For each value of ``lists.flatten()``, the row that it came from."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def runs(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches wherever an integer column changes, and yield each piece with its value."""
    for batch in filter(len, batches):
        values = batch[column].to_numpy()
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(values)) + 1), len(values)]
        ):
            yield int(values[start]), batch.slice(start, end - start)
