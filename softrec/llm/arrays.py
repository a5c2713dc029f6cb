"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# How much text a task expands into arrays at a time.
CHUNK_BYTES = 2**20


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of some half-open ranges, which may overlap."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, np.int32(1))
    np.add.at(steps, ends, np.int32(-1))
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of places at which no column changes."""
    fresh = np.zeros(len(columns[0]), bool)
    fresh[:1] = True
    for column in columns:
        fresh[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(fresh)
    return starts, np.diff(starts, append=len(fresh))


def chunk_texts(
    texts: pa.Array | pa.ChunkedArray, piece_bytes: int = CHUNK_BYTES
) -> list[slice]:
    """Consecutive slices of whole texts, each of at most ``piece_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts, _ = find_equal_runs((np.cumsum(sizes) - sizes) // piece_bytes)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch | pa.Table], piece_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The ids and texts of batches of documents, a bounded piece at a time."""
    for batch in batches:
        for piece in chunk_texts(batch["text"], piece_bytes):
            yield batch["doc_id"][piece].to_numpy(), batch["text"][piece]


def chunked_arrow_udf(
    function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that applies an Arrow function to bounded pieces of its arguments. The first is the text."""

    def in_pieces(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[piece] for column in columns))
                for piece in chunk_texts(columns[0])
            ]
        )

    return F.arrow_udf(in_pieces, returns)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer key into pieces of about ``rows`` rows that split no key."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        starts, _ = find_equal_runs(keys)
        cuts = starts[find_equal_runs(starts // rows)[0]]
        for start, end in pairwise([*cuts.tolist(), len(keys)]):
            if held and held[-1][key][-1].as_py() != keys[start]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch[start:end])
    if held:
        yield pa.concat_batches(held)
