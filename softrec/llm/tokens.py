"""Vectorized word and line tokenization and hashing of text columns, without a Python object per token."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from softrec.llm.arrays import coverage_mask, concat_ranges


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Byte classes allowed in a token. A line feed is a delimiter for all of them.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
NON_BREAK = byte_class(rb"[^\r\n]")

# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Tokens:
    """Tokens of a batch of texts, indexed consecutively across the batch. Null texts have no tokens.

    ``starts`` and ``ends`` are byte offsets into ``raw``, where each text is followed by a line feed. Text ``i`` has
    ``counts[i]`` tokens, starting at index ``firsts[i]``, and ``rows`` maps each token to its text.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        token_class: bytes,
        lower_ascii: bool = False,
    ) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        raw = b"\n".join([*encoded.to_pylist(), b""])
        self.raw = raw.lower() if lower_ascii else raw
        self.text_bounds = np.append(
            0, np.cumsum(pc.binary_length(encoded).to_numpy() + 1)
        )
        self._edges = np.flatnonzero(np.diff(self.marked(token_class), prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        bounds = np.searchsorted(self.starts, self.text_bounds)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def marked(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``raw`` that belong to a byte class."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def places(self, token_indices: np.ndarray) -> np.ndarray:
        """Convert batch-wide token indices to positions within each token's text."""
        return token_indices - self.firsts[self.rows[token_indices]]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` tokens that fits within a single text."""
        return concat_ranges(self.firsts, np.maximum(self.counts - width + 1, 0))

    def values(self) -> pa.Array:
        """Return the tokens as a binary array."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.raw))),
            pa.py_buffer(self.raw),
        ]
        tokens_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return tokens_and_separators.take(np.arange(0, len(self._edges), 2))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each token from its 8-byte chunks."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        offsets = concat_ranges(0, n_chunks) << 3
        uint64_view = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=1)
        chunks = uint64_view[np.repeat(self.starts, n_chunks) + offsets]
        last_chunk = np.cumsum(n_chunks) - 1
        chunks[last_chunk] &= _LOW_BYTE_MASKS[lengths - offsets[last_chunk]]
        prefix_sums = np.cumsum(
            mix64(chunks + (offsets + (seed << 32) + 1).view(np.uint64) * _GOLDEN)
        )[last_chunk]
        return mix64(
            np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.view(np.uint64)
        )

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the source text of each half-open token range."""
        bounds = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        return pa.array([self.raw[start:end] for start, end in bounds], pa.binary())

    def texts_without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the masked tokens and their trailing separators removed."""
        rows = self.rows[drop_mask]
        starts = self.starts[drop_mask]
        next_starts = np.append(self.starts, len(self.raw))[1:][drop_mask]
        ends = np.minimum(next_starts, self.text_bounds[rows + 1] - 1)
        keep_mask = ~coverage_mask(len(self.raw), starts, ends)
        keep_mask[self.text_bounds[1:] - 1] = False
        lengths = (
            np.diff(self.text_bounds)
            - 1
            - np.bincount(rows, ends - starts, len(self.counts))
        )
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        data = np.frombuffer(self.raw, np.uint8)[keep_mask]
        return pa.StringArray.from_buffers(
            len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into one n-gram hash."""
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step] * _GOLDEN + hashes[step:])
    return hashes


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes, taking the rightmost on ties."""
    indices = np.arange(len(hashes), dtype=np.int32)
    for step in _doubling_steps(width):
        left, right = hashes[:-step], hashes[step:]
        indices = np.where(right <= left, indices[step:], indices[:-step])
        hashes = np.minimum(left, right)
    return indices


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``width`` by repeatedly merging it with a shifted copy."""
    return [
        min(2**level, width - 2**level) for level in range((width - 1).bit_length())
    ]
