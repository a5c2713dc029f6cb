"""Cross-document substring deduplication using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

The corpus serves as its own reference. It is partitioned into blocks by content, so each text is compared with exactly
the blocks that could yield a long factor (match). A window's anchor is the minimum hash of its short word n-grams;
consecutive windows with the same anchor form a segment; and segments are assigned to blocks by anchor. Identical
windows are therefore co-located. Within a block, each segment is greedily factorized against those of earlier documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softrec.functions.arrow import from_matrix, list_parent_indices
from softrec.llm.arrays import (
    coverage_mask,
    iter_document_chunks,
    find_equal_runs,
    concat_ranges,
    chunk_texts,
    rebatch_by_key,
)
from softrec.llm.frames import (
    deduplicate_by_id,
    select_doc_texts,
    with_group_aggregates,
)
from softrec.llm.spans import remove_spans
from softrec.llm.tokens import NON_SPACE, Tokens, hash_ngrams, sliding_argmin
from softrec.runtime import store

_SEGMENTS_PER_PARSE = 2048
_SEGMENTS_SCHEMA = "doc_id long, start int, end int, anchor long"
_BLOCK_ROWS_SCHEMA = "block long, divided boolean, doc_id long, start int, text binary"
_PARSES_SCHEMA = "doc_id long, start long, end long, source_id long, source_start long, literal array<long>"


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 50, block_segments: int = 256
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Returns the documents with deduplicated ``text``, ``n_words`` and ``n_removed``; input columns with these names
    are overwritten and all others preserved. Words are split on ASCII whitespace and must match exactly. Duplicates
    are detected on the original input, and repeats within a single document are kept. Null and empty texts have no
    words and are unchanged, and long texts are never truncated. Rows with a null id are dropped, the rest are
    deduplicated by id, and empty input gives empty output. ``block_segments`` only affects performance; see
    ``find_duplicate_spans``.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs = deduplicate_by_id(docs)
    return remove_spans(
        docs,
        find_duplicate_spans(select_doc_texts(docs), min_words, block_segments),
        NON_SPACE,
        "n_words",
    )


def find_duplicate_spans(
    texts: DataFrame, min_words: int, block_segments: int
) -> DataFrame:
    """Return duplicate spans of at least ``min_words`` words, with the ``source_id`` and ``source_start`` they match.

    An anchor with more than ``block_segments`` segments is salted across several blocks. Windows left unmatched
    (literals) in these blocks are then compared across blocks by their 128-bit hashes.
    """
    blocks = (
        _build_reference_blocks(texts, min_words, block_segments)
        .repartition("block")
        .sortWithinPartitions("block")
    )
    parses = store(
        blocks.mapInArrow(partial(_parse_blocks, width=min_words), _PARSES_SCHEMA)
    )
    literals = parses.filter("literal IS NOT NULL").select(
        "doc_id", "start", "end", "literal"
    )
    shared_literals = with_group_aggregates(
        literals,
        ["literal"],
        "doc_id",
        "source.doc_id < last_id",
        source=(F.min, F.struct("doc_id", "start")),
        last_id=(F.max, "doc_id"),
    )
    cross_block_spans = shared_literals.filter("source.doc_id < doc_id").select(
        "doc_id", "start", "end", "source.*"
    )
    return parses.filter("literal IS NULL").drop("literal").union(cross_block_spans)


def _build_reference_blocks(
    texts: DataFrame, width: int, block_segments: int
) -> DataFrame:
    """Return segments with their block and text. Anchors unique to one document cannot match and are dropped."""
    segments = store(
        texts.mapInArrow(partial(_segments, width=width), _SEGMENTS_SCHEMA)
    )
    shared_segments = with_group_aggregates(
        segments,
        ["anchor"],
        "doc_id",
        "first_id < last_id",
        first_id=(F.min, "doc_id"),
        last_id=(F.max, "doc_id"),
        n_segments=(F.sum, F.lit(1)),
    )
    n_blocks = F.ceil(F.col("n_segments") / block_segments)
    block = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id", "start"), n_blocks))
    segment = F.struct(
        block.alias("block"), (n_blocks > 1).alias("divided"), "start", "end"
    )
    segments_by_doc = shared_segments.groupBy("doc_id").agg(
        F.collect_list(segment).alias("segments")
    )
    return texts.join(segments_by_doc, "doc_id").mapInArrow(
        _extract_segment_texts, _BLOCK_ROWS_SCHEMA
    )


def _segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split documents into runs of at most ``width`` windows that have the same anchor."""
    ngram_size = max(width // 4, 1)
    for ids, texts in iter_document_chunks(batches):
        words = Tokens(texts, NON_SPACE)
        ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
        windows = words.window_starts(width)
        anchors = ngram_hashes[
            sliding_argmin(ngram_hashes, width - ngram_size + 1)[windows]
        ]
        _, run_lengths = find_equal_runs(anchors, words.rows[windows])
        segment_offsets = np.flatnonzero(concat_ranges(0, run_lengths) % width == 0)
        starts = words.places(windows[segment_offsets])
        yield pa.record_batch(
            {
                "doc_id": ids[words.rows[windows[segment_offsets]]],
                "start": starts.astype(np.int32),
                "end": (
                    starts + np.diff(segment_offsets, append=len(windows)) + width - 1
                ).astype(np.int32),
                "anchor": anchors[segment_offsets].view(np.int64),
            }
        )


def _extract_segment_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
    ):
        words = Tokens(docs["text"], NON_SPACE)
        rows = list_parent_indices(docs["segments"])
        block, is_salted, start, end = docs["segments"].flatten().flatten()
        text = words.passages(
            words.firsts[rows] + start.to_numpy(), words.firsts[rows] + end.to_numpy()
        )
        yield pa.record_batch(
            {
                "block": block,
                "divided": is_salted,
                "doc_id": docs["doc_id"].take(rows),
                "start": start,
                "text": text,
            }
        )


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield all factors of at least ``width`` words, and the literal windows of salted anchors."""
    for blocks in rebatch_by_key(batches, "block", _SEGMENTS_PER_PARSE):
        reference = _ReferenceIndex(blocks, width)
        starts, lengths, sources = reference.factors()
        source_id, source_start = reference.locate(sources)
        yield reference.spans(
            starts,
            lengths,
            source_id,
            source_start,
            pa.nulls(len(starts), pa.list_(pa.int64())),
        )
        literals = reference.open_literals(starts, lengths)
        if len(literals):
            null_source = pa.nulls(len(literals), pa.int64())
            yield reference.spans(
                literals, width, null_source, null_source, reference.digests(literals)
            )


class _ReferenceIndex:
    """Segments sorted by document id, with an index from each window to its first occurrence."""

    def __init__(self, segments: pa.RecordBatch, width: int) -> None:
        self._segments = segments.sort_by("doc_id")
        self._width = width
        self._words = Tokens(self._segments["text"], NON_SPACE)
        self._codes = self._words.values().dictionary_encode().indices.to_numpy()
        self._segment_ends = (self._words.firsts + self._words.counts)[self._words.rows]
        self._windows = self._words.window_starts(width)
        self._hashes = hash_ngrams(self._words.hashes(), width)
        _, first_indices, inverse = np.unique(
            self._hashes[self._windows], return_index=True, return_inverse=True
        )
        self._first_occurrence = self._windows[first_indices][inverse]

    def factors(self) -> np.ndarray:
        """Parse all segments as a batch. Return the starts, lengths and sources of factors of at least ``width`` words.

        A factor starts at the next window found in an earlier document and extends as long as the words match.
        Greedy parsing would miss a window that overlaps the end of a factor and has a different source, so parsing
        resumes at the first window that crosses this boundary.
        """
        is_match = (
            self.locate(self._first_occurrence)[0] < self.locate(self._windows)[0]
        )
        matches = np.append(self._windows[is_match], len(self._words))
        sources = self._first_occurrence[is_match]
        factors = [np.empty((3, 0), np.int64)]
        cursors = self._words.firsts
        ends = self._words.firsts + self._words.counts
        while len(cursors):
            next_match = np.searchsorted(matches, cursors)
            is_active = matches[next_match] < ends
            next_match = next_match[is_active]
            ends = ends[is_active]
            lengths = self._agreement(matches[next_match], sources[next_match])
            factors.append(
                np.stack([matches[next_match], lengths, sources[next_match]])[
                    :, lengths >= self._width
                ]
            )
            cursors = matches[next_match] + np.maximum(lengths - self._width, 0) + 1
        return np.hstack(factors)

    def open_literals(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the windows not contained in any factor that may still match in another block of their anchor."""
        in_factor = coverage_mask(
            len(self._words), starts, starts + lengths - self._width + 1
        )[self._windows]
        is_salted = self._segments["divided"].to_numpy(zero_copy_only=False)[
            self._words.rows[self._windows]
        ]
        return self._windows[is_salted & ~in_factor]

    def digests(self, windows: np.ndarray) -> pa.Array:
        """Return two independent 64-bit hashes for each of the given windows."""
        second_hashes = hash_ngrams(self._words.hashes(seed=1), self._width)
        return from_matrix(
            np.column_stack([self._hashes[windows], second_hashes[windows]]).view(
                np.int64
            )
        )

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map word indices to document ids and positions within those documents."""
        rows = self._words.rows[word_indices]
        positions = self._segments["start"].to_numpy()[rows] + self._words.places(
            word_indices
        )
        return self._segments["doc_id"].to_numpy()[rows], positions

    def spans(
        self,
        starts: np.ndarray,
        lengths: np.ndarray | int,
        *source_cols: pa.Array | np.ndarray,
    ) -> pa.RecordBatch:
        """Build a batch of parsed spans. ``source_cols`` are the source id, source position and literal digest."""
        doc_id, start = self.locate(starts)
        names = ["doc_id", "start", "end", "source_id", "source_start", "literal"]
        return pa.record_batch(
            [doc_id, start, start + lengths, *source_cols], names=names
        )

    def _agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length, in words, of each pair of positions within their segments."""
        max_lengths = np.minimum(
            self._segment_ends[left] - left, self._segment_ends[right] - right
        )
        offsets = np.arange(2 * self._width)
        left_codes, right_codes = (
            self._codes.take(start[:, None] + offsets, mode="clip")
            for start in (left, right)
        )
        return ((left_codes == right_codes) & (offsets < max_lengths[:, None])).argmin(
            axis=1
        )
