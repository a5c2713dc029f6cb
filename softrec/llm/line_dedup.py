"""Corpus-wide line deduplication. Repeated runs of lines are found by winnowing (Schleimer et al., 2003).

The minimum line hash in each window of consecutive lines is a fingerprint, so two identical runs of that length are
guaranteed to share one. Occurrences are grouped by fingerprint, and each is extended backwards and forwards. Those
with identical extensions match, and the earliest is treated as the source of the others. Adjacent matches are then
merged into the full repeated run. Occurrences are never compared pairwise, so a line that appears in most documents
costs only one row per occurrence.

Repeats shorter than the window have no fingerprint, so lines outside the repeated runs are then deduplicated by their
own hashes, keeping the first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from softrec.functions.arrow import to_list_array
from softrec.llm.arrays import iter_document_chunks, find_equal_runs, concat_ranges
from softrec.llm.frames import (
    deduplicate_by_id,
    select_doc_texts,
    with_group_aggregates,
)
from softrec.llm.spans import remove_spans
from softrec.llm.tokens import NON_BREAK, Tokens, sliding_argmin
from softrec.runtime import store

_FINGERPRINTS_SCHEMA = (
    "doc_id long, line long, fingerprint long, before array<long>, after array<long>"
)
_LINE_HASHES_SCHEMA = "doc_id long, start long, high long, low long"
_WINDOW_LINES = 3


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove duplicate lines of any length or frequency, keeping the first by ``doc_id`` and then line number.

    If ``min_lines`` is greater than 1, only runs of at least that many lines with an earlier occurrence are removed.

    Returns the documents with deduplicated ``text``, ``n_lines`` and ``n_removed``. Input columns with these names are
    overwritten and all others are preserved. Lines end at CR or LF and must match exactly. Empty lines are not counted
    and do not break a run. Runs are detected on the original input, and a line's first occurrence is always kept.
    Null and empty texts have no lines and are unchanged, and long texts are never truncated. Rows with a null id are
    dropped and the rest are deduplicated by id. Empty input produces empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    docs = deduplicate_by_id(docs)
    texts = select_doc_texts(docs)
    spans = store(
        find_repeated_runs(
            texts, _WINDOW_LINES if min_lines == 1 else min_lines
        ).select("doc_id", "start", "end")
    )
    if min_lines == 1:
        spans = spans.union(store(_find_duplicates_outside_runs(texts, spans)))
    return remove_spans(docs, spans, NON_BREAK, "n_lines")


def find_repeated_runs(texts: DataFrame, min_lines: int) -> DataFrame:
    """Return repeated runs as spans, each with the ``source_id`` and ``source_start`` of its first occurrence."""
    fingerprints = store(
        texts.mapInArrow(partial(_winnow, width=min_lines), _FINGERPRINTS_SCHEMA)
    )
    repeated = with_group_aggregates(
        fingerprints,
        ["fingerprint"],
        "doc_id",
        "n_positions > 1",
        n_positions=(F.sum, F.lit(1)),
    )
    position = F.struct("doc_id", "start")
    extended = _extend_fingerprints(repeated, min_lines)
    with_source = with_group_aggregates(
        store(extended),
        ["fingerprint", "before", "after"],
        "doc_id",
        source=(F.min, position),
    )
    return _merge_consecutive_matches(
        with_source.filter(position > F.col("source")), min_lines
    )


def _find_duplicates_outside_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a span for each duplicate line outside the repeated runs. Those runs never contain a first occurrence."""
    run_lines = runs.select(
        "doc_id", F.explode(F.sequence("start", F.col("end") - 1)).alias("start")
    )
    # Force a sort-merge join to avoid a broadcast: the stored size of the runs underestimates their exploded size.
    lines = store(
        texts.mapInArrow(_hash_lines, _LINE_HASHES_SCHEMA).join(
            run_lines.hint("merge"), ["doc_id", "start"], "left_anti"
        )
    )
    position = F.struct("doc_id", "start")
    with_source = with_group_aggregates(
        lines,
        ["high", "low"],
        "doc_id",
        "n_positions > 1",
        n_positions=(F.sum, F.lit(1)),
        source=(F.min, position),
    )
    return with_source.filter(position > F.col("source")).selectExpr(
        "doc_id", "start", "start + 1 AS end"
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each line's position and hash. Uses 128 bits because matches are not confirmed by neighbouring lines."""
    for doc_ids, texts in iter_document_chunks(batches):
        lines = Tokens(texts, NON_BREAK)
        high, low = (lines.hashes(seed).view(np.int64) for seed in range(2))
        starts = lines.places(np.arange(len(lines)))
        yield pa.record_batch(
            {"doc_id": doc_ids[lines.rows], "start": starts, "high": high, "low": low}
        )


def _winnow(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint with the hashes of the lines before and after it in the windows that selected it."""
    for doc_ids, texts in iter_document_chunks(batches):
        lines = Tokens(texts, NON_BREAK)
        hashes = lines.hashes().view(np.int64)
        window_starts = lines.window_starts(width)
        min_indices = sliding_argmin(hashes, width)[window_starts]
        first_windows, n_windows = find_equal_runs(min_indices)
        selected = min_indices[first_windows]
        n_before = selected - window_starts[first_windows]
        n_after = n_windows + width - 2 - n_before
        yield pa.record_batch(
            {
                "doc_id": doc_ids[lines.rows[selected]],
                "line": lines.places(selected),
                "fingerprint": hashes[selected],
                "before": to_list_array(
                    pa.array(hashes[concat_ranges(selected - n_before, n_before)]),
                    n_before,
                ),
                "after": to_list_array(
                    pa.array(hashes[concat_ranges(selected + 1, n_after)]), n_after
                ),
            }
        )


def _extend_fingerprints(fingerprints: DataFrame, width: int) -> DataFrame:
    """Explode each fingerprint into every ``width``-line window formed with its preceding and following lines."""
    lookback = F.col("back")
    lookback_range = F.sequence(width - 1 - F.size("after"), F.size("before"))
    return fingerprints.withColumn("back", F.explode(lookback_range)).select(
        "doc_id",
        (F.col("line") - lookback).alias("start"),
        "fingerprint",
        F.slice("before", F.size("before") - lookback + 1, lookback).alias("before"),
        F.slice("after", 1, width - 1 - lookback).alias("after"),
    )


def _merge_consecutive_matches(matches: DataFrame, width: int) -> DataFrame:
    """Merge matches that start on consecutive lines in both the document and its source."""
    aligned = matches.selectExpr(
        "doc_id", "start", "source.doc_id AS source_id", "source.start - start AS shift"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("source_id", "shift", "start")
    )
    runs = aligned.withColumn("run", F.col("start") - row_number).groupBy(
        "doc_id", "source_id", "shift", "run"
    )
    bounds = runs.agg(
        F.min("start").alias("start"), (F.max("start") + width).alias("end")
    )
    return bounds.selectExpr(
        "doc_id", "start", "end", "source_id", "start + shift AS source_start"
    )
