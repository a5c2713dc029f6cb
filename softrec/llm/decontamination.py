"""Benchmark contamination detection using suffix arrays over shards of the training data.

Each task builds a suffix array for a shard of its documents and binary-searches it for every suffix of every
benchmark item, extending one word at a time until nothing matches. This gives the longest verbatim match at every
position in the shard. No document text is shuffled. The benchmark is written to shared storage in size-bounded
blocks. Each block requires one scan of the documents, in which each task reads and tokenises the block itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.functions.arrow import to_list_array
from softrec.llm.arrays import iter_document_chunks, concat_ranges
from softrec.llm.frames import deduplicate_by_id, select_doc_texts
from softrec.llm.suffix_array import SENTINEL, SuffixArray
from softrec.llm.tokens import ALPHANUMERIC, Tokens
from softrec.runtime import store

_SHARD_BYTES = 2**21
# Stride of ``monotonically_increasing_id`` between consecutive partitions.
_IDS_PER_PARTITION = 2**33
_MATCHES_SCHEMA = "doc_id long, n_words long, matches array<struct<start long, end long>>, items array<string>"


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Compute each document's verbatim overlap with a ``benchmark`` table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match must span at least
    ``window`` words or an entire shorter item. Returns ``doc_id``, ``n_words``, ``matches`` (the ``start`` and
    ``end`` word offsets of each longest match), ``longest_match``, ``n_hit`` (words covered by a match), ``items``
    (distinct matched item ids, sorted as strings) and ``contaminated`` (``n_hit`` is nonzero and at least
    ``min_percent`` percent of the words). Other input columns are ignored.

    Null and empty texts have no words and match nothing, and long texts are never truncated. Items with a null id
    count towards ``n_hit`` but are omitted from ``items``. Documents with a null id are dropped and the rest are
    deduplicated by id. Empty input returns no rows, and an empty benchmark produces no matches.
    """
    texts = select_doc_texts(deduplicate_by_id(docs))
    scans = [
        _attach_benchmark_block(texts, block).mapInArrow(
            partial(_search_shards, window=window), _MATCHES_SCHEMA
        )
        for block in _split_benchmark(benchmark, block_bytes)
    ]
    merged = (
        reduce(DataFrame.union, scans)
        .groupBy("doc_id", "n_words")
        .agg(_collect_array_union("matches"), _collect_array_union("items"))
    )
    lengths = F.transform("matches", lambda match: match["end"] - match["start"])
    overlap_stats = merged.withColumns(
        {
            "longest_match": F.coalesce(F.array_max(lengths), F.lit(0)),
            "n_hit": _count_covered_words("matches"),
        }
    )
    n_hit = F.col("n_hit")
    return overlap_stats.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop documents that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""
    flagged_ids = (
        compute_benchmark_overlap(docs, benchmark, window, min_percent)
        .filter("contaminated")
        .select("doc_id")
    )
    return deduplicate_by_id(docs).join(store(flagged_ids), "doc_id", "left_anti")


def _collect_array_union(array_col: str) -> Column:
    return F.sort_array(
        F.array_distinct(F.array_compact(F.flatten(F.collect_list(array_col))))
    ).alias(array_col)


def _count_covered_words(sorted_spans: str) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        total = acc[0]
        max_end = F.greatest(acc[1], span["end"])
        return F.array(total + max_end - F.greatest(acc[1], span["start"]), max_end)

    return F.aggregate(sorted_spans, F.lit([0, 0]).cast("array<long>"), merge_span)[0]


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into materialized blocks of about ``block_bytes``, based on its measured size.

    An empty benchmark produces one empty block.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    bucketed = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    )
    stored = store(bucketed.repartition("block"), "block")
    return [stored.filter(F.col("block") == block_id) for block_id in range(n_blocks)]


def _attach_benchmark_block(texts: DataFrame, block: DataFrame) -> DataFrame:
    """Attach a block's ``items`` to only the first row of each partition, without shuffling the texts."""
    block_items = block.coalesce(1).agg(
        F.collect_list(F.struct("item_id", "text")).alias("items")
    )
    keyed_items = block_items.withColumn("is_first", F.explode(F.lit([True, False])))
    items_lookup = keyed_items.withColumn(
        "items", F.when(F.col("is_first"), F.col("items"))
    )
    # explode forces evaluation in the tasks. On a local relation, a plain column is computed before partitioning.
    marked = texts.withColumn(
        "is_first",
        F.explode(F.array(F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0)),
    )
    # This hint makes each task read the stored block itself. Broadcasting would collect all blocks on the driver.
    return marked.join(items_lookup.hint("shuffle_replicate_nl"), "is_first").drop(
        "is_first"
    )


class _BenchmarkSuffixes:
    """Benchmark item suffixes long enough to contain a match, encoded with the items' own vocabulary."""

    def __init__(self, items: pa.Table, window: int) -> None:
        tokens = Tokens(items["text"], ALPHANUMERIC, lower_ascii=True)
        self.item_ids = items["item_id"].combine_chunks()
        self._vocabulary = tokens.values().unique()
        self.codes = self.encode(tokens)
        min_lengths = np.clip(tokens.counts, 1, window)
        starts = concat_ranges(tokens.firsts, tokens.counts - min_lengths + 1)
        self.items = tokens.rows[starts]
        self.starts, self.needed = starts + self.items, min_lengths[self.items]

    def encode(self, tokens: Tokens) -> np.ndarray:
        """Encode tokens as vocabulary ids, appending a sentinel after each text."""
        token_ids = (
            pc.index_in(tokens.values(), self._vocabulary)
            .fill_null(SENTINEL)
            .to_numpy()
        )
        return np.insert(token_ids, tokens.firsts + tokens.counts, SENTINEL)


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    benchmark = _BenchmarkSuffixes(
        pa.Table.from_struct_array(first_batch["items"][0].values), window
    )
    for ids, texts in iter_document_chunks(chain([first_batch], batches), _SHARD_BYTES):
        tokens = Tokens(texts, ALPHANUMERIC, lower_ascii=True)
        pos_to_row = np.repeat(np.arange(len(ids)), tokens.counts + 1)
        longest, (item_rows, items) = _find_longest_matches(
            SuffixArray(benchmark.encode(tokens)), pos_to_row, benchmark
        )
        starts = np.flatnonzero(longest)
        is_maximal = (
            np.diff(np.maximum.accumulate(starts + longest[starts]), prepend=0) > 0
        )
        starts = starts[is_maximal]
        rows = pos_to_row[starts]
        offsets = tokens.places(starts - rows)
        matches = pa.StructArray.from_arrays(
            [offsets, offsets + longest[starts]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": ids,
                "n_words": tokens.counts,
                "matches": to_list_array(
                    matches, np.bincount(rows, minlength=len(ids))
                ),
                "items": to_list_array(
                    benchmark.item_ids.take(items),
                    np.bincount(item_rows, minlength=len(ids)),
                ),
            }
        )


def _find_longest_matches(
    index: SuffixArray, pos_to_row: np.ndarray, benchmark: _BenchmarkSuffixes
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return the longest qualifying match length at each position and the distinct (document, matched item) pairs."""
    longest = np.zeros(len(pos_to_row), np.int64)
    pairs = [np.empty(0, np.int64)]
    active = np.arange(len(benchmark.starts))
    depth = 0
    low = np.zeros_like(active)
    high = np.full_like(active, len(index.suffixes))
    while len(active):
        next_codes = benchmark.codes[benchmark.starts[active] + depth]
        low, high = index.narrow(low, high, depth, next_codes)
        has_match = (low < high) & (next_codes != SENTINEL)
        active = active[has_match]
        low = low[has_match]
        high = high[has_match]
        depth = depth + 1
        meets_min_length = benchmark.needed[active] <= depth
        at_min_length = benchmark.needed[active] == depth
        longest[
            _expand_distinct_intervals(
                index, low[meets_min_length], high[meets_min_length]
            )[0]
        ] = depth
        if at_min_length.any():
            positions, pos_intervals, intervals = _expand_distinct_intervals(
                index, low[at_min_length], high[at_min_length]
            )
            row_intervals, rows = np.divmod(
                np.unique(pos_intervals << 32 | pos_to_row[positions]), 2**32
            )
            n_rows = np.bincount(row_intervals)[intervals]
            items = np.repeat(benchmark.items[active[at_min_length]], n_rows)
            pairs.append(
                rows[concat_ranges(np.searchsorted(row_intervals, intervals), n_rows)]
                << 32
                | items
            )
    return longest, np.divmod(np.unique(np.concatenate(pairs)), 2**32)


def _expand_distinct_intervals(
    index: SuffixArray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate suffix array intervals and expand them to token positions.

    Returns the positions, the interval index of each position and the interval index of each input.
    """
    starts, first_indices, inverse = np.unique(
        low, return_index=True, return_inverse=True
    )
    sizes = high[first_indices] - starts
    return (
        index.suffixes[concat_ranges(starts, sizes)],
        np.repeat(np.arange(len(starts)), sizes),
        inverse,
    )
