"""Per-document shingle sets, ordered by corpus-wide document frequency.

Documents are hash-partitioned into shards of a few megabytes. Each shard pre-aggregates its shingle counts, packs them
into arrays and shuffles them to hash buckets; the buckets return the totals of the shingles that occur at least twice.
As a result, even a very common shingle costs only one entry per shard, and shingles are never exploded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softrec.functions.arrow import list_parent_indices, to_list_array
from softrec.llm.arrays import iter_document_chunks, find_equal_runs, concat_ranges
from softrec.llm.tokens import NON_SPACE, Tokens, hash_ngrams
from softrec.runtime import task_count

_SHARD_BYTES = 2**22
_COUNTS_SCHEMA = "bucket long, shard long, tags array<int>, counts array<int>"
_SETS_SCHEMA = "doc_id long, size long, shared array<long>"


def build_shingle_sets(
    texts: DataFrame, width: int, min_shared_percent: int
) -> DataFrame:
    """Return each document's distinct shingle count (``size``) and 64-bit ``shared`` shingle hashes, rarest first.

    Shingles unique to one document cannot appear in an intersection, so they only count towards ``size``. If less
    than ``min_shared_percent`` of the set is shared, ``shared`` is empty.
    """
    n_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0]
        or 0
    )
    n_shards = max(math.ceil(n_bytes / _SHARD_BYTES), task_count(texts.sparkSession))
    shards = texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    ).groupBy("shard")
    iter_shingles = partial(_iter_distinct_shingles, width=width, n_buckets=n_shards)

    def count_shingles(docs: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([keys for *_, keys in iter_shingles(docs)]))
        run_starts, counts = find_equal_runs(keys)
        return _pack_counts(
            keys[run_starts], np.full(len(run_starts), docs["shard"][0].as_py()), counts
        )

    def build_shard_sets(docs: pa.Table, totals: pa.Table) -> pa.Table:
        keys, _, counts = _unpack_counts(totals.sort_by("bucket"))
        batches = [
            _build_ordered_sets(*chunk, keys, counts, min_shared_percent)
            for chunk in iter_shingles(docs)
        ]
        return pa.Table.from_batches(batches)

    totals = (
        shards.applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
    )
    return shards.cogroup(totals.groupBy("shard")).applyInArrow(
        build_shard_sets, _SETS_SCHEMA
    )


def _iter_distinct_shingles(
    docs: pa.Table, width: int, n_buckets: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each chunk, yield the document ids and the row, hash and count key of each document's distinct shingles.

    A key combines a bucket and a 32-bit tag. Shingles whose keys collide are counted together, which only moves them
    later in the sort order, consistently across all documents.
    """
    for ids, texts in iter_document_chunks([docs]):
        words = Tokens(texts, NON_SPACE, lower_ascii=True)
        # Zero-pad each text so that one with fewer than `width` words still yields a single shingle.
        padded = np.zeros(len(words) + len(ids) * width, np.uint64)
        padded[np.arange(len(words)) + words.rows * width] = words.hashes()
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        hashes = hash_ngrams(padded, width)[
            concat_ranges(words.firsts + np.arange(len(ids)) * width, counts)
        ]
        for start, end in pairwise([0, *np.cumsum(counts).tolist()]):
            hashes[start:end].sort()
        rows = np.repeat(np.arange(len(ids)), counts)
        distinct_indices, _ = find_equal_runs(rows, hashes)
        rows = rows[distinct_indices]
        hashes = hashes[distinct_indices]
        buckets = (hashes >> 32) * n_buckets >> 32
        yield ids, rows, hashes.view(np.int64), (
            buckets << 32 | hashes & 0xFFFFFFFF
        ).view(np.int64)


def _sum_bucket_counts(parts: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per shard, the totals of its keys that occur more than once."""
    keys, shards, counts = _unpack_counts(parts)
    order = np.argsort(keys)
    run_starts, run_lengths = find_equal_runs(keys[order])
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], run_starts, dtype=np.int64), run_lengths
    )
    is_repeated = totals > 1
    return _pack_counts(
        keys[is_repeated],
        shards[is_repeated],
        np.minimum(totals[is_repeated], np.iinfo(np.int32).max),
    )


def _build_ordered_sets(
    ids: np.ndarray,
    rows: np.ndarray,
    hashes: np.ndarray,
    keys: np.ndarray,
    shared_keys: np.ndarray,
    totals: np.ndarray,
    min_shared_percent: int,
) -> pa.RecordBatch:
    key_indices = np.searchsorted(shared_keys, keys)
    is_shared = np.append(shared_keys, -1)[key_indices] == keys
    sizes = np.bincount(rows, minlength=len(ids))
    n_shared = np.bincount(rows[is_shared], minlength=len(ids))
    n_shared[100 * n_shared < min_shared_percent * sizes] = 0
    selected = np.flatnonzero(is_shared & (n_shared > 0)[rows])
    # The sort is stable, so shingles with equal frequency stay in hash order.
    rarest_first = selected[
        np.argsort(rows[selected] << 32 | totals[key_indices[selected]], kind="stable")
    ]
    return pa.record_batch(
        {
            "doc_id": ids,
            "size": sizes,
            "shared": to_list_array(pa.array(hashes[rarest_first]), n_shared),
        }
    )


def _pack_counts(keys: np.ndarray, shards: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Pack each run of keys with the same bucket and shard into one row."""
    run_starts, run_lengths = find_equal_runs(keys >> 32, shards)
    tags, counts = (
        to_list_array(pa.array(values.astype(np.int32)), run_lengths)
        for values in (keys, counts)
    )
    return pa.table(
        {
            "bucket": keys[run_starts] >> 32,
            "shard": shards[run_starts],
            "tags": tags,
            "counts": counts,
        }
    )


def _unpack_counts(parts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tags = parts["tags"].combine_chunks()
    counts = parts["counts"].combine_chunks()
    rows = list_parent_indices(tags)
    keys = parts["bucket"].to_numpy()[rows] << 32 | tags.flatten().to_numpy().view(
        np.uint32
    )
    return keys, parts["shard"].to_numpy()[rows], counts.flatten().to_numpy()
