"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key over the lifetime of the stream.

    Spark's stateful deduplication shuffles every row, which would send all duplicates of a hot key to one task.
    To limit this skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key_cols))
