"""Word or line spans in documents: rows of ``doc_id``, ``start`` and ``end`` (zero-based, end-exclusive)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softrec.functions.arrow import list_parent_indices
from softrec.llm.arrays import coverage_mask, chunked_arrow_udf
from softrec.llm.tokens import Tokens


def remove_spans(
    docs: DataFrame, spans: DataFrame, token_class: bytes, count_column: str
) -> DataFrame:
    """Remove the tokens covered by any span, and add each document's original token count and ``n_removed``."""

    def remove_tokens(texts: pa.Array, span_lists: pa.ListArray) -> pa.Array:
        tokens = Tokens(texts, token_class)
        flat_spans = span_lists.flatten()
        offsets = tokens.firsts[list_parent_indices(span_lists)]
        is_removed = coverage_mask(
            len(tokens),
            offsets + flat_spans.field("start").to_numpy(),
            offsets + flat_spans.field("end").to_numpy(),
        )
        cleaned_texts = pc.if_else(
            texts.is_valid(), tokens.texts_without(is_removed), None
        )
        n_removed = np.bincount(tokens.rows[is_removed], minlength=len(texts))
        return pa.StructArray.from_arrays(
            [cleaned_texts, tokens.counts, n_removed], ["text", "n_tokens", "n_removed"]
        )

    # A document has no more spans than tokens, so each list is bounded by the text length. Force a sort-merge join
    # instead of a broadcast: the lists' total size grows with the corpus, and their stored size underestimates it.
    spans_by_doc = (
        spans.groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .hint("merge")
    )
    joined = docs.select("doc_id", F.struct("*").alias("document")).join(
        spans_by_doc, "doc_id", "left"
    )
    text = F.col("document.text").cast("string")
    result = chunked_arrow_udf(
        remove_tokens, "text string, n_tokens long, n_removed long"
    )(text, "spans")
    updated = F.col("document")
    for column, field in (
        ("text", "text"),
        (count_column, "n_tokens"),
        ("n_removed", "n_removed"),
    ):
        updated = updated.withField(column, F.col("result")[field])
    return (
        joined.select("document", result.alias("result"))
        .select(updated.alias("document"))
        .select("document.*")
    )
