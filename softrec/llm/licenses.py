"""Licence notice detection using MinHash LSH over sliding windows. Uses only DataFrame operations.

A notice is a small part of a document, so whole-document similarity is low. Documents are therefore split into short
shingle windows with 50% overlap, and templates into chunks small enough to fit in one window at any offset. The
Jaccard similarity between a chunk and a window containing it has a known lower bound, which determines the number of
LSH bands needed for the target false negative rate. Each candidate template is then verified by exact containment.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.llm.frames import deduplicate_by_id, select_doc_texts
from softrec.llm.license_templates import TEMPLATES
from softrec.runtime import local_table, store, task_count

SHINGLE_WORDS = 3
_STRIDE = 4
_WINDOW = 2 * _STRIDE
_TEMPLATE_CHUNK_SIZE = _WINDOW - _STRIDE + 1
# Limits the size of the broadcast band index, which has a few dozen rows per template chunk.
_MAX_TEMPLATE_CHARACTERS = 2_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_percent: int = 80,
    miss_rate: float = 1e-3,
) -> DataFrame:
    """Detect licences in each document. A match requires at least ``min_percent`` of a template's shingles.

    Returns ``doc_id``, ``matches`` (``license`` and ``containment``, best first with ties broken by name) and the top
    match's ``license`` and ``containment`` (null and 0 if nothing matches). Other input columns are ignored. Words
    are lowercased sequences of letters and digits. A contiguous notice is missed with probability at most
    ``miss_rate``, and every reported match is verified.

    Null and empty texts have no matches, and long texts are never truncated. Rows with a null id are dropped and the
    rest are deduplicated by id. Empty input produces empty output.
    """
    if not 0 < min_percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and miss_rate between 0 and 1"
        )
    texts = select_doc_texts(deduplicate_by_id(docs))
    template_df = _build_template_df(docs.sparkSession, templates)
    vocabulary = [
        word for (word,) in template_df.select(F.explode("words")).distinct().collect()
    ]
    windows = store(
        texts.select(
            "doc_id", F.explode(_windows(F.col("text"), vocabulary)).alias("shingles")
        )
    )
    # Windows are small on disk but expensive to hash, and downstream joins and aggregations are keyed by doc_id.
    windows = windows.repartition(task_count(docs.sparkSession), "doc_id")
    candidates = _find_lsh_candidates(windows, template_df, min_percent, miss_rate)

    template_shingles = template_df.select(
        "template", "license", F.array_distinct("shingles").alias("wanted")
    )
    candidate_windows = windows.join(candidates, "doc_id").join(
        F.broadcast(template_shingles), "template"
    )
    n_matched = F.size(
        F.array_distinct(
            F.flatten(F.collect_list(F.array_intersect("shingles", "wanted")))
        )
    )
    match_counts = candidate_windows.groupBy(
        "doc_id", "template", "license", F.size("wanted").alias("size")
    ).agg(n_matched.alias("n_held"))
    verified = match_counts.filter(100 * F.col("n_held") >= min_percent * F.col("size"))
    scores = verified.groupBy("doc_id", "license").agg(
        F.max(F.col("n_held") / F.col("size")).alias("containment")
    )

    ranked = F.sort_array(
        F.collect_list(
            F.struct((-F.col("containment")).alias("rank"), "license", "containment")
        )
    )
    matches = scores.groupBy("doc_id").agg(
        F.transform(ranked, lambda match: match.dropFields("rank")).alias("matches")
    )
    return (
        texts.select("doc_id")
        .join(matches, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "matches[0].license AS license",
            "coalesce(matches[0].containment, 0) AS containment",
            "coalesce(matches, array()) AS matches",
        )
    )


def compute_lsh_band_count(similarity: float, miss_rate: float) -> int:
    """Return the number of single-row LSH bands needed to stay within ``miss_rate`` at the given Jaccard similarity.

    Similarities here are low, so multi-row bands would need many times more hashes for the same guarantee.
    """
    return math.ceil(math.log(miss_rate) / math.log1p(-similarity))


def _build_template_df(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    texts = [(name, text) for name, variants in templates.items() for text in variants]
    if not 0 < sum(len(text) for _, text in texts) <= _MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates must have from 1 to {_MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    rows = [
        {"template": template_id, "license": name, "text": text}
        for template_id, (name, text) in enumerate(texts)
    ]
    template_df = local_table(spark, rows, "template int, license string, text string")
    return template_df.withColumn("words", _words(F.col("text"))).withColumn(
        "shingles", _shingles(F.col("words"))
    )


def _find_lsh_candidates(
    windows: DataFrame, template_df: DataFrame, min_percent: int, miss_rate: float
) -> DataFrame:
    """Return the (document, template) pairs where a window and a template chunk collide in at least one band."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("shingles"), F.lit(1)), F.lit(_TEMPLATE_CHUNK_SIZE)
    )
    chunks = F.transform(
        starts,
        lambda start: F.array_distinct(
            F.slice("shingles", start, _TEMPLATE_CHUNK_SIZE)
        ),
    )
    chunks = template_df.select("template", F.explode(chunks).alias("shingles"))
    chunk_sizes = [
        size for (size,) in chunks.select(F.size("shingles")).distinct().collect()
    ]
    if 0 in chunk_sizes:
        raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
    # A passage that contains min_percent of a template also contains min_percent of at least one of its chunks.
    min_overlaps = {size: math.ceil(size * min_percent / 100) for size in chunk_sizes}
    n_bands = compute_lsh_band_count(
        min(
            overlap / (_WINDOW + size - overlap)
            for size, overlap in min_overlaps.items()
        ),
        miss_rate,
    )

    def compute_minhash(band: Column) -> Column:
        return F.array_min(
            F.transform("shingles", lambda shingle: F.xxhash64(band, shingle))
        )

    band_keys = F.explode(
        F.transform(F.sequence(F.lit(1), F.lit(n_bands)), compute_minhash)
    ).alias("key")
    index = chunks.select("template", band_keys).distinct()
    return (
        windows.select("doc_id", band_keys)
        .join(F.broadcast(index), "key")
        .select("doc_id", "template")
        .distinct()
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column) -> Column:
    """Return the shingle starting at each word. A shingle is null if any of its words is null."""

    def build_shingles(tokens: Column) -> Column:
        def build_shingle(first_word: Column, index: Column) -> Column:
            suffix = [
                part
                for offset in range(1, SHINGLE_WORDS)
                for part in (F.lit(" "), tokens[index + offset])
            ]
            return F.when(first_word.isNotNull(), F.concat(first_word, *suffix))

        return F.transform(
            F.slice(
                tokens, 1, F.greatest(F.size(tokens) - SHINGLE_WORDS + 1, F.lit(0))
            ),
            build_shingle,
        )

    return _evaluate_once(words, build_shingles)


def _windows(text: Column, vocabulary: list[str]) -> Column:
    """Return the shingles of each sliding window, excluding those with a word outside the template vocabulary.

    Such shingles can never match, so removing them only increases a window's similarity to a chunk it contains.
    Empty windows are dropped.
    """

    def split_into_windows(shingles: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(shingles) - _STRIDE, F.lit(1)), F.lit(_STRIDE)
        )
        windows = F.transform(starts, lambda start: F.slice(shingles, start, _WINDOW))
        return F.transform(
            F.filter(windows, lambda window: F.array_max(window).isNotNull()),
            F.array_compact,
        )

    masked_words = F.transform(
        _words(text), lambda word: F.when(word.isin(vocabulary), word)
    )
    return _evaluate_once(_shingles(masked_words), split_into_windows)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), func)[0]
