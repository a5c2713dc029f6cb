"""Queries that run each operator with its default settings on a full table in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.llm.decontamination import compute_benchmark_overlap
from softrec.llm.frames import select_doc_texts
from softrec.llm.html_text import extract_visible_text
from softrec.llm.jaccard_join import near_duplicate_classes
from softrec.llm.language import fit_language_model
from softrec.llm.licenses import scan_licenses
from softrec.llm.line_dedup import remove_repeated_lines
from softrec.llm.mixing import mix_sources
from softrec.llm.neighbours import find_nearest_neighbours
from softrec.llm.quality import QUALITY_THRESHOLD, fit_quality_model
from softrec.llm.substring_dedup import remove_duplicate_spans


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, which is used for evaluation and never for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels of the documents in the training split."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and return each document's text and line counts."""
    return remove_repeated_lines(
        select_doc_texts(read_table(spark, folder, "documents"))
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents. Return word counts and a hash of the remaining words."""
    deduplicated = remove_duplicate_spans(
        select_doc_texts(read_table(spark, folder, "documents"))
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a corpus-sized mix with 95% of the maximum source entropy, using at most four epochs."""
    return mix_sources(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of every web page."""
    return read_table(spark, folder, "pages").select(
        "page_id", "url", extract_visible_text("html").alias("text")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours in the full table for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, a hash of the matched items and a contamination flag."""
    overlap = compute_benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best-matching licence and a comma-separated list of all detected licences."""
    licenses = scan_licenses(read_table(spark, folder, "documents"))
    return licenses.select(
        "doc_id",
        "license",
        "containment",
        F.array_join("matches.license", ",").alias("licenses"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, folder))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document, using a model fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.predict("text").alias("prediction"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "prediction.lang AS lang_pred", "prediction.score"
    )
