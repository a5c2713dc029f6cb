"""From raw documents to a training mix: filter by quality, deduplicate, decontaminate and mix the sources.

Each stage takes a session, the previous stage's output and the data directory. All but the last return exactly the
columns of ``documents``, so any extra columns are dropped. Every stage drops rows with a null id, deduplicates by id
and returns an empty result for empty input. Null languages and sources are kept. Null and empty texts are rejected
by the first stage, pass through the next three and are never sampled by the last.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.llm.decontamination import remove_contaminated
from softrec.llm.frames import deduplicate_by_id
from softrec.llm.jaccard_join import remove_near_duplicates
from softrec.llm.line_dedup import remove_repeated_lines
from softrec.llm.mixing import mix_sources
from softrec.llm.quality import fit_quality_model, filter_by_quality_score
from softrec.llm.queries import read_table, read_training_labels
from softrec.runtime import build_session, store
from softrec.sources.outputs import write_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents and drop the documents it rejects."""
    docs = deduplicate_by_id(docs.select(COLUMNS))
    return filter_by_quality_score(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, update ``n_chars`` and drop documents that lose all their lines."""
    deduped = remove_repeated_lines(docs.select(COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped.withColumn("n_chars", n_chars).select(COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return remove_near_duplicates(docs.select(COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return remove_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time a document is sampled, with its epoch and position in the training order."""
    docs = deduplicate_by_id(docs.select(COLUMNS))
    return docs.join(mix_sources(docs).drop("source").hint("merge"), "doc_id")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the table to write the mix to")
    arguments = parser.parse_args()
    write_table(run(build_session(), arguments.data), arguments.output)
