"""Test the predefined queries on the sample tables."""

import hashlib
import re
from collections import Counter
from html import unescape

import pyarrow.parquet as pq
import pytest

from softrec.llm import queries, statements
from tests.comparison import assert_same_table, run_sql
from tests.llm import brute_force


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return read_column_by_id(folder, "documents", "text")


def read_column_by_id(folder, table_name, column):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def collect_verified_rows(query, reference_sql, spark, folder):
    """Assert that the query result matches the reference SQL, then return its rows as sorted tuples."""
    result = query(spark, folder).toArrow()
    assert_same_table(result, run_sql(reference_sql, folder))
    return sorted(tuple(row.values()) for row in result.to_pylist())


def test_deduplicated_lines(spark, folder, docs):
    rows = collect_verified_rows(
        queries.deduplicated_lines, statements.DEDUPLICATED_LINES, spark, folder
    )
    actual = {doc_id: brute_force.lines(text) for doc_id, text, *_ in rows}
    assert actual == brute_force.without_repeats(
        docs, brute_force.lines, 1, within_documents=True
    )


def test_deduplicated_substrings(spark, folder, docs):
    deduped_words = brute_force.without_repeats(
        docs, brute_force.words, 50, within_documents=False
    )
    doc_lengths = {
        doc_id: len(brute_force.words(text)) for doc_id, text in docs.items()
    }
    expected = [
        (
            doc_id,
            doc_lengths[doc_id],
            doc_lengths[doc_id] - len(deduped_words[doc_id]),
            sha256(" ".join(deduped_words[doc_id])),
        )
        for doc_id in sorted(docs)
    ]
    assert (
        collect_verified_rows(
            queries.deduplicated_substrings,
            statements.DEDUPLICATED_SUBSTRINGS,
            spark,
            folder,
        )
        == expected
    )


def test_near_duplicates(spark, folder, docs):
    rows = collect_verified_rows(
        queries.near_duplicates, statements.NEAR_DUPLICATES, spark, folder
    )
    assert {row[0]: row[1:] for row in rows} == brute_force.jaccard_components(docs)


def test_benchmark_contamination(spark, folder, docs):
    overlaps = brute_force.overlaps(
        docs, read_column_by_id(folder, "benchmark", "text").items()
    )
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(items),
            sha256(",".join(items)),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for doc_id, (n_words, n_hit, items) in overlaps.items()
    }
    rows = collect_verified_rows(
        queries.benchmark_contamination,
        statements.BENCHMARK_CONTAMINATION,
        spark,
        folder,
    )
    assert {row[0]: row[1:] for row in rows} == expected
    assert any(row[-1] for row in expected.values())


def test_source_mix_allocates_token_budget_by_weight(spark, folder, docs):
    doc_lengths = [len(brute_force.words(text)) for text in docs.values()]
    sampled_tokens, weights = Counter(), {}
    for row in queries.source_mix(spark, folder).collect():
        sampled_tokens[row.source] += row.n_tokens
        weights[row.source] = row.weight
    assert sum(weights.values()) == pytest.approx(1)
    assert all(
        abs(sampled_tokens[source] - weight * sum(doc_lengths)) <= max(doc_lengths) / 2
        for source, weight in weights.items()
    )


def test_page_texts_preserve_all_body_words(spark, folder):
    pages = read_column_by_id(folder, "pages", "html")
    for row in queries.page_texts(spark, folder).collect():
        body = re.sub(
            r"<[^>]*>",
            " ",
            (pages[row.page_id] or "").partition("<body>")[2].replace("<li>", " - "),
        )
        assert (row.text or "").split() == unescape(body).split()


def test_embedding_neighbours_meet_recall_target(spark, data_root):
    folder = str(data_root / "sf0.1")
    vectors = read_column_by_id(folder, "embeddings", "embedding")
    exact_neighbours = brute_force.nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    expected = {
        (query_id, vec_id): score
        for query_id, hits in exact_neighbours.items()
        for vec_id, score in hits
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.embedding_neighbours(spark, folder).collect()
    }
    assert len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], rel=1e-12)
        for pair in actual.keys() & expected.keys()
    )


def test_document_licenses(spark, folder, docs):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
        "all-rights-reserved": "All rights reserved",
    }

    def normalize_text(text):
        return " " + re.sub(r"[\W_]+", " ", (text or "").lower()) + " "

    for row in queries.document_licenses(spark, folder).collect():
        text = normalize_text(docs[row.doc_id])
        assert row.licenses == ",".join(
            name for name, notice in notices.items() if normalize_text(notice) in text
        )


def test_quality_scores_on_held_out_documents(spark, folder, docs):
    labels = read_column_by_id(folder, "labels", "quality")
    rows = queries.quality_scores(spark, folder).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_document_languages_on_held_out_documents(spark, folder, docs):
    labels = read_column_by_id(folder, "documents", "lang")
    rows = queries.document_languages(spark, folder).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
