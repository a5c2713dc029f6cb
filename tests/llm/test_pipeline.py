"""Test each corpus pipeline stage on sample documents with injected synthetic cases."""

from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from softrec.runtime import store
from tests.llm import brute_force, corpus


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_each_stage_processes_previous_stage_output(spark, folder):
    documents, labels, items = (
        pq.read_table(f"{folder}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    texts, sources = (
        dict(zip(documents["doc_id"].to_pylist(), documents[name].to_pylist()))
        for name in ("text", "source")
    )
    high_quality_ids = [
        row["doc_id"]
        for row in labels.to_pylist()
        if row["quality"] and len(texts[row["doc_id"]]) > 1500
    ]
    original = next(
        texts[doc_id] for doc_id in high_quality_ids if texts[doc_id].count("\n") > 3
    )
    injected_docs = {
        1001: original.upper().replace(" ", "!! "),
        1002: original,
        1003: original.replace("\n", " "),
        1004: " ".join(items["text"].to_pylist()[:5]),
        1005: None,
        1006: "",
    }
    docs_df, stage_outputs = (
        corpus.create_edge_case_documents_df(
            spark, texts | injected_docs, source=sources
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, folder))
        assert docs_df.columns[:5] == corpus_pipeline.COLUMNS
        stage_outputs.append({row.doc_id: row.text for row in docs_df.collect()})

    assert [
        sorted(injected_docs.keys() & output.keys()) for output in stage_outputs
    ] == [[1002, 1003, 1004], [1003, 1004], [1004], [], []]
    assert set(high_quality_ids) <= stage_outputs[0].keys()
    expected_lines = brute_force.without_repeats(
        stage_outputs[0], brute_force.lines, 1, within_documents=True
    )
    assert {
        doc_id: brute_force.lines(text) for doc_id, text in stage_outputs[1].items()
    } == {
        doc_id: expected_lines[doc_id]
        for doc_id in expected_lines
        if expected_lines[doc_id]
    }
    assert stage_outputs[2].keys() == {
        root for _, root, _ in brute_force.jaccard_components(stage_outputs[1]).values()
    }
    overlaps = brute_force.overlaps(
        stage_outputs[2], zip(items["item_id"].to_pylist(), items["text"].to_pylist())
    )
    assert stage_outputs[3].keys() == {
        doc_id
        for doc_id, (n_words, n_hit, _) in overlaps.items()
        if 20 * n_hit < n_words
    }
    assert stage_outputs[4] and stage_outputs[4].items() <= stage_outputs[3].items()


def test_deduplicates_short_passages_across_high_quality_documents(spark, folder):
    documents, labels = (
        pq.read_table(f"{folder}/{name}.parquet") for name in ("documents", "labels")
    )
    texts = dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
    high_quality_ids = sorted(
        row["doc_id"]
        for row in labels.to_pylist()
        if row["quality"] and len(texts[row["doc_id"]]) > 1500
    )
    # Build synthetic passages from the words of a high-quality document.
    words = brute_force.words(texts[high_quality_ids[0]])
    single_line, first_line, second_line, footer = (
        " ".join(words[start:end]) for start, end in pairwise([1, 61, 91, 121, 127])
    )
    doc_ids_by_passage = {
        single_line: high_quality_ids[:2],
        f"{first_line}\n{second_line}": high_quality_ids[2:4],
        footer: high_quality_ids[4:],
    }
    for passage, doc_ids in doc_ids_by_passage.items():
        texts |= {doc_id: f"{texts[doc_id]}\n{passage}" for doc_id in doc_ids}

    filtered_df = store(
        corpus_pipeline.filter_by_quality(
            spark, corpus.create_documents_df(spark, texts), folder
        )
    )
    assert set(high_quality_ids) <= {row.doc_id for row in filtered_df.collect()}
    rows = corpus_pipeline.deduplicate_lines(spark, filtered_df, folder).collect()
    for passage, (first_id, *later_ids) in doc_ids_by_passage.items():
        assert later_ids
        for line in brute_force.lines(passage):
            assert [
                row.doc_id
                for row in rows
                for output_line in brute_force.lines(row.text)
                if output_line == line
            ] == [first_id]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stage_handles_edge_case_rows(spark, folder, name):
    docs = corpus.make_edge_case_texts(1)
    rows = dict(corpus_pipeline.STAGES)[name](
        spark, corpus.create_edge_case_documents_df(spark, docs), folder
    ).collect()
    dropped_ids = {
        "line_dedup": [6],
        "ngram_jaccard_join": [6],
        "source_mixing": [1, 2, 3, 4],
    }.get(name, [])
    assert sorted(row[:2] for row in rows) == [
        (doc_id, text) for doc_id, text in docs.items() if doc_id not in dropped_ids
    ]


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{folder}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
