"""Test license detection on synthetic texts with injected license notices."""

import pytest

from softrec.llm.license_templates import TEMPLATES
from softrec.llm.licenses import compute_lsh_band_count, scan_licenses
from tests.llm import corpus


def test_detects_every_template_regardless_of_offset(spark):
    # Pad with words from the templates' vocabulary, so that every window is as full as possible.
    padding = "of this the to any and or is that a with for".split() * 3
    cases = [
        (name, text, offset)
        for name, texts in TEMPLATES.items()
        for text in texts
        for offset in (0, 9, 10, 11, 12)
    ]
    docs = {
        doc_id: " ".join(
            [*padding[:offset], text.upper().replace(" ", "\n * "), *padding[:offset]]
        )
        for doc_id, (_, text, offset) in enumerate(cases)
    }
    for row in scan_licenses(corpus.create_documents_df(spark, docs)).collect():
        assert (cases[row.doc_id][0], 1.0) in row.matches


def test_matches_by_containment_and_leaves_edge_case_rows_unmatched(spark):
    words = [f"term{i}" for i in range(22)]
    templates = {
        "long": [" ".join(words)],
        "b": ["free for all"],
        "a": ["free for all", "yours to keep"],
    }
    docs = corpus.make_edge_case_texts(100) | {
        1: " ".join(words[:18]),
        2: " ".join(words[:17] * 3),
        3: f"{corpus.generate_text(0, 30_000)} {' '.join(words[1:])}. Free, for ALL!",
        4: "all for free",
    }
    rows = scan_licenses(
        corpus.create_edge_case_documents_df(spark, docs), templates
    ).collect()
    expected = dict.fromkeys(docs, (None, 0, [])) | {
        1: ("long", 0.8, [("long", 0.8)]),
        3: ("a", 1, [("a", 1), ("b", 1), ("long", 0.95)]),
    }
    assert sorted((row.doc_id, row[1:]) for row in rows) == sorted(expected.items())


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert scan_licenses(corpus.create_documents_df(spark, {})).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(corpus.create_documents_df(spark, {}), {"short": ["two words"]})


def test_lsh_band_count_is_minimal_for_target_false_negative_rate():
    n_bands = compute_lsh_band_count(1 / 8, 1e-3)
    assert (7 / 8) ** n_bands <= 1e-3 < (7 / 8) ** (n_bands - 1)
