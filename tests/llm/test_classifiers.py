"""Test the quality and language classifiers on synthetic text, evaluating on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from softrec.llm.language import fit_language_model
from softrec.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    filter_by_quality_score,
)
from softrec.llm.text_statistics import STATISTICS, compute_text_statistics
from softrec.runtime import local_table
from tests.llm import corpus

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi ta ne",
    "bb": "ko la mu ti na",
    "cc": "же ни ко ва ст",
    "dd": "山 水 火 木 人",
}


def generate_sentence(lang, seed, n_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def generate_quality_sample(doc_id):
    """Generate clean text for even IDs and deliberately corrupted text for odd IDs."""
    text = generate_sentence("aa", doc_id, 20 + doc_id % 170)
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        text.replace(" ", "### "),
        text[:5] * 60,
    ]
    return corrupted[doc_id // 2 % 4] if doc_id % 2 else text


def create_labels_df(spark, labels):
    return local_table(
        spark,
        [{"doc_id": doc_id, "quality": label} for doc_id, label in labels],
        "doc_id long, quality int",
    )


def test_computes_text_statistics():
    text_stats, null_stats = compute_text_statistics(
        pa.array(["AB AB 1!\n| |\n| |", None])
    )
    expected = [
        8**-0.5,
        np.log(10 / 7),
        0.4,
        0.4,
        0.1,
        0.4,
        0.1,
        5 / 7,
        2 / 7,
        3 / 7,
        2 / 7,
        1 / 3,
        6 / 14,
    ]
    assert dict(zip(STATISTICS, text_stats)) == pytest.approx(
        dict(zip(STATISTICS, expected, strict=True))
    )
    assert null_stats.tolist() == [1] + [0] * (len(STATISTICS) - 1)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(
        -0.5 * np.square((points[:, None] - points) / bandwidths).sum(axis=2)
    )
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        [(2, 0.2, 0), (1, 0.4, 1), (3, 1.6, 1), (1, 0.9, 1)]
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0.1, 0.5, 0.9], [0, 0.5, 1])


def test_quality_model_classifies_held_out_documents(spark):
    docs = {doc_id: generate_quality_sample(doc_id) for doc_id in range(400)} | {
        400: generate_sentence("aa", 0, 30_000)
    }
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(300)]
    docs_df = corpus.create_edge_case_documents_df(
        spark, docs | corpus.make_edge_case_texts(500)
    )
    model = fit_quality_model(
        docs_df,
        create_labels_df(
            spark, [*labels, labels[0], (None, 0), (301, None), (9999, 0)]
        ),
    )

    features = model.features(
        compute_text_statistics(pa.array([docs[doc_id] for doc_id, _ in labels]))
    )
    residual = (
        features.T @ (features @ model.weights - [label for _, label in labels])
        + 0.1 * model.weights
    )
    assert np.abs(residual).max() < 1e-8
    scores = dict(
        docs_df.select("doc_id", model.score("text"))
        .filter("text IS NOT NULL OR doc_id = 500")
        .collect()
    )
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and [scores[500 + n] for n in range(4)] == [0] * 4
    )
    filtered_df = filter_by_quality_score(docs_df, model).filter(
        "doc_id BETWEEN 300 AND 399"
    )
    assert {row.doc_id for row in filtered_df.collect()} == set(
        range(300, 400, 2)
    ) and filtered_df.columns == docs_df.columns


@pytest.mark.parametrize(
    "docs", [{}, {1: "Some words.", 2: ""}], ids=["no rows", "no labels"]
)
def test_quality_filter_keeps_non_empty_documents_without_training_data(spark, docs):
    docs_df = corpus.create_documents_df(spark, docs)
    filtered_df = filter_by_quality_score(
        docs_df, fit_quality_model(docs_df, create_labels_df(spark, []))
    )
    assert [row.doc_id for row in filtered_df.collect()] == [
        doc_id for doc_id, text in docs.items() if text
    ]


def test_language_model_classifies_held_out_documents(spark):
    langs = {doc_id: list(SYLLABLES)[doc_id % 4] for doc_id in range(300)}
    docs = {
        doc_id: generate_sentence(lang, doc_id, 8 + doc_id % 90)
        for doc_id, lang in langs.items()
    }
    docs_df = corpus.create_edge_case_documents_df(
        spark,
        docs | corpus.make_edge_case_texts(500) | {600: "1 2"},
        lang=langs | {501: "ee", 600: "ff"},
    )
    model = fit_language_model(
        docs_df.filter("doc_id NOT BETWEEN 200 AND 299 OR doc_id IS NULL")
    )
    assert model.languages == list(SYLLABLES)

    mixed_language_text = generate_sentence("aa", 1, 2000) + generate_sentence(
        "bb", 2, 30_000
    )
    held_out_docs = {doc_id: docs[doc_id] for doc_id in range(200, 300)} | {
        1: mixed_language_text,
        2: docs[202].upper(),
    }
    held_out_docs |= {3: None, 4: "", 5: "12 €… _"}
    predictions = dict(
        corpus.create_documents_df(spark, held_out_docs)
        .select("doc_id", model.predict("text"))
        .collect()
    )
    expected = langs | {1: "bb", 2: "cc", 3: "und", 4: "und", 5: "und"}
    assert {doc_id: predictions[doc_id].lang for doc_id in held_out_docs} == {
        doc_id: expected[doc_id] for doc_id in held_out_docs
    }
    assert all(
        score == 0 if lang == "und" else 0.25 <= score <= 1
        for lang, score in predictions.values()
    )


def test_language_model_breaks_ties_by_name_and_respects_size_limit(spark):
    text = generate_sentence("aa", 0, 30)
    model = fit_language_model(
        corpus.create_documents_df(spark, {1: text, 2: text}, lang={1: "zz", 2: "yy"}),
        model_bytes=10_000,
    )
    assert model.classify(pa.array(["kalo mita"])).to_pylist() == [
        {"lang": "yy", "score": 0.5}
    ]
    assert sum(table.nbytes for table in model.tables) <= 10_000


def test_language_model_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(corpus.create_documents_df(spark, {}))
    assert model.classify(pa.array(["words"])).to_pylist() == [
        {"lang": "und", "score": 0}
    ]
    assert (
        corpus.create_documents_df(spark, {}).select(model.predict("text")).collect()
        == []
    )
