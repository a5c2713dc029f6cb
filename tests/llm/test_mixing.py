"""Test temperature sampling weights against NumPy and check invariants of the sampled mix, using synthetic text."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from softrec.llm.mixing import MixTarget, mix_sources, compute_source_weights
from softrec.runtime import local_table
from tests.llm import brute_force, corpus

TOKEN_COUNTS = np.array([90_000, 9_000, 900, 100])


def compute_mixing_stats(spark, target):
    sources_df = local_table(
        spark,
        [{"source_tokens": n_tokens} for n_tokens in TOKEN_COUNTS.tolist()],
        "source_tokens long",
    )
    rows = compute_source_weights(sources_df, target).collect()
    weights, quotas = np.array([(row.weight, row.quota) for row in rows]).T
    assert weights == pytest.approx(
        TOKEN_COUNTS ** rows[0].exponent / (TOKEN_COUNTS ** rows[0].exponent).sum()
    )
    return (
        rows[0].exponent,
        -(weights * np.log(weights)).sum() / np.log(4),
        (quotas / TOKEN_COUNTS).max(),
    )


def test_exponent_achieves_target_entropy(spark):
    _, entropy, _ = compute_mixing_stats(spark, MixTarget(entropy=0.8, max_epochs=1000))
    assert 0.8 <= entropy < 0.8 + 1e-6


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    _, entropy, epochs = compute_mixing_stats(
        spark, MixTarget(entropy=0.8, max_epochs=4)
    )
    assert entropy < 0.8 and 4 - 1e-4 < epochs <= 4


def test_exponent_reaches_bounds_for_extreme_targets(spark):
    assert compute_mixing_stats(spark, MixTarget(entropy=0.1))[0] == 1
    assert (
        compute_mixing_stats(spark, MixTarget(entropy=1, budget_tokens=100))[0] < 1e-6
    )
    assert compute_mixing_stats(spark, MixTarget(max_epochs=2, budget_tokens=10**9))[
        ::2
    ] == pytest.approx((1, 2))


def test_sampled_mix_meets_quotas_and_is_deterministic(spark, as_if_huge):
    docs = {
        doc_id: corpus.generate_text(doc_id % 50, 5 + doc_id % 40)
        for doc_id in range(600)
    } | corpus.make_edge_case_texts(700)
    docs[800] = corpus.generate_text(0, 20_000)
    sources = {
        doc_id: {0: "rare", 1: None, 2: None}.get(doc_id % 30, "hot") for doc_id in docs
    }
    doc_lengths = {
        doc_id: len(brute_force.words(text)) for doc_id, text in docs.items()
    }
    target = MixTarget(entropy=0.6, max_epochs=20)
    docs_df = corpus.create_edge_case_documents_df(spark, docs, source=sources)
    rows = mix_sources(docs_df, target, block_tokens=100).collect()

    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.progress):
        rows_by_source[row.source].append(row)
    assert (
        rows_by_source.keys() == {"rare", None, "hot"}
        and rows_by_source["rare"][-1].epoch > rows_by_source["hot"][-1].epoch == 0
    )
    for source, source_rows in rows_by_source.items():
        doc_ids = [
            doc_id
            for doc_id in docs
            if sources[doc_id] == source and doc_lengths[doc_id]
        ]
        *offsets, total_tokens = accumulate(
            (doc_lengths[row.doc_id] for row in source_rows), initial=0
        )
        assert [row.token_offset for row in source_rows] == offsets
        assert (
            abs(total_tokens - source_rows[0].weight * sum(doc_lengths.values()))
            <= max(map(doc_lengths.get, doc_ids)) / 2
        )
        assert [row.epoch for row in source_rows] == [
            pos // len(doc_ids) for pos in range(len(source_rows))
        ]
        assert set(
            Counter((row.doc_id, row.epoch) for row in source_rows).values()
        ) == {1}
    first_epoch, second_epoch = (
        [row.doc_id for row in rows_by_source["rare"] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    rerun_df = mix_sources(
        corpus.create_documents_df(spark, docs, source=sources).repartition(5),
        target,
        block_tokens=100,
    )
    assert {row[:5] for row in rerun_df.collect()} == {row[:5] for row in rows}


@pytest.mark.parametrize(
    "docs",
    [{}, {1: None, 2: " "}, {1: "a b", 2: "c"}],
    ids=["no rows", "no tokens", "one source"],
)
def test_trivial_mix_samples_each_non_empty_document_once(spark, docs):
    sampled_ids = sorted(
        row.doc_id
        for row in mix_sources(corpus.create_documents_df(spark, docs)).collect()
    )
    assert sampled_ids == [
        doc_id for doc_id, text in docs.items() if brute_force.words(text)
    ]
