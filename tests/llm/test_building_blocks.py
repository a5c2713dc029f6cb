"""Test array kernels against pure Python references, and skew-safe joins against standard joins."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from softrec.llm.arrays import chunk_texts, rebatch_by_key
from softrec.llm.components import connected_components
from softrec.llm.frames import (
    skew_safe_left_join,
    deduplicate_by_id,
    with_group_aggregates,
)
from softrec.llm.kd_tree import KdTree
from softrec.llm.suffix_array import SENTINEL, SuffixArray
from softrec.llm.suffix_automaton import count_phrases, build_phrase_table
from softrec.llm.tokens import NON_SPACE, Tokens, hash_ngrams, sliding_argmin
from softrec.runtime import local_table
from tests.llm import brute_force

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts_strategy = st.lists(st.none() | st.text("ab\x00é \n\t", max_size=40), max_size=6)


@hypothesis_settings
@given(texts_strategy)
def test_tokens_match_reference_and_hash_without_collisions(texts):
    tokens = Tokens(pa.array(["sliced off", *texts], pa.string())[1:], NON_SPACE)
    words = [word.encode() for text in texts for word in brute_force.words(text)]
    assert tokens.values().to_pylist() == words
    assert tokens.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert (
        len(set(zip(words, tokens.hashes().tolist())))
        == len(set(words))
        == len(set(tokens.hashes().tolist()))
    )


@hypothesis_settings
@given(texts_strategy)
def test_token_removal_preserves_unmasked_tokens(texts):
    tokens = Tokens(pa.array(texts, pa.string()), NON_SPACE)
    filtered_texts = tokens.texts_without(tokens.ends - tokens.starts == 1).to_pylist()
    expected = [
        [word for word in brute_force.words(text) if len(word.encode()) > 1]
        for text in texts
    ]
    assert list(map(brute_force.words, filtered_texts)) == expected
    assert tokens.texts_without(np.zeros(len(tokens), bool)).to_pylist() == [
        text or "" for text in texts
    ]


@hypothesis_settings
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 13))
def test_ngram_hashes_and_sliding_argmin_match_reference(values, width):
    windows = brute_force.windows(values, width)
    array = np.array(values, np.uint64)
    hashes = hash_ngrams(array, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    last_min_indices = [
        start + width - 1 - window[::-1].index(min(window))
        for start, window in enumerate(windows)
    ]
    assert sliding_argmin(array, width).tolist() == last_min_indices


@hypothesis_settings
@given(st.lists(st.integers(SENTINEL, 2), max_size=60))
def test_suffixes_are_sorted(values):
    codes = [*values, SENTINEL]
    suffix_starts = SuffixArray(np.array(codes)).suffixes.tolist()
    suffixes = [codes[start : codes.index(SENTINEL, start)] for start in suffix_starts]
    assert suffixes == sorted(suffixes)
    assert sorted(suffix_starts) == [
        i for i, code in enumerate(codes) if code != SENTINEL
    ]


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2), max_size=40).map(bytes),
    st.lists(st.integers(0, 3), min_size=1).map(bytes),
)
def test_phrase_count_matches_greedy_longest_match_parsing(reference, text):
    n_phrases, start = 1, 0
    for end in range(1, len(text)):
        if text[start : end + 1] not in reference:
            n_phrases, start = n_phrases + 1, end
    steps = list(np.frombuffer(text, np.uint8)[:, None])
    assert count_phrases(build_phrase_table(reference, 4), steps).tolist() == [
        n_phrases
    ]


def test_kd_tree_leaf_bounding_boxes_contain_their_points():
    points = np.vstack(
        [np.random.default_rng(0).standard_normal((600, 3)), np.ones((300, 3))]
    )
    tree = KdTree(points, 30)
    leaves = tree.leaf_of(points)
    assert not tree.squared_gaps(points)[np.arange(900), leaves].any()
    assert np.sort(np.bincount(leaves))[-2] < 100


def test_chunking_does_not_split_texts_or_key_groups():
    assert chunk_texts(pa.array(["aaaa", None, "b" * 30, "c"]), 10) == [
        slice(0, 3),
        slice(3, 4),
    ]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2, 3], [], [3, 3], [3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 1)
    ] == [[1, 1], [2], [3] * 4, [4]]


def test_group_aggregates_and_left_join_handle_skewed_keys(spark, as_if_huge):
    skewed_df = spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    aggregated_df = with_group_aggregates(
        skewed_df, ["key"], "id", "n > 1", n=(F.sum, F.lit(1)), last=(F.max, "id")
    )
    assert sorted(aggregated_df.collect()) == [
        (0, row_id, 300, 897) for row_id in range(0, 900, 3)
    ]
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS value")
    assert set(skew_safe_left_join(skewed_df, lookup_df, "key", "id").collect()) == set(
        skewed_df.join(lookup_df, "key", "left").collect()
    )


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [
        (1, "b", "x"),
        (1, "b", "y"),
        (1, None, "z"),
        (1, "a", "z"),
        (None, "c", "x"),
        (2, None, None),
    ]
    for ordered_rows in (rows, rows[::-1]):
        df = local_table(
            spark,
            [dict(zip("abc", row)) for row in ordered_rows],
            "a long, b string, c string",
        )
        assert sorted(
            deduplicate_by_id(df.toDF("doc_id", "text", "chosen")).collect()
        ) == [(1, "b", "y"), (2, None, None)]


@pytest.mark.parametrize("n_nodes", [0, 300])
def test_connected_components_on_path_star_and_random_graphs(spark, n_nodes):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(n_nodes // 6)] + [
        (1000 + node, 1500) for node in range(n_nodes)
    ]
    edges += [tuple(rng.sample(range(-400, 0), 2)) for _ in range(n_nodes // 2)]
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    edges_df = local_table(
        spark,
        [{"node": src, "other": dst} for src, dst in edges * 2],
        "node long, other long",
    )
    assert dict(connected_components(edges_df).collect()) == brute_force.components(
        neighbours
    )
