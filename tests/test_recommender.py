"""Tests for scorer extension points and for code paths specific to large or skewed data, forced on small inputs."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from softrec.config import STRATEGIES
from softrec.operators.joins import HotKeys, fits_broadcast, lookup
from softrec.operators.profiles import user_ids
from softrec.operators.search.tree import IndexLimits
from softrec.queries import ingestion, recommendations, streams
from softrec.queries.sql import load_statement
from tests import shop
from tests.comparison import assert_same_table, run_sql

SMALL_BLOCK_LIMITS = IndexLimits(block_rows=10, broadcast_bytes=0)
BALANCED_STRATEGY = {"balanced": STRATEGIES["balanced"]}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, as_if_huge, how):
    fact_df = spark.range(90).selectExpr(
        "CASE id % 3 WHEN 0 THEN '1' WHEN 1 THEN string(id) END key", "id"
    )
    dim_df = spark.range(40).selectExpr("string(id) key", "-id value")
    assert set(lookup(fact_df, dim_df, "key", 40, how).collect()) == set(
        fact_df.join(dim_df, "key", how).collect()
    )
    assert (
        lookup(fact_df, dim_df, "key", 40, how).count()
        == fact_df.join(dim_df, "key", how).count()
    )
    salt_counts_df = (
        HotKeys.find(fact_df, "key").deal(fact_df, "key").groupBy("key", "lane").count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] < 10


def test_salting_distributes_duplicate_rows(spark, as_if_huge):
    duplicates_df = spark.range(80, numPartitions=8).select(F.lit("same").alias("key"))
    assert (
        HotKeys.find(duplicates_df, "key").deal(duplicates_df, "key").distinct().count()
        > 4
    )


@pytest.mark.parametrize(
    "query",
    [
        ingestion.invoice_link_audit,
        recommendations.pair_score_components,
        streams.stream_user_profiles,
    ],
)
def test_queries_with_hot_keys_and_without_broadcasts(
    spark, shop_dir, as_if_huge, query
):
    assert_same_table(
        query(spark, shop_dir).toArrow(),
        run_sql(load_statement(query.__name__), shop_dir),
    )


def test_approximate_recommendations_have_full_length_exact_scores_and_high_recall(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    candidates = run_sql(load_statement("balanced_candidates"), data_dir).to_pydict()
    expected_scores = dict(
        zip(
            zip(candidates["user_id"], candidates["product_id"]),
            candidates["final_score"],
        )
    )
    exact = defaultdict(list)
    approx = defaultdict(dict)
    for row in run_sql(load_statement("recommend_balanced"), data_dir).to_pylist():
        exact[row["user_id"]].append(row["final_score"])
    for row in recommendations.approx_recommend_all_users(spark, data_dir).collect():
        assert row.final_score == pytest.approx(
            expected_scores[row.user_id, row.product_id], abs=1e-12
        )
        approx[row.user_id][row.product_id] = row.final_score
    assert {user: len(hits) for user, hits in approx.items()} == {
        user: len(hits) for user, hits in exact.items()
    }
    assert all(
        sum(approx[user].values()) >= 0.98 * sum(scores)
        for user, scores in exact.items()
    )
    in_top_k = [
        score >= min(exact[user]) - 1e-9
        for user, hits in approx.items()
        for score in hits.values()
    ]
    assert sum(in_top_k) >= 0.97 * len(in_top_k)


@pytest.mark.parametrize("prices", [[0.0], [5.0]])
def test_recommendations_handle_empty_or_single_product_catalogue(
    spark, shop_tables, tmp_path, prices
):
    products = shop.create_table_like(
        shop_tables["products"], [shop.product("only", price=price) for price in prices]
    )
    data_dir = shop.write_tables(tmp_path, {**shop_tables, "products": products})
    expected = run_sql(load_statement("recommend_all_users_job"), data_dir)
    assert_same_table(
        recommendations.recommend_all_users_job(spark, data_dir).toArrow(), expected
    )


def test_scoring_uses_all_cores_without_cross_join(spark, shop_dir, capsys):
    recommendations_df = recommendations.recommend_all_strategies(spark, shop_dir)
    assert (
        recommendations_df.rdd.getNumPartitions()
        >= spark.sparkContext.defaultParallelism
    )
    recommendations_df.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_cold_start_recommendations_span_multiple_partitions(spark, shop_dir):
    assert (
        recommendations.recommend_cold_start(spark, shop_dir)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_table_over_byte_limit_is_not_broadcast_despite_low_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr("softrec.operators.joins.BROADCAST_BYTES", 10_000)
    assert fits_broadcast(spark.range(10).selectExpr("repeat('x', 100) key"), 10)
    assert not fits_broadcast(spark.range(10).selectExpr("repeat('x', 2000) key"), 10)
