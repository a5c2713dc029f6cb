"""Tests for medians, cleaning, feature engineering, base scores and encoding, using per-test input data."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from softrec.config import FeatureConfig
from softrec.operators import encoding
from softrec.operators.catalogue import with_base_scores
from softrec.operators.cleaning import FillValues, clean, build_imputation_report
from softrec.operators.encoding import Encoder, FeatureSlot
from softrec.operators.features import ProductPreprocessor, engineer_features
from softrec.operators.medians import compute_approximate_medians, compute_exact_medians
from softrec.plans.artifacts import Artifacts
from softrec.queries.catalogue import approx_imputation_medians
from softrec.runtime import local_table
from softrec.sources.schemas import SCHEMAS
from tests.shop import product


def products(spark, **columns):
    rows = [
        product(f"p{i}", **dict(zip(columns, values)))
        for i, values in enumerate(zip(*columns.values()))
    ]
    return local_table(spark, rows, SCHEMAS["products"].ddl)


def collect_column(df, column):
    return [row[column] for row in sorted(df.collect())]


@pytest.mark.parametrize("size", [1, 2, 30_000, 30_001])
def test_medians_are_exact_for_any_distribution(spark, size):
    rng = np.random.default_rng(size)
    columns = {
        "smooth": rng.normal(0, 1, size),
        "cents": rng.lognormal(4, 1, size).round(2),
        "mostly_equal": np.where(rng.random(size) < 0.4, 7.5, rng.random(size) * 15),
        "two_camps": np.where(np.arange(size) % 2, -1e300, 1e300),
        "tiny": 10.0 ** rng.uniform(-320, 0, size),
        "neighbours": 1e9 + rng.integers(0, 2**16, size) * np.spacing(1e9),
    }
    medians = compute_exact_medians(
        spark.createDataFrame(pa.table(columns)), list(columns)
    )
    assert medians == {name: np.median(values) for name, values in columns.items()}


def test_medians_skip_missing_values(spark):
    df = products(spark, price=[1.0, nan, inf, -inf, None, 4.0], rating=[nan] * 6)
    assert compute_exact_medians(df, ["price", "rating"]) == {
        "price": 2.5,
        "rating": None,
    }
    assert sorted(compute_approximate_medians(df, ["price", "rating"]).collect()) == [
        ("price", 2, 1.0),
        ("rating", 0, None),
    ]


def test_approximate_medians_stay_within_rank_error_bound(spark, data_root):
    data_dir = data_root / "sf0.1"
    table = spark.read.parquet(str(data_dir / "products.parquet")).toArrow()
    for name, count, estimate in approx_imputation_medians(
        spark, str(data_dir)
    ).collect():
        values = table[name].to_numpy()
        values = values[np.isfinite(values)]
        assert count == len(values)
        assert max((values < estimate).mean(), (values > estimate).mean()) <= 0.501


def test_missing_values_are_imputed_before_invalid_prices_are_dropped(spark):
    cleaned_df = clean(products(spark, price=[-10.0, 0.0, 4.0, 8.0, None]))
    assert collect_column(cleaned_df, "price") == [4.0, 8.0, 2.0]
    assert sorted(clean(cleaned_df).collect()) == sorted(cleaned_df.collect())


def test_imputed_price_can_become_minimum_or_be_dropped(spark):
    retained = ProductPreprocessor.fit(
        products(spark, price=[-10.0, 0.0, 4.0, 8.0, None])
    )
    assert (retained.min_price, retained.max_price, retained.n_products) == (
        2.0,
        8.0,
        3,
    )
    dropped = ProductPreprocessor.fit(products(spark, price=[-10.0, 0.0, 4.0, None]))
    assert (dropped.min_price, dropped.max_price, dropped.n_products) == (4.0, 4.0, 1)


@pytest.mark.parametrize(
    ("categories", "expected"),
    [(["b", "a", "b", "a", None], "a"), ([None, None], "unknown")],
)
def test_category_fill_value(spark, categories, expected):
    assert FillValues.fit(products(spark, category=categories)).category == expected


def test_all_missing_column_is_reported_but_fails_cleaning(spark):
    df = products(spark, rating=[None, nan])
    assert ("rating", None, None, 2) in build_imputation_report(df).collect()
    with pytest.raises(ValueError, match="rating"):
        clean(df)


def test_price_buckets(spark):
    df = products(spark, price=[0.5, 50.0, 499.99, 500.0, 99999.0, 120000.0])
    assert collect_column(engineer_features(df), "price_bucket") == [
        "budget",
        "economy",
        "premium",
        "luxury",
        "nan",
        "nan",
    ]
    custom_config = FeatureConfig(price_bins="1, 500, inf", price_labels="low, high")
    assert collect_column(engineer_features(df, custom_config), "price_bucket") == [
        "nan",
        "low",
        "low",
        "high",
        "high",
        "high",
    ]


def test_constant_column_normalises_to_0_but_scores_1(spark):
    df = products(spark, price=[5.0, 5.0], rating=[3.0, 3.0])
    assert collect_column(engineer_features(df), "normalized_price") == [0.0, 0.0]
    assert collect_column(with_base_scores(df), "rating_score") == [1.0, 1.0]


@pytest.mark.parametrize(
    ("dates", "expected"),
    [
        (
            [
                "2023-01-01",
                "bad",
                "2023-01-03",
                "2023-01-02T00:00:00",
                "2023-01-02 00:00:60",
            ],
            [0, 0, 1, 0.5, 0],
        ),
        (["2023-1-1", None, "0000-01-01"], [0, 0, 0]),
        (["2023-01-01", None], [1, 1]),
    ],
)
def test_newness(spark, dates, expected):
    assert (
        collect_column(with_base_scores(products(spark, created_at=dates)), "newness")
        == expected
    )


def test_encoder_scales_by_population_stddev_and_zeroes_unseen_labels(spark):
    train_df = products(spark, price=[1.0, 3.0], rating=[0.1, 0.1], category=["b", ""])
    encoder = Encoder.fit(train_df, ["price", "rating"], ["category"])
    assert encoder.slots[:2] == (
        FeatureSlot("price", center=2, spread=1),
        FeatureSlot("rating", center=0.1, spread=1),
    )
    assert encoder.slots[2:] == (
        FeatureSlot("category", ""),
        FeatureSlot("category", "b"),
    )
    assert Encoder.from_table(encoder.to_table(spark)) == encoder
    test_df = products(spark, price=[5.0, 2.0], rating=[0.1, 0.1], category=["B", ""])
    assert collect_column(encoder.encode(test_df), "features") == [
        [3, 0, 0, 0],
        [0, 0, 1, 0],
    ]


def test_encoder_rejects_invalid_features_and_too_many_labels(spark, monkeypatch):
    df = products(spark, category=["a", "b", "c"])
    with pytest.raises(ValueError, match="weight"):
        Encoder.fit(df, ["weight"])
    monkeypatch.setattr(encoding, "MAX_SLOTS", 3)
    with pytest.raises(ValueError, match="more than 2"):
        Encoder.fit(df, ["price"], ["category"])


def test_high_cardinality_encoder_save_load_round_trip(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "double(id) price", "format_string('c%04d', id) category"
    )
    encoder = Encoder.fit(df, ["price"], ["category"])
    artifacts = Artifacts(spark, str(tmp_path))
    artifacts.save(encoder)
    loaded = Encoder.from_table(spark.read.parquet(artifacts.path("encoder")))
    assert loaded == encoder and loaded.width == 3001
    assert loaded.encode(df.filter("price = 2998")).first().features[1:] == [
        0
    ] * 2998 + [1, 0]
