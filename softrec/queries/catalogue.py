"""Queries for product cleaning, feature engineering, encoding and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from softrec.config import DEFAULTS
from softrec.operators import cleaning
from softrec.operators.catalogue import BASE_SCORES, with_base_scores
from softrec.operators.cleaning import NUMERIC_COLUMNS
from softrec.operators.encoding import Encoder, build_drift_report
from softrec.operators.features import ENGINEERED_COLUMNS, engineer_features
from softrec.operators.medians import compute_approximate_medians
from softrec.operators.mixture.memberships import MEMBERSHIP_COLUMNS
from softrec.plans.artifacts import Artifacts, Clustering
from softrec.plans.preprocess import EncodedProducts, preprocess
from softrec.runtime import run_concurrently, new_folder
from softrec.sources.inputs import Inputs
from softrec.sources.schemas import PRODUCT_FIELDS

_ENGINEERED_OUTPUT_COLUMNS = (
    "product_id",
    "category",
    *NUMERIC_COLUMNS,
    *ENGINEERED_COLUMNS,
)


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact medians and most frequent category used for imputation, and how many values each imputes."""
    return cleaning.build_imputation_report(Inputs(spark, data_dir).read("products"))


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians in a single scan, with a rank error of at most 0.001."""
    return compute_approximate_medians(
        Inputs(spark, data_dir).read("products"), NUMERIC_COLUMNS
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue by imputing missing values and dropping products with a non-positive price."""
    return cleaning.clean(Inputs(spark, data_dir).read("products")).select(
        *PRODUCT_FIELDS
    )


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and the missing values per product column, before and after cleaning."""
    return cleaning.build_missing_value_report(Inputs(spark, data_dir).read("products"))


def engineer_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with value score, popularity-weighted rating, price bucket and normalised price."""
    return engineer_features(Inputs(spark, data_dir).read("products")).select(
        *_ENGINEERED_OUTPUT_COLUMNS
    )


def catalogue_base_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's popularity, rating, discount and newness scores, scaled to [0, 1]."""
    return with_base_scores(clean_products(spark, data_dir)).select(
        "product_id", *BASE_SCORES
    )


def fit_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder to the catalogue, save it, and return the saved table of feature slots."""
    encoded = EncodedProducts.fit(Inputs(spark, data_dir).read("products"))
    return Artifacts(spark, new_folder(spark, "encoder")).save(encoded.encoder)[
        "encoder"
    ]


def encode_with_saved_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the current catalogue with the saved encoder, and flag unseen categorical values."""
    encoder, catalogue = _load_encoder_and_catalogue(Inputs(spark, data_dir))
    return encoder.encode(catalogue).select(
        "product_id",
        "features",
        encoder.is_unseen("category").alias("unseen_category"),
        encoder.is_unseen("price_bucket").alias("unseen_bucket"),
    )


def encoder_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature drift between the current catalogue and the saved encoder, to help decide whether to retrain."""
    encoder, catalogue = _load_encoder_and_catalogue(Inputs(spark, data_dir))
    return build_drift_report(
        catalogue,
        encoder,
        DEFAULTS.features.numeric_features,
        DEFAULTS.features.categorical_features,
    )


def product_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's membership probabilities, primary cluster and log density under the production model."""
    return Clustering.from_saved(Inputs(spark, data_dir)).products.select(
        "product_id", *MEMBERSHIP_COLUMNS
    )


def preprocess_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job, and return the engineered products and their feature vectors as written."""
    encoded = preprocess(Inputs(spark, data_dir), new_folder(spark, "preprocess"))
    return encoded.products.select(*_ENGINEERED_OUTPUT_COLUMNS, "features")


def cluster_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalogue with the production model, and return the clustered products as written."""
    clustering = Clustering.from_saved(Inputs(spark, data_dir))
    return Artifacts(spark, new_folder(spark, "clustering")).save_clustering(clustering)


def _load_encoder_and_catalogue(inputs: Inputs) -> list:
    return run_concurrently(
        inputs.spark,
        lambda: Encoder.from_table(inputs.read("saved_encoder")),
        lambda: engineer_features(inputs.read("products")),
    )
