"""Jobs that fit new mixture models to the product catalogue."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from softrec.config import DEFAULTS, override
from softrec.operators.mixture.em import (
    select_best_initialization,
    fit_initializations,
    evaluate_mixtures,
)
from softrec.operators.mixture.selection import grid_search
from softrec.operators.sampling import uniform_sample
from softrec.plans.artifacts import Artifacts
from softrec.plans.preprocess import EncodedProducts
from softrec.plans.train import train, train_single
from softrec.runtime import local_table, materialize, new_folder
from softrec.sources.inputs import Inputs

N_CLUSTERS = 5
TRIAL_SAMPLE_SIZE = 5000

_PARAMETER_SCHEMA = "weights array<double>, means array<array<double>>, covariances array<array<double>>"


def train_mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the default grid of 20 mixtures and return all fits, flagging the selected model."""
    return train(Inputs(spark, data_dir), new_folder(spark, "training")).to_table(spark)


def grid_search_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search spherical and diagonal mixtures of 2 to 9 clusters with a custom seed, selecting by AIC."""
    config = override(
        DEFAULTS.training,
        covariance_types="spherical, diag",
        n_components_min=2,
        n_components_max=9,
        seed=7,
        selection_metric="aic",
    )
    with _encode_products(spark, data_dir).points() as points:
        selection = grid_search(points, config)
    Artifacts(spark, new_folder(spark, "search")).save_selection(selection)
    return selection.to_table(spark)


def fit_mixture_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-cluster mixture with a full covariance matrix per cluster."""
    return _fit_and_save(spark, data_dir, "full")


def fit_mixture_tied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-cluster mixture with one shared covariance matrix."""
    return _fit_and_save(spark, data_dir, "tied")


def fit_mixture_diag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-cluster mixture with a diagonal covariance matrix per cluster."""
    return _fit_and_save(spark, data_dir, "diag")


def fit_mixture_spherical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-cluster mixture with a single variance per cluster."""
    return _fit_and_save(spark, data_dir, "spherical")


def fit_restarts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of each restart of the diagonal fit to show its sensitivity to initialization."""
    with _encode_products(spark, data_dir).points() as points:
        (fits,) = fit_initializations(points, [("diag", N_CLUSTERS)]).values()
    rows = [
        {
            "start_no": init_id,
            "best": init_id == select_best_initialization(fits),
            **fit.to_row(),
        }
        for init_id, fit in fits.items()
    ]
    schema = f"start_no int, log_likelihood double, n_iter int, converged boolean, best boolean, {_PARAMETER_SCHEMA}"
    return local_table(spark, rows, schema)


def fit_mixture_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the diagonal mixture on a deterministic sample as a quick trial, then evaluate it on the full catalogue."""
    encoded = _encode_products(spark, data_dir)
    features_df = encoded.products.select("product_id", "features")
    sample_df = materialize(
        uniform_sample(features_df, "product_id", TRIAL_SAMPLE_SIZE)
    )
    sample_ids = sorted(
        row.product_id for row in sample_df.select("product_id").collect()
    )
    artifacts = Artifacts(spark, new_folder(spark, "trial"))
    fit = train_single(
        replace(encoded, products=sample_df, count=len(sample_ids)),
        artifacts,
        "diag",
        N_CLUSTERS,
    )
    evaluation = evaluate_mixtures(encoded.points(), {"trial": fit.mixture})["trial"]
    row = {
        **evaluation.to_row(),
        "n_products": evaluation.n_points,
        "n_sampled": len(sample_ids),
        "sample_ids": sample_ids,
        "sample_log_likelihood": fit.log_likelihood,
        "cluster_sizes": evaluation.sizes,
    }
    schema = (
        "n_products bigint, n_sampled int, sample_ids array<string>, sample_log_likelihood double, "
        f"log_likelihood double, cluster_sizes array<bigint>, {_PARAMETER_SCHEMA}"
    )
    return local_table(spark, [row], schema)


def _encode_products(spark: SparkSession, data_dir: str) -> EncodedProducts:
    return EncodedProducts.fit(Inputs(spark, data_dir).read("products"))


def _fit_and_save(
    spark: SparkSession, data_dir: str, covariance_type: str
) -> DataFrame:
    artifacts = Artifacts(spark, new_folder(spark, "fit"))
    fit = train_single(
        _encode_products(spark, data_dir), artifacts, covariance_type, N_CLUSTERS
    )
    schema = (
        "cluster_id int, weight double, mean array<double>, covariance array<double>, "
        "log_likelihood double, converged boolean, n_iter int"
    )
    return local_table(spark, fit.cluster_rows(), schema)
