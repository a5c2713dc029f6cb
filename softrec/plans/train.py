"""Training jobs for product mixture models: run a grid search or fit a single model."""

from __future__ import annotations

import logging

from softrec.config import DEFAULTS, Config
from softrec.operators.catalogue import ProductModel
from softrec.operators.mixture.em import FitResult, fit_mixture
from softrec.operators.mixture.selection import Selection, grid_search
from softrec.plans.artifacts import Artifacts, Clustering
from softrec.plans.preprocess import EncodedProducts, preprocess_products
from softrec.sources.inputs import Inputs

logger = logging.getLogger(__name__)


def train(inputs: Inputs, output: str, config: Config = DEFAULTS) -> Selection:
    """Preprocess into ``<output>/processed``, run a grid search, and save the best model to ``<output>/artifacts``."""
    encoded = preprocess_products(inputs, f"{output}/processed", config.features)
    return train_on(encoded, Artifacts(inputs.spark, f"{output}/artifacts"), config)


def train_on(
    encoded: EncodedProducts, artifacts: Artifacts, config: Config = DEFAULTS
) -> Selection:
    """Run a grid search on preprocessed products, and save the best model, its cluster assignments and all results."""
    with encoded.points() as points:
        selection = grid_search(points, config.training)
    best = selection.best
    logger.info(
        "selected %s with %s %.2f",
        best.model_name,
        selection.metric,
        best.score(selection.metric),
    )
    model = ProductModel(
        best.model_name, encoded.encoder, best.fit.mixture, config.features
    )
    artifacts.save_clustering(Clustering(model, model.assign(encoded.products)))
    artifacts.save_selection(selection)
    return selection


def train_single(
    encoded: EncodedProducts,
    artifacts: Artifacts,
    covariance_type: str,
    n_components: int,
    config: Config = DEFAULTS,
) -> FitResult:
    """Fit one mixture model from multiple initialisations, and save it with its encoder."""
    with encoded.points() as points:
        fit = fit_mixture(points, covariance_type, n_components, config.training)
    artifacts.save(
        encoded.encoder,
        {f"{covariance_type}_{n_components}": fit.mixture},
        config.features,
    )
    return fit
