"""Queries for evaluating, comparing and refitting saved mixture models on the current catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from softrec.config import COVARIANCE_TYPES, DEFAULTS, SELECTION_METRICS
from softrec.operators.features import ProductPreprocessor
from softrec.operators.mixture import em
from softrec.operators.mixture.kmeans import k_means
from softrec.operators.mixture.memberships import memberships_by_model, migration_counts
from softrec.operators.mixture.selection import Candidate, Selection
from softrec.plans.artifacts import PRODUCTION_MODEL, Artifacts, SavedModels
from softrec.plans.preprocess import EncodedProducts
from softrec.plans.registry import GateDecision, Registry
from softrec.runtime import run_concurrently, local_table, new_folder
from softrec.sources.inputs import Inputs

MODEL_PER_COVARIANCE_TYPE = tuple(
    f"{covariance_type}_5" for covariance_type in COVARIANCE_TYPES
)
TRACED_ITERATIONS = 10


def memberships_by_covariance_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's membership probabilities under one saved model per covariance type."""
    models, encoded = _load_models_and_catalogue(
        spark, data_dir, MODEL_PER_COVARIANCE_TYPE
    )
    memberships = memberships_by_model(encoded.products, models.mixtures)
    return memberships.select(
        "model_name", "product_id", "probs", "primary_cluster", "log_density"
    )


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how products would move between clusters if another saved model replaced the production model."""
    models, encoded = _load_models_and_catalogue(spark, data_dir)
    challengers = dict(models.mixtures)
    return migration_counts(
        encoded.products, challengers.pop(PRODUCTION_MODEL), challengers
    )


def kmeans_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hard clusters with k-means, initialised from the production model's means."""
    models, encoded = _load_models_and_catalogue(spark, data_dir, [PRODUCTION_MODEL])
    with encoded.points() as points:
        (result,) = k_means(
            points, {name: mixture.means for name, mixture in models.mixtures.items()}
        ).values()
    clusters = zip(
        result.sizes.tolist(),
        result.centers.tolist(),
        result.inertia.tolist(),
        strict=True,
    )
    rows = [
        {
            "cluster_id": cluster_id,
            "size": size,
            "center": center,
            "inertia": inertia,
            "n_iter": result.n_iter,
        }
        for cluster_id, (size, center, inertia) in enumerate(clusters)
    ]
    return local_table(
        spark,
        rows,
        "cluster_id int, size bigint, center array<double>, inertia double, n_iter int",
    )


def em_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one expectation-maximisation step on a saved model per covariance type, and return the updated clusters."""
    models, encoded = _load_models_and_catalogue(
        spark, data_dir, MODEL_PER_COVARIANCE_TYPE
    )
    rows = [
        {"model_name": name, "mass": step.masses[row["cluster_id"]], **row}
        for name, step in em.run_em_step(encoded.points(), models.mixtures).items()
        for row in step.mixture.cluster_rows()
    ]
    schema = "model_name string, cluster_id int, mass double, weight double, mean array<double>, covariance array<double>"
    return local_table(spark, rows, schema)


def em_likelihood_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each saved model's log-likelihood over ten more EM iterations, to show which improve and how fast."""
    models, encoded = _load_models_and_catalogue(spark, data_dir)
    with encoded.points() as points:
        rows = [
            {
                "model_name": name,
                "round_no": step,
                "log_likelihood": likelihood,
                "min_weight": mixture.weights.min(),
            }
            for name, step, mixture, likelihood in em.trace_em_iterations(
                points, models.mixtures, TRACED_ITERATIONS
            )
        ]
    return local_table(
        spark,
        rows,
        "model_name string, round_no int, log_likelihood double, min_weight double",
    )


def refit_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit one saved model per covariance type, warm-starting from its own parameters to preserve cluster ids."""
    models, encoded = _load_models_and_catalogue(
        spark, data_dir, MODEL_PER_COVARIANCE_TYPE
    )
    with encoded.points() as points:
        fits = em.fit_until_converged(points, models.mixtures)
    Artifacts(spark, new_folder(spark, "refit")).save(
        models.encoder, {name: fit.mixture for name, fit in fits.items()}
    )
    rows = [
        {"model_name": name, **row}
        for name, fit in fits.items()
        for row in fit.cluster_rows()
    ]
    schema = (
        "model_name string, cluster_id int, weight double, mean array<double>, size bigint, "
        "log_likelihood double, n_iter int, converged boolean"
    )
    return local_table(spark, rows, schema)


def information_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood, BIC and AIC of every saved model in a single pass over the catalogue."""
    _, candidates = _evaluate_saved_models(spark, data_dir)
    rows = [
        {
            **candidate.summary(),
            "n_products": candidate.fit.n_points,
            "n_parameters": candidate.fit.mixture.n_parameters,
        }
        for candidate in candidates
    ]
    schema = "model_name string, n_products bigint, n_parameters int, log_likelihood double, bic double, aic double"
    return local_table(spark, rows, schema)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best saved model by BIC and by AIC, with its margin over the runner-up. Save both results as JSON."""
    _, candidates = _evaluate_saved_models(spark, data_dir)
    output_dir = new_folder(spark, "selection")
    rows = []
    for metric in SELECTION_METRICS:
        selection = Selection(candidates, metric)
        Artifacts(spark, f"{output_dir}/{metric}").save_selection(selection)
        rows.append(selection.best_params())
    schema = (
        "selection_metric string, model_name string, n_components int, covariance_type string, "
        "selection_score double, log_likelihood double, runner_up string, margin double"
    )
    return local_table(spark, rows, schema)


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every saved model against the default and production BIC baselines, and register those that pass."""
    decisions = gate_decisions(spark, data_dir)
    Registry(spark, new_folder(spark, "registry")).register(list(decisions.values()))
    rows = [
        {"baseline": baseline, **decision.to_row()}
        for (_, baseline), decision in decisions.items()
    ]
    schema = "model_name string, baseline string, bic double, baseline_bic double, accepted boolean"
    return local_table(spark, rows, f"{schema}, approval_status string")


def gate_decisions(
    spark: SparkSession, data_dir: str
) -> dict[tuple[str, str], GateDecision]:
    """Return the promotion gate decisions for all saved models in run order, keyed by model name and baseline."""
    models, candidates = _evaluate_saved_models(spark, data_dir)
    metrics = {
        candidate.model_name: candidate.fit.reported() for candidate in candidates
    }
    baselines = {
        "default": DEFAULTS.evaluation.baseline_bic,
        "in_service": metrics[PRODUCTION_MODEL]["bic"],
    }
    return {
        (name, baseline): GateDecision(models.model(name), metrics[name], baseline_bic)
        for name in metrics
        for baseline, baseline_bic in baselines.items()
    }


def _load_models_and_catalogue(
    spark: SparkSession, data_dir: str, model_names: Sequence[str] | None = None
) -> tuple[SavedModels, EncodedProducts]:
    """Load the saved models, and encode the current catalogue with their encoder."""
    inputs = Inputs(spark, data_dir)
    models, preprocessor = run_concurrently(
        spark,
        lambda: SavedModels.load(inputs, model_names),
        lambda: ProductPreprocessor.fit(inputs.read("products")),
    )
    vectors = models.encoder.encode(preprocessor.apply(inputs.read("products")))
    return models, EncodedProducts(vectors, models.encoder, preprocessor.n_products)


def _evaluate_saved_models(
    spark: SparkSession, data_dir: str
) -> tuple[SavedModels, list[Candidate]]:
    models, encoded = _load_models_and_catalogue(spark, data_dir)
    fits = em.evaluate_mixtures(encoded.points(), models.mixtures)
    return models, [
        Candidate(name, models.runs[name], fit) for name, fit in fits.items()
    ]
