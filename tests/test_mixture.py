import logging

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from softrec.config import COVARIANCE_TYPES, TrainingConfig
from softrec.functions.arrow import from_matrix
from softrec.operators.mixture import em
from softrec.operators.mixture.expectation import summed_moments
from softrec.operators.mixture.kmeans import Coreset, k_means
from softrec.operators.mixture.memberships import with_memberships
from softrec.operators.mixture.model import Mixture
from softrec.operators.mixture.points import Points
from softrec.operators.mixture.selection import grid_search
from softrec.queries import catalogue, saved_models, training, users
from softrec.queries.segments import segment_users_mixture
from tests import shop, textbook
from tests.comparison import assert_same_table


def create_features_df(spark, points):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "features": from_matrix(points)})
    )


def collect_feature_matrix(df) -> np.ndarray:
    return np.array([row.features for row in df.collect()])


def assert_valid_fit(model: dict, points: np.ndarray) -> None:
    """Assert that the M-step invariants hold and the reported log-likelihood matches the model parameters."""
    weights = np.array(model["weights"])
    means = np.array(model["means"])
    covariances = textbook.covariance_matrices(model)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    assert (covariances == covariances.swapaxes(1, 2)).all() and np.linalg.eigvalsh(
        covariances
    ).min() > 0.99e-6
    assert_allclose(weights @ means, points.mean(axis=0), atol=1e-9)

    total_covariance = np.average(covariances, axis=0, weights=weights) + np.cov(
        means.T, aweights=weights, bias=True
    )
    residual = (
        total_covariance - np.cov(points.T, bias=True) - 1e-6 * np.eye(points.shape[1])
    )
    residual_by_type = {
        "diag": residual.diagonal(),
        "spherical": residual.diagonal().mean(),
    }
    assert_allclose(
        residual_by_type.get(model["covariance_type"], residual), 0, atol=1e-9
    )

    assert model["log_likelihood"] == pytest.approx(
        textbook.log_likelihood(model, points), abs=1e-8
    )
    single_component = {
        **model,
        "weights": [1.0],
        "means": means[:1],
        "covariances": model["covariances"][:1],
    }
    assert model["log_likelihood"] > textbook.log_likelihood(
        textbook.em_step(single_component, points), points
    )


@pytest.fixture(scope="module")
def saved(shop_tables) -> dict[str, dict]:
    return {row["model_name"]: row for row in shop_tables["saved_models"].to_pylist()}


@pytest.fixture(scope="module")
def saved_vectors(spark, shop_dir):
    return collect_feature_matrix(catalogue.encode_with_saved_encoder(spark, shop_dir))


@pytest.fixture(scope="module")
def fresh_vectors(spark, shop_dir):
    return collect_feature_matrix(catalogue.preprocess_catalogue_job(spark, shop_dir))


@pytest.fixture(scope="module")
def blobs():
    """Return three well-separated Gaussian clusters, a group of duplicate points and one extreme outlier."""
    rng = np.random.default_rng(3)
    clusters = [
        rng.normal(center, 0.5, (600, 3))
        for center in ([0, 0, 0], [6, 0, 0], [0, 6, 6])
    ]
    return np.vstack([*clusters, np.full((900, 3), -5.0), [[4e5, 4e5, 0]]])


def test_em_step_matches_reference(spark, shop_dir, saved, saved_vectors):
    rows = saved_models.em_step(spark, shop_dir).collect()
    assert len(rows) == 20
    for row in rows:
        expected = textbook.em_step(saved[row.model_name], saved_vectors)
        covariance = expected["covariances"][
            0 if row.model_name == "tied_5" else row.cluster_id
        ]
        assert_allclose(
            [row.weight, row.mass / len(saved_vectors)],
            expected["weights"][row.cluster_id],
            atol=1e-7,
        )
        assert_allclose(
            row.mean, expected["means"][row.cluster_id], rtol=1e-6, atol=1e-9
        )
        assert_allclose(row.covariance, covariance, rtol=1e-6, atol=1e-9)


def test_likelihood_trace_matches_reference(spark, data_root, saved):
    data_dir = str(data_root / "sf0.001")
    points = collect_feature_matrix(
        catalogue.encode_with_saved_encoder(spark, data_dir)
    )
    trace = {
        row[:2]: row[2:]
        for row in saved_models.em_likelihood_trace(spark, data_dir).collect()
    }
    assert len(trace) == 11 * len(saved)
    for name, model in saved.items():
        for iteration in range(11):
            expected = textbook.log_likelihood(model, points), min(model["weights"])
            assert_allclose(trace[name, iteration], expected, atol=1e-5)
            model = textbook.em_step(model, points)


def test_refit_convergence_matches_reference(spark, data_root, saved):
    data_dir = str(data_root / "sf0.01")
    points = collect_feature_matrix(
        catalogue.encode_with_saved_encoder(spark, data_dir)
    )
    rows = saved_models.refit_from_saved_model(spark, data_dir).collect()
    for name in saved_models.MODEL_PER_COVARIANCE_TYPE:
        expected, n_iter = textbook.run_em_to_convergence(saved[name], points)
        responsibilities, log_density = textbook.posterior(expected, points)
        clusters = [row for row in rows if row.model_name == name]
        assert {(row.n_iter, row.converged) for row in clusters} == {(n_iter, True)}
        assert [row.size for row in clusters] == np.bincount(
            responsibilities.argmax(axis=1), minlength=5
        ).tolist()
        assert_allclose([row.mean for row in clusters], expected["means"], atol=1e-7)
        assert_allclose(
            [row.log_likelihood for row in clusters], log_density.mean(), atol=1e-7
        )


def test_k_means_matches_reference(spark, shop_dir, saved, saved_vectors):
    centers, labels, n_iter = textbook.k_means(
        np.array(saved["full_5"]["means"]), saved_vectors
    )
    for row in saved_models.kmeans_partition(spark, shop_dir).collect():
        members = saved_vectors[labels == row.cluster_id]
        assert (row.size, row.n_iter) == (len(members), n_iter)
        assert_allclose(row.center, centers[row.cluster_id], atol=1e-9)
        assert row.inertia == pytest.approx(
            np.square(members - row.center).sum(), abs=1e-9
        )


@pytest.mark.parametrize("covariance_type", COVARIANCE_TYPES)
def test_fit_is_valid_for_each_covariance_type(
    spark, shop_dir, fresh_vectors, covariance_type
):
    rows = getattr(training, f"fit_mixture_{covariance_type}")(
        spark, shop_dir
    ).collect()
    assert [row.cluster_id for row in rows] == [0, 1, 2, 3, 4] and all(
        row.converged for row in rows
    )
    model = {
        "covariance_type": covariance_type,
        "log_likelihood": rows[0].log_likelihood,
        **{
            f"{name}s": [row[name] for row in rows]
            for name in ("weight", "mean", "covariance")
        },
    }
    assert_valid_fit(model, fresh_vectors)


def test_best_reported_restart_matches_fitted_model(spark, shop_dir, fresh_vectors):
    rows = training.fit_restarts_report(spark, shop_dir).collect()
    assert [row.start_no for row in rows] == list(range(1, 11))
    for row in rows:
        assert_valid_fit({**row.asDict(), "covariance_type": "diag"}, fresh_vectors)
    (best,) = (row for row in rows if row.best)
    assert best == max(rows, key=lambda row: row.log_likelihood)
    assert (
        best.log_likelihood
        == training.fit_mixture_diag(spark, shop_dir).first().log_likelihood
    )


@pytest.mark.parametrize(
    ("query", "types", "counts", "metric"),
    [
        (training.train_mixture_job, COVARIANCE_TYPES, range(3, 8), "bic"),
        (
            training.grid_search_with_overrides,
            ("spherical", "diag"),
            range(2, 10),
            "aic",
        ),
    ],
)
def test_grid_search_fits_all_candidates_and_selects_best(
    spark, shop_dir, fresh_vectors, query, types, counts, metric
):
    rows = query(spark, shop_dir).collect()
    grid = [(covariance_type, count) for covariance_type in types for count in counts]
    assert [(row.run, (row.covariance_type, row.n_components)) for row in rows] == list(
        enumerate(grid, 1)
    )
    assert [row for row in rows if row.selected] == [
        min(rows, key=lambda row: row[metric])
    ]
    n, d = fresh_vectors.shape
    for row in rows:
        assert_valid_fit(row.asDict(), fresh_vectors)
        k = row.n_components
        n_covariance_params = {
            "full": k * d * (d + 1) / 2,
            "tied": d * (d + 1) / 2,
            "diag": k * d,
            "spherical": k,
        }
        n_free_params = k - 1 + k * d + n_covariance_params[row.covariance_type]
        assert_allclose(
            [row.bic, row.aic],
            -2 * n * row.log_likelihood + n_free_params * np.array([np.log(n), 2]),
        )


def test_fit_is_independent_of_row_order(spark, shop_dir, shop_tables, tmp_path):
    reversed_dir = shop.write_tables(
        tmp_path, {"products": shop_tables["products"][::-1]}
    )
    assert_same_table(
        *(
            training.fit_restarts_report(spark, data_dir).toArrow()
            for data_dir in (shop_dir, reversed_dir)
        )
    )


def test_trial_fit_trains_on_sample_and_evaluates_on_full_dataset(
    spark, shop_dir, monkeypatch
):
    monkeypatch.setattr(training, "TRIAL_SAMPLE_SIZE", 60)
    vectors = {
        row.product_id: row.features
        for row in catalogue.preprocess_catalogue_job(spark, shop_dir).collect()
    }
    row = {
        **training.fit_mixture_on_sample(spark, shop_dir).first().asDict(),
        "covariance_type": "diag",
    }
    assert (
        row["sample_ids"] == sorted(set(row["sample_ids"])) and row["n_sampled"] == 60
    )
    sample = np.array([vectors[product_id] for product_id in row["sample_ids"]])
    assert_valid_fit({**row, "log_likelihood": row["sample_log_likelihood"]}, sample)
    responsibilities, log_density = textbook.posterior(
        row, np.array(list(vectors.values()))
    )
    assert row["log_likelihood"] == pytest.approx(log_density.mean())
    assert (
        row["cluster_sizes"]
        == np.bincount(responsibilities.argmax(axis=1), minlength=5).tolist()
    )


def test_customer_segments(spark, shop_dir):
    activity = [
        row
        for row in users.user_behaviour_features(spark, shop_dir).collect()
        if row.recency_days is not None
    ]
    rfm = np.array(
        [
            [days, np.log1p(count), np.log1p(max(spend, 0))]
            for _, count, days, spend, _ in activity
        ]
    )
    segments = {
        row.user_id: row for row in segment_users_mixture(spark, shop_dir).collect()
    }
    assert len(segments) == len(activity)
    for row, expected in zip(
        activity, (rfm - rfm.mean(axis=0)) / rfm.std(axis=0), strict=True
    ):
        segment = segments[row.user_id]
        assert_allclose(segment.features, expected, atol=1e-9)
        assert sum(segment.probs) == pytest.approx(1)
        assert (segment.cluster_id, segment.probability) == (
            np.argmax(segment.probs),
            max(segment.probs),
        )


def test_fit_separates_clusters_duplicates_and_outlier(spark, blobs):
    with Points(create_features_df(spark, blobs), "id", len(blobs)) as points:
        fit = em.fit_mixture(points, "full", 5, TrainingConfig(n_init=3))
    assert sorted(fit.sizes) == [1, 600, 600, 600, 900]


def test_em_step_is_independent_of_partitioning_and_tree_aggregation(spark, blobs):
    initial = {"only": Mixture.around(blobs[[0, 600, 1200, 2700]], "full")}
    single_partition = em.run_em_step(
        Points(create_features_df(spark, blobs).coalesce(1), "id", len(blobs)), initial
    )["only"].mixture
    tree_aggregated = em.run_em_step(
        Points(
            create_features_df(spark, blobs).repartition(11), "id", len(blobs), fan_in=3
        ),
        initial,
    )["only"].mixture
    assert_allclose(tree_aggregated.means, single_partition.means, atol=1e-12)
    assert_allclose(
        tree_aggregated.covariances, single_partition.covariances, atol=1e-11
    )


def test_multi_pass_em_step_matches_single_pass(spark, blobs, monkeypatch):
    points = Points(create_features_df(spark, blobs), "id", len(blobs))
    initial = {
        name: Mixture.around(blobs[[0, 600, 2700]], name) for name in COVARIANCE_TYPES
    }
    single_pass = em.run_em_step(points, initial)
    monkeypatch.setattr(em, "_MOMENTS_PER_PASS", 40)
    multi_pass = em.run_em_step(points, initial)
    for name in initial:
        assert_allclose(
            multi_pass[name].mixture.covariances, single_pass[name].mixture.covariances
        )


@pytest.mark.parametrize("covariance_type", COVARIANCE_TYPES)
def test_batched_moments_match_direct_computation(blobs, covariance_type):
    initial = [
        Mixture.around(blobs[indices], covariance_type)
        for indices in ([0, 1, 2700], [5, 700, 2700], [9, 2700])
    ]
    mixtures = [mixture.maximise(mixture.moments(blobs.T)) for mixture in initial]
    blocks = [blobs[:1000].T, blobs[1000:-1].T, blobs[-1:].T]
    for mixture, batched in zip(
        mixtures, summed_moments(mixtures, blocks), strict=True
    ):
        direct = mixture.moments(blobs.T)
        assert_allclose(batched[:, 1:], direct[:, 1:], atol=1e-8)
        assert batched[:, 0].sum() == pytest.approx(direct[:, 0].sum())


def test_empty_clusters_keep_initial_mean_and_covariance(spark, blobs):
    points = Points(create_features_df(spark, blobs[:600]), "id", 600)
    centers = np.array([[0.0, 0, 0], [1e4, 0, 0]])
    initial = Mixture("diag", np.array([0.5, 0.5]), centers, np.full((2, 3), 2.0))
    fitted = em.fit_until_converged(points, {"only": initial})["only"].mixture
    assert fitted.cluster_rows()[1] == {
        "cluster_id": 1,
        "weight": 0.0,
        "mean": [1e4, 0, 0],
        "covariance": [2.0] * 3,
    }
    clustering = k_means(points, {"only": centers})["only"]
    assert (
        clustering.sizes.tolist(),
        clustering.centers[1].tolist(),
        clustering.n_iter,
    ) == ([600, 0], [1e4, 0, 0], 2)


def test_grid_search_skips_failed_fits_and_warns_on_non_convergence(
    spark, blobs, caplog
):
    config = TrainingConfig(2, 4, ["diag", "tied"], max_iter=1, n_init=2)
    with caplog.at_level(logging.WARNING):
        selection = grid_search(
            Points(create_features_df(spark, blobs[[0, 1800, 1801]]), "id", 3), config
        )
    assert [candidate.run for candidate in selection.candidates] == [1, 2, 4, 5]
    assert {
        (candidate.fit.mixture.converged, candidate.fit.mixture.n_iter)
        for candidate in selection.candidates
    } == {(False, 1)}
    assert "run 3 skipped" in caplog.text and "did not converge" in caplog.text
    with pytest.raises(RuntimeError, match="no mixture"):
        grid_search(Points(create_features_df(spark, blobs[:1]), "id", 1), config)


def test_covariance_must_be_positive_definite():
    for covariance_type, covariances in {
        "full": [[1.0, 2, 2, 1]],
        "diag": [[1.0, 0]],
    }.items():
        with pytest.raises(ValueError):
            Mixture(
                covariance_type, np.ones(1), np.zeros((1, 2)), np.array(covariances)
            )


def test_duplicate_vectors_get_identical_memberships(spark, saved, saved_vectors):
    duplicates_df = create_features_df(spark, np.tile(saved_vectors[:7], (151, 1)))
    assigned_df = with_memberships(duplicates_df, Mixture.from_row(saved["tied_5"]))
    assert assigned_df.drop("id").distinct().count() == len(
        np.unique(saved_vectors[:7], axis=0)
    )


def test_each_coreset_covers_all_points_regardless_of_partitioning(spark):
    vectors = np.random.default_rng(0).standard_normal((20_000, 3))
    vectors[12_345] = 500
    sizes = {(42, 1): 32, (42, 2): 32}
    single_partition, multi_partition = (
        Coreset.draw(
            Points(
                create_features_df(spark, vectors).repartition(n), "id", 1, fan_in=4
            ),
            sizes,
        )
        for n in (1, 9)
    )
    for seed, coreset in single_partition.items():
        assert_allclose(coreset.vectors, multi_partition[seed].vectors)
        assert_allclose(coreset.weights @ coreset.vectors, vectors.sum(axis=0))
        assert (
            coreset.weights.sum() == len(vectors)
            and [500] * 3 in coreset.vectors.tolist()
        )
    assert (
        single_partition[42, 1].weights.tolist()
        != single_partition[42, 2].weights.tolist()
    )


def test_width_limit_applies_only_to_dense_covariances(spark):
    config = TrainingConfig(n_components_max=3, n_init=1, max_iter=2, max_dense_width=3)
    with Points(
        create_features_df(spark, np.random.default_rng(0).standard_normal((50, 4))),
        "id",
        50,
    ) as points:
        assert [
            candidate.model_name for candidate in grid_search(points, config).candidates
        ] == ["diag_3", "spherical_3"]


def test_precision_is_inverse_of_high_dimensional_covariance():
    covariance = np.cov(np.random.default_rng(0).standard_normal((141, 500)))
    (precision,) = Mixture(
        "full", np.ones(1), np.zeros((1, 141)), covariance.reshape(1, -1)
    ).precisions()
    assert_allclose(precision @ covariance, np.eye(141), atol=1e-10)
