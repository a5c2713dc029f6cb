"""Naive reference implementations for testing the distributed Gaussian mixture, k-means and silhouette code."""

import numpy as np


def covariance_matrices(model: dict) -> np.ndarray:
    n_components, n_features = np.shape(model["means"])
    covariances = np.array(model["covariances"])
    if model["covariance_type"] in ("full", "tied"):
        return np.broadcast_to(
            covariances.reshape(-1, n_features, n_features),
            (n_components, n_features, n_features),
        )
    return np.array([np.eye(n_features) * variances for variances in covariances])


def posterior(model: dict, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weighted_log_probs = []
    for weight, mean, covariance in zip(
        model["weights"], model["means"], covariance_matrices(model), strict=True
    ):
        centered = points - mean
        squared_mahalanobis = (
            centered * np.linalg.solve(covariance, centered.T).T
        ).sum(axis=1)
        log_weight = np.log(weight) if weight else -np.inf
        weighted_log_probs.append(
            log_weight
            - (squared_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )
    log_density = np.logaddexp.reduce(weighted_log_probs, axis=0)
    return np.exp(weighted_log_probs - log_density).T, log_density


def log_likelihood(model: dict, points: np.ndarray) -> float:
    return posterior(model, points)[1].mean()


def em_step(model: dict, points: np.ndarray) -> dict:
    responsibilities, _ = posterior(model, points)
    weights = responsibilities.mean(axis=0)
    means = [np.average(points, axis=0, weights=resp) for resp in responsibilities.T]
    full_covariances = np.array(
        [np.cov(points.T, aweights=resp, bias=True) for resp in responsibilities.T]
    )
    full_covariances += 1e-6 * np.eye(points.shape[1])
    variances = full_covariances.diagonal(axis1=1, axis2=2)
    covariances = {
        "full": full_covariances.reshape(len(weights), -1),
        "tied": np.average(full_covariances, axis=0, weights=weights).reshape(1, -1),
        "diag": variances,
        "spherical": variances.mean(axis=1, keepdims=True),
    }
    return {
        **model,
        "weights": weights,
        "means": np.array(means),
        "covariances": covariances[model["covariance_type"]],
    }


def run_em_to_convergence(model: dict, points: np.ndarray) -> tuple[dict, int]:
    log_likelihoods = []
    while (
        len(log_likelihoods) < 2
        or abs(log_likelihoods[-1] - log_likelihoods[-2]) >= 1e-3
    ):
        log_likelihoods.append(log_likelihood(model, points))
        model = em_step(model, points)
    return model, len(log_likelihoods)


def k_means(
    centers: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    label_history = []
    while len(label_history) < 2 or (label_history[-1] != label_history[-2]).any():
        labels = np.linalg.norm(points[:, None] - centers, axis=2).argmin(axis=1)
        centers = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else center
                for k, center in enumerate(centers)
            ]
        )
        label_history.append(labels)
    return centers, labels, len(label_history)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for point, label in zip(points, labels, strict=True):
        distances, cluster_mask = (
            np.linalg.norm(points - point, axis=1),
            labels == label,
        )
        intra_dist = distances[cluster_mask].sum() / max(cluster_mask.sum() - 1, 1)
        inter_dist = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if cluster_mask.sum() > 1 and max(intra_dist, inter_dist)
            else 0.0
        )
    return np.array(scores)
