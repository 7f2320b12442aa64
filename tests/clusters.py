"""Brute-force clustering metrics for pandas DataFrames."""

import numpy as np


def pairwise_squared_distances(points, other_points):
    return np.square(np.asarray(points)[:, None] - np.asarray(other_points)[None]).sum(
        axis=2
    )


def within_share(points, labels):
    inertia = (
        np.square(points - points.groupby(labels).transform("mean")).to_numpy().sum()
    )
    return inertia / np.square(points - points.mean()).to_numpy().sum()


def silhouette_scores(points, labels):
    labels, scores = np.asarray(labels), []
    for label, distances in zip(
        labels, pairwise_squared_distances(points, points), strict=True
    ):
        num_other_members = (labels == label).sum() - 1
        a = distances[labels == label].sum() / max(num_other_members, 1)
        b = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append((b - a) / max(a, b) if num_other_members and a != b else 0)
    return np.array(scores)


def assert_valid_clusters(points, labels, k=5):
    """Assert that no cluster is empty and that the fit has nearly converged and explains some of the variance."""
    centroids = points.groupby(labels).mean()
    assert list(centroids.index) == list(range(k))
    assert (
        pairwise_squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.9
    assert within_share(points, labels) <= 0.9
