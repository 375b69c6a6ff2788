"""k-means clustering of baskets over a small set of mined features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from telltale.operators.encoding import with_signature
from telltale.plans.pinned import Pinned, create_local_table

MAX_FEATURES = 16
# Reassign a point only if the improvement exceeds floating-point error, which guarantees convergence.
MIN_IMPROVEMENT = 1e-12
CENTROID_SCHEMA = "cluster_no int, n_baskets bigint, mean array<double>"


def cluster_signatures(
    baskets: DataFrame, features: Sequence[str], prefix_length: int
) -> tuple[Pinned, DataFrame]:
    """Cluster the distinct basket signatures, weighted by basket count.

    Spark aggregates any number of baskets into this small set of points. Clusters are initialised by
    grouping on the first ``prefix_length`` digits, the most informative ones, and within-cluster variance
    never increases. Returns each ``signature``'s ``cluster_no``, and each cluster's ``n_baskets`` and ``mean``.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(
            f"signatures of more than {MAX_FEATURES} features are too many to cluster this way"
        )
    spark = baskets.sparkSession
    signature_counts = (
        with_signature(baskets, features)
        .groupBy("signature")
        .count()
        .toArrow()
        .sort_by("signature")
    )
    if not signature_counts.num_rows:
        raise ValueError("there are no baskets to cluster")
    signatures = signature_counts["signature"].to_pylist()
    weights = signature_counts["count"].to_numpy()
    points = np.array([list(signature) for signature in signatures], dtype=float)
    assignments = _renumber_clusters(
        [signature[:prefix_length] for signature in signatures]
    )
    while True:
        distances = np.array(
            [
                ((points - centroid) ** 2).sum(axis=1)
                for centroid in _compute_centroids(points, weights, assignments)
            ]
        )
        should_reassign = (
            distances.min(axis=0)
            < distances[assignments, np.arange(len(points))] - MIN_IMPROVEMENT
        )
        if not should_reassign.any():
            break
        assignments = _renumber_clusters(
            np.where(should_reassign, distances.argmin(axis=0), assignments)
        )
    assignments_df = create_local_table(
        spark, zip(signatures, assignments.tolist()), "signature string, cluster_no int"
    )
    centroid_rows = [
        (cluster_no, int(weights[assignments == cluster_no].sum()), centroid.tolist())
        for cluster_no, centroid in enumerate(
            _compute_centroids(points, weights, assignments)
        )
    ]
    return Pinned(assignments_df, len(signatures)), create_local_table(
        spark, centroid_rows, CENTROID_SCHEMA
    )


def _renumber_clusters(assignments) -> np.ndarray:
    return np.unique(assignments, return_inverse=True)[1]


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, assignments: np.ndarray
) -> list[np.ndarray]:
    return [
        np.average(points[assignments == i], axis=0, weights=weights[assignments == i])
        for i in np.unique(assignments)
    ]
