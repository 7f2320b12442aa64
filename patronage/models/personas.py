"""Customer personas: k-means clusters in the feature space."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import compress
from math import ceil, inf
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.concurrency import run_concurrently
from patronage.config import DEFAULT_POLICY, SEED, Policy
from patronage.functions.money import exact_mean
from patronage.models.features import (
    FEATURES,
    FeatureSpace,
    LabelIndexes,
    fit_feature_space,
    scale_features,
)
from patronage.models.geometry import (
    TIE_TOLERANCE,
    group_means,
    nearest_center,
    point_silhouette,
    summarize_groups,
    with_nearest_center,
)
from patronage.operators.churn import churn_risk
from patronage.sources.storage import cached, materialize, create_small_df, write_table

CLUSTERS = 5
MAX_ITERATIONS = 20

EXPORT_COLUMNS = (
    "customer_id",
    "customer_segment",
    "cluster",
    "churn_risk",
    "total_spent",
    "total_transactions",
)

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 500_000
# Squared distances up to this value count as zero, allowing for floating-point error in the mean.
_SQUARED_DISTANCE_EPSILON = 1e-18


@dataclass(frozen=True)
class PersonaModel:
    """A fitted clustering model: label indexes, feature scaling, cluster centres and cluster sizes."""

    space: FeatureSpace
    centers: list[list[float]]
    sizes: list[int]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as two Parquet tables: ``labels`` and a single-row ``parameters`` table."""
        schema = (
            "label_counts map<string, bigint>, has_few_labels boolean, deviations array<double>, "
            "centers array<array<double>>, sizes array<bigint>"
        )
        labels = self.space.labels
        row = (
            labels.counts,
            labels.is_small,
            self.space.deviations,
            self.centers,
            self.sizes,
        )
        write_table(
            labels.table.coalesce(1) if labels.is_small else labels.table,
            f"{path}/labels",
        )
        write_table(create_small_df(spark, [row], schema), f"{path}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PersonaModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(f"{path}/parameters").first()
        labels = LabelIndexes(
            spark.read.parquet(f"{path}/labels"), row.label_counts, row.has_few_labels
        )
        return cls(
            FeatureSpace(labels, row.deviations, sum(row.sizes)), row.centers, row.sizes
        )


class _FitResult(NamedTuple):
    k: int
    customer_count: int
    within_share: float | None
    silhouette: float | None
    smallest_size: int
    largest_size: int


@contextmanager
def training_vectors(points: DataFrame, customer_count: int) -> Iterator[DataFrame]:
    """Yield the points as cached MLlib ``features``, deterministically partitioned and sorted by customer.

    K-means initialization samples per partition, so a seed only reproduces a fit on the same partition layout.
    """
    num_partitions = max(_MIN_PARTITIONS, ceil(customer_count / _ROWS_PER_PARTITION))
    partitioned_df = points.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    with cached(
        partitioned_df.select(array_to_vector(F.array("point.*")).alias("features"))
    ) as vectors:
        yield vectors


def fit_kmeans(
    points: DataFrame, vectors: DataFrame, k: int = CLUSTERS, seed: int = SEED
) -> tuple[list[list[float]], list[int]]:
    """Fit k-means and return ``k`` centres and cluster sizes, or fewer if there are fewer distinct points."""
    if vectors.isEmpty():
        return [], []
    # The block solver fails when it finds fewer than k initial centres.
    model = KMeans(k=k, maxIter=MAX_ITERATIONS, solver="row", seed=seed).fit(vectors)
    centers = [center.tolist() for center in model.clusterCenters()]
    return fill_empty_clusters(
        points, centers, model.summary.clusterSizes[: len(centers)], k
    )


def fill_empty_clusters(
    points: DataFrame, centers: list[list[float]], sizes: list[int], k: int
) -> tuple[list[list[float]], list[int]]:
    """Reseed each empty or missing cluster at the point farthest from any centre, while distinct points remain."""
    while True:
        centers, sizes = list(compress(centers, sizes)), list(filter(None, sizes))
        if len(centers) == k:
            return centers, sizes
        assignments = with_nearest_center(points, dict(enumerate(centers)))
        farthest = assignments.orderBy(F.desc("squared_distance"), "point").first()
        if farthest.squared_distance <= _SQUARED_DISTANCE_EPSILON:
            return centers, sizes
        centers.append(list(farthest.point))
        counts = dict(
            with_nearest_center(points, dict(enumerate(centers)))
            .groupBy("cluster")
            .count()
            .collect()
        )
        sizes = [counts.get(cluster, 0) for cluster in range(len(centers))]


def fit_clusters(
    profile: DataFrame, k: int = CLUSTERS, seed: int = SEED
) -> PersonaModel:
    """Fit label indexes, scaling and centres as one model. Materialize ``profile`` first; it is read repeatedly."""
    space = fit_feature_space(profile)
    points = scale_features(profile, space)
    with training_vectors(points, space.customer_count) as vectors:
        return PersonaModel(space, *fit_kmeans(points, vectors, k, seed))


def assign_clusters(model: PersonaModel, profile: DataFrame) -> DataFrame:
    """Add each customer's ``point``, nearest ``cluster`` and ``squared_distance`` to its centre."""
    return with_nearest_center(
        scale_features(profile, model.space), dict(enumerate(model.centers))
    )


def cluster_centers(spark: SparkSession, model: PersonaModel) -> DataFrame:
    """Return the model's centres in scaled and original units, one row per cluster and feature."""
    rows = [
        (cluster, feature, value, value * stddev, size)
        for cluster, (center, size) in enumerate(
            zip(model.centers, model.sizes, strict=True)
        )
        for feature, value, stddev in zip(
            FEATURES, center, model.space.deviations, strict=True
        )
    ]
    schema = "cluster int, feature string, center_scaled double, center_original double, size bigint"
    return create_small_df(spark, rows, schema)


def compare_cluster_counts(
    points: DataFrame,
    k_values: Sequence[int],
    seed: int,
    on_assignments: Callable[[int, DataFrame], object],
) -> DataFrame:
    """Fit and evaluate k-means for each of ``k_values``; ``is_best`` marks the highest silhouette score.

    ``on_assignments`` is called with each k and its cluster assignments. The fits run concurrently on one cached
    DataFrame. Assignment, summary statistics and evaluation then each take a single pass for all fits.
    """
    spark = points.sparkSession
    cluster_cols = [f"cluster_of_{k}" for k in k_values]
    with training_vectors(points, points.count()) as vectors:
        models = run_concurrently(
            spark, [partial(fit_kmeans, points, vectors, k, seed) for k in k_values]
        )
    cluster_exprs = [
        nearest_center(dict(enumerate(centers)))["cluster"] for centers, _ in models
    ]
    assignments = materialize(
        points.withColumns(dict(zip(cluster_cols, cluster_exprs, strict=True))),
        "assignments",
    )
    for k, cluster_col in zip(k_values, cluster_cols, strict=True):
        on_assignments(
            k, assignments.select("customer_id", F.col(cluster_col).alias("cluster"))
        )

    summaries = summarize_groups(assignments, *cluster_cols)
    silhouettes = (
        assignments.select(*map(point_silhouette, cluster_cols, summaries))
        .toDF(*cluster_cols)
        .groupBy()
        .avg()
        .first()
    )
    fits = []
    for k, summary, silhouette in zip(k_values, summaries, silhouettes, strict=True):
        sizes = summary.sizes.tolist() or [0]
        fits.append(
            _FitResult(
                k, sum(sizes), summary.within_share, silhouette, min(sizes), max(sizes)
            )
        )
    best = min(
        fits,
        key=lambda fit: (inf if fit.silhouette is None else -fit.silhouette, fit.k),
    )
    schema = (
        "k int, customer_count bigint, within_share double, silhouette double, "
        "smallest_size bigint, largest_size bigint, is_best boolean"
    )
    return create_small_df(spark, [(*fit, fit is best) for fit in fits], schema)


def refine_clusters(
    points: DataFrame, initial_col: str, iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Add ``cluster`` by running Lloyd's algorithm from the integer assignments in ``initial_col``.

    The algorithm is deterministic and preserves cluster IDs, so runs are comparable. MLlib's estimator does not
    accept initial centres, so each iteration is one aggregation over ``points``, which should be materialized.
    A cluster that becomes empty keeps its previous centre.
    """
    centers = dict(group_means(points, initial_col))
    for _ in range(iterations - 1):
        previous_centers = list(centers.values())
        centers.update(group_means(with_nearest_center(points, centers), "cluster"))
        if np.allclose(
            list(centers.values()), previous_centers, rtol=TIE_TOLERANCE, atol=0
        ):
            break
    return with_nearest_center(points, centers)


def cluster_profile(assignments: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Return each cluster's size and mean age, spend, purchase count and recency."""
    summary_df = assignments.groupBy(cluster_col).agg(
        F.count("*").alias("size"),
        F.avg("age").alias("avg_age"),
        exact_mean("total_spent").alias("avg_spent"),
        F.avg("total_transactions").alias("avg_transactions"),
        F.avg("recency_days").alias("avg_recency"),
    )
    return summary_df.sort(cluster_col)


def cluster_segment_value(
    assignments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the count and mean spend of high-value customers per cluster and segment."""
    high_value_df = assignments.filter(F.col("total_spent") > policy.high_value_spent)
    agg_exprs = [
        F.count("*").alias("count"),
        exact_mean("total_spent").alias("avg_spent"),
    ]
    return high_value_df.groupBy("cluster", "customer_segment").agg(*agg_exprs)


def customer_segments(
    assignments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build the downstream export of each customer's segment, cluster, churn tier and totals."""
    return churn_risk(assignments, policy).select(*EXPORT_COLUMNS)
