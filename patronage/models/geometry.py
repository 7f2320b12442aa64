"""Distances from each customer's ``point`` to a small set of centers, and cluster separation metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from patronage.models.features import FEATURES

# Relative tolerance for treating distances as equal, to allow for floating-point error.
TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class GroupStats:
    """Each group's label, size, centroid and mean squared distance to the centroid, sorted by label."""

    labels: list
    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    @property
    def within_share(self) -> float | None:
        """The ratio of the within-group sum of squares to the total sum of squares."""
        if not self.labels:
            return None
        within_ss = self.sizes @ self.spreads
        offsets = self.means - np.average(self.means, axis=0, weights=self.sizes)
        total_ss = within_ss + self.sizes @ np.square(offsets).sum(axis=1)
        return float(within_ss / total_ss) if total_ss > 0 else None


def group_means(points: DataFrame, label: str, *extra_aggs: Column) -> list[Row]:
    """Collect each cluster's or segment's label, ``mean`` point and ``extra_aggs`` in one pass, sorted by label."""
    mean = F.expr(
        f"array({', '.join(f'avg(point.{name})' for name in FEATURES)}) AS mean"
    )
    return sorted(points.groupBy(label).agg(mean, *extra_aggs).collect())


def summarize_groups(points: DataFrame, *label_cols: str) -> list[GroupStats]:
    """Compute group statistics for each of ``label_cols`` in a single pass."""
    memberships = F.array(
        *(
            F.struct(F.lit(name).alias("by"), F.col(name).alias("label"))
            for name in label_cols
        )
    )
    total_variance = F.expr(" + ".join(f"var_pop(point.{name})" for name in FEATURES))
    members = points.select("point", F.explode(memberships).alias("group"))
    group_rows = group_means(
        members, "group", F.count("*").alias("size"), total_variance.alias("spread")
    )
    return [
        GroupStats(
            labels=[row.group.label for row in rows],
            sizes=np.array([row.size for row in rows]),
            means=np.array([row.mean for row in rows]),
            spreads=np.array([row.spread for row in rows]),
        )
        for rows in (
            [row for row in group_rows if row.group.by == name] for name in label_cols
        )
    ]


def with_nearest_center(
    points: DataFrame, centers: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Add the fields of ``nearest_center`` as columns."""
    return points.withColumn("_nearest", nearest_center(centers)).select(
        *points.columns, "_nearest.*"
    )


def nearest_center(centers: Mapping[int, Sequence[float]]) -> Column:
    """Return a struct of the nearest center's ``cluster`` id and ``squared_distance``. Ties go to the first center."""
    cluster_ids = np.array(list(centers), np.int32)
    coordinates = np.array(list(centers.values()))

    @F.arrow_udf("cluster int, squared_distance double")
    def nearest(batch: pa.Array) -> pa.Array:
        distances = _squared_distances(batch, coordinates)
        min_distances = distances.min(axis=1)
        nearest_indices = (
            distances <= min_distances[:, None] * (1 + TIE_TOLERANCE)
        ).argmax(axis=1)
        return pa.StructArray.from_arrays(
            [cluster_ids[nearest_indices], min_distances],
            ["cluster", "squared_distance"],
        )

    return nearest("point")


def with_silhouette(points: DataFrame, label: str) -> DataFrame:
    """Add each point's ``silhouette`` when the points are grouped by ``label``."""
    return points.withColumn(
        "silhouette", point_silhouette(label, *summarize_groups(points, label))
    )


def point_silhouette(label: str, groups: GroupStats) -> Column:
    """Return each point's exact silhouette using squared Euclidean distance, or null with fewer than two groups.

    The mean squared distance from a point to a group's members is its squared distance to the centroid plus
    the group's total variance. This avoids pairwise comparisons, so the cost is linear in the number of customers.
    """
    if len(groups.labels) < 2:
        return F.lit(None).cast("double")

    @F.arrow_udf("double")
    def silhouette(batch: pa.Array, labels: pa.Array) -> pa.Array:
        mean_distances = _squared_distances(batch, groups.means) + groups.spreads
        group_indices = pc.index_in(
            labels, pa.array(groups.labels, labels.type)
        ).to_numpy()
        size = groups.sizes[group_indices]
        is_own_group = group_indices[:, None] == np.arange(len(groups.labels))
        # Exclude the point's zero distance to itself from the intra-group mean.
        intra = mean_distances[is_own_group] * size / np.maximum(size - 1, 1)
        inter = np.where(is_own_group, np.inf, mean_distances).min(axis=1)
        is_defined = (size > 1) & (intra != inter)
        return pa.array(
            np.divide(
                inter - intra,
                np.maximum(intra, inter),
                out=np.zeros_like(intra),
                where=is_defined,
            )
        )

    return silhouette("point", label)


def mean_silhouette(points: DataFrame, label: str = "cluster") -> DataFrame:
    """Return a single row with the point count and mean silhouette."""
    scored = with_silhouette(points, label)
    return scored.agg(
        F.count("*").alias("customer_count"), F.avg("silhouette").alias("silhouette")
    )


def silhouette_score(
    points: DataFrame, label: str, total_label: str = "All"
) -> DataFrame:
    """Return the size and mean silhouette of each group, plus an overall row labeled ``total_label``."""
    summary = (
        with_silhouette(points, label)
        .rollup(label)
        .agg(
            F.count("*").alias("customer_count"),
            F.avg("silhouette").alias("silhouette"),
        )
    )
    return summary.withColumn(
        label, F.coalesce(F.col(label).cast("string"), F.lit(total_label))
    )


def _squared_distances(points: pa.StructArray, centers: np.ndarray) -> np.ndarray:
    """Return a squared Euclidean distance matrix with one row per point and one column per center."""
    coordinates = np.array([feature.to_numpy() for feature in points.flatten()])
    return np.column_stack(
        [np.square(coordinates - center[:, None]).sum(axis=0) for center in centers]
    )
