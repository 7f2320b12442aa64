"""The feature space for comparing customers: ten features, each scaled to unit standard deviation.

The features match the output of MLlib's ``StringIndexer``, ``VectorAssembler`` and ``StandardScaler``.
They are built as column expressions, which run several times faster than those stages' per-row functions.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.ranking import with_rows_before
from patronage.operators.skew import collect_if_small, salted_join
from patronage.sources.storage import materialize, create_small_df

# Feature order: seven profile columns, then three indexed categorical columns.
PROFILE_FEATURES = (
    "age",
    "total_transactions",
    "total_spent",
    "avg_transaction_value",
    "recency_days",
    "purchase_frequency",
    "category_diversity",
)
LABEL_FEATURES = {
    "gender": "gender_indexed",
    "location": "location_indexed",
    "membership_level": "membership_indexed",
}
FEATURES = (*PROFILE_FEATURES, *LABEL_FEATURES.values())
FEATURE_INPUTS = (*PROFILE_FEATURES, *LABEL_FEATURES)


@dataclass(frozen=True)
class LabelIndexes:
    """A (field, label, index) lookup ``table``, the label count per field, and whether it can be broadcast."""

    table: DataFrame
    counts: dict[str, int]
    is_small: bool


@dataclass(frozen=True)
class FeatureSpace:
    """Label indexes and per-feature standard deviations, fitted on ``customer_count`` customers."""

    labels: LabelIndexes
    deviations: list[float]
    customer_count: int


def label_indexes(customers: DataFrame) -> LabelIndexes:
    """Index each field's labels from 0 by descending frequency, then by code point. Supports any cardinality."""
    freqs = (
        customers.unpivot([], list(LABEL_FEATURES), "field", "label")
        .dropna()
        .groupBy("field", "label")
        .count()
    )
    if (collected := collect_if_small(freqs)) is not None:
        rows, counts = [], Counter()
        for record in collected.sort_by(
            [("count", "descending"), ("label", "ascending")]
        ).to_pylist():
            rows.append((record["field"], record["label"], counts[record["field"]]))
            counts[record["field"]] += 1
        table = create_small_df(
            customers.sparkSession, rows, "field string, label string, index double"
        )
        return LabelIndexes(table, dict(counts), is_small=True)

    order = [F.desc("count"), "label"]
    partitioned = materialize(
        freqs.repartitionByRange("field", *order).withColumn(
            "range", F.spark_partition_id()
        ),
        "labels",
    )
    ranked = with_rows_before(
        partitioned, order_by=order, bucket=F.col("range"), group_by=["field"]
    )
    table = materialize(
        ranked.selectExpr("field", "label", "double(rows_before) AS index"),
        "label-indexes",
    )
    return LabelIndexes(
        table, dict(table.groupBy("field").count().collect()), is_small=False
    )


def index_categories(
    customers: DataFrame, labels: LabelIndexes | None = None
) -> DataFrame:
    """Add the index of each customer's gender, location and membership level.

    Nulls and labels missing from ``labels`` get the next unused index.
    """
    labels, columns = labels or label_indexes(customers), customers.columns
    for field, feature in LABEL_FEATURES.items():
        lookup = labels.table.filter(F.col("field") == field).selectExpr(
            f"label AS {field}", f"index AS {feature}"
        )
        if labels.is_small:
            customers = customers.join(F.broadcast(lookup), field, "left")
        else:
            customers = salted_join(customers, lookup, [field], "left")
    unseen_indexes = {
        feature: labels.counts.get(field, 0)
        for field, feature in LABEL_FEATURES.items()
    }
    return customers.select(*columns, *unseen_indexes).fillna(unseen_indexes)


def fit_feature_space(profile: DataFrame) -> FeatureSpace:
    """Fit the label indexes and sample standard deviations, each in one pass over ``profile``."""
    labels = label_indexes(profile)
    # Merging partial aggregates gives constant columns a tiny nonzero stddev, so detect them with min and max.
    stddev_exprs = (
        F.expr(f"if(min({name}) < max({name}), stddev_samp({name}), 0)")
        for name in FEATURES
    )
    customer_count, *stddevs = (
        index_categories(profile, labels).agg(F.count("*"), *stddev_exprs).first()
    )
    return FeatureSpace(labels, stddevs, customer_count)


def assemble_features(
    profile: DataFrame, labels: LabelIndexes, scales: list[float] | None = None
) -> DataFrame:
    """Add a ``point`` struct holding each feature divided by its scale, or 0 where the scale is 0."""
    pairs = zip(FEATURES, scales or [1.0] * len(FEATURES), strict=True)
    coordinates = ", ".join(
        f"{name} / {scale!r}D AS {name}" if scale else f"0D AS {name}"
        for name, scale in pairs
    )
    return index_categories(profile, labels).select(
        *profile.columns, F.expr(f"struct({coordinates}) AS point")
    )


def scale_features(profile: DataFrame, space: FeatureSpace | None = None) -> DataFrame:
    """Add a ``point`` struct scaled to unit standard deviation, without centering. Constant features are 0.

    If ``space`` is omitted, it is fitted on ``profile``, in which case ``profile`` should be materialized.
    """
    space = space or fit_feature_space(profile)
    return assemble_features(profile, space.labels, space.deviations)
