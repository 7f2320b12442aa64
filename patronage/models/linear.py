"""Generalized linear models, fitted with MLlib and scored with native column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.storage import materialize

# A small L2 penalty keeps coefficients finite under collinearity or perfect separation.
RIDGE = 1e-4
_GRID = 1 / 8
_TOLERANCE = 1e-4
# Round coefficients so refits give identical scores; further digits depend on task completion order.
_DIGITS = 8


@dataclass(frozen=True)
class LinearModel:
    """A logistic (``binomial``) or log-linear (``poisson``) model with one weight per named feature."""

    family: str
    intercept: float
    weights: Mapping[str, float]

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the linear predictor: log odds, or the log of an amount."""
        return sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Return the expected label: a probability or a non-negative amount."""
        score = self.score(features)
        return F.exp(score) if self.family == "poisson" else 1 / (1 + F.exp(-score))


def snapped(feature: Column) -> Column:
    """Round a feature to the grid used to bin training rows."""
    return F.rint(feature / _GRID) * _GRID


def fit_linear(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: str,
    weight: Column | None = None,
) -> LinearModel:
    """Fit a GLM by iteratively reweighted least squares, scanning ``df`` only once.

    Features should be log-scaled or of unit scale, as they are binned on a fine grid. Each bin is aggregated
    to its weighted mean label, which preserves the likelihood, and the solver iterates over the bins.

    Each coefficient has a standard normal prior in addition to ``RIDGE``; it only matters for small samples.
    Returns an intercept-only model if the input is empty or all labels are equal.
    """
    weight = F.lit(1.0) if weight is None else weight.cast("double")
    bin_cols = {
        f"x{index}": snapped(value) for index, value in enumerate(features.values())
    }
    mean_label = F.sum(label.cast("double") * weight) / F.sum(weight)
    binned_df = (
        df.withColumns(bin_cols)
        .groupBy(*bin_cols)
        .agg(mean_label.alias("label"), F.sum(weight).alias("weight"))
    )
    training_df = materialize(binned_df, "training")
    total_weight, min_label, max_label = training_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        # Smooth with one pseudo-observation of 0.5 to keep the mean away from 0 and 1.
        mean = ((total_weight or 0) * (min_label or 0) + 0.5) / (
            (total_weight or 0) + 1
        )
        return LinearModel(
            family, log(mean if family == "poisson" else mean / (1 - mean)), {}
        )

    estimator = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        regParam=RIDGE + 1 / total_weight,
        tol=_TOLERANCE,
    )
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(F.array(*bin_cols)))
    )
    weights = dict(
        zip(features, model.coefficients.toArray().round(_DIGITS).tolist(), strict=True)
    )
    return LinearModel(family, round(model.intercept, _DIGITS), weights)
