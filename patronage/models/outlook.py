"""Churn and spend predictions for each buyer over the coming months.

Both models train on two earlier cutoffs whose outcomes were known by the scoring cutoff: the most recent one,
for current behaviour, and the same day a year earlier, for seasonality. Data after the cutoff never leaks into
a prediction; it only populates the actuals used for evaluation.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.config import HORIZON_DAYS
from patronage.models.history import (
    YEAR_DAYS,
    behavior_features,
    build_observations,
    purchase_history,
)
from patronage.models.linear import fit_linear
from patronage.operators.profile import filter_by_date
from patronage.sources.storage import materialize

# Cap outliers so one mistyped amount cannot distort a buyer's spend rate or the fitted factor. The largest visit is
# capped at a multiple of the buyer's usual visit and, in training, future spend at a multiple of their spend rate.
_MAX_VISIT_FACTOR = 20.0
_MAX_SPEND_RATE_FACTOR = 200.0


def predict_churn(
    customers: DataFrame,
    transactions: DataFrame,
    *,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each buyer's ``churn_probability`` (no purchase within the horizon) and actual ``churned`` label."""
    training_df, scoring_df = _build_training_and_scoring_sets(
        customers, transactions, cutoff, horizon_days
    )
    features = _build_features(cutoff)
    churned = F.col("later_visits") == 0
    model = fit_linear(training_df, features, churned, "binomial")
    return scoring_df.select(
        "customer_id",
        "recency_days",
        churned.alias("churned"),
        model.predict(features).alias("churn_probability"),
    )


def predict_spend(
    customers: DataFrame,
    transactions: DataFrame,
    *,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each buyer's ``predicted_spend`` over the horizon, along with their previous and actual spend.

    The model predicts a multiplier on the buyer's own spend rate. Every buyer therefore has equal weight
    in the fit, and an unusually large account is still predicted at its own scale.
    """
    training_df, scoring_df = _build_training_and_scoring_sets(
        customers, transactions, cutoff, horizon_days
    )
    spend, typical_visit_spend = _capped_spend(training_df)
    # Smooth short histories by adding one typical visit and one horizon for every buyer.
    spend_rate = (
        (spend + typical_visit_spend)
        * horizon_days
        / (F.col("days_since_first") + horizon_days)
    )
    features = _build_features(cutoff) | {
        "visit_size": F.log1p(spend / F.col("total_visits") / typical_visit_spend)
    }
    factor = F.least(
        F.greatest("later_spend", F.lit(0.0)) / spend_rate,
        F.lit(_MAX_SPEND_RATE_FACTOR),
    )
    model = fit_linear(training_df, features, factor, "poisson")
    return scoring_df.select(
        "customer_id",
        "previous_spend",
        F.col("later_spend").alias("actual_spend"),
        (spend_rate * model.predict(features)).alias("predicted_spend"),
    )


def _capped_spend(training_df: DataFrame) -> tuple[Column, float]:
    """Return a buyer's non-negative total spend with the largest visit capped, and the typical spend per visit."""
    other_spend = F.greatest(F.col("total_spend") - F.col("largest_spend"), F.lit(0.0))
    typical_visit_spend = (
        training_df.agg(F.round(F.sum(other_spend) / F.sum("total_visits"), 2)).first()[
            0
        ]
        or 1.0
    )
    buyer_visit_spend = F.greatest(
        other_spend / F.col("total_visits"), F.lit(typical_visit_spend)
    )
    capped_largest = F.least(
        F.greatest("largest_spend", F.lit(0.0)), _MAX_VISIT_FACTOR * buyer_visit_spend
    )
    return other_spend + capped_largest, typical_visit_spend


def _build_training_and_scoring_sets(
    customers: DataFrame, transactions: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    if not 0 < horizon_days <= YEAR_DAYS:
        raise ValueError(
            f"the horizon must be 1 to {YEAR_DAYS} days, not {horizon_days}"
        )
    cutoffs = [cutoff - timedelta(days) for days in (YEAR_DAYS, horizon_days, 0)]
    observed_df = filter_by_date(transactions, until=cutoff + timedelta(horizon_days))
    history = purchase_history(
        build_observations(customers, cutoffs), observed_df, horizon_days
    )
    buyers = materialize(history.filter(F.col("total_visits") > 0), "history")
    return buyers.filter(F.col("cutoff") < cutoff), buyers.filter(
        F.col("cutoff") == cutoff
    )


def _build_features(cutoff: date) -> dict[str, Column]:
    same_season = F.datediff(F.lit(cutoff), "cutoff").isin(0, YEAR_DAYS).cast("int")
    return behavior_features() | {"same_season": same_season}
