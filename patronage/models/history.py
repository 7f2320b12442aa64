"""Point-in-time customer features and subsequent outcomes, used as model training data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.config import HORIZON_DAYS, NO_PURCHASE_RECENCY
from patronage.functions.money import from_cents
from patronage.operators.profile import daily_purchases

# Exactly 52 weeks, so that the date a year earlier falls on the same weekday.
YEAR_DAYS = 364
_MONTH_DAYS = 30

_VISIT_COUNTS = ("total_visits", "year_visits", "previous_visits", "month_visits")
# The columns of `purchase_history` that `behavior_features` reads.
BEHAVIOR_COLUMNS = ("recency_days", "days_since_first", *_VISIT_COUNTS)


def build_observations(customers: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return one row per ``customer_id`` and ``cutoff``."""
    return customers.select(
        "customer_id", F.explode(F.lit(sorted(set(cutoffs)))).alias("cutoff")
    )


def purchase_history(
    observations: DataFrame, transactions: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Aggregate visits (purchase days) and spend for each distinct ``customer_id`` and ``cutoff``.

    ``later_visits`` and ``later_spend`` cover the horizon after the cutoff. Every other column uses only
    purchases dated on or before it, and ``previous_*`` looks back one horizon. Purchases are pre-aggregated
    by day, so the work per customer is bounded by the number of calendar days.
    """
    visits = daily_purchases(transactions).withColumnRenamed("customer_id", "visitor")
    days_ago = F.datediff("cutoff", "day")
    periods = {
        "total": days_ago >= 0,
        "year": days_ago.between(0, YEAR_DAYS - 1),
        "previous": days_ago.between(0, horizon_days - 1),
        "month": days_ago.between(0, _MONTH_DAYS - 1),
        "later": days_ago.between(-horizon_days, -1),
    }
    agg_exprs = [
        F.min(F.when(periods["total"], days_ago)).alias("recency_days"),
        F.max(F.when(periods["total"], days_ago)).alias("days_since_first"),
        from_cents(F.max(F.when(periods["total"], F.col("cents")))).alias(
            "largest_spend"
        ),
    ]
    for period, in_period in periods.items():
        agg_exprs.append(F.count_if(in_period).alias(f"{period}_visits"))
        agg_exprs.append(
            from_cents(F.sum(F.when(in_period, F.col("cents")).otherwise(0))).alias(
                f"{period}_spend"
            )
        )
    join_condition = (F.col("customer_id") == F.col("visitor")) & (
        days_ago >= -horizon_days
    )
    return (
        observations.join(visits, join_condition, "left")
        .groupBy("customer_id", "cutoff")
        .agg(*agg_exprs)
    )


def behavior_features() -> dict[str, Column]:
    """Build model features from ``purchase_history``, log-scaled so that very large accounts cannot dominate a fit."""
    recency = F.coalesce("recency_days", F.lit(NO_PURCHASE_RECENCY))
    tenure = F.zeroifnull("days_since_first")
    # Smooth the average gap between visits with a one-month prior, so it is defined even for a single visit.
    avg_gap = (F.zeroifnull(tenure - F.col("recency_days")) + _MONTH_DAYS) / F.greatest(
        "total_visits", F.lit(1)
    )
    features = {"recency": recency, "tenure": tenure, "gaps_missed": recency / avg_gap}
    features |= {name: F.col(name) for name in _VISIT_COUNTS}
    return {name: F.log1p(feature) for name, feature in features.items()}
