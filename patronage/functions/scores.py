"""Customer metrics and the RFM scores, segments and churn risk tiers derived from them."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.config import (
    DEFAULT_POLICY,
    SEGMENT_RULES,
    ScoreThresholds,
    Policy,
    SegmentRule,
)
from patronage.functions import ColumnOrName, as_column

_THRESHOLD_SCORES = (5, 4, 3, 2)


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a ``CASE WHEN`` expression from (condition, value) pairs."""
    (condition, value), *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(condition, value))


def recency_days(last_purchase: ColumnOrName, as_of: date | Column) -> Column:
    """Return the days from the last purchase to ``as_of``; negative if the purchase is after that date."""
    return F.datediff(F.lit(as_of), last_purchase)


def purchase_frequency(
    purchases: ColumnOrName, first_purchase: ColumnOrName, last_purchase: ColumnOrName
) -> Column:
    """Return purchases per day between the first and last purchase dates, inclusive."""
    return as_column(purchases) / (F.datediff(last_purchase, first_purchase) + 1)


def category_diversity(category: ColumnOrName, distinct: bool = False) -> Column:
    """Aggregate: count purchases with a non-null category, or distinct categories if ``distinct`` is set."""
    return F.count_distinct(category) if distinct else F.count(category)


def recency_score(
    days: ColumnOrName, cuts: ScoreThresholds = DEFAULT_POLICY.recency_cuts
) -> Column:
    """Score recency from 1 to 5; a more recent purchase scores higher."""
    return _score_from_conditions(as_column(days) <= threshold for threshold in cuts)


def frequency_score(
    purchases: ColumnOrName, cuts: ScoreThresholds = DEFAULT_POLICY.frequency_cuts
) -> Column:
    """Score frequency from 1 to 5; more purchases score higher."""
    return _score_from_conditions(
        as_column(purchases) >= threshold for threshold in cuts
    )


def monetary_score(
    spent: ColumnOrName, cuts: ScoreThresholds = DEFAULT_POLICY.monetary_cuts
) -> Column:
    """Score monetary value from 1 to 5; more spend scores higher."""
    return _score_from_conditions(as_column(spent) >= threshold for threshold in cuts)


def segment(
    recency: ColumnOrName,
    frequency: ColumnOrName,
    monetary: ColumnOrName,
    rules: Iterable[SegmentRule] = SEGMENT_RULES,
) -> Column:
    """Return the segment of the first rule matching the RFM scores. The last rule is the default."""

    def matches_rule(rule: SegmentRule) -> Column:
        criteria = (
            (recency, rule.recency),
            (frequency, rule.frequency),
            (monetary, rule.monetary),
        )
        conditions = [
            as_column(score) == value for score, value in criteria if value is not None
        ]
        return reduce(and_, conditions, F.lit(True))

    *specific, default = rules
    return case_when(
        (matches_rule(rule), rule.segment) for rule in specific or [default]
    ).otherwise(default.segment)


def churn_tier(days: ColumnOrName, policy: Policy = DEFAULT_POLICY) -> Column:
    """Classify churn risk as High, Medium or Low based on days since the last purchase."""
    days = as_column(days)
    return (
        F.when(days > policy.high_risk_days, "High")
        .when(days > policy.medium_risk_days, "Medium")
        .otherwise("Low")
    )


def _score_from_conditions(conditions: Iterable[Column]) -> Column:
    return case_when(zip(conditions, _THRESHOLD_SCORES, strict=True)).otherwise(1)
