"""Business rules and default job settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

# Results never depend on the wall clock or on unseeded randomness, so every run is reproducible.
ANALYSIS_DATE = date(2024, 12, 31)
SEED = 42

# Sentinel recency, in days, for customers without a dated purchase.
NO_PURCHASE_RECENCY = 999

# Forecast horizon for backtests and customer predictions.
HORIZON_DAYS = 90

# Inclusive thresholds for scores 5, 4, 3 and 2, in that order. Values that meet none of them score 1.
ScoreThresholds = tuple[float, float, float, float]


@dataclass(frozen=True)
class SegmentRule:
    """Assigns customers with the given RFM scores to a segment. An omitted score matches any value."""

    segment: str
    recency: int | None = None
    frequency: int | None = None
    monetary: int | None = None


# The seven standard segments. The first matching rule applies.
SEGMENT_RULES = (
    SegmentRule("Champions", recency=5, frequency=5, monetary=5),
    SegmentRule("Loyal Customers", recency=5, monetary=5),
    SegmentRule("Potential Loyalists", recency=5),
    SegmentRule("Big Spenders", frequency=5),
    SegmentRule("Big Spenders", monetary=5),
    SegmentRule("At Risk", recency=3),
    SegmentRule("Lost", recency=1),
    SegmentRule("Regular"),
)


@dataclass(frozen=True)
class Policy:
    """A retailer's thresholds for scoring, segmenting and flagging customers."""

    recency_cuts: ScoreThresholds = (30, 60, 90, 180)
    frequency_cuts: ScoreThresholds = (50, 30, 15, 5)
    monetary_cuts: ScoreThresholds = (5000, 2000, 1000, 500)
    segment_rules: tuple[SegmentRule, ...] = SEGMENT_RULES
    medium_risk_days: int = 60
    high_risk_days: int = 90
    high_value_spent: float = 1000

    def __post_init__(self) -> None:
        for name, descending in (
            ("recency_cuts", False),
            ("frequency_cuts", True),
            ("monetary_cuts", True),
        ):
            thresholds = list(getattr(self, name))
            if len(thresholds) != 4 or thresholds != sorted(
                thresholds, reverse=descending
            ):
                raise ValueError(
                    f"{name} must be four bounds, from the best score to the worst: {thresholds}"
                )
        if self.medium_risk_days > self.high_risk_days:
            raise ValueError("medium_risk_days must not exceed high_risk_days")
        if not self.segment_rules or self.segment_rules[-1] != SegmentRule(
            self.segment_rules[-1].segment
        ):
            raise ValueError("the last segment rule must match every customer")

    @property
    def segments(self) -> list[str]:
        """The distinct segment names, in rule order."""
        return list(dict.fromkeys(rule.segment for rule in self.segment_rules))

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Policy:
        """Build a policy from parsed JSON, using defaults for missing settings."""
        kwargs = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in settings.items()
        }
        if "segment_rules" in kwargs:
            kwargs["segment_rules"] = tuple(
                SegmentRule(**rule) for rule in kwargs["segment_rules"]
            )
        return cls(**kwargs)


DEFAULT_POLICY = Policy()
