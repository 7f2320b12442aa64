"""Churn-risk tiers, at-risk customer selection and backtesting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.config import DEFAULT_POLICY, HORIZON_DAYS, Policy
from patronage.functions.money import from_cents, sum_cents
from patronage.functions.scores import churn_tier
from patronage.operators.profile import filter_by_date
from patronage.operators.rfm import segment_customers, customer_value_by


def is_high_risk(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether recency exceeds the high-risk threshold. All other customers are considered active."""
    return F.col("recency_days") > policy.high_risk_days


def is_high_value_at_risk(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether a customer is high risk and has spent strictly more than the high-value threshold."""
    return is_high_risk(policy) & (F.col("total_spent") > policy.high_value_spent)


def churn_risk(profile: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``churn_risk``: High, Medium or Low."""
    return profile.withColumn("churn_risk", churn_tier("recency_days", policy))


def churn_distribution(
    profile: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize customer count and value per churn-risk tier."""
    return customer_value_by(churn_risk(profile, policy), "churn_risk")


def active_customers(profile: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return customers who are not at high risk."""
    return profile.filter(~is_high_risk(policy))


def high_value_at_risk(
    segments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return high-value customers at high risk of churn, for outreach."""
    columns = [
        "customer_id",
        "total_spent",
        "last_purchase_date",
        "recency_days",
        "customer_segment",
    ]
    return segments.filter(is_high_value_at_risk(policy)).select(columns)


def at_risk_totals(policy: Policy = DEFAULT_POLICY) -> list[Column]:
    """Build aggregate expressions that count high-risk profile rows and their high-value subset."""
    return [
        F.count_if(is_high_risk(policy)).alias("high_risk_customers"),
        F.count_if(is_high_value_at_risk(policy)).alias("high_value_at_risk"),
    ]


def at_risk_counts(profile: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return a single row of ``at_risk_totals`` across all customers."""
    return profile.agg(*at_risk_totals(policy))


def with_churn_outcome(
    buyers: DataFrame, transactions: DataFrame, cutoff: date, days: int
) -> DataFrame:
    """Add the ``churned`` label and spend (``later_cents``) observed in the ``days`` days after ``cutoff``."""
    horizon_transactions = filter_by_date(
        transactions, since=cutoff + timedelta(1), until=cutoff + timedelta(days)
    )
    spend = horizon_transactions.groupBy("customer_id").agg(
        sum_cents().alias("later_cents")
    )
    return buyers.join(spend, "customer_id", "left").withColumns(
        {"churned": F.isnull("later_cents"), "later_cents": F.zeroifnull("later_cents")}
    )


def churn_rule_backtest(
    customers: DataFrame,
    transactions: DataFrame,
    *,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Classify buyers as of ``cutoff`` and measure actual churn over the horizon per tier and segment."""
    segments = segment_customers(
        customers,
        filter_by_date(transactions, until=cutoff),
        as_of=cutoff,
        policy=policy,
    )
    buyers = churn_risk(segments.filter(F.col("total_transactions") > 0), policy)
    return (
        with_churn_outcome(buyers, transactions, cutoff, horizon_days)
        .groupBy("churn_risk", "customer_segment")
        .agg(
            F.count("*").alias("customer_count"),
            F.count_if("churned").alias("churned_count"),
            (F.count_if("churned") / F.count("*")).alias("churn_rate"),
            from_cents(F.sum("later_cents")).alias("later_revenue"),
        )
    )
