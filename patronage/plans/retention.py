"""Churn, customer activity and registration cohort jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from patronage.config import ANALYSIS_DATE, DEFAULT_POLICY, HORIZON_DAYS, Policy
from patronage.operators import churn, cohorts, retention
from patronage.operators.profile import customer_profile, filter_by_date
from patronage.operators.ranking import top_n
from patronage.plans.profiles import build_profile, build_segmented_profile
from patronage.sources.shop import Shop


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each customer's churn risk as High, Medium or Low based on days since their last purchase."""
    risk_df = churn.churn_risk(build_profile(Shop(spark, data_dir), as_of), policy)
    return risk_df.select(
        "customer_id", "last_purchase_date", "recency_days", "churn_risk"
    )


def churn_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the customer count, average spend and average transaction count per churn-risk tier."""
    return churn.churn_distribution(build_profile(Shop(spark, data_dir), as_of), policy)


def high_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List inactive high-value customers to prioritize for win-back campaigns."""
    return churn.high_value_at_risk(
        build_segmented_profile(Shop(spark, data_dir), as_of, policy), policy
    )


def active_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List customers who purchased recently enough not to be high risk. Older transactions are not read."""
    shop = Shop(spark, data_dir)
    recent_df = filter_by_date(
        shop.transactions, since=as_of - timedelta(policy.high_risk_days)
    )
    active_df = churn.active_customers(
        customer_profile(shop.customers, recent_df, as_of=as_of), policy
    )
    return active_df.select(
        "customer_id", "membership_level", "last_purchase_date", "recency_days"
    )


def churn_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest the risk tiers and segments from 90 days before ``as_of`` against subsequent purchases."""
    shop = Shop(spark, data_dir)
    cutoff = as_of - timedelta(HORIZON_DAYS)
    return churn.churn_rule_backtest(
        shop.customers, shop.transactions, cutoff=cutoff, policy=policy
    )


def monthly_buyer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed buyers per month."""
    return retention.monthly_buyer_flows(Shop(spark, data_dir).transactions)


def purchase_intervals(
    spark: SparkSession, data_dir: str, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compute the intervals between each repeat buyer's purchase dates and flag overdue buyers."""
    return retention.purchase_intervals(Shop(spark, data_dir).transactions, as_of=as_of)


def rolling_active_customers(
    spark: SparkSession, data_dir: str, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Count registered, 30-day active and 90-day active customers for each day of the year to date."""
    shop = Shop(spark, data_dir)
    return retention.rolling_active_customers(
        shop.customers,
        shop.transactions,
        first_day=date(as_of.year, 1, 1),
        last_day=as_of,
    )


def customer_survival_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the survival curve (share of buyers still active after N days) per membership level."""
    shop = Shop(spark, data_dir)
    return retention.survival_curve(
        shop.customers, shop.transactions, as_of=as_of, policy=policy
    )


def cohort_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each transaction from a known customer with that customer's registration month."""
    shop = Shop(spark, data_dir)
    labeled_df = cohorts.cohort_transactions(shop.customers, shop.transactions)
    return labeled_df.select(
        "transaction_id", "customer_id", "cohort_month", "transaction_date", "amount"
    )


def cohort_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers, revenue and transactions by registration month, oldest first."""
    return cohorts.cohort_metrics(build_profile(Shop(spark, data_dir)))


def earliest_cohorts(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return the oldest cohorts from ``cohort_metrics``."""
    return top_n(cohort_metrics(spark, data_dir), top, "cohort_month")


def cohort_retention(
    spark: SparkSession, data_dir: str, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compute the share of members who purchased and cumulative revenue per member, by cohort and month."""
    shop = Shop(spark, data_dir)
    return cohorts.cohort_retention(shop.customers, shop.transactions, as_of=as_of)


def repeat_purchase_funnel(
    spark: SparkSession, data_dir: str, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compute each cohort's conversion from sign-up to first and repeat purchase, with time to convert."""
    shop = Shop(spark, data_dir)
    return cohorts.repeat_purchase_funnel(
        shop.customers, shop.transactions, as_of=as_of
    )
