"""Jobs for customer profiling and value analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import ANALYSIS_DATE, DEFAULT_POLICY, Policy
from patronage.operators import categories, profile, summary, value
from patronage.operators.ranking import top_n
from patronage.plans.profiles import build_profile
from patronage.sources.schemas import CUSTOMER_SCHEMA
from patronage.sources.shop import Shop


def customer_metrics(
    spark: SparkSession, data_dir: str, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Aggregate transactions and category counts by customer ID, without joining the customer master.

    Unknown IDs get their own rows, and transactions with a null customer ID are grouped into one row.
    """
    return profile.customer_metrics(
        Shop(spark, data_dir).transactions, as_of=as_of
    ).select(
        "customer_id",
        "total_transactions",
        "weekend_purchases",
        "total_spent",
        "avg_transaction_value",
        "first_purchase_date",
        "last_purchase_date",
        "recency_days",
        "purchase_frequency",
        "category_diversity",
        "categories_purchased",
    )


def customer_profile(
    spark: SparkSession, data_dir: str, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Join each customer's lifetime metrics to their demographics.

    Customers without purchases are retained, with zero counts and spend and a recency of 999 days.
    """
    return build_profile(Shop(spark, data_dir), as_of).select(
        *CUSTOMER_SCHEMA.names,
        "total_transactions",
        "total_spent",
        "avg_transaction_value",
        "first_purchase_date",
        "last_purchase_date",
        "recency_days",
        "purchase_frequency",
        "category_diversity",
        "weekend_purchases",
    )


def customer_sample(
    spark: SparkSession, data_dir: str, *, top: int = 10, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return a deterministic profile preview for the first ``top`` customers by ID.

    Customers are selected before aggregation, so only their transactions are aggregated.
    """
    shop = Shop(spark, data_dir)
    sample_ids = top_n(shop.customers.select("customer_id"), top, "customer_id")
    sample_transactions = shop.transactions.join(
        F.broadcast(sample_ids), "customer_id", "left_semi"
    )
    return preview_profiles(
        profile.customer_profile(sample_ids, sample_transactions, as_of=as_of), top
    )


def preview_profiles(profiles: DataFrame, top: int = 10) -> DataFrame:
    """Return the main metrics for the first ``top`` customers by ID."""
    columns = [
        "customer_id",
        "total_transactions",
        "total_spent",
        "avg_transaction_value",
        "recency_days",
    ]
    return top_n(profiles.select(columns), top, "customer_id")


def customer_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's favourite category, most frequent payment method and distinct category count."""
    shop = Shop(spark, data_dir)
    return categories.customer_preferences(shop.customers, shop.transactions)


def executive_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize revenue, customers, activity, lifetime value and at-risk customers in one row."""
    shop = Shop(spark, data_dir)
    return summary.executive_summary(
        build_profile(shop, as_of), shop.transactions, policy
    )


def demographic_value_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a cube of customer counts, spend and churn risk by age band, gender, location and membership."""
    return value.demographic_value_cube(
        build_profile(Shop(spark, data_dir), as_of), policy
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration by customer spend percentile."""
    return value.revenue_concentration(build_profile(Shop(spark, data_dir)))


def revenue_bridge(
    spark: SparkSession, data_dir: str, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Break down year-over-year revenue change into acquisition, churn, reactivation, expansion and contraction."""
    return value.revenue_bridge(Shop(spark, data_dir).transactions, as_of=as_of)


def top_customers_by_category(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the ``top`` customers by spend in each product category."""
    shop = Shop(spark, data_dir)
    return value.top_customers_by_category(shop.customers, shop.transactions, top)
