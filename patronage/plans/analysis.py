"""End-to-end customer analysis pipeline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.concurrency import run_concurrently
from patronage.config import ANALYSIS_DATE, DEFAULT_POLICY, SEED, Policy
from patronage.models import geometry, personas
from patronage.operators import behavior, churn, cohorts, rfm, summary
from patronage.plans.customers import preview_profiles
from patronage.plans.personas import save_assignments
from patronage.plans.profiles import materialize_profile
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
    k: int = personas.CLUSTERS,
    seed: int = SEED,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build segments, personas, churn tiers and all standard reports from customers and transactions.

    Saves and returns ``customer_segments``, one row per customer. ``persona_model``, ``cluster_analysis`` and
    the ``silhouette`` report come from the same fit. Every output is fully overwritten, so a rerun leaves
    one complete copy of each, even after an interrupted run.

    Transactions are scanned twice: once for the materialized profile shared by the customer reports, and
    once for the aggregates shared by the sales reports.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "full_analysis_run", output_dir)
    customers = shop.customers
    transactions = shop.transactions
    profile = materialize_profile(shop, as_of, policy)

    def cluster_and_export() -> DataFrame:
        assignments = save_assignments(output, profile, k, seed)
        output.report("silhouette", geometry.mean_silhouette(assignments))
        output.save("cluster_analysis", personas.cluster_profile(assignments))
        return output.save(
            "customer_segments", personas.customer_segments(assignments, policy)
        )

    def write_sales_reports() -> None:
        overall, weekdays, categories, payments = summary.sales_totals(
            behavior.calendar_features(transactions),
            "day_of_week",
            "product_category",
            "payment_method",
        )
        output.report(
            "data_exploration",
            summary.with_customer_count(overall.drop("total_revenue"), customers),
        )
        output.report("weekday_patterns", behavior.weekday_report(weekdays))
        output.report("category_revenue", behavior.category_report(categories))
        output.report("payment_usage", behavior.payment_report(payments))
        output.report(
            "executive_summary",
            summary.build_executive_summary(profile, overall, policy),
        )

    def write_customer_reports() -> None:
        output.report(
            "schemas",
            summary.describe_schemas(
                shop_customers=customers, shop_transactions=transactions
            ),
        )
        output.report("customer_sample", preview_profiles(profile))
        output.report("segment_distribution", rfm.segment_distribution(profile))
        output.report("cohort_metrics", cohorts.cohort_metrics(profile))
        output.report("churn_distribution", churn.churn_distribution(profile, policy))
        output.report("high_value_at_risk", churn.high_value_at_risk(profile, policy))

    segments, *_ = run_concurrently(
        spark, [cluster_and_export, write_sales_reports, write_customer_reports]
    )
    return segments
