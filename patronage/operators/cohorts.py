"""Cohort analysis by customer registration month."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.config import HORIZON_DAYS
from patronage.functions.dates import (
    month_end,
    month_label,
    month_number,
    month_number_from_date,
)
from patronage.functions.money import from_cents, mean_of_cents, sum_cents
from patronage.operators.profile import filter_by_date, purchase_days
from patronage.operators.skew import salted_join


def registration_cohort(customers: DataFrame) -> DataFrame:
    """Add ``cohort_month``, the registration month as ``yyyy-MM``."""
    return customers.withColumn(
        "cohort_month", month_label(month_number("registration_date"))
    )


def cohort_transactions(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join each transaction to its customer's cohort, dropping transactions of unknown customers."""
    cohorts = registration_cohort(customers).select("customer_id", "cohort_month")
    return salted_join(transactions, cohorts, ["customer_id"])


def cohort_metrics(profile: DataFrame) -> DataFrame:
    """Aggregate buyers, revenue and purchases per cohort, oldest first. ``cohort_size`` counts buyers only.

    The profile has one row per customer, so counting buyers needs no distinct aggregation.
    """
    buyer_count = F.count("*")
    total_cents = F.sum("spent_cents")
    purchase_count = F.sum("total_transactions")
    return (
        registration_cohort(profile.filter(F.col("total_transactions") > 0))
        .groupBy("cohort_month")
        .agg(
            buyer_count.alias("cohort_size"),
            from_cents(total_cents).alias("total_revenue"),
            purchase_count.alias("total_transactions"),
            mean_of_cents(total_cents, buyer_count).alias("revenue_per_customer"),
            (purchase_count / buyer_count).alias("transactions_per_customer"),
        )
        .sort("cohort_month")
    )


def cohort_retention(
    customers: DataFrame, transactions: DataFrame, *, as_of: date
) -> DataFrame:
    """Build the retention matrix and lifetime value curve per cohort and month, through the ``as_of`` month.

    Here ``cohort_size`` counts all registered customers. Purchases before the registration month are excluded.
    """
    last_month = month_number_from_date(as_of)
    members = customers.filter(F.col("registration_date") <= month_end(as_of)).select(
        "customer_id", month_number("registration_date").alias("cohort")
    )
    activity = (
        filter_by_date(transactions, until=month_end(as_of))
        .groupBy("customer_id", month_number("transaction_date").alias("month"))
        .agg(sum_cents().alias("cents"))
        .join(members, "customer_id")
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_buyers"), F.sum("cents").alias("cents"))
    )
    cohort_matrix = (
        members.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("month", F.explode(F.sequence("cohort", F.lit(last_month))))
        .join(activity, ["cohort", "month"], "left")
        .fillna(0, ["active_buyers", "cents"])
    )
    cumulative_cents = F.sum("cents").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return cohort_matrix.select(
        month_label("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("month_offset"),
        "cohort_size",
        "active_buyers",
        (F.col("active_buyers") / F.col("cohort_size")).alias("retention_rate"),
        from_cents("cents").alias("revenue"),
        mean_of_cents(cumulative_cents, "cohort_size").alias("cumulative_value"),
    )


def repeat_purchase_funnel(
    customers: DataFrame,
    transactions: DataFrame,
    *,
    as_of: date,
    days: int = HORIZON_DAYS
) -> DataFrame:
    """Count customers per cohort who purchased within ``days`` of registering, and again within ``days`` of that.

    Fixed-length windows make cohorts of different ages comparable once both windows have elapsed for every
    member, as indicated by ``is_complete``. Purchases dated before registration are excluded.
    """
    members = registration_cohort(customers.filter(F.col("registration_date") <= as_of))
    history = members.join(
        purchase_days(filter_by_date(transactions, until=as_of)), "customer_id", "left"
    ).withColumn(
        "days", F.filter("days", lambda day: day >= F.col("registration_date"))
    )
    days_to_first = F.datediff(F.get("days", 0), "registration_date")
    days_to_repeat = F.datediff(F.get("days", 1), F.get("days", 0))
    has_first_purchase = days_to_first <= days
    has_repeat_purchase = has_first_purchase & (days_to_repeat <= days)
    return history.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size"),
        F.count_if(has_first_purchase).alias("first_buyers"),
        F.count_if(has_repeat_purchase).alias("repeat_buyers"),
        F.avg(F.when(has_first_purchase, days_to_first)).alias("avg_days_to_first"),
        F.avg(F.when(has_repeat_purchase, days_to_repeat)).alias("avg_days_to_repeat"),
        (F.date_add(F.max("registration_date"), 2 * days) <= as_of).alias(
            "is_complete"
        ),
    )
