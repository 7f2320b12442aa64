"""Buyer acquisition, retention and churn metrics."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.config import DEFAULT_POLICY, Policy
from patronage.functions.dates import month_label, month_number
from patronage.functions.scores import recency_days
from patronage.operators.churn import is_high_risk
from patronage.operators.profile import customer_profile, filter_by_date, purchase_days
from patronage.operators.sets import collect_value_sets
from patronage.operators.trends import fill_gaps


def monthly_buyer_flows(transactions: DataFrame) -> DataFrame:
    """Count each month's new, retained and reactivated buyers, and the previous month's buyers who lapsed."""
    purchases_df = transactions.withColumn("month", month_number("transaction_date"))
    buyer_months_df = collect_value_sets(
        purchases_df, ["customer_id"], "month", "months"
    ).select("months", F.posexplode_outer("months").alias("position", "month"))
    months_since_last = F.col("month") - F.get("months", F.col("position") - 1)
    flows_df = buyer_months_df.groupBy("month").agg(
        F.count("*").alias("buyers"),
        F.count_if(months_since_last.isNull()).alias("new_buyers"),
        F.count_if(months_since_last == 1).alias("retained_buyers"),
        F.count_if(months_since_last > 1).alias("reactivated_buyers"),
    )
    previous_month_buyers = F.lag("buyers", default=0).over(Window.orderBy("month"))
    return fill_gaps(flows_df, "month").select(
        month_label("month").alias("purchase_month"),
        "buyers",
        "new_buyers",
        "retained_buyers",
        "reactivated_buyers",
        (previous_month_buyers - F.col("retained_buyers")).alias("lapsed_buyers"),
    )


def purchase_intervals(transactions: DataFrame, *, as_of: date) -> DataFrame:
    """Summarize each repeat buyer's gaps between purchase days and flag whether the current gap is the longest."""
    gap_count = F.size("days") - 1
    gaps = F.zip_with(
        F.slice("days", 2, gap_count), F.slice("days", 1, gap_count), F.datediff
    )
    repeat_buyers_df = (
        purchase_days(filter_by_date(transactions, until=as_of))
        .filter(gap_count > 0)
        .withColumn("gaps", F.sort_array(gaps))
    )
    first_day = F.get("days", 0)
    last_day = F.get("days", gap_count)
    max_gap = F.array_max("gaps")
    middle_gap_sum = F.get("gaps", F.shiftright(gap_count - 1, 1)) + F.get(
        "gaps", F.shiftright(gap_count, 1)
    )
    recency = recency_days(last_day, as_of)
    return repeat_buyers_df.select(
        "customer_id",
        F.size("days").cast("bigint").alias("purchase_days"),
        F.datediff(F.get("days", 1), first_day).alias("first_gap_days"),
        max_gap.alias("max_gap_days"),
        (F.datediff(last_day, first_day) / gap_count).alias("avg_gap_days"),
        (middle_gap_sum / 2).alias("median_gap_days"),
        recency.alias("recency_days"),
        (recency > max_gap).alias("is_overdue"),
    )


def rolling_active_customers(
    customers: DataFrame,
    transactions: DataFrame,
    *,
    first_day: date,
    last_day: date,
    lookbacks: Sequence[int] = (30, 90),
) -> DataFrame:
    """Return daily counts of registered customers and of those who purchased within each lookback window.

    Each purchase starts an active interval that ends when the lookback expires or at the next purchase.
    A customer's intervals never overlap, so the exact distinct count is a running sum of +1 at each start
    and -1 at each end. This avoids exploding purchases into one row per day. ``active_pct`` uses the
    longest lookback.
    """
    active_cols = {days: f"active_{days}" for days in lookbacks}
    count_cols = ["registered_customers", *active_cols.values()]

    def build_delta(day: Column, deltas: dict[str, int]) -> Column:
        effective_date = F.greatest(day, F.col("registration_date"), F.lit(first_day))
        return F.struct(
            effective_date.alias("report_date"),
            *(F.lit(deltas.get(name, 0)).alias(name) for name in count_cols),
        )

    recent_df = filter_by_date(
        transactions, since=first_day - timedelta(max(lookbacks)), until=last_day
    )
    purchases_df = customers.join(purchase_days(recent_df), "customer_id").select(
        "registration_date", "days", F.posexplode("days").alias("position", "day")
    )
    next_purchase = F.get("days", F.col("position") + 1)
    start = build_delta(F.col("day"), dict.fromkeys(active_cols.values(), 1))
    ends = [
        build_delta(
            F.least(F.date_add("day", n + 1), next_purchase), {active_cols[n]: -1}
        )
        for n in active_cols
    ]

    activity_deltas_df = purchases_df.select(F.inline(F.array(start, *ends)))
    registration_deltas_df = customers.select(
        F.inline(
            F.array(
                build_delta(F.col("registration_date"), {"registered_customers": 1})
            )
        )
    )
    date_spine_df = customers.sparkSession.range(
        0, (last_day - first_day).days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("report_date"),
        *(F.lit(0).alias(name) for name in count_cols),
    )
    daily_deltas_df = (
        activity_deltas_df.unionByName(registration_deltas_df)
        .unionByName(date_spine_df)
        .filter(F.col("report_date") <= last_day)
        .groupBy("report_date")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    running_window = Window.orderBy("report_date")
    counts_df = daily_deltas_df.withColumns(
        {name: F.sum(name).over(running_window) for name in count_cols}
    )
    active_pct = F.try_divide(
        F.col(active_cols[max(lookbacks)]) * 100, "registered_customers"
    )
    return counts_df.withColumn("active_pct", active_pct)


def survival_curve(
    customers: DataFrame,
    transactions: DataFrame,
    *,
    as_of: date,
    by: str = "membership_level",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of buyer tenure in days, for each value of ``by``.

    Tenure runs from the first purchase to the last. High-risk buyers are treated as churned; the others
    may purchase again and are censored.
    """
    profile_df = customer_profile(
        customers, filter_by_date(transactions, until=as_of), as_of=as_of
    )
    tenure = F.datediff("last_purchase_date", "first_purchase_date").alias(
        "tenure_days"
    )
    has_churned = is_high_risk(policy)
    outcomes_df = (
        profile_df.filter(F.isnotnull("last_purchase_date"))
        .groupBy(by, tenure)
        .agg(
            F.count_if(has_churned).alias("churned"),
            F.count_if(~has_churned).alias("censored"),
        )
    )
    group_window = Window.partitionBy(by)
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(
        group_window.orderBy(F.desc("tenure_days"))
    )
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(
        group_window.orderBy("tenure_days")
    )
    return outcomes_df.select(
        by, "tenure_days", at_risk.alias("at_risk"), "churned", "censored"
    ).withColumn("survival", survival)
