"""Recency, frequency and monetary (RFM) scoring and customer segmentation."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.config import DEFAULT_POLICY, Policy
from patronage.functions import scores
from patronage.functions.money import exact_mean, from_cents, to_cents
from patronage.operators.profile import (
    TOTAL_COMBINERS,
    customer_profile,
    fill_inactive,
    purchase_totals,
    with_spend_and_recency,
)
from patronage.operators.ranking import value_ranks
from patronage.sources.storage import materialize

SCORES = ("recency_score", "frequency_score", "monetary_score")


def rfm_scores(profile: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the three RFM scores and ``rfm_score``, their concatenation as a string."""
    scored_df = profile.withColumns(
        {
            "recency_score": scores.recency_score("recency_days", policy.recency_cuts),
            "frequency_score": scores.frequency_score(
                "total_transactions", policy.frequency_cuts
            ),
            "monetary_score": scores.monetary_score(
                "total_spent", policy.monetary_cuts
            ),
        }
    )
    return scored_df.withColumn("rfm_score", F.concat_ws("", *SCORES))


def rfm_segments(profile: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the RFM scores and ``customer_segment``."""
    segment = scores.segment(*SCORES, policy.segment_rules)
    return rfm_scores(profile, policy).withColumn("customer_segment", segment)


def segment_customers(
    customers: DataFrame,
    transactions: DataFrame,
    *,
    as_of: date,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each customer's profile, RFM scores and segment from the two base tables."""
    return rfm_segments(customer_profile(customers, transactions, as_of=as_of), policy)


def segment_totals(
    totals: DataFrame, as_of: date | Column, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign segments to rows with ``total_transactions``, ``spent_cents`` and ``last_purchase_date``."""
    return rfm_segments(fill_inactive(with_spend_and_recency(totals, as_of)), policy)


def customer_value_by(profile: DataFrame, label_col: str) -> DataFrame:
    """Return the customer count, mean lifetime spend and mean transaction count for each label."""
    return profile.groupBy(label_col).agg(
        F.count("*").alias("customer_count"),
        exact_mean("total_spent").alias("avg_lifetime_value"),
        F.avg("total_transactions").alias("avg_transactions"),
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Return each segment's size and average customer value, largest segment first."""
    return customer_value_by(segments, "customer_segment").orderBy(
        F.desc("customer_count"), "customer_segment"
    )


def quintile_policy(buyers: DataFrame, base_policy: Policy = DEFAULT_POLICY) -> Policy:
    """Return a policy whose thresholds split ``buyers`` into exact quintiles on each RFM measure.

    A buyer's score is 1 plus the number of full quintiles ranked strictly below them, so ties get the same
    score. Only the twelve thresholds are collected to the driver, and scoring then needs no sort or join.
    """
    measures_df = buyers.select(
        (-F.col("recency_days")).cast("bigint").alias("recency"),
        F.col("total_transactions").alias("frequency"),
        to_cents("total_spent").alias("monetary"),
    ).unpivot([], None, "measure", "merit")
    quintile_index = F.expr("5 * rows_before div rows_total")
    lower_bounds = F.array(
        *(
            F.min(F.when(quintile_index >= index, F.col("merit")))
            for index in (4, 3, 2, 1)
        )
    )
    measure_bounds = dict(
        value_ranks(measures_df, "merit", ["measure"])
        .groupBy("measure")
        .agg(lower_bounds)
        .collect()
    )

    def get_thresholds(measure: str, scale: int) -> tuple[float, ...]:
        unreachable_bound = float("inf")
        bounds = measure_bounds.get(measure, [None] * 4)
        return tuple(
            (unreachable_bound if bound is None else bound) / scale for bound in bounds
        )

    return replace(
        base_policy,
        recency_cuts=get_thresholds("recency", -1),
        frequency_cuts=get_thresholds("frequency", 1),
        monetary_cuts=get_thresholds("monetary", 100),
    )


def payment_by_segment(
    customers: DataFrame,
    transactions: DataFrame,
    *,
    as_of: date,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each payment method's transaction count and share of transactions within each segment."""
    counts_df = (
        _label_totals_with_segment(
            customers, transactions, "payment_method", as_of, policy
        )
        .groupBy("customer_segment", "payment_method")
        .agg(F.sum("label_purchases").alias("transaction_count"))
    )
    segment_transaction_count = F.sum("transaction_count").over(
        Window.partitionBy("customer_segment")
    )
    return counts_df.withColumn(
        "share", F.col("transaction_count") / segment_transaction_count
    )


def category_by_segment(
    customers: DataFrame,
    transactions: DataFrame,
    *,
    as_of: date,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return purchases, buyers, revenue and lift by segment and category.

    ``lift`` is above 1 when a category's share of a segment's purchases exceeds its overall share.
    """
    totals_df = (
        _label_totals_with_segment(
            customers, transactions, "product_category", as_of, policy
        )
        .filter(F.isnotnull("product_category"))
        .groupBy("customer_segment", "product_category")
        .agg(
            F.sum("label_purchases").alias("purchase_count"),
            F.count("*").alias("buyers"),
            from_cents(F.zeroifnull(F.sum("label_cents"))).alias("revenue"),
        )
    )
    totals_df = materialize(totals_df, "segment-categories")
    # One row per segment.
    segments_df = totals_df.groupBy("customer_segment").agg(
        F.sum("purchase_count").alias("in_segment")
    )
    segments_df = segments_df.withColumn(
        "in_all", F.sum("in_segment").over(Window.partitionBy())
    )
    overall_share = F.sum("purchase_count").over(
        Window.partitionBy("product_category")
    ) / F.col("in_all")
    lift = F.col("purchase_count") / F.col("in_segment") / overall_share
    return totals_df.join(F.broadcast(segments_df), "customer_segment").select(
        *totals_df.columns, lift.alias("lift")
    )


def _label_totals_with_segment(
    customers: DataFrame,
    transactions: DataFrame,
    label_col: str,
    as_of: date,
    policy: Policy,
) -> DataFrame:
    """Return the purchase count and spend in cents per known customer and label, with the customer's segment.

    The segment is derived by rolling up the same totals per customer, so the transactions are scanned
    once and aggregated before the join.
    """
    customer_window = Window.partitionBy("customer_id")
    totals_df = purchase_totals(transactions, "customer_id", label_col).select(
        "customer_id",
        label_col,
        F.col("total_transactions").alias("label_purchases"),
        F.col("spent_cents").alias("label_cents"),
        *(
            combine(name).over(customer_window).alias(name)
            for name, combine in TOTAL_COMBINERS.items()
        ),
    )
    return segment_totals(
        totals_df.join(customers.select("customer_id"), "customer_id"), as_of, policy
    )
