"""Point-in-time segment snapshots and customer migration between segments."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.config import DEFAULT_POLICY, Policy
from patronage.functions.money import exact_sum, from_cents, sum_cents
from patronage.functions.scores import case_when
from patronage.operators.churn import churn_risk, is_high_risk
from patronage.operators.profile import TOTAL_COMBINERS, filter_by_date, purchase_totals
from patronage.operators.rfm import segment_customers, segment_totals
from patronage.sources.storage import create_small_df

NEW_CUSTOMER = "New"


def segment_snapshots(
    customers: DataFrame,
    transactions: DataFrame,
    dates: Sequence[date],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Segment the customers registered by each ``snapshot_date``, using transactions on or before that date.

    All dates are computed in one pass: transactions are aggregated into the first snapshot that includes
    them, and each customer's running totals are forward-filled until they next change.
    """
    dates = sorted(set(dates))

    def get_first_snapshot_index(date_col: str) -> Column:
        return case_when(
            (F.col(date_col) <= snapshot, index) for index, snapshot in enumerate(dates)
        ).alias("slot")

    purchases_df = purchase_totals(
        filter_by_date(transactions, until=dates[-1]),
        "customer_id",
        get_first_snapshot_index("transaction_date"),
    )
    registrations_df = customers.filter(F.col("registration_date") <= dates[-1]).select(
        "customer_id",
        get_first_snapshot_index("registration_date"),
        F.lit(True).alias("is_registered"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot", "is_registered")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals_df = purchases_df.unionByName(
        registrations_df, allowMissingColumns=True
    ).select(
        "customer_id",
        "slot",
        (
            F.lead("slot", default=len(dates)).over(customer_window) - F.col("slot")
        ).alias("slots_held"),
        F.max("is_registered").over(running_window).alias("is_registered"),
        *(
            combine(name).over(running_window).alias(name)
            for name, combine in TOTAL_COMBINERS.items()
        ),
    )
    effective_dates = F.slice(F.lit(dates), F.col("slot") + 1, F.col("slots_held"))
    snapshots_df = running_totals_df.filter("is_registered").withColumn(
        "snapshot_date", F.explode(effective_dates)
    )
    return segment_totals(snapshots_df, F.col("snapshot_date"), policy).select(
        "customer_id",
        "recency_days",
        "total_transactions",
        "total_spent",
        "customer_segment",
        "snapshot_date",
    )


def summarize_snapshots(
    snapshots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the customer count, total spend and high-risk customer count per snapshot and segment."""
    return snapshots.groupBy("snapshot_date", "customer_segment").agg(
        F.count("*").alias("customer_count"),
        exact_sum("total_spent").alias("total_spent"),
        F.count_if(is_high_risk(policy)).alias("high_risk_count"),
    )


def segment_migration(
    customers: DataFrame,
    transactions: DataFrame,
    *,
    start: date,
    end: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count customers by their segments on ``start`` and ``end``, and sum their spend between those dates."""

    def aggregate_as_of(as_of: date) -> Column:
        is_in_range = F.col("transaction_date") <= as_of
        return F.struct(
            F.count_if(is_in_range).alias("total_transactions"),
            sum_cents(F.when(is_in_range, F.col("amount"))).alias("spent_cents"),
            F.max(F.when(is_in_range, F.col("transaction_date"))).alias(
                "last_purchase_date"
            ),
        )

    def with_segment(
        df: DataFrame, totals_col: str, as_of: date, output_col: str
    ) -> DataFrame:
        segments_df = segment_totals(df.select("*", f"{totals_col}.*"), as_of, policy)
        return segments_df.select(
            *df.columns, F.col("customer_segment").alias(output_col)
        )

    totals_df = (
        filter_by_date(transactions, until=end)
        .groupBy("customer_id")
        .agg(
            aggregate_as_of(start).alias("before"), aggregate_as_of(end).alias("after")
        )
    )
    from_segment = F.when(F.col("registration_date") > start, NEW_CUSTOMER).otherwise(
        F.col("earlier_segment")
    )
    revenue_cents = F.zeroifnull(
        F.sum(F.col("after.spent_cents") - F.col("before.spent_cents"))
    )
    transitions_df = (
        customers.filter(F.col("registration_date") <= end)
        .join(totals_df, "customer_id", "left")
        .transform(with_segment, "before", start, "earlier_segment")
        .transform(with_segment, "after", end, "to_segment")
        .groupBy(from_segment.alias("from_segment"), "to_segment")
        .agg(
            F.count("*").alias("customer_count"),
            from_cents(revenue_cents).alias("revenue"),
        )
    )
    share = F.col("customer_count") / F.sum("customer_count").over(
        Window.partitionBy("from_segment")
    )
    return transitions_df.select(
        "from_segment", "to_segment", "customer_count", share.alias("share"), "revenue"
    )


def segment_forecast(
    snapshots: DataFrame, horizon_months: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast segment sizes from the latest monthly snapshot using a Markov chain of observed transitions.

    Spark counts the transitions; the chain runs on the driver with one state per segment. A segment with no
    observed outgoing transitions is an absorbing state, and no new customers are added.
    """
    next_segment = F.lead("customer_segment").over(
        Window.partitionBy("customer_id").orderBy("snapshot_date")
    )
    counts_df = (
        snapshots.withColumn("following", next_segment)
        .groupBy("customer_segment", "following")
        .count()
    )

    segments = policy.segments
    sizes, transition_counts = np.zeros(len(segments)), np.zeros(
        (len(segments), len(segments))
    )
    for from_segment, to_segment, count in counts_df.collect():
        if to_segment is None:
            sizes[segments.index(from_segment)] = count
        else:
            transition_counts[
                segments.index(from_segment), segments.index(to_segment)
            ] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for months_ahead in range(horizon_months + 1):
        rows += [
            (months_ahead, segment, float(size))
            for segment, size in zip(segments, sizes, strict=True)
        ]
        sizes = sizes @ transition_matrix
    schema = "months_ahead int, customer_segment string, expected_customers double"
    return create_small_df(snapshots.sparkSession, rows, schema)


def compute_labels_as_of(
    customers: DataFrame,
    transactions: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Reproduce the segments and churn tiers of a run on ``as_of``, using only rows received by that date."""
    registered_df = customers.filter(F.col("registration_date") <= as_of)
    received_df = transactions.filter(
        F.col("received_at") < F.lit(as_of + timedelta(1)).cast("timestamp_ntz")
    )
    labelled_df = churn_risk(
        segment_customers(registered_df, received_df, as_of=as_of, policy=policy),
        policy,
    )
    return labelled_df.select("customer_id", "customer_segment", "churn_risk")


def detect_label_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add each customer's previous labels and a ``change_type`` of ``insert``, ``update`` or ``same``."""
    previous_labels_df = previous.select(
        "customer_id",
        F.col("customer_segment").alias("previous_segment"),
        F.col("churn_risk").alias("previous_risk"),
    )
    change_type = (
        F.when(F.isnull("previous_segment"), "insert")
        .when(
            F.expr(
                "customer_segment = previous_segment AND churn_risk = previous_risk"
            ),
            "same",
        )
        .otherwise("update")
    )
    return current.join(previous_labels_df, "customer_id", "left").withColumn(
        "change_type", change_type
    )
