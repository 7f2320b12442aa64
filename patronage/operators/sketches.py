"""Approximate metrics from fixed-size sketches, where exact results would require shuffling every buyer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import all_not_null
from patronage.functions.dates import month_label, month_number

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# HyperLogLog with 2^14 registers: at most 16 KB, standard error 0.8%.
HLL_LOG_REGISTERS = 14
# Theta sketches of 2^15 hashes: 256 KB, standard error 0.6%. Unlike HyperLogLog they can be intersected.
THETA_LOG_ENTRIES = 15

# A group's partial sketches are merged in one task, so their number must not grow with the data.
MAX_PARTIAL_SUMMARIES = 10_000

ALL_TIME = "all"


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles per category. Every estimate is an amount present in the data."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        _prepare_sketch_input(transactions, "amount")
        .groupBy("product_category")
        .agg(
            F.count("*").alias("amount_count"),
            F.percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return quantiles_df.select("*", estimates.alias("pct", "amount_estimate")).select(
        "product_category", "pct", "amount_count", "amount_estimate"
    )


def buyer_sketches(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and a mergeable HyperLogLog sketch of buyers per category and month."""
    monthly_df = (
        _prepare_sketch_input(
            transactions, "customer_id", "transaction_date", "product_category"
        )
        .groupBy(
            "product_category", month_number("transaction_date").alias("purchase_month")
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_LOG_REGISTERS).alias(
                "buyers"
            ),
        )
    )
    return monthly_df.withColumn("purchase_month", month_label("purchase_month"))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyers per category from ``buyer_sketches`` alone."""
    periods = F.array(
        "purchase_month", F.substring("purchase_month", 1, 4), F.lit(ALL_TIME)
    )
    return (
        sketches.withColumn("period_label", F.explode(periods))
        .groupBy("product_category", "period_label")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_estimate"),
        )
    )


def build_monthly_theta_sketches(transactions: DataFrame) -> DataFrame:
    """Build a Theta sketch of buyers per ``month`` number, for use in set intersections."""
    return (
        _prepare_sketch_input(transactions, "customer_id", "transaction_date")
        .groupBy(month_number("transaction_date").alias("month"))
        .agg(
            F.theta_sketch_agg(F.xxhash64("customer_id"), THETA_LOG_ENTRIES).alias(
                "buyers"
            )
        )
    )


def estimate_buyer_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the buyer overlap for each pair of months from ``build_monthly_theta_sketches``."""
    following_window = Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    month_pairs_df = sketches.withColumn(
        "later_months", F.collect_list("month").over(following_window)
    ).select(
        F.col("month").alias("earlier"),
        F.col("buyers").alias("earlier_set"),
        F.explode("later_months").alias("month"),
    )
    earlier_buyers = F.theta_sketch_estimate("earlier_set")
    later_buyers = F.theta_sketch_estimate("buyers")
    shared_buyers = F.theta_sketch_estimate(
        F.theta_intersection("earlier_set", "buyers")
    )
    return month_pairs_df.join(sketches, "month").select(
        month_label("earlier").alias("earlier_month"),
        month_label("month").alias("later_month"),
        earlier_buyers.alias("earlier_buyers"),
        later_buyers.alias("later_buyers"),
        F.least(shared_buyers, earlier_buyers, later_buyers).alias("shared_buyers"),
    )


def find_heavy_buyers(
    transactions: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Find customer IDs that account for at least ``1 / inverse_support`` of transactions with a non-null ID.

    A frequent-items sketch yields a bounded candidate set with no shuffle and no false negatives. A second
    pass counts each candidate exactly, treating all other IDs as one group, to remove false positives.
    """
    valid_df = _prepare_sketch_input(transactions, "customer_id")
    candidates_df = valid_df.freqItems(
        ["customer_id"], support=0.5 / inverse_support
    ).select(F.explode("customer_id_freqItems").alias("suspect"))
    # There are at most `2 * inverse_support` candidates, which bounds both the broadcast and the window.
    return (
        valid_df.join(
            F.broadcast(candidates_df), F.col("customer_id") == F.col("suspect"), "left"
        )
        .groupBy("suspect")
        .count()
        .select(
            F.col("suspect").alias("customer_id"),
            F.col("count").alias("row_estimate"),
            F.sum("count").over(Window.partitionBy()).alias("total_rows"),
        )
        .filter(
            F.isnotnull("customer_id")
            & (F.col("row_estimate") * inverse_support >= F.col("total_rows"))
        )
    )


def _prepare_sketch_input(transactions: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any required column and coalesce to cap the number of partial sketches."""
    return transactions.filter(all_not_null(*required_cols)).coalesce(
        MAX_PARTIAL_SUMMARIES
    )
