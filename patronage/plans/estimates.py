"""Approximate aggregation jobs that use fixed-size sketches with small, known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import sketches
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput, materialize


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of transaction amounts per category."""
    return sketches.estimate_amount_quantiles(Shop(spark, data_dir).transactions)


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyer counts per category.

    One sketch per category and month is saved as ``buyer_sketches``. These are merged for longer periods
    to avoid rescanning the transactions.
    """
    monthly_sketches = sketches.buyer_sketches(Shop(spark, data_dir).transactions)
    output = JobOutput(spark, "approx_distinct_buyers", output_dir)
    return sketches.estimate_distinct_buyers(
        output.save("buyer_sketches", monthly_sketches)
    )


def approx_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the buyer overlap between each pair of months as a quick measure of retention."""
    monthly_sketches = sketches.build_monthly_theta_sketches(
        Shop(spark, data_dir).transactions
    )
    return sketches.estimate_buyer_overlap(materialize(monthly_sketches, "buyer-sets"))


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 0.1% of all transactions, which skew means and clusters."""
    return sketches.find_heavy_buyers(Shop(spark, data_dir).transactions)
