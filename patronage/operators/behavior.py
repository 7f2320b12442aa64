"""Purchase behaviour reports by time, product category and payment method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import HOLIDAY_MONTHS, is_holiday_season, is_weekend
from patronage.functions.money import from_cents, mean_of_cents
from patronage.operators.profile import combined_totals, filter_by_date, purchase_totals


def calendar_features(
    transactions: DataFrame, holiday_months: Sequence[int] = HOLIDAY_MONTHS
) -> DataFrame:
    """Add ``year``, ``month``, ``day_of_week`` (1 is Sunday), ``is_weekend`` and ``is_holiday_season``."""
    transaction_date = F.col("transaction_date")
    return transactions.withColumns(
        {
            "year": F.year(transaction_date),
            "month": F.month(transaction_date),
            "day_of_week": F.dayofweek(transaction_date),
            "is_weekend": is_weekend(transaction_date),
            "is_holiday_season": is_holiday_season(transaction_date, holiday_months),
        }
    )


def weekday_patterns(transactions: DataFrame) -> DataFrame:
    """Return purchase count and mean amount per day of week. Undated purchases form a null group, sorted first."""
    return weekday_report(
        purchase_totals(calendar_features(transactions), "day_of_week")
    )


def weekday_report(totals: DataFrame) -> DataFrame:
    """Build the ``weekday_patterns`` report from totals aggregated by day of week."""
    return _build_report(
        totals, ["day_of_week"], count="transaction_count", mean="avg_amount"
    ).sort("day_of_week")


def category_revenue(transactions: DataFrame) -> DataFrame:
    """Return purchase count, revenue and mean amount per category, highest revenue first."""
    return category_report(purchase_totals(transactions, "product_category"))


def category_report(totals: DataFrame) -> DataFrame:
    """Build the ``category_revenue`` report from totals aggregated by category."""
    report = _build_report(
        totals,
        ["product_category"],
        count="purchase_count",
        total="total_revenue",
        mean="avg_price",
    )
    return report.sort(
        F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_category")
    )


def payment_usage(transactions: DataFrame) -> DataFrame:
    """Return purchase count and mean amount per payment method, most used first."""
    return payment_report(purchase_totals(transactions, "payment_method"))


def payment_report(totals: DataFrame) -> DataFrame:
    """Build the ``payment_usage`` report from totals aggregated by payment method."""
    report = _build_report(
        totals, ["payment_method"], count="usage_count", mean="avg_transaction"
    )
    return report.sort(F.desc("usage_count"), F.asc_nulls_last("payment_method"))


def weekend_comparison(transactions: DataFrame) -> DataFrame:
    """Compare weekend and weekday purchases, including a rate per trading day since weekends have fewer days."""
    totals = (
        purchase_totals(filter_by_date(transactions), "transaction_date")
        .groupBy(is_weekend("transaction_date").alias("is_weekend"))
        .agg(*combined_totals(), F.count("*").alias("trading_days"))
    )
    return totals.select(
        "is_weekend",
        F.col("total_transactions").alias("transaction_count"),
        from_cents("spent_cents").alias("total_revenue"),
        mean_of_cents("spent_cents", "priced_transactions").alias("avg_amount"),
        "trading_days",
        (F.col("total_transactions") / F.col("trading_days")).alias(
            "transactions_per_day"
        ),
    )


def hourly_patterns(transactions: DataFrame) -> DataFrame:
    """Return purchase count and share of the daily total for all 168 hours of the week, including empty ones."""
    keys = ["day_of_week", "hour_of_day"]
    valid_df = calendar_features(filter_by_date(transactions)).filter(
        F.col("hour_of_day").between(0, 23)
    )
    hour_spine = transactions.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        F.expr("int(id div 24 + 1)").alias("day_of_week"),
        F.expr("int(id % 24)").alias("hour_of_day"),
        F.lit(0).alias("total_transactions"),
    )
    totals = purchase_totals(valid_df, *keys).unionByName(
        hour_spine, allowMissingColumns=True
    )
    report = _build_report(
        totals.groupBy(keys).agg(*combined_totals()),
        keys,
        count="transaction_count",
        mean="avg_amount",
    )
    daily_total = F.sum("transaction_count").over(Window.partitionBy("day_of_week"))
    return report.withColumn(
        "share_of_day", F.try_divide("transaction_count", daily_total)
    )


def _build_report(
    totals: DataFrame,
    keys: Sequence[str],
    *,
    count: str,
    mean: str,
    total: str | None = None
) -> DataFrame:
    """Select the count, optional total and mean amount from ``purchase_totals`` output, using the given aliases."""
    return totals.select(
        *keys,
        F.col("total_transactions").alias(count),
        *([from_cents("spent_cents").alias(total)] if total else []),
        mean_of_cents("spent_cents", "priced_transactions").alias(mean),
    )
