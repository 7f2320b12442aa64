"""Jobs that analyze sales by time, category and payment method. They read only the transactions table."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import behavior, categories, trends
from patronage.sources.shop import Shop


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month, day of week, and weekend and holiday-season flags for each transaction."""
    dates_df = Shop(spark, data_dir).transactions.select(
        "transaction_id", "transaction_date"
    )
    return behavior.calendar_features(dates_df)


def weekday_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and average amount per day of week (Sunday = 1)."""
    return behavior.weekday_patterns(Shop(spark, data_dir).transactions)


def weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday sales, in total and per trading day."""
    return behavior.weekend_comparison(Shop(spark, data_dir).transactions)


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions for each hour of the week, for shift planning and message scheduling."""
    return behavior.hourly_patterns(Shop(spark, data_dir).transactions)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all product categories by revenue, with transaction count and average amount."""
    return behavior.category_revenue(Shop(spark, data_dir).transactions)


def payment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payment methods by usage, with average transaction amount."""
    return behavior.payment_usage(Shop(spark, data_dir).transactions)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily transactions, buyers and revenue, with a 7-day moving average and year-to-date total."""
    return trends.daily_revenue_trend(Shop(spark, data_dir).transactions)


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories within each month and compute month-over-month and year-over-year growth."""
    return trends.category_monthly_growth(Shop(spark, data_dir).transactions)


def holiday_season_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's revenue per day in November and December with the rest of the year."""
    return trends.holiday_season_lift(Shop(spark, data_dir).transactions)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often category pairs co-occur in a basket (same customer and day), for cross-selling."""
    return categories.category_affinity(Shop(spark, data_dir).transactions)


def frequent_category_sets(
    spark: SparkSession, data_dir: str, *, min_support: float = 0.02
) -> DataFrame:
    """Find frequent category itemsets across buyers as candidates for product bundles."""
    return categories.frequent_category_sets(
        Shop(spark, data_dir).transactions, min_support
    )
