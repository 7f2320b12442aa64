"""Revenue trends. All windows run over data pre-aggregated by day or by month and category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import HOLIDAY_MONTHS, month_label, month_number
from patronage.functions.money import from_cents, mean_of_cents, sum_cents
from patronage.operators.behavior import calendar_features
from patronage.operators.profile import filter_by_date


def fill_gaps(df: DataFrame, period_col: str) -> DataFrame:
    """Zero-fill missing periods in a time series with one row per day number or month number."""
    measure_cols = [name for name in df.columns if name != period_col]
    gap_end = F.coalesce(
        F.lead(period_col).over(Window.orderBy(period_col)) - 1, F.col(period_col)
    )
    exploded_df = df.withColumn("_last", gap_end).withColumn(
        "_step", F.explode(F.sequence(period_col, "_last"))
    )
    is_original = F.col("_step") == F.col(period_col)
    return exploded_df.select(
        F.col("_step").alias(period_col),
        *(
            F.when(is_original, F.col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )


def daily_revenue_trend(transactions: DataFrame) -> DataFrame:
    """Return daily transactions, buyers and revenue, with 7-day moving average and year-to-date revenue."""
    daily_totals_df = (
        filter_by_date(transactions)
        .groupBy(F.unix_date("transaction_date").alias("day"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_distinct("customer_id").alias("buyers"),
            sum_cents().alias("cents"),
        )
    )
    filled_df = fill_gaps(daily_totals_df, "day").withColumn(
        "report_date", F.date_from_unix_date("day")
    )
    rolling_7d_window = Window.orderBy("day").rowsBetween(-6, 0)
    ytd_window = Window.partitionBy(F.year("report_date")).orderBy("day")
    return filled_df.select(
        "report_date",
        "transaction_count",
        "buyers",
        from_cents("cents").alias("revenue"),
        mean_of_cents(F.sum("cents").over(rolling_7d_window), F.lit(7)).alias(
            "avg_revenue_7d"
        ),
        from_cents(F.sum("cents").over(ytd_window)).alias("revenue_ytd"),
    )


def category_monthly_growth(transactions: DataFrame) -> DataFrame:
    """Return each category's monthly revenue and rank, with month-over-month and year-over-year growth."""
    monthly_df = (
        filter_by_date(transactions)
        .filter(F.isnotnull("product_category"))
        .groupBy("product_category", month_number("transaction_date").alias("month"))
        .agg(sum_cents().alias("cents"))
    )

    def compute_growth(lag_months: int) -> Column:
        lag_window = (
            Window.partitionBy("product_category")
            .orderBy("month")
            .rangeBetween(-lag_months, -lag_months)
        )
        previous_cents = F.max("cents").over(lag_window)
        return F.when(previous_cents > 0, F.col("cents") / previous_cents - 1)

    return monthly_df.select(
        "product_category",
        month_label("month").alias("purchase_month"),
        from_cents("cents").alias("revenue"),
        F.rank()
        .over(Window.partitionBy("month").orderBy(F.desc("cents")))
        .alias("revenue_rank"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def holiday_season_lift(
    transactions: DataFrame, holiday_months: Sequence[int] = HOLIDAY_MONTHS
) -> DataFrame:
    """Compute the ratio of holiday-season to off-season revenue per calendar day, by year and category."""
    is_holiday_season = F.col("is_holiday_season") == 1
    yearly_df = (
        calendar_features(filter_by_date(transactions), holiday_months)
        .groupBy("year", "product_category")
        .agg(
            from_cents(sum_cents(F.when(is_holiday_season, F.col("amount")))).alias(
                "holiday_revenue"
            ),
            from_cents(sum_cents(F.when(~is_holiday_season, F.col("amount")))).alias(
                "other_revenue"
            ),
        )
    )

    def get_month_end(month: int) -> Column:
        return F.last_day(F.make_date("year", F.lit(month), F.lit(1)))

    season_days = sum(F.dayofmonth(get_month_end(month)) for month in holiday_months)
    off_season_days = F.dayofyear(get_month_end(12)) - season_days
    lift = (F.col("holiday_revenue") / season_days) / (
        F.col("other_revenue") / off_season_days
    )
    return yearly_df.withColumn("lift", F.when(F.col("other_revenue") > 0, lift))
