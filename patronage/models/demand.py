"""Forecast daily demand per category a few weeks ahead.

A forecast is the product of the category's recent level, a day-of-week factor and a yearly seasonal factor
(the ratio of the same weeks last year to the weeks preceding them). Both factors are pooled across
categories, since most have too little data to estimate their own seasonality.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import constant
from patronage.models.history import YEAR_DAYS
from patronage.operators.profile import filter_by_date

FORECAST_WEEKS = 4
# Lookback window for the recent level and the baseline's same-weekday mean.
LEVEL_WEEKS = 4

_LEVEL_DAYS = 7 * LEVEL_WEEKS
_HISTORY_DAYS = YEAR_DAYS + _LEVEL_DAYS
# Additive smoothing for both terms of the seasonal ratio, so sparse or missing history gives a factor near 1.
_PRIOR_WEEKLY_UNITS = 100


def daily_units(
    transactions: DataFrame, cutoff: date, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Aggregate distinct ``purchases`` and their ``units`` by category and ``day``, where day 0 is the cutoff.

    Days before the model's history window only establish that a category exists, so they are collapsed into
    a single zero-unit day before deduplication.
    """
    day = F.datediff("transaction_date", F.lit(cutoff))
    is_counted = (day > -_HISTORY_DAYS) & (F.col("quantity") > 0)
    return (
        filter_by_date(transactions, until=cutoff + timedelta(weeks=weeks))
        .filter(F.isnotnull("product_category"))
        .select(
            "product_category",
            F.greatest(day, F.lit(-_HISTORY_DAYS)).alias("day"),
            *(
                F.when(is_counted, F.col(name)).alias(name)
                for name in ("transaction_id", "quantity")
            ),
        )
        .distinct()
        .groupBy("product_category", "day")
        .agg(
            F.count("quantity").alias("purchases"),
            F.zeroifnull(F.sum("quantity")).alias("units"),
        )
    )


def forecast_demand(
    daily: DataFrame, cutoff: date, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Return ``predicted_units`` per category and day after the cutoff, with the baseline and actual units.

    ``daily`` comes from ``daily_units`` and is read three times. The forecast targets the median, which
    minimizes absolute error. For count data, the median is about a third of a purchase below the mean.
    """
    history = daily.filter(F.col("day") <= 0)
    is_recent = F.col("day") > -_LEVEL_DAYS

    def sum_recent(column: str, weekday: int | None = None):
        condition = (
            is_recent
            if weekday is None
            else is_recent & (F.pmod("day", F.lit(7)) == weekday)
        )
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    levels = history.groupBy("product_category").agg(
        (sum_recent("units") / _LEVEL_DAYS).alias("level"),
        F.zeroifnull(F.try_divide(sum_recent("units"), sum_recent("purchases"))).alias(
            "purchase_size"
        ),
        F.array(
            *(sum_recent("units", weekday) / LEVEL_WEEKS for weekday in range(7))
        ).alias("weekday_means"),
    )
    factors = constant(_seasonal_factors(history, weeks).tolist(), "array<double>")
    forecast_days = levels.select(
        "*", F.posexplode(factors).alias("position", "factor")
    )
    median = F.col("level") * F.col("factor") - F.col("purchase_size") / 3
    return (
        forecast_days.withColumn("day", F.col("position") + 1)
        .join(daily, ["product_category", "day"], "left")
        .select(
            "product_category",
            F.date_add(F.lit(cutoff), "day").alias("forecast_date"),
            F.zeroifnull("units").alias("actual_units"),
            F.get("weekday_means", F.col("day") % 7).alias("baseline_units"),
            F.greatest(median, F.lit(0.0)).alias("predicted_units"),
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return the total absolute error in units for each ``method``."""
    errors = (
        F.sum(F.abs(F.col(units_col) - F.col("actual_units"))).alias(method)
        for method, units_col in (
            ("model", "predicted_units"),
            ("baseline", "baseline_units"),
        )
    )
    return forecast.agg(*errors).unpivot([], None, "method", "absolute_error")


def _seasonal_factors(history: DataFrame, weeks: int) -> np.ndarray:
    """Estimate the level multiplier for each forecast day from 392 daily totals across all categories."""
    daily_totals = np.zeros(_HISTORY_DAYS)
    for day, units in (
        history.filter(F.col("day") > -_HISTORY_DAYS)
        .groupBy("day")
        .sum("units")
        .collect()
    ):
        daily_totals[day + _HISTORY_DAYS - 1] = units
    by_week = daily_totals.reshape(-1, 7)
    weekly_totals = by_week.sum(axis=1)

    # The median across weeks is robust to spikes on promotion days.
    active = by_week[weekly_totals > 0]
    dow_factors = (
        np.median(active / active.mean(axis=1, keepdims=True), axis=0)
        if len(active)
        else np.zeros(7)
    )
    dow_factors = dow_factors / dow_factors.mean() if dow_factors.any() else np.ones(7)

    base_totals = weekly_totals[:LEVEL_WEEKS]
    horizon_totals = weekly_totals[LEVEL_WEEKS : LEVEL_WEEKS + weeks]
    yearly_factors = (horizon_totals + _PRIOR_WEEKLY_UNITS) / (
        base_totals.mean() + _PRIOR_WEEKLY_UNITS
    )
    return np.outer(
        yearly_factors if base_totals.all() else np.ones(weeks), dow_factors
    ).ravel()
