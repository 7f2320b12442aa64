"""Jobs that make predictions at a cutoff date and backtest them against later outcomes.

The cutoff is one prediction horizon before ``as_of``, so the outcomes are known, and each job evaluates its
model against a simple baseline. To predict future outcomes, set ``as_of`` one horizon ahead; the outcome
columns and the evaluation report are not meaningful in that case.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import ANALYSIS_DATE, HORIZON_DAYS
from patronage.functions.money import to_cents
from patronage.models import demand, evaluation, outlook, recommendations
from patronage.operators.categories import category_sets
from patronage.operators.profile import filter_by_date
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput, materialize

_PROBABILITY_STEPS = 1_000_000


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
) -> DataFrame:
    """Predict each buyer's churn probability (no purchase in the next 90 days), saved as ``churn_scores``.

    The ``area_under_roc`` report compares the model with a recency-only baseline.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "churn_prediction", output_dir)
    cutoff = as_of - timedelta(HORIZON_DAYS)
    scores = output.save(
        "churn_scores",
        outlook.predict_churn(shop.customers, shop.transactions, cutoff=cutoff),
    )
    methods = {
        "model": F.col("churn_probability") * _PROBABILITY_STEPS,
        "recency": F.col("recency_days"),
    }
    output.report(
        "area_under_roc", evaluation.area_under_roc(scores, "churned", methods)
    )
    return scores


def future_spend_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
) -> DataFrame:
    """Predict each buyer's spend over the next 90 days, saved as ``spend_scores``.

    The ``rank_correlation`` report compares the model with a baseline of the previous 90 days' spend.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "future_spend_prediction", output_dir)
    cutoff = as_of - timedelta(HORIZON_DAYS)
    scores = output.save(
        "spend_scores",
        outlook.predict_spend(shop.customers, shop.transactions, cutoff=cutoff),
    )
    methods = {
        "model": to_cents("predicted_spend"),
        "previous_spend": to_cents("previous_spend"),
    }
    output.report(
        "rank_correlation",
        evaluation.rank_correlation(scores, to_cents("actual_spend"), methods),
    )
    return scores


def category_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
) -> DataFrame:
    """Recommend three new categories to each buyer using collaborative filtering, saved as ``recommendations``.

    The ``hits`` report compares the model with a popularity baseline.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "category_recommendations", output_dir)
    cutoff = as_of - timedelta(HORIZON_DAYS)
    train_df = category_sets(filter_by_date(shop.transactions, until=cutoff))
    train_df = materialize(
        train_df.join(shop.customers, "customer_id", "left_semi"), "category-sets"
    )
    model = recommendations.fit_recommender(train_df)

    test_df = category_sets(
        filter_by_date(shop.transactions, since=cutoff + timedelta(1), until=as_of)
    )
    predictions = output.save(
        "recommendations", recommendations.recommend(model, train_df)
    )
    methods = {
        "model": predictions,
        "popularity": recommendations.recommend(model.by_popularity(), train_df),
    }
    output.report("hits", recommendations.count_hits(methods, test_df))
    return predictions


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
) -> DataFrame:
    """Forecast each category's daily units for four weeks, saved as ``demand_forecast``.

    The ``forecast_error`` report compares the model with a baseline of the four-week mean for each weekday.
    """
    output = JobOutput(spark, "category_demand_forecast", output_dir)
    cutoff = as_of - timedelta(weeks=demand.FORECAST_WEEKS)
    daily_units = materialize(
        demand.daily_units(Shop(spark, data_dir).transactions, cutoff), "daily-units"
    )
    forecast = output.save(
        "demand_forecast", demand.forecast_demand(daily_units, cutoff)
    )
    output.report("forecast_error", demand.forecast_errors(forecast))
    return forecast
