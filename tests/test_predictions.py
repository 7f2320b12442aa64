"""Test predictions for holdout performance, correct reported metrics and absence of data leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.models import evaluation
from patronage.plans import predictions
from patronage.sources.storage import create_small_df
from tests.results import assert_tables_equal, index_by_customer, query, to_row_tuples
from tests.shops import customer, make_edge_case_tables, make_purchase, write_shop
from tests.together import run_concurrent_subtests

OUTCOMES_SQL = """
    SELECT customer_id,
           (DATE '2024-10-02' - max(day) FILTER (day <= '2024-10-02'))::INT AS recency_days,
           count(*) FILTER (day BETWEEN '2024-10-03' AND '2024-12-31') = 0 AS churned,
           coalesce(sum(exact) FILTER (day BETWEEN '2024-07-05' AND '2024-10-02'), 0)::DOUBLE AS previous_spend,
           coalesce(sum(exact) FILTER (day BETWEEN '2024-10-03' AND '2024-12-31'), 0)::DOUBLE AS actual_spend
    FROM (SELECT customer_id, transaction_date AS day, amount::DECIMAL(18, 2) AS exact FROM shop_transactions)
    JOIN shop_customers USING (customer_id)
    GROUP BY customer_id
    HAVING recency_days NOT NULL
"""

CATEGORIES_SQL = """
    SELECT customer_id, list(DISTINCT product_category)
    FROM shop_transactions JOIN shop_customers USING (customer_id)
    WHERE product_category NOT NULL AND transaction_date {}
    GROUP BY customer_id
"""

DEMAND_SQL = """
    WITH sold AS (SELECT DISTINCT * FROM shop_transactions WHERE quantity > 0),
    cells AS (
        SELECT DISTINCT product_category, DATE '2024-12-04' + unnest(range(28))::INT AS forecast_date
        FROM shop_transactions WHERE product_category NOT NULL AND transaction_date <= '2024-12-03'
    )
    SELECT product_category, forecast_date,
           coalesce(sum(quantity) FILTER (transaction_date = forecast_date), 0)::BIGINT AS actual_units,
           coalesce(sum(quantity) FILTER (transaction_date BETWEEN '2024-11-06' AND '2024-12-03'
                                          AND isodow(transaction_date) = isodow(forecast_date)), 0) / 4
               AS baseline_units
    FROM cells LEFT JOIN sold USING (product_category)
    GROUP BY ALL
"""

CUTOFF = date(2024, 10, 2)
PREDICTION_CASES = {
    predictions.churn_prediction: (CUTOFF, ["customer_id", "churn_probability"]),
    predictions.future_spend_prediction: (CUTOFF, ["customer_id", "predicted_spend"]),
    predictions.category_recommendations: (
        CUTOFF,
        ["customer_id", "offer_rank", "product_category", "score"],
    ),
    predictions.category_demand_forecast: (
        date(2024, 12, 3),
        ["product_category", "forecast_date", "predicted_units"],
    ),
}


def report(spark, output_dir, name):
    return dict(spark.read.parquet(str(output_dir / "reports" / name)).collect())


def area_under_roc(labels, scores):
    margins = np.subtract.outer(scores[labels].to_numpy(), scores[~labels].to_numpy())
    return (np.sign(margins).mean() + 1) / 2


def test_churn_model_beats_recency_baseline_and_is_calibrated(
    spark, medium_shop, tmp_path
):
    scores_df = predictions.churn_prediction(spark, medium_shop, output_dir=tmp_path)
    assert_tables_equal(
        scores_df.drop("churn_probability"),
        query(medium_shop, OUTCOMES_SQL).select(scores_df.columns[:-1]),
    )
    result = index_by_customer(scores_df)
    model_auc, recency_auc = (
        area_under_roc(result.churned, result[name])
        for name in ("churn_probability", "recency_days")
    )
    assert report(spark, tmp_path, "area_under_roc") == pytest.approx(
        {"model": model_auc, "recency": recency_auc}, abs=1e-5
    )
    assert model_auc > recency_auc
    assert result.churn_probability.between(0, 1).all()
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.05
    )


def test_spend_model_beats_previous_spend_baseline_and_approximates_total(
    spark, medium_shop, tmp_path
):
    scores_df = predictions.future_spend_prediction(
        spark, medium_shop, output_dir=tmp_path
    )
    assert_tables_equal(
        scores_df.drop("predicted_spend"),
        query(medium_shop, OUTCOMES_SQL).select(scores_df.columns[:-1]),
    )
    result = index_by_customer(scores_df)
    correlations = result.corr(method="spearman").actual_spend
    expected = {
        "model": correlations.predicted_spend,
        "previous_spend": correlations.previous_spend,
    }
    assert report(spark, tmp_path, "rank_correlation") == pytest.approx(
        expected, abs=1e-4
    )
    assert correlations.predicted_spend > correlations.previous_spend
    assert result.predicted_spend.min() >= 0
    assert 0.6 < result.predicted_spend.sum() / result.actual_spend.sum() < 1.5


@pytest.mark.parametrize(
    ("shop", "least_gain"), [("medium_shop", 1.1), ("odd_shop", 0)]
)
def test_recommends_unpurchased_candidates_and_reports_correct_hits(
    spark, request, tmp_path, shop, least_gain
):
    shop = request.getfixturevalue(shop)
    history = dict(to_row_tuples(query(shop, CATEGORIES_SQL.format("<= '2024-10-02'"))))
    holdout = dict(
        to_row_tuples(
            query(shop, CATEGORIES_SQL.format("BETWEEN '2024-10-03' AND '2024-12-31'"))
        )
    )
    buyer_counts = Counter(
        category for categories in history.values() for category in categories
    )
    candidates = sorted(
        (c for c in buyer_counts if 50 * buyer_counts[c] >= len(history)),
        key=lambda c: (-buyer_counts[c], c),
    )

    offers = {customer_id: [] for customer_id in history}
    for row in sorted(
        predictions.category_recommendations(spark, shop, output_dir=tmp_path).collect()
    ):
        offers[row.customer_id].append(row)
    hits = Counter(model=0, popularity=0)
    for customer_id, rows in offers.items():
        unpurchased = [
            category for category in candidates if category not in history[customer_id]
        ]
        recommended = {row.product_category for row in rows}
        assert recommended <= set(unpurchased)
        assert (
            [row.offer_rank for row in rows]
            == [1, 2, 3][: len(unpurchased)]
            == [1, 2, 3][: len(recommended)]
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits["model"] += not recommended.isdisjoint(holdout.get(customer_id, []))
        hits["popularity"] += not set(unpurchased[:3]).isdisjoint(
            holdout.get(customer_id, [])
        )
    assert report(spark, tmp_path, "hits") == dict(hits)
    assert hits["model"] >= least_gain * hits["popularity"]


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_demand_forecast_beats_weekday_mean_baseline(spark, request, tmp_path, shop):
    shop = request.getfixturevalue(shop)
    forecast_df = predictions.category_demand_forecast(spark, shop, output_dir=tmp_path)
    assert_tables_equal(forecast_df.drop("predicted_units"), query(shop, DEMAND_SQL))
    result = forecast_df.toPandas()
    model_error, baseline_error = (
        (result[name] - result.actual_units).abs().sum()
        for name in ("predicted_units", "baseline_units")
    )
    assert report(spark, tmp_path, "forecast_error") == pytest.approx(
        {"model": model_error, "baseline": baseline_error}
    )
    assert result.predicted_units.min() >= 0
    assert model_error < baseline_error


def test_future_and_undated_purchases_do_not_leak_into_predictions(
    spark, odd_shop, tmp_path, subtests
):
    def check(job):
        cutoff, columns = PREDICTION_CASES[job]
        tables = make_edge_case_tables()
        past_rows = [
            row
            for row in tables["shop_transactions"]
            if (row["transaction_date"] or date.max) <= cutoff
        ]
        future_rows = [
            make_purchase(
                f"LATER_{i}",
                row["customer_id"],
                cutoff + timedelta(1),
                9999.0,
                "Toys",
                quantity=50,
            )
            for i, row in enumerate(tables["shop_customers"])
        ]
        modified_shop = write_shop(
            tmp_path / job.__name__,
            **tables | {"shop_transactions": future_rows + past_rows},
        )
        expected = job(spark, odd_shop).select(columns).toArrow()
        assert np.isfinite(expected[columns[-1]]).all()
        assert_tables_equal(job(spark, modified_shop).select(columns), expected)

    run_concurrent_subtests(subtests, check, PREDICTION_CASES)


def test_predictions_handle_empty_and_sparse_history(
    spark, idle_shop, tmp_path, subtests
):
    def check(job):
        assert job(spark, idle_shop).collect() == []
        purchases = [
            make_purchase("T1", "C1", date(2024, 10, 1), -5.0),
            make_purchase("T2", "C2", date(2024, 10, 2), None, "Toys"),
        ]
        customers = [customer("C1"), customer("C2")]
        shop = write_shop(
            tmp_path / job.__name__,
            shop_customers=customers,
            shop_transactions=purchases,
        )
        predicted = job(spark, shop).toPandas()[PREDICTION_CASES[job][1][-1]]
        assert len(predicted) > 0
        assert np.isfinite(predicted).all()

    run_concurrent_subtests(subtests, check, PREDICTION_CASES)


def test_ranking_metrics_handle_many_ties(spark):
    rng = np.random.default_rng(3)
    pandas_df = pd.DataFrame(
        {"score": rng.integers(-3, 4, 400) ** 9, "noise": rng.integers(0, 3, 400)}
    )
    pandas_df["actual"] = np.sign(pandas_df.score) * pandas_df.noise
    spark_df = create_small_df(
        spark,
        pandas_df.to_numpy().tolist(),
        "score bigint, noise bigint, actual bigint",
    )
    score_columns = {"score": F.col("score"), "constant": F.lit(1)}

    expected_spearman = pandas_df.corr(method="spearman").actual.score
    correlations_df = evaluation.rank_correlation(
        spark_df, F.col("actual"), score_columns
    )
    assert dict(correlations_df.collect()) == {
        "score": pytest.approx(expected_spearman),
        "constant": None,
    }
    auc_df = evaluation.area_under_roc(
        spark_df.withColumn("won", F.col("actual") > 0), "won", score_columns
    )
    expected_auc = area_under_roc(pandas_df.actual > 0, pandas_df.score)
    assert dict(auc_df.collect()) == pytest.approx(
        {"score": expected_auc, "constant": 0.5}
    )


def test_every_customer_gets_offers_with_over_1000_candidates(spark, tmp_path):
    # Consecutive customers share five categories; customer "loner" has no overlap with any other.
    baskets = {f"C{n}": range(25 * n, 25 * n + 30) for n in range(45)} | {
        "loner": [9000]
    }
    purchases = [
        make_purchase(f"{customer_id} {n}", customer_id, CUTOFF, category=str(n))
        for customer_id, basket in baskets.items()
        for n in basket
    ]
    shop = write_shop(
        tmp_path,
        shop_customers=list(map(customer, baskets)),
        shop_transactions=purchases,
    )
    offers = predictions.category_recommendations(spark, shop).collect()
    assert Counter(row.customer_id for row in offers) == dict.fromkeys(baskets, 3)
    assert all(
        int(row.product_category) not in baskets[row.customer_id] for row in offers
    )
    assert all(
        int(row.product_category) in baskets["C1"]
        for row in offers
        if row.customer_id == "C0"
    )
