"""Test business rules at every threshold boundary and against hand-computed results for a small dataset."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from patronage import Policy, SegmentRule
from patronage.functions import dates, money, scores
from patronage.operators import churn, cohorts, profile, rfm, summary, value
from patronage.sources.storage import create_small_df
from tests.shops import AS_OF, customer, make_input_df, make_purchase


def evaluate(spark, function, values, data_type):
    df = create_small_df(spark, list(zip(values)), f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("function", "data_type", "cases"),
    [
        (
            scores.recency_score,
            "int",
            {-1: 5, 30: 5, 31: 4, 60: 4, 61: 3, 90: 3, 91: 2, 180: 2, 181: 1, None: 1},
        ),
        (
            scores.frequency_score,
            "int",
            {0: 1, 4: 1, 5: 2, 14: 2, 15: 3, 29: 3, 30: 4, 49: 4, 50: 5},
        ),
        (
            scores.monetary_score,
            "double",
            {
                499.99: 1,
                500.0: 2,
                999.99: 2,
                1000.0: 3,
                1999.99: 3,
                2000.0: 4,
                4999.99: 4,
                5000.0: 5,
            },
        ),
        (scores.churn_tier, "int", {60: "Low", 61: "Medium", 90: "Medium", 91: "High"}),
        (
            dates.is_holiday_season,
            "date",
            {
                date(2024, 10, 31): 0,
                date(2024, 11, 1): 1,
                date(2024, 12, 31): 1,
                date(2025, 1, 1): 0,
                None: 0,
            },
        ),
        (
            dates.is_weekend,
            "date",
            {
                date(2024, 11, 29): 0,
                date(2024, 11, 30): 1,
                date(2024, 12, 1): 1,
                None: 0,
            },
        ),
        (
            money.to_cents,
            "double",
            {0.29: 29, -19.99: -1999, 999_999_999.99: 99_999_999_999, None: None},
        ),
        (
            money.round_to_cents,
            "double",
            {
                0.125: Decimal("0.13"),
                -0.125: Decimal("-0.13"),
                1.005: Decimal("1.01"),
                float("inf"): None,
            },
        ),
    ],
)
def test_boundaries(spark, function, data_type, cases):
    assert evaluate(spark, function, cases, data_type) == list(cases.values())


def test_every_rfm_score_combination_maps_to_segment(spark):
    scores_df = create_small_df(
        spark, list(product(range(1, 6), repeat=3)), "r int, f int, m int"
    )
    segments = {
        (r, f, m): name
        for r, f, m, name in scores_df.select(
            "*", scores.segment("r", "f", "m")
        ).collect()
    }
    assert [Counter(segments.values())[name] for name in Policy().segments] == [
        1,
        4,
        20,
        36,
        16,
        16,
        32,
    ]
    assert segments[1, 5, 1] == "Big Spenders"
    assert segments[5, 5, 4] == "Potential Loyalists"
    assert segments[2, 4, 4] == "Regular"


def test_exact_sum_avoids_floating_point_error(spark):
    amounts_df = spark.range(0, 10_000, numPartitions=1).select(
        F.lit(0.1).alias("amount")
    )
    float_total, exact_total = amounts_df.agg(
        F.sum("amount"), money.exact_sum()
    ).first()
    assert float_total != 1000
    assert exact_total == 1000


def test_month_ends_exclude_future_dates():
    assert dates.month_ends(date(2024, 3, 31), 2) == [
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    assert dates.month_ends(date(2024, 1, 30), 1) == [date(2023, 12, 31)]


@pytest.mark.parametrize(
    "settings",
    [
        {"recency_cuts": [60, 30, 90, 180]},
        {"monetary_cuts": [3, 2, 1]},
        {"medium_risk_days": 91},
        {"segment_rules": [{"segment": "Fresh", "recency": 5}]},
    ],
)
def test_rejects_invalid_policies(settings):
    with pytest.raises(ValueError):
        Policy.from_dict(settings)


@pytest.fixture(scope="module")
def customers(spark):
    signup_dates = [
        date(2023, 1, 15),
        date(2023, 1, 31),
        date(2023, 2, 1),
        date(2023, 2, 10),
        date(2023, 3, 5),
    ]
    return make_input_df(
        spark,
        "shop_customers",
        [customer(f"C{n}", day) for n, day in enumerate(signup_dates, start=1)],
    )


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [
        make_purchase("T1", "C1", date(2024, 11, 30), 200.0),
        make_purchase("T2", "C1", date(2024, 12, 1), 300.0),
        make_purchase("T3", "C2", date(2024, 10, 2), 1000.0, "Food"),
        make_purchase("T4", "C3", date(2024, 10, 1), 1000.01, "Toys"),
        make_purchase("T5", "C9", date(2024, 12, 31), 10.0, "Home"),
    ]
    return make_input_df(spark, "shop_transactions", rows)


@pytest.fixture(scope="module")
def segments(customers, transactions):
    return churn.churn_risk(
        rfm.segment_customers(customers, transactions, as_of=AS_OF)
    ).sort("customer_id")


def test_profile_matches_hand_computed_values(segments):
    metric_columns = [
        "total_transactions",
        "total_spent",
        "recency_days",
        "purchase_frequency",
        "weekend_purchases",
    ]
    assert segments.select(
        *metric_columns, "rfm_score", "customer_segment", "churn_risk"
    ).collect() == [
        (2, 500.0, 30, 1.0, 2, "512", "Potential Loyalists", "Low"),
        (1, 1000.0, 90, 1.0, 0, "313", "At Risk", "Medium"),
        (1, 1000.01, 91, 1.0, 0, "213", "Regular", "High"),
        (0, 0.0, 999, 0.0, None, "111", "Lost", "High"),
        (0, 0.0, 999, 0.0, None, "111", "Lost", "High"),
    ]


def test_reports_match_hand_computed_values(customers, transactions, segments):
    assert summary.count_table_rows(customers, transactions).collect() == [(5, 5)]
    assert summary.executive_summary(segments, transactions).collect() == [
        (2510.01, 5, 2, 40.0, 500.002, 40.0, 3, 1)
    ]
    assert churn.at_risk_counts(segments).collect() == [(3, 1)]
    assert [
        row.customer_id for row in churn.high_value_at_risk(segments).collect()
    ] == ["C3"]
    assert cohorts.cohort_metrics(segments).collect() == [
        ("2023-01", 2, 1500.0, 3, 750.0, 1.5),
        ("2023-02", 1, 1000.01, 1, 1000.01, 1.0),
    ]


def test_small_dataset_has_one_percentile_per_customer_despite_ties(segments):
    percentiles_df = value.revenue_concentration(segments).select(
        "spend_percentile", "customer_count", "revenue"
    )
    assert sorted(percentiles_df.collect()) == [
        (1, 1, 1000.01),
        (21, 1, 1000.0),
        (41, 1, 500.0),
        (61, 1, 0),
        (81, 1, 0),
    ]


def test_category_diversity_counts_duplicates_unless_distinct(transactions):
    count_exprs = [
        scores.category_diversity("product_category", distinct)
        for distinct in (False, True)
    ]
    assert transactions.agg(*count_exprs).first() == (5, 4)


def test_supports_custom_policy_as_of_date_and_decimal_amounts(customers, transactions):
    policy = Policy(
        recency_cuts=(0, 1, 2, 3),
        segment_rules=(SegmentRule("Today", recency=5), SegmentRule("Other")),
    )
    decimal_df = transactions.withColumn(
        "amount", F.col("amount").cast("decimal(12,2)")
    )
    segmented_df = rfm.rfm_segments(
        profile.customer_profile(customers, decimal_df, as_of=date(2024, 10, 2)), policy
    )
    assert segmented_df.sort("customer_id").select(
        "total_spent", "customer_segment"
    ).take(3) == [
        (500.0, "Today"),
        (1000.0, "Today"),
        (1000.01, "Other"),
    ]
