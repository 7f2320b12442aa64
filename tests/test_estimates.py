"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.operators import sketches
from patronage.plans import estimates
from tests.results import query, to_row_tuples


@pytest.fixture(params=["large_shop", "odd_shop", "idle_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_amounts_within_rank_error(spark, shop):
    sql = "SELECT product_category, list_sort(list(amount)) FROM shop_transactions WHERE amount NOT NULL GROUP BY 1"
    amounts = dict(to_row_tuples(query(shop, sql)))
    actual = estimates.approx_amount_quantiles(spark, shop).collect()
    assert {row[:2] for row in actual} == {
        (category, pct) for category in amounts for pct in (25, 50, 75, 90, 99)
    }
    for category, pct, count, estimate in actual:
        assert count == len(amounts[category])
        ranks = np.flatnonzero(np.array(amounts[category]) == estimate) + 1
        assert np.abs(ranks - count * pct / 100).min() <= 0.002 * count + 1


def test_distinct_buyer_estimates_are_within_tolerance_and_match_stored_sketches(
    spark, shop, tmp_path
):
    sql = """
        SELECT product_category, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(transaction_date, '%Y-%m'), strftime(transaction_date, '%Y'), 'all']) AS period
              FROM shop_transactions)
        WHERE customer_id NOT NULL AND transaction_date NOT NULL AND product_category NOT NULL
        GROUP BY ALL
    """
    actual = sorted(
        estimates.approx_distinct_buyers(spark, shop, output_dir=tmp_path).collect()
    )
    for (*key, estimate), (*exact_key, exact_count) in zip(
        actual, to_row_tuples(query(shop, sql)), strict=True
    ):
        assert key == exact_key
        assert abs(estimate - exact_count) <= 0.05 * exact_count + 2
    sketches_df = spark.read.parquet(str(tmp_path / "buyer_sketches"))
    assert sorted(sketches.estimate_distinct_buyers(sketches_df).collect()) == actual
    assert sketches_df.filter(F.length("buyers") > 17_000).isEmpty()


def test_buyer_overlap_matches_exact_counts_for_all_month_pairs(spark, shop):
    sql = """
        SELECT strftime(transaction_date, '%Y-%m'), list(DISTINCT customer_id)
        FROM shop_transactions WHERE customer_id NOT NULL AND transaction_date NOT NULL GROUP BY 1
    """
    buyers_by_month = {
        month: set(ids) for month, ids in to_row_tuples(query(shop, sql))
    }
    actual = sorted(estimates.approx_buyer_overlap(spark, shop).collect())
    assert [row[:2] for row in actual] == [
        (a, b) for a in buyers_by_month for b in buyers_by_month if a < b
    ]
    for row in actual:
        earlier_buyers = buyers_by_month[row.earlier_month]
        later_buyers = buyers_by_month[row.later_month]
        assert row[2:] == (
            len(earlier_buyers),
            len(later_buyers),
            len(earlier_buyers & later_buyers),
        )


def test_buyer_overlap_is_within_tolerance_above_sketch_capacity(spark):
    def make_transactions(day, id_range):
        return spark.range(*id_range).selectExpr(
            "string(id) AS customer_id", f"DATE '{day}' AS transaction_date"
        )

    df = make_transactions("2024-01-05", (0, 400_000)).union(
        make_transactions("2024-03-05", (300_000, 600_000))
    )
    (row,) = sketches.estimate_buyer_overlap(
        sketches.build_monthly_theta_sketches(df)
    ).collect()
    assert row[2:] == pytest.approx((400_000, 300_000, 100_000), abs=0.03 * 300_000)


def test_heavy_buyers_are_exact_at_threshold_with_high_cardinality(spark):
    id_expr = "CASE WHEN id % 1000 = 0 THEN 'heavy' WHEN id % 1000 = 1 AND id > 1 THEN 'light' ELSE string(id) END"
    df = spark.range(0, 100_000, numPartitions=5).selectExpr(
        f"{id_expr} AS customer_id"
    )
    assert sketches.find_heavy_buyers(df).collect() == [("heavy", 100, 100_000)]
