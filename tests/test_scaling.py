"""Tests for the query plan properties that determine whether a job scales to 1000x the data."""

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.jobs import all_jobs
from patronage.operators import categories, ranking, sets, skew
from patronage.sources.storage import create_small_df
from tests.results import assert_tables_equal, run_reference_sql
from tests.together import run_concurrent_subtests

JOBS = all_jobs()


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins and AQE so queries are planned as if every table were large."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def plan_of(spark, small_shop, without_broadcasts, capsys):
    def explain(job):
        JOBS[job](spark, small_shop).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffled_rows(plan):
    """Return the total number of rows written by all exchanges in an executed plan."""
    node_rows = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_rows + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_plans_have_no_cross_joins_or_row_wise_python_udfs(
    spark, small_shop, written_plans, subtests
):
    unscalable_operators = re.compile(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    )

    def check_plan(job):
        assert not unscalable_operators.search(
            JOBS[job](spark, small_shop)._jdf.queryExecution().executedPlan().toString()
        )

    run_concurrent_subtests(subtests, check_plan, JOBS)
    assert written_plans and not list(
        filter(unscalable_operators.search, written_plans)
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("churn_risk", "customer_id:string,transaction_date:date"),
        (
            "segment_distribution",
            "customer_id:string,transaction_date:date,amount:double",
        ),
        ("cohort_metrics", "customer_id:string,amount:double"),
        ("category_revenue", "product_category:string,amount:double"),
        (
            "payment_by_segment",
            "customer_id:string,transaction_date:date,amount:double,payment_method:string",
        ),
    ],
)
def test_transactions_are_scanned_once_with_column_pruning(plan_of, job, columns):
    scans = re.findall(
        r"shop_transactions.parquet\]\n(?:PushedFilters.*\n)?ReadSchema: struct<(.*)>",
        plan_of(job),
    )
    assert scans == [columns]


def test_date_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(transaction_date,2024-10-02)" in plan_of(
        "active_customers"
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [("calendar_features", 0), ("rfm_segments", 2), ("customer_profile", 2)],
)
def test_each_table_is_shuffled_at_most_once(plan_of, job, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(job), re.MULTILINE)) == shuffles


def test_preferences_shuffle_one_row_per_customer_per_task_with_hot_key(
    spark, without_broadcasts
):
    num_tasks, num_customers = 4, 101
    customers_df = spark.range(num_customers).selectExpr("string(id) AS customer_id")
    purchases_df = spark.range(0, 40_000, numPartitions=num_tasks).selectExpr(
        f"string(if(id % 2 = 0, 0, id % {num_customers})) AS customer_id",
        "string(id % 7) AS product_category",
        "string(id % 3) AS payment_method",
    )
    preferences_df = categories.customer_preferences(customers_df, purchases_df)
    assert [row.distinct_categories for row in preferences_df.collect()] == [
        7
    ] * num_customers
    assert (
        count_shuffled_rows(preferences_df._jdf.queryExecution().executedPlan())
        == num_tasks * num_customers + num_customers
    )


def test_top_customers_applies_group_limit_before_and_after_shuffle(plan_of):
    assert (
        len(
            re.findall(
                r"^\(\d+\) WindowGroupLimit",
                plan_of("top_customers_by_category"),
                re.MULTILINE,
            )
        )
        == 2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_identical_hot_key_rows_and_matches_plain_join(
    spark, without_broadcasts, how
):
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 101 > 0 THEN id % 5000 END AS key"
    fact_df = spark.range(0, 40_000, numPartitions=16).selectExpr(key_expr)
    dimension_df = spark.range(4000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew.salted_join(fact_df, dimension_df, ["key"], how, min_rows=5000)
    assert_tables_equal(joined_df, fact_df.join(dimension_df, "key", how).toArrow())
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


def test_prefilter_handles_keys_over_broadcast_limit_and_scales_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(20_000).selectExpr("string(nullif(id, 3)) AS key")
    keys_df = spark.range(4000).selectExpr("string(nullif(id % 2000, 1) * 5) AS key")
    assert {
        row.key for row in skew.prefilter_by_keys(df, keys_df, "key").collect()
    } == set(map(str, range(0, 10_000, 5))) - {"5"}

    monkeypatch.setattr(skew, "HASHED_BYTES_PER_TASK", 10_000)
    partition_sizes = [
        count
        for _, count in skew.prefilter_by_keys(df, keys_df, "key")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1999 and max(partition_sizes) < 120


def test_prefilter_keeps_hot_key_rows_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(0, 120_000, numPartitions=8).selectExpr(
        "string(if(id % 2 = 0, 0, id)) AS key"
    )
    filtered_df = skew.prefilter_by_keys(
        df, spark.range(10).selectExpr("string(id) AS key"), "key"
    )
    partition_sizes = [
        count
        for _, count in filtered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_005 and max(partition_sizes) == 7500


@pytest.mark.parametrize("job", ["load_transaction_feed", "load_signup_feed"])
def test_large_feed_loads_without_sort_or_broadcast(
    spark, odd_shop, without_broadcasts, monkeypatch, written_plans, job
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert_tables_equal(JOBS[job](spark, odd_shop), run_reference_sql(job, odd_shop))
    assert written_plans and not [
        plan for plan in written_plans if re.search("Sort|Broadcast", plan)
    ]


def test_value_ranks_are_exact_across_signs_magnitudes_and_ties(spark):
    rng = np.random.default_rng(1)
    values = [
        *(rng.choice([-1, 1], 900) * 10 ** rng.uniform(0, 18, 900))
        .astype(int)
        .tolist(),
        *[0] * 500,
    ]
    values = sorted(values + [2**62, 2**62 + 1, *range(100_000, 100_050)])
    df = create_small_df(
        spark, [(value,) for value in values], "value bigint"
    ).repartition(5)
    assert sorted(ranking.value_ranks(df, "value").collect()) == [
        (value, count, bisect_left(values, value), len(values))
        for value, count in Counter(values).items()
    ]


@pytest.mark.parametrize(
    "job", ["index_categories", "clean_transactions", "amount_outliers"]
)
def test_lookups_over_broadcast_limit_match_reference_sql(
    spark, odd_shop, without_broadcasts, monkeypatch, job
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 1)
    assert_tables_equal(JOBS[job](spark, odd_shop), run_reference_sql(job, odd_shop))


@pytest.mark.parametrize("job", ["category_affinity", "revenue_concentration"])
def test_reused_intermediate_result_scans_transactions_once(plan_of, job):
    assert plan_of(job).count("shop_transactions.parquet") == 1


@pytest.mark.parametrize(
    "values", [1, 63, 64, sets.MAX_MASKED_VALUES, sets.MAX_MASKED_VALUES + 1]
)
def test_value_sets_match_collect_set_across_bitmask_widths_and_fallback(spark, values):
    df = spark.range(3000).selectExpr(
        "nullif(id % 700, 5) AS key", f"IF(id = 9, NULL, id % {values}) AS value"
    )
    expected_df = (
        df.dropna()
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("value")).alias("members"))
    )
    assert sorted(
        sets.collect_value_sets(df, ["key"], "value", "members").collect()
    ) == sorted(expected_df.collect())
    counts_df = sets.count_value_sets(df, ["key"], "value", "members")
    assert sorted(counts_df.collect()) == sorted(
        expected_df.groupBy("members").count().collect()
    )
