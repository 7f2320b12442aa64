"""Tests that each job with a reference SQL statement returns the same result as that statement."""

import pytest

from patronage.jobs import all_jobs
from tests.results import STATEMENTS, assert_tables_equal, run_reference_sql
from tests.together import run_concurrent_subtests

JOBS = all_jobs()
ORDERED_JOBS = {
    "category_revenue",
    "cohort_metrics",
    "customer_sample",
    "earliest_cohorts",
    "payment_usage",
    "segment_distribution",
    "weekday_patterns",
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(
    spark, small_shop, odd_shop, split_shop, idle_shop, empty_shop, subtests, job
):
    def check_result(shop):
        assert_tables_equal(
            JOBS[job](spark, shop),
            run_reference_sql(job, shop),
            ordered=job in ORDERED_JOBS,
        )

    run_concurrent_subtests(
        subtests,
        check_result,
        [small_shop, odd_shop, split_shop, idle_shop, empty_shop],
    )


def test_jobs_without_reference_sql_handle_empty_input(spark, empty_shop, subtests):
    expected_row_counts = {"cluster_count_sweep": 7, "generate_shop": 1}

    def check_row_count(job):
        assert len(JOBS[job](spark, empty_shop).collect()) == expected_row_counts.get(
            job, 0
        )

    run_concurrent_subtests(
        subtests, check_row_count, sorted(JOBS.keys() - STATEMENTS.keys())
    )
