from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from patronage.plans import synthetic as jobs
from patronage.plans.ingest import data_quality_report
from patronage.sources import synthetic
from patronage.sources.schemas import CUSTOMER_SCHEMA
from patronage.sources.shop import Shop
from tests.results import assert_tables_equal
from tests.shops import AS_OF


def assert_uniform(values, domain):
    counts = values.value_counts()
    domain = list(domain)
    assert set(counts.index) <= set(domain)
    expected_count = len(values) / len(domain)
    assert (
        counts.reindex(domain, fill_value=0) - expected_count
    ).abs().max() <= 10 + 6 * expected_count**0.5


def assert_independent(pdf):
    ranks = {column: pdf[column].rank() for column in pdf}
    for a, b in combinations(pdf, 2):
        assert abs(ranks[a].corr(ranks[b])) < 5 / len(pdf) ** 0.5, (a, b)


def test_customer_attributes_are_uniform_over_full_domains(spark, large_shop):
    customers_df = jobs.generate_customers(spark, large_shop)
    assert customers_df.schema == CUSTOMER_SCHEMA
    pdf = customers_df.toPandas()
    assert list(pdf.customer_id) == [
        f"CUST_{n:07d}" for n in range(Shop(spark, large_shop).customers.count())
    ]
    assert_uniform(pdf.age, range(18, 76))
    assert_uniform(pdf.gender, "MF")
    assert_uniform(pdf.location, synthetic.LOCATIONS)
    assert_uniform(pdf.membership_level, synthetic.MEMBERSHIP_LEVELS)
    assert_uniform(
        pdf.registration_date, (AS_OF - timedelta(days) for days in range(1, 1826))
    )
    assert pdf.registration_date.nunique() == 1825
    assert_independent(pdf)


def test_transactions_are_uniform_and_reference_generated_customers(spark, medium_shop):
    pdf = jobs.generate_transactions(spark, medium_shop).toArrow().to_pandas()
    row_count = Shop(spark, medium_shop).transactions.count()
    assert list(pdf.transaction_id) == [f"TXN_{n:09d}" for n in range(row_count)]
    assert_uniform(
        pdf.customer_id,
        jobs.generate_customers(spark, medium_shop).toPandas().customer_id,
    )
    assert_uniform(
        pdf.transaction_date, (AS_OF - timedelta(days) for days in range(365))
    )
    assert_uniform(pdf.product_category, synthetic.PRODUCT_CATEGORIES)
    assert_uniform(pdf.amount, (cents / 100 for cents in range(1000, 50001)))
    assert_uniform(pdf.quantity, range(1, 11))
    assert_uniform(pdf.payment_method, synthetic.PAYMENT_METHODS)
    assert_uniform(pdf.hour_of_day, range(24))
    assert list(pdf.is_weekend) == [day.weekday() >= 5 for day in pdf.transaction_date]
    assert_independent(pdf.drop(columns="is_weekend"))


@pytest.mark.parametrize(
    "generate", [synthetic.generate_customers, synthetic.generate_transactions]
)
def test_generated_rows_depend_on_seed_not_partitioning(spark, generate):
    baseline_df = generate(spark, 500, partitions=1)
    assert_tables_equal(generate(spark, 500, partitions=7), baseline_df.toArrow())
    assert generate(spark, 500, seed=43).intersect(baseline_df).isEmpty()


def test_customer_ids_are_not_truncated_beyond_ten_million(spark):
    ids_df = spark.range(9_999_999, 10_000_001).select(
        synthetic.customer_id(F.col("id"))
    )
    assert ids_df.collect() == [("CUST_9999999",), ("CUST_10000000",)]
    rows = (
        synthetic.generate_transactions(spark, 200, customers=5_000_000_000)
        .select("customer_id")
        .collect()
    )
    assert (
        2**32
        < max(int(customer_id.removeprefix("CUST_")) for (customer_id,) in rows)
        < 5_000_000_000
    )


def test_generating_transactions_requires_customers(spark):
    assert synthetic.generate_transactions(spark, 0, customers=0).isEmpty()
    with pytest.raises(ValueError):
        synthetic.generate_transactions(spark, 1, customers=0)


def test_data_quality_report_runs_on_generated_shop(spark, small_shop, tmp_path):
    counts = jobs.generate_shop(
        spark, small_shop, output_dir=tmp_path, rows=3000
    ).first()
    assert counts == (Shop(spark, small_shop).customers.count(), 3000)
    failed_checks = (
        data_quality_report(spark, str(tmp_path)).where("failed_rows > 0").collect()
    )
    # Purchase and registration dates are sampled independently, so a purchase can predate registration.
    assert [check.check_name for check in failed_checks] == ["before_registration"]
