"""Test category and payment method preferences. All customers, purchases and malformed labels are synthetic."""

from collections import Counter

import pytest

from patronage.operators import categories
from patronage.plans.customers import customer_preferences
from tests.results import assert_tables_equal, run_reference_sql

PURCHASE_SCHEMA = "customer_id string, product_category string, payment_method string"


def collect_preferences(ids, purchases_df):
    customers_df = purchases_df.sparkSession.createDataFrame(
        [(customer_id,) for customer_id in ids], "customer_id string"
    )
    return Counter(
        categories.customer_preferences(customers_df, purchases_df).collect()
    )


@pytest.mark.parametrize("columns", [0, 1, 5, 100])
def test_preferences_are_independent_of_max_label_columns(
    spark, split_shop, monkeypatch, columns
):
    monkeypatch.setattr(categories, "MAX_LABEL_COLUMNS", columns)
    assert_tables_equal(
        customer_preferences(spark, split_shop),
        run_reference_sql("customer_preferences", split_shop),
    )


@pytest.mark.parametrize("columns", [1, 2, 16])
def test_ignores_nulls_counts_duplicates_and_breaks_ties_alphabetically(
    spark, monkeypatch, columns
):
    monkeypatch.setattr(categories, "MAX_LABEL_COLUMNS", columns)
    rows = [
        *[("repeated", "Voucher", "Cash")] * 3,
        ("repeated", "", "Voucher"),
        ("repeated", None, None),
        ("tied", "Voucher", "Cash"),
        ("tied", "Books", "Voucher"),
        ("no category", None, "Voucher"),
        ("no method", "", None),
        ("no labels", None, None),
        ("unknown", "Voucher", None),
        (None, "Voucher", "Cash"),
    ]
    ids = [
        "repeated",
        "repeated",
        "tied",
        "no category",
        "no method",
        "no labels",
        "idle",
        None,
    ]
    assert collect_preferences(ids, spark.createDataFrame(rows, PURCHASE_SCHEMA)) == {
        ("repeated", 2, "Voucher", 0.75, "Cash"): 2,
        ("tied", 2, "Books", 0.5, "Cash"): 1,
        ("no category", 0, None, None, "Voucher"): 1,
        ("no method", 1, "", 1.0, None): 1,
        ("no labels", 0, None, None, None): 1,
        ("idle", 0, None, None, None): 1,
        (None, 0, None, None, None): 1,
    }


@pytest.mark.parametrize("rows", [[], [("C1", None, None)], [(None, "Books", "Cash")]])
def test_preferences_are_null_without_labelled_purchases(spark, rows):
    assert collect_preferences(
        ["C1"], spark.createDataFrame(rows, PURCHASE_SCHEMA)
    ) == {("C1", 0, None, None, None): 1}


def test_invalid_utf8_labels_remain_distinct(spark):
    # Deliberately malformed labels: Python decodes the invalid bytes to the same replacement character.
    rows = [
        ("C1", label, "Cash")
        for label in (b"\xfe", b"\xff", "�".encode(), b"Books", b"Books")
    ]
    raw_df = spark.createDataFrame(
        rows, "customer_id string, product_category binary, payment_method string"
    )
    purchases_df = raw_df.withColumn(
        "product_category", raw_df.product_category.cast("string")
    )
    assert collect_preferences(["C1"], purchases_df) == {
        ("C1", 4, "Books", 0.4, "Cash"): 1
    }
