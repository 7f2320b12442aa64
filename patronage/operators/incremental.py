"""Incremental aggregation of lifetime metrics, without reprocessing earlier purchases.

A batch contains the purchases received in one calendar quarter. For example, batch 20244 is Q4 2024.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from patronage.functions.money import from_cents, mean_of_cents
from patronage.operators.profile import purchase_totals

PURCHASE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "received_at",
)

_SUMS = ("total_transactions", "priced_transactions", "spent_cents")

TOTALS = StructType(
    [
        StructField("customer_id", StringType(), nullable=False),
        *(StructField(name, LongType()) for name in _SUMS),
        StructField("first_purchase_date", DateType()),
        StructField("last_purchase_date", DateType()),
        StructField("batches", ArrayType(IntegerType())),
    ]
)
BATCH_TOTALS = StructType([StructField("batch", IntegerType()), *TOTALS])


def batch_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate already deduplicated purchases per ``batch`` and customer."""
    batch_id = F.year("received_at") * 10 + F.quarter("received_at")
    batched = purchases.withColumns(
        {"batch": batch_id, "product_category": F.lit(None)}
    )
    totals = purchase_totals(batched, "batch", "customer_id").fillna(0, ["spent_cents"])
    return totals.select(
        "batch",
        "customer_id",
        *_SUMS,
        "first_purchase_date",
        "last_purchase_date",
        F.array("batch").alias("batches"),
    )


def merge_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge one batch's ``incoming`` totals with ``stored``, returning only the customers in that batch."""
    previous = stored.select("customer_id", F.struct("*").alias("before"))
    merged_columns = {
        name: F.col(name) + F.zeroifnull(f"before.{name}") for name in _SUMS
    } | {
        "first_purchase_date": F.least(
            "first_purchase_date", "before.first_purchase_date"
        ),
        "last_purchase_date": F.greatest(
            "last_purchase_date", "before.last_purchase_date"
        ),
        "batches": F.coalesce(F.array_union("before.batches", "batches"), "batches"),
    }
    return (
        incoming.join(previous, "customer_id", "left")
        .withColumns(merged_columns)
        .drop("before")
    )


def stored_metrics(totals: DataFrame) -> DataFrame:
    """Derive metrics from stored totals. Total and average spend are 0 if all of a customer's amounts are null."""
    return totals.select(
        "customer_id",
        "total_transactions",
        from_cents("spent_cents").alias("total_spent"),
        F.zeroifnull(mean_of_cents("spent_cents", "priced_transactions")).alias(
            "avg_transaction_value"
        ),
        "first_purchase_date",
        "last_purchase_date",
        F.size("batches").alias("batches_seen"),
    )
