"""Idempotent change data capture (CDC) operators that tolerate out-of-order and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.skew import prefilter_by_keys
from patronage.sources.schemas import CUSTOMER_SCHEMA, CUSTOMER_ATTRIBUTES

PURCHASE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "product_category",
    "amount",
)
CORRECTABLE_COLUMNS = ("customer_id", "product_category", "amount")


def initial_master(customers: DataFrame) -> DataFrame:
    """Build the initial customer master table, with no updates applied."""
    return customers.select(
        *CUSTOMER_SCHEMA.names,
        F.lit(False).alias("is_deleted"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("last_update_id"),
    )


def get_master_upserts(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert: each customer's latest update, if it is newer than the stored row.

    Deletes are kept as tombstones (``is_deleted``), so a late-arriving older update cannot undo them.
    """
    update = F.struct(
        "changed_at",
        F.col("update_id").alias("last_update_id"),
        "is_deleted",
        *CUSTOMER_ATTRIBUTES,
    )
    latest = (
        updates.groupBy("customer_id")
        .agg(F.max(update).alias("update"))
        .select("customer_id", "update.*")
    )
    version = F.struct("changed_at", "last_update_id")
    stored_versions = master.filter(F.isnotnull("last_update_id")).select(
        "customer_id", version.alias("stored_version")
    )
    return (
        latest.join(stored_versions, "customer_id", "left")
        .filter(F.isnull("stored_version") | (version > F.col("stored_version")))
        .select(master.columns)
    )


def current_customers(master: DataFrame) -> DataFrame:
    """Return the master table's customers, excluding soft-deleted rows."""
    return master.filter(~F.col("is_deleted")).select(
        *CUSTOMER_SCHEMA.names, "last_update_id"
    )


def corrected_transactions(
    transactions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Deduplicate transactions, apply corrections, and add ``correction_count`` and ``is_void``.

    ``corrections`` must already be deduplicated. The latest correction determines ``is_void``, and each
    correctable column takes its latest non-null corrected value. A partially corrected row therefore
    produces the same result as the original row.
    """
    sort_key = F.struct("corrected_at", "correction_id")
    merged_corrections = corrections.groupBy("transaction_id").agg(
        F.count("*").alias("correction_count"),
        F.max_by("is_void", sort_key).alias("is_void"),
        *(
            F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(f"new_{name}")
            for name in CORRECTABLE_COLUMNS
        ),
    )
    return (
        transactions.dropDuplicates(["transaction_id"])
        .join(merged_corrections, "transaction_id", "left")
        .withColumns(
            {name: F.coalesce(f"new_{name}", name) for name in CORRECTABLE_COLUMNS}
        )
        .fillna({"correction_count": 0, "is_void": False})
        .select(*transactions.columns, "correction_count", "is_void")
    )


def unmatched_corrections(corrections: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return corrections with no matching transaction."""
    return corrections.join(
        prefilter_by_keys(transactions, corrections, "transaction_id"),
        "transaction_id",
        "left_anti",
    )
