"""Jobs that generate synthetic datasets matching a shop's row counts without copying any of its data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import ANALYSIS_DATE, SEED
from patronage.operators.summary import count_table_rows
from patronage.sources import synthetic
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput


def generate_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: int | None = None,
    seed: int = SEED,
    as_of: date = ANALYSIS_DATE,
) -> DataFrame:
    """Generate reproducible synthetic customers. ``rows`` defaults to the shop's customer count."""
    rows = Shop(spark, data_dir).customers.count() if rows is None else rows
    return synthetic.generate_customers(spark, rows, seed=seed, as_of=as_of)


def generate_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: int | None = None,
    customers: int | None = None,
    seed: int = SEED,
    as_of: date = ANALYSIS_DATE,
) -> DataFrame:
    """Generate reproducible transactions for the synthetic customers. Sizes default to the shop's row counts."""
    shop = Shop(spark, data_dir)
    rows = shop.transactions.count() if rows is None else rows
    customers = shop.customers.count() if customers is None else customers
    return synthetic.generate_transactions(
        spark, rows, customers=customers, seed=seed, as_of=as_of
    )


def generate_shop(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    output_dir: str | None = None,
    rows: int | None = None,
    customers: int | None = None,
    seed: int = SEED,
    as_of: date = ANALYSIS_DATE,
) -> DataFrame:
    """Write synthetic customers and transactions to a shop directory that other jobs can read.

    Sizes default to the row counts of the shop in ``data_dir``, or to one million customers and five
    million transactions if ``data_dir`` is not set. Returns the row counts.
    """
    output = JobOutput(spark, "generate_shop", output_dir)
    if customers is None:
        customers = (
            Shop(spark, data_dir).customers.count()
            if data_dir
            else synthetic.DEFAULT_CUSTOMER_COUNT
        )
    if rows is None:
        rows = (
            Shop(spark, data_dir).transactions.count()
            if data_dir
            else synthetic.DEFAULT_TRANSACTION_COUNT
        )
    customers_df = synthetic.generate_customers(
        spark, customers, seed=seed, as_of=as_of
    )
    transactions_df = synthetic.generate_transactions(
        spark, rows, customers=customers, seed=seed, as_of=as_of
    )
    received_df = transactions_df.withColumn(
        "received_at", F.col("transaction_date").cast("timestamp_ntz")
    )
    return count_table_rows(
        output.save("shop_customers.parquet", customers_df),
        output.save("shop_transactions.parquet", received_df),
    )
