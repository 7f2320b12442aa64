"""Distributed, shuffle-free generation of synthetic customers and transactions at any scale."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import ANALYSIS_DATE, SEED
from patronage.functions.dates import is_weekend
from patronage.functions.draws import UniformSampler
from patronage.functions.money import from_cents
from patronage.sources.schemas import CUSTOMER_SCHEMA

# Values to sample from. Ranges are inclusive.
GENDERS = ("M", "F")
LOCATIONS = ("North", "South", "East", "West", "Central")
MEMBERSHIP_LEVELS = ("Bronze", "Silver", "Gold", "Platinum")
PRODUCT_CATEGORIES = (
    "Electronics",
    "Clothing",
    "Food",
    "Books",
    "Sports",
    "Home",
    "Beauty",
    "Toys",
)
PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "Cash")
AGE_RANGE = (18, 75)
DAYS_SINCE_REGISTRATION_RANGE = (1, 1825)
DAYS_SINCE_PURCHASE_RANGE = (0, 364)
AMOUNT_CENTS_RANGE = (1_000, 50_000)
QUANTITY_RANGE = (1, 10)
HOUR_RANGE = (0, 23)

# Default row counts.
DEFAULT_CUSTOMER_COUNT = 1_000_000
DEFAULT_TRANSACTION_COUNT = 5_000_000

ROWS_PER_TASK = 5_000_000


def generate_customers(
    spark: SparkSession,
    rows: int = DEFAULT_CUSTOMER_COUNT,
    *,
    seed: int = SEED,
    as_of: date = ANALYSIS_DATE,
    partitions: int | None = None,
) -> DataFrame:
    """Generate customers matching ``CUSTOMER_SCHEMA``, numbered from 0, with independent uniform attributes."""
    sampler = UniformSampler(seed, ["id"])
    customers = _create_range_df(spark, rows, partitions).select(
        customer_id(F.col("id")).alias("customer_id"),
        sampler.integer("age", *AGE_RANGE).cast("int").alias("age"),
        sampler.choice("gender", GENDERS).alias("gender"),
        sampler.choice("location", LOCATIONS).alias("location"),
        sampler.choice("membership", MEMBERSHIP_LEVELS).alias("membership_level"),
        _days_before(
            as_of, sampler.integer("registered", *DAYS_SINCE_REGISTRATION_RANGE)
        ).alias("registration_date"),
    )
    return customers.to(CUSTOMER_SCHEMA)


def generate_transactions(
    spark: SparkSession,
    rows: int = DEFAULT_TRANSACTION_COUNT,
    *,
    customers: int = DEFAULT_CUSTOMER_COUNT,
    seed: int = SEED,
    as_of: date = ANALYSIS_DATE,
    partitions: int | None = None,
) -> DataFrame:
    """Generate a year of transactions that reference the first ``customers`` IDs from ``generate_customers``."""
    if rows > 0 and customers < 1:
        raise ValueError("transactions need at least one customer to refer to")
    sampler = UniformSampler(seed, ["id"])
    transaction_date = _days_before(
        as_of, sampler.integer("bought", *DAYS_SINCE_PURCHASE_RANGE)
    )
    return _create_range_df(spark, rows, partitions).select(
        _format_id("TXN_", F.col("id"), digits=9).alias("transaction_id"),
        customer_id(sampler.integer("buyer", 0, customers - 1)).alias("customer_id"),
        transaction_date.alias("transaction_date"),
        sampler.choice("category", PRODUCT_CATEGORIES).alias("product_category"),
        F.zeroifnull(from_cents(sampler.integer("amount", *AMOUNT_CENTS_RANGE))).alias(
            "amount"
        ),
        sampler.integer("quantity", *QUANTITY_RANGE).cast("int").alias("quantity"),
        sampler.choice("payment", PAYMENT_METHODS).alias("payment_method"),
        is_weekend(transaction_date).alias("is_weekend"),
        sampler.integer("hour", *HOUR_RANGE).cast("int").alias("hour_of_day"),
    )


def customer_id(number: Column) -> Column:
    """Format a customer number as an ID. Shared by both tables so that their join keys match at any scale."""
    return _format_id("CUST_", number, digits=7)


def _format_id(prefix: str, number: Column, digits: int) -> Column:
    number_str = number.cast("string")
    # lpad truncates longer values, so the width must be at least the number's length.
    return F.concat(
        F.lit(prefix),
        F.lpad(number_str, F.greatest(F.length(number_str), F.lit(digits)), "0"),
    )


def _days_before(as_of: date, days: Column) -> Column:
    return F.date_sub(F.lit(as_of), days.cast("int"))


def _create_range_df(
    spark: SparkSession, rows: int, partitions: int | None
) -> DataFrame:
    if rows < 0:
        raise ValueError(f"cannot generate {rows} rows")
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism, rows // ROWS_PER_TASK
    )
    return spark.range(0, rows, numPartitions=partitions)
