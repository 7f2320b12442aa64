"""Lifetime metrics per customer: the base table for segments, churn tiers and personas."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from patronage.config import NO_PURCHASE_RECENCY
from patronage.functions import ColumnOrName, all_not_null
from patronage.functions.dates import is_weekend
from patronage.functions.money import (
    from_cents,
    mean_of_cents,
    sum_cents,
    to_cents,
    add_oversized_total,
)
from patronage.functions.scores import (
    category_diversity,
    purchase_frequency,
    recency_days,
)

# The aggregate function that merges partial totals for each column.
TOTAL_COMBINERS = {
    "total_transactions": F.sum,
    "priced_transactions": F.sum,
    "spent_cents": F.sum,
    "first_purchase_date": F.min,
    "last_purchase_date": F.max,
    "weekend_purchases": F.sum,
    "category_diversity": F.sum,
}

_ZERO_FILL_COLUMNS = (
    "total_transactions",
    "total_spent",
    "avg_transaction_value",
    "purchase_frequency",
    "category_diversity",
)


def purchase_totals(transactions: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute fixed-width purchase totals per group. Spark prunes any unused aggregates."""
    return transactions.groupBy(*keys).agg(*total_aggregates(transactions))


def total_aggregates(transactions: DataFrame) -> list[Column]:
    """Build the ``purchase_totals`` aggregates. If present, ``oversized_amount`` is summed as ``oversized_spent``."""
    has_oversized = "oversized_amount" in transactions.columns
    # Decimal amounts are already exact, and could overflow a 64-bit integer when converted to cents.
    is_decimal = isinstance(transactions.schema["amount"].dataType, DecimalType)
    return [
        F.count("*").alias("total_transactions"),
        F.count("amount").alias("priced_transactions"),
        F.sum(F.col("amount") * 100 if is_decimal else to_cents("amount")).alias(
            "spent_cents"
        ),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.sum(is_weekend("transaction_date")).alias("weekend_purchases"),
        category_diversity("product_category").alias("category_diversity"),
        *(
            [F.sum("oversized_amount").alias("oversized_spent")]
            if has_oversized
            else []
        ),
    ]


def combined_totals() -> list[Column]:
    """Build aggregate expressions that roll up ``purchase_totals`` rows to a coarser grain."""
    return [combine(name).alias(name) for name, combine in TOTAL_COMBINERS.items()]


def with_spend_and_recency(totals: DataFrame, as_of: date | Column) -> DataFrame:
    """Add ``total_spent`` and ``recency_days``. ``as_of`` is the recency reference date and does not filter rows."""
    total_spent = from_cents("spent_cents")
    if "oversized_spent" in totals.columns:
        total_spent = add_oversized_total(total_spent, F.col("oversized_spent"))
    return totals.withColumns(
        {
            "total_spent": total_spent,
            "recency_days": recency_days("last_purchase_date", as_of),
        }
    )


def with_lifetime_metrics(totals: DataFrame, as_of: date) -> DataFrame:
    """Add spend, recency, ``avg_transaction_value`` and ``purchase_frequency`` to ``purchase_totals``."""
    frequency = purchase_frequency(
        "total_transactions", "first_purchase_date", "last_purchase_date"
    )
    return with_spend_and_recency(totals, as_of).withColumns(
        {
            "avg_transaction_value": mean_of_cents(
                "spent_cents", "priced_transactions"
            ),
            "purchase_frequency": frequency,
        }
    )


def fill_inactive(
    df: DataFrame, default_recency: int = NO_PURCHASE_RECENCY
) -> DataFrame:
    """Fill nulls for customers without purchases: zero counts and spend, and ``default_recency``. Dates stay null."""
    defaults = dict.fromkeys(_ZERO_FILL_COLUMNS, 0) | {"recency_days": default_recency}
    existing_columns = set(df.columns)
    return df.fillna(
        {name: value for name, value in defaults.items() if name in existing_columns}
    )


def customer_metrics(transactions: DataFrame, *, as_of: date) -> DataFrame:
    """Compute lifetime metrics for each customer ID in the transactions, including null.

    ``categories_purchased`` holds per-category counts such as ``Books=2|Toys=1``. Unlike a list of all
    purchases, it stays small for accounts with millions of transactions.
    """
    category_totals = purchase_totals(transactions, "customer_id", "product_category")
    entry = F.when(
        F.isnotnull("product_category"),
        F.struct("product_category", "total_transactions"),
    )
    category_counts = F.transform(
        F.sort_array(F.collect_list(entry)),
        lambda item: F.concat_ws(
            "=", item["product_category"], item["total_transactions"]
        ),
    )
    totals = category_totals.groupBy("customer_id").agg(
        *combined_totals(),
        F.array_join(category_counts, "|").alias("categories_purchased")
    )
    return with_lifetime_metrics(totals, as_of)


def customer_profile(
    customers: DataFrame, transactions: DataFrame, *, as_of: date
) -> DataFrame:
    """Join customers to their lifetime metrics, keeping non-buyers and dropping unknown customer IDs."""
    metrics = with_lifetime_metrics(purchase_totals(transactions, "customer_id"), as_of)
    return fill_inactive(customers.join(metrics, "customer_id", "left"))


def purchase_days(transactions: DataFrame) -> DataFrame:
    """Collect each buyer's distinct purchase dates, ascending, as ``days``. The date range bounds the array size."""
    return (
        transactions.filter(all_not_null("customer_id", "transaction_date"))
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("transaction_date")).alias("days"))
    )


def daily_purchases(transactions: DataFrame) -> DataFrame:
    """Aggregate purchase count (``purchases``) and spend (``cents``) per customer ID and ``day``."""
    by_day = filter_by_date(transactions).groupBy(
        "customer_id", F.col("transaction_date").alias("day")
    )
    return by_day.agg(F.count("*").alias("purchases"), sum_cents().alias("cents"))


def filter_by_date(
    transactions: DataFrame, *, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Return transactions with a non-null date within the given bounds, both inclusive."""
    day = F.col("transaction_date")
    condition = day.isNotNull()
    if since is not None:
        condition &= day >= since
    if until is not None:
        condition &= day <= until
    return transactions.filter(condition)
