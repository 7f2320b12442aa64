"""Single-row summaries of the input tables and the customer base."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.config import DEFAULT_POLICY, Policy
from patronage.functions.money import exact_mean, exact_sum, from_cents
from patronage.operators.churn import at_risk_totals, is_high_risk
from patronage.operators.profile import total_aggregates
from patronage.sources.storage import materialize, create_small_df


def describe_schemas(**tables: DataFrame) -> DataFrame:
    """List the name, position and data type of each column in the given tables."""
    rows = [
        (table_name, position, column_name, data_type)
        for table_name, df in tables.items()
        for position, (column_name, data_type) in enumerate(df.dtypes, start=1)
    ]
    spark = next(iter(tables.values())).sparkSession
    schema = "table_name string, position int, column_name string, data_type string"
    return create_small_df(spark, rows, schema).coalesce(1)


def compute_amount_stats(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and the min, max, mean and sample standard deviation of ``amount``."""
    return transactions.agg(*_amount_aggregates())


def sales_totals(transactions: DataFrame, *keys: str) -> tuple[DataFrame, ...]:
    """Compute overall and per-key sales totals in a single pass over the transactions.

    The first result has the ``compute_amount_stats`` columns and ``total_revenue``. One result per key follows.
    """
    grouped = transactions.groupingSets([[], *([key] for key in keys)], *keys)
    grouped_by = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys)).alias(
        "grouped_by"
    )
    df = materialize(
        grouped.agg(grouped_by, *_amount_aggregates(), *total_aggregates(transactions)),
        "sales-totals",
    )
    revenue = from_cents("spent_cents").alias("total_revenue")
    stats_df = df.filter(F.isnull("grouped_by")).select(
        *compute_amount_stats(transactions).columns, revenue
    )
    # Grouping sets return no rows for empty input, so aggregate again to guarantee one row.
    stats_df = stats_df.agg(
        *(F.first(name).alias(name) for name in stats_df.columns)
    ).fillna(0, ["transaction_count"])
    return stats_df, *(df.filter(F.col("grouped_by") == key) for key in keys)


def data_exploration(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the row counts of both tables with the statistics from ``compute_amount_stats``."""
    return with_customer_count(compute_amount_stats(transactions), customers)


def with_customer_count(stats: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_count`` to a precomputed ``compute_amount_stats`` result, as in ``data_exploration``."""
    return stats.select(
        customers.agg(F.count("*")).scalar().alias("customer_count"), "*"
    )


def count_table_rows(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return only the row counts, which Parquet provides without scanning any columns."""
    return data_exploration(customers, transactions).select(
        "customer_count", "transaction_count"
    )


def executive_summary(
    profile: DataFrame, transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the headline KPIs. Revenue covers all transactions, including those with no matching customer."""
    return build_executive_summary(
        profile, transactions.agg(exact_sum().alias("total_revenue")), policy
    )


def build_executive_summary(
    profile: DataFrame, sales: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build ``executive_summary`` using the precomputed ``total_revenue`` in the single-row ``sales``."""
    active_count = F.count_if(~is_high_risk(policy))
    active_pct = F.try_divide(active_count * 100, F.count("*"))
    metrics_df = profile.agg(
        F.count("*").alias("total_customers"),
        active_count.alias("active_customers"),
        active_pct.alias("active_pct"),
        exact_mean("total_spent").alias("avg_lifetime_value"),
        active_pct.alias("retention_pct"),
        *at_risk_totals(policy),
    )
    return metrics_df.select(
        sales.select("total_revenue").scalar().alias("total_revenue"), "*"
    )


def _amount_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transaction_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        exact_mean("amount").alias("avg_amount"),
        F.stddev_samp("amount").alias("stddev_amount"),
    ]
