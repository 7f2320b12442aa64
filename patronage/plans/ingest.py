"""Jobs that profile, ingest and clean the input data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.concurrency import run_concurrently
from patronage.config import ANALYSIS_DATE
from patronage.operators import quality, summary
from patronage.sources import feeds
from patronage.sources.schemas import CUSTOMER_SCHEMA, TRANSACTION_SCHEMA
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput, materialize


def data_exploration(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count customers and transactions and summarize amounts; the ``schemas`` report lists the columns."""
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "data_exploration", output_dir)
    customers = shop.customers
    transactions = shop.transactions
    output.report(
        "schemas",
        summary.describe_schemas(
            shop_customers=customers, shop_transactions=transactions
        ),
    )
    return output.report(
        "data_exploration", summary.data_exploration(customers, transactions)
    )


def data_quality_report(
    spark: SparkSession, data_dir: str, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Count the duplicates, nulls, unknown customers and invalid values that would skew an analysis."""
    shop = Shop(spark, data_dir)
    return quality.data_quality_report(shop.customers, shop.transactions, as_of=as_of)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-amount outliers per category, which are likely data entry errors that inflate customer spend."""
    return quality.amount_outliers(Shop(spark, data_dir).transactions)


def clean_transactions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save ``clean_transactions``: deduplicated, with normalized labels and no invalid hours or quantities.

    The ``unmatched_labels`` report lists the spellings missing from the lookup table.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "clean_transactions", output_dir)
    transactions = shop.transactions
    label_lookup = shop.read("label_spellings")
    output.report(
        "unmatched_labels", quality.unmatched_labels(transactions, label_lookup)
    )
    return output.save(
        "clean_transactions", quality.clean_transactions(transactions, label_lookup)
    )


def load_transaction_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load point-of-sale JSON lines into ``new_transactions``, quarantining invalid and duplicate lines.

    Rejected lines go to ``quarantine/transactions`` with their status and raw text. A rerun overwrites both
    tables. Returns every line's status, with the transaction fields for loaded lines.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "load_transaction_feed", output_dir)
    lines = feeds.parse_transaction_lines(
        feeds.repartition_lines(shop.read("transaction_feed"))
    )
    return _route_parsed_lines(
        lines, shop.transactions, TRANSACTION_SCHEMA.names, output, "transactions"
    )


def load_signup_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load CSV sign-ups into ``new_customers``, quarantining invalid lines and existing customers.

    Rejected lines go to ``quarantine/customers`` with their status and raw text; headers go to neither table.
    A rerun overwrites both tables. Returns every line's status, with the customer fields for loaded lines.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "load_signup_feed", output_dir)
    lines = feeds.parse_signup_lines(feeds.repartition_lines(shop.read("signup_feed")))
    return _route_parsed_lines(
        lines, shop.customers, CUSTOMER_SCHEMA.names, output, "customers"
    )


def _route_parsed_lines(
    parsed: DataFrame,
    existing: DataFrame,
    fields: list[str],
    output: JobOutput,
    name: str,
) -> DataFrame:
    """Write accepted and quarantined lines, deduplicating on ``fields[0]``, and return every line's outcome."""
    # Materialize the expensive steps (parsing and the lookup of existing keys), since both outputs need them.
    parsed = materialize(parsed, "parsed-lines")
    first_occurrences = materialize(
        quality.deduplicate_new_lines(parsed, existing, key=fields[0]), "first-lines"
    )
    lines = quality.mark_duplicates(parsed, first_occurrences)
    status = F.col("status")
    accepted = lines.filter(status == quality.LOADED).select("line_id", *fields)
    rejected = lines.filter(~status.isin(quality.LOADED, feeds.HEADER)).drop(*fields)
    writes = [
        partial(output.save, f"new_{name}", accepted),
        partial(output.save, f"quarantine/{name}", rejected),
    ]
    loaded, quarantined = run_concurrently(output.spark, writes)
    headers = parsed.filter(status == feeds.HEADER)
    not_loaded = quarantined.select("line_id", "status").unionByName(
        headers.select("line_id", "status")
    )
    loaded = loaded.select("line_id", F.lit(quality.LOADED).alias("status"), *fields)
    return loaded.unionByName(not_loaded, allowMissingColumns=True)
