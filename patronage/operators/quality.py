"""Data quality checks, cleaning and deduplication for input data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.money import from_cents, to_cents
from patronage.operators.ranking import value_ranks
from patronage.operators.skew import prepare_build_side, lookup_join, prefilter_by_keys
from patronage.sources.feeds import VALID
from patronage.sources.schemas import TRANSACTION_SCHEMA

# Expected value ranges. Both bounds are inclusive.
EXPECTED_AGES = (18, 75)
EXPECTED_QUANTITIES = (1, 10)
HOURS = (0, 23)

# A misplaced decimal point inflates a price 100x; this threshold catches that even for low-priced items.
OUTLIER_FACTOR = 20

TRANSACTION_LABELS = ("product_category", "payment_method")

LOADED = "loaded"
DUPLICATE = "duplicate"


def data_quality_report(
    customers: DataFrame, transactions: DataFrame, *, as_of: date
) -> DataFrame:
    """Return checked and failed row counts for each check. A null value fails only its null check."""
    value_checks = {
        "null_amount": F.isnull("amount"),
        "amount_not_positive": F.col("amount") <= 0,
        "quantity_out_of_range": ~F.col("quantity").between(*EXPECTED_QUANTITIES),
        "hour_out_of_range": ~F.col("hour_of_day").between(*HOURS),
    }
    customer_and_date_checks = {
        "null_customer": F.isnull("customer_id"),
        "unknown_customer": F.isnotnull("customer_id") & F.isnull("is_known"),
        "null_date": F.isnull("transaction_date"),
        "future_date": F.col("transaction_date") > as_of,
        "before_registration": F.col("transaction_date") < F.col("registration_date"),
    }
    daily_counts = (
        transactions.groupBy("customer_id", "transaction_date")
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(check).alias(name) for name, check in value_checks.items()),
        )
        .join(customers.withColumn("is_known", F.lit(True)), "customer_id", "left")
    )
    failure_counts = {
        name: F.sum(F.when(check, F.col("rows")))
        for name, check in customer_and_date_checks.items()
    }
    failure_counts |= {name: F.sum(name) for name in value_checks}

    row_count = F.count("*")
    return (
        _run_checks(
            customers,
            row_count,
            {"age_out_of_range": F.count_if(~F.col("age").between(*EXPECTED_AGES))},
        )
        .unionByName(
            _run_checks(
                transactions,
                row_count,
                {"repeated_row": row_count - F.count_distinct("transaction_id")},
            )
        )
        .unionByName(_run_checks(daily_counts, F.sum("rows"), failure_counts))
    )


def amount_outliers(transactions: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return distinct purchases and refunds whose unit price is at least ``factor`` times the category median.

    Uses the exact median (the lower middle value for even counts), which unlike the mean is robust to
    outliers. Duplicates are counted once. Unit prices are in whole cents; a null or non-positive quantity
    is treated as 1.
    """
    unit_cents = F.floor(F.abs(to_cents()) / F.greatest("quantity", F.lit(1)))
    columns = ["transaction_id", "customer_id", "product_category", "amount"]
    priced = transactions.select(*columns, unit_cents.alias("unit_cents")).filter(
        F.col("unit_cents") > 0
    )
    unit_prices = priced.select(
        "transaction_id", "product_category", "unit_cents"
    ).distinct()
    # Build a non-null join key so that rows with a null category also match.
    join_key = F.concat_ws("=", F.lit("category"), "product_category").alias("category")
    medians = (
        value_ranks(unit_prices, "unit_cents", ["product_category"])
        .filter(
            "2 * rows_before < rows_total AND 2 * (rows_before + rows) >= rows_total"
        )
        .select(join_key, F.col("unit_cents").alias("median_cents"))
    )
    return (
        lookup_join(priced.select("*", join_key), medians, "category")
        .filter(F.col("unit_cents") >= factor * F.col("median_cents"))
        .select(*columns, from_cents("unit_cents"), from_cents("median_cents"))
        .toDF(*columns, "unit_price", "median_unit_price")
        .distinct()
    )


def clean_transactions(transactions: DataFrame, label_mappings: DataFrame) -> DataFrame:
    """Deduplicate transactions, standardize labels, and set invalid hours and quantities to null.

    Labels without a mapping become null; ``unmatched_labels`` lists them.
    """
    cleaned = transactions.withColumns(
        {
            "hour_of_day": F.when(
                F.col("hour_of_day").between(*HOURS), F.col("hour_of_day")
            ),
            "quantity": F.when(F.col("quantity") >= 1, F.col("quantity")),
        }
    )
    for field in TRANSACTION_LABELS:
        lookup = label_mappings.filter(F.col("field_name") == field).select(
            "spelling", "proper_label"
        )
        cleaned = (
            lookup_join(
                cleaned.withColumn("spelling", _normalize_label(field)),
                lookup,
                "spelling",
                "left",
            )
            .withColumn(field, F.col("proper_label"))
            .select(TRANSACTION_SCHEMA.names)
        )
    # Duplicates are still identical after cleaning, and distinct() deduplicates map-side before the shuffle.
    return cleaned.distinct()


def unmatched_labels(transactions: DataFrame, label_mappings: DataFrame) -> DataFrame:
    """Return unmapped labels with their row counts (including duplicates), most frequent first."""
    return (
        transactions.unpivot([], list(TRANSACTION_LABELS), "field_name", "label")
        .dropna()
        .groupBy("field_name", "label")
        .agg(F.count("*").alias("row_count"))
        .withColumn("spelling", _normalize_label("label"))
        .join(label_mappings, ["field_name", "spelling"], "left")
        .filter(F.isnull("proper_label"))
        .select("field_name", "label", "row_count")
        .sort(F.desc("row_count"), "field_name", "label")
    )


def deduplicate_new_lines(lines: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the ``line_id`` of the first valid line for each ``key`` not already in ``existing``.

    A feed is usually much smaller than its target table, so the table is prefiltered by the feed's keys. Keys
    are then matched with a union and aggregation, which handles any number of duplicates without fan-out.
    """
    candidates = lines.filter(F.col("status") == VALID).select(key, "line_id")
    return (
        candidates.unionByName(
            prefilter_by_keys(existing.select(key), candidates, key),
            allowMissingColumns=True,
        )
        .groupBy(key)
        .agg(
            F.min("line_id").alias("line_id"),
            F.bool_or(F.isnull("line_id")).alias("is_known"),
        )
        .filter(~F.col("is_known"))
        .select("line_id")
    )


def mark_duplicates(lines: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Mark valid lines as ``loaded`` if selected by ``deduplicate_new_lines``, otherwise as ``duplicate``."""
    status = (
        F.when(F.col("status") != VALID, F.col("status"))
        .when(F.col("is_first"), LOADED)
        .otherwise(DUPLICATE)
    )
    flagged = lines.join(
        prepare_build_side(new_ids.withColumn("is_first", F.lit(True)), "line_id"),
        "line_id",
        "left",
    )
    return flagged.withColumn("status", status).drop("is_first")


def _normalize_label(label_col: str) -> Column:
    return F.lower(F.trim(label_col))


def _run_checks(
    df: DataFrame, checked_count: Column, failure_counts: dict[str, Column]
) -> DataFrame:
    counts = df.agg(
        F.zeroifnull(checked_count).alias("checked_rows"),
        *(F.zeroifnull(count).alias(name) for name, count in failure_counts.items()),
    )
    report = counts.unpivot(
        "checked_rows", list(failure_counts), "check_name", "failed_rows"
    )
    return report.select("check_name", "checked_rows", "failed_rows")
