"""Streaming revenue totals that count each purchase exactly once, despite duplicate or late delivery."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.money import from_cents, sum_cents
from patronage.operators.profile import filter_by_date
from patronage.operators.skew import prefilter_by_keys
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput, ScratchScope, materialize
from patronage.sources.stored_table import StoredTable
from patronage.streaming.ledger import Ledger
from patronage.streaming.runner import run_stream, state_path

# A purchase is late if it is received more than this many days after its transaction date.
ON_TIME_DAYS = 7

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

_EVENT_COLUMNS = ("transaction_id", "received_at", "amount")


def stream_daily_category_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Maintain purchase counts and revenue in ``daily_category_revenue``, counting late arrivals separately."""
    output = JobOutput(spark, "stream_daily_category_revenue", output_dir)
    keys = ["transaction_date", "product_category"]
    purchases = filter_by_date(
        Shop(spark, data_dir).stream("shop_transactions", files_per_batch)
    )

    def aggregate(new_purchases: DataFrame) -> DataFrame:
        is_late = (
            F.datediff(F.to_date("received_at"), "transaction_date") > ON_TIME_DAYS
        )
        return new_purchases.groupBy(keys).agg(
            F.count_if(~is_late).alias("transaction_count"),
            sum_cents(F.when(~is_late, F.col("amount"))).alias("cents"),
            F.count_if(is_late).alias("late_count"),
            sum_cents(F.when(is_late, F.col("amount"))).alias("late_cents"),
        )

    table = StoredTable(spark, output.path("daily_category_revenue"), keys)
    _run_deduplicated_aggregation(
        purchases.select(*_EVENT_COLUMNS, *keys),
        aggregate,
        table,
        output,
        trigger_seconds,
    )
    return table.read().select(
        *keys,
        "transaction_count",
        from_cents("cents").alias("revenue"),
        "late_count",
        from_cents("late_cents").alias("late_revenue"),
    )


def stream_location_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Maintain revenue received by customer location in ``location_revenue``, in 24-hour windows sliding by 6 hours.

    Purchases without a known customer are grouped under a null location.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "stream_location_revenue", output_dir)
    keys = ["window_start", "location"]
    purchases = shop.stream("shop_transactions", files_per_batch)

    def aggregate(new_purchases: DataFrame) -> DataFrame:
        # Pre-aggregate into six-hour buckets: this reduces skew from high-volume customers before the join,
        # and only the bucket totals are expanded into the overlapping windows.
        measures = [F.sum(name).alias(name) for name in ("transaction_count", "cents")]
        buyers = prefilter_by_keys(
            shop.customers,
            new_purchases.select("customer_id").distinct(),
            "customer_id",
        )
        return (
            new_purchases.withColumn(
                "slot", F.window("received_at", WINDOW_SLIDE)["start"]
            )
            .groupBy("customer_id", "slot")
            .agg(F.count("*").alias("transaction_count"), sum_cents().alias("cents"))
            .join(buyers, "customer_id", "left")
            .groupBy("location", "slot")
            .agg(*measures)
            .withColumn(
                "window_start", F.window("slot", WINDOW_LENGTH, WINDOW_SLIDE)["start"]
            )
            .groupBy(keys)
            .agg(*measures)
        )

    table = StoredTable(spark, output.path("location_revenue"), keys)
    _run_deduplicated_aggregation(
        purchases.select(*_EVENT_COLUMNS, "customer_id"),
        aggregate,
        table,
        output,
        trigger_seconds,
    )
    return table.read().select(
        *keys, "transaction_count", from_cents("cents").alias("revenue")
    )


def _run_deduplicated_aggregation(
    purchases: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: StoredTable,
    output: JobOutput,
    trigger_seconds: int | None,
) -> None:
    """Run the stream: deduplicate each batch, apply ``aggregate`` and add the result to the totals in ``table``."""
    event_store = Ledger(
        purchases,
        state_path(output, "purchases"),
        key="transaction_id",
        instant="received_at",
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = aggregate(event_store.admit(batch_df, batch_id))
        with ScratchScope():
            if table.exists():
                totals_df = materialize(totals_df, "batch-totals")
                measures = [
                    F.sum(name).alias(name)
                    for name in totals_df.columns
                    if name not in table.keys
                ]
                totals_df = (
                    table.read(keys_of=totals_df)
                    .unionByName(totals_df)
                    .groupBy(table.keys)
                    .agg(*measures)
                )
            table.upsert(totals_df, str(batch_id))
        table.expire()

    run_stream(purchases, update_totals, output, trigger_seconds=trigger_seconds)
