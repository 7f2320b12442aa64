"""Streaming validation of the point-of-sale transaction feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.money import (
    oversized_amount_or_null,
    round_to_cents,
    add_oversized_total,
)
from patronage.sources.feeds import VALID, parse_transaction_lines, repartition_lines
from patronage.sources.schemas import TRANSACTION_SCHEMA
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput, cached
from patronage.streaming.runner import append_batch, read_appended, run_stream

_LANDING_TABLE = "landed_transactions"
_QUARANTINE_TABLE = "quarantine/till_lines"


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Append valid feed lines to ``landed_transactions`` and invalid ones to ``quarantine/till_lines``.

    Returns line counts by source file and status, with the total amount of the valid lines, so that each
    terminal's uploads can be reconciled. Duplicate transaction IDs are left for the downstream load to detect.
    """
    output = JobOutput(spark, "stream_feed_ingest", output_dir)
    feed = Shop(spark, data_dir).stream("transaction_feed", files_per_batch)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status") == VALID
        with cached(parse_transaction_lines(repartition_lines(batch_df))) as lines:
            append_batch(
                lines.filter(is_valid).drop("status", "raw_line"),
                output,
                _LANDING_TABLE,
                batch_id,
            )
            append_batch(
                lines.filter(~is_valid).drop(*TRANSACTION_SCHEMA.names),
                output,
                _QUARANTINE_TABLE,
                batch_id,
            )

    run_stream(feed, route_batch, output, trigger_seconds=trigger_seconds)
    valid_df = read_appended(output, _LANDING_TABLE).withColumn("status", F.lit(VALID))
    total_amount = add_oversized_total(
        F.sum(round_to_cents("amount")), F.sum(oversized_amount_or_null("amount"))
    )
    return (
        valid_df.unionByName(
            read_appended(output, _QUARANTINE_TABLE), allowMissingColumns=True
        )
        .groupBy("file_name", "status")
        .agg(F.count("*").alias("line_count"), total_amount.alias("total_amount"))
    )
