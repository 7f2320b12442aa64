"""Join a stream of campaign messages with a stream of purchases."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.campaigns import RESPONSE_DAYS, responses
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput
from patronage.streaming.ledger import Ledger, collect_event_dates
from patronage.streaming.runner import (
    append_batch,
    read_appended,
    run_stream,
    split_union,
    state_path,
)


def stream_campaign_conversions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Join each sent message to its customer's purchases in the next 7 days and append to ``conversions``.

    A match is written by the batch in which its second side arrives, which looks up the first in an event
    store. Either stream can therefore run arbitrarily far ahead without buffering rows in memory.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "stream_campaign_conversions", output_dir)
    has_customer = F.isnotnull("customer_id")
    messages = (
        shop.stream("campaign_contacts", files_per_batch)
        .filter(has_customer & ~F.col("is_holdout"))
        .select("contact_id", "customer_id", "campaign", "contacted_at")
    )
    purchases = (
        shop.stream("shop_transactions", files_per_batch)
        .filter(has_customer & (F.col("amount") > 0))
        .select("transaction_id", "customer_id", "amount", "received_at")
    )
    message_store = Ledger(
        messages,
        state_path(output, "messages"),
        key="contact_id",
        instant="contacted_at",
    )
    purchase_store = Ledger(
        purchases,
        state_path(output, "purchases"),
        key="transaction_id",
        instant="received_at",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        message_batch, purchase_batch = split_union(batch_df, 2)
        new_messages = message_store.admit(
            message_batch.filter(F.isnotnull("contact_id")), batch_id
        )
        new_purchases = purchase_store.admit(
            purchase_batch.filter(F.isnotnull("transaction_id")), batch_id
        )
        if batch_id == 0:
            matches = responses(new_messages, new_purchases)
        else:
            old_messages = message_store.earlier(
                batch_id,
                _shift_dates(
                    collect_event_dates(new_purchases), range(-RESPONSE_DAYS, 1)
                ),
            )
            old_purchases = purchase_store.earlier(
                batch_id,
                _shift_dates(
                    collect_event_dates(new_messages), range(RESPONSE_DAYS + 1)
                ),
            )
            matches = responses(old_messages.union(new_messages), new_purchases)
            matches = matches.union(responses(new_messages, old_purchases))
        append_batch(matches, output, "conversions", batch_id)

    combined_stream = messages.unionByName(purchases, allowMissingColumns=True)
    run_stream(combined_stream, process_batch, output, trigger_seconds=trigger_seconds)
    return read_appended(output, "conversions")


def _shift_dates(dates: Iterable[date], offsets: range) -> set[date]:
    return {day + timedelta(offset) for day in dates for offset in offsets}
