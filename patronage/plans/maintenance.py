"""Jobs that apply incoming changes to persisted tables. All are idempotent and safe to rerun after interruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import changes, incremental, membership
from patronage.sources.inbox import InputFileTracker
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput, ScratchScope, materialize
from patronage.sources.stored_table import StoredTable
from patronage.streaming.ledger import Ledger


def merge_customer_updates(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into ``customer_master`` and return the current customers.

    The first run initializes the master from the customer table. The latest change per customer takes
    precedence, so the feed can be split into batches, delivered out of order or replayed.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "merge_customer_updates", output_dir)
    master = StoredTable(spark, output.path("customer_master"), ["customer_id"])
    if not master.exists():
        master.replace(changes.initial_master(shop.customers))
    master.upsert(
        changes.get_master_upserts(master.read(), shop.read("customer_updates"))
    )
    return changes.current_customers(master.read())


def apply_transaction_corrections(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply amendments and cancellations to ``corrected_transactions`` and return the non-voided rows.

    Corrections accumulate in ``correction_log``, so they can arrive in batches, out of order or before their
    transaction. Unmatched corrections are listed in ``quarantine/corrections`` until it arrives. Later runs
    read only new input files, fetch only the affected rows, and upsert only those rows and new transactions.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "apply_transaction_corrections", output_dir)
    correction_files, transaction_files = (
        _create_file_tracker(shop, name, output)
        for name in ("transaction_corrections", "shop_transactions")
    )
    log = StoredTable(spark, output.path("correction_log"), ["correction_id"])
    target = StoredTable(
        spark, output.path("corrected_transactions"), ["transaction_id"]
    )
    unmatched = StoredTable(spark, _state_path(output, "waiting"), ["correction_id"])

    # Run IDs are sequential. The log records the run that ingested each correction; the target, the last applied run.
    run_id = len(log.batches())
    last_applied_run = int(target.batches()[-1]) if target.exists() else -1
    if (
        correction_files.has_news()
        or transaction_files.has_news()
        or not target.exists()
        or last_applied_run < run_id - 1
    ):
        with ScratchScope():
            log.upsert(
                log.missing(correction_files.rows())
                .distinct()
                .withColumn("run", F.lit(run_id))
            )
            rows = target.missing(
                transaction_files.rows().select(*changes.PURCHASE_COLUMNS)
            )
            corrections = log.read()
            pending = corrections.filter(F.col("run") > last_applied_run).drop("run")
            if target.exists():
                pending = materialize(
                    pending.unionByName(unmatched.read()).distinct(),
                    "pending-corrections",
                )
                rows = materialize(
                    rows.unionByName(target.read(keys_of=pending).select(rows.columns)),
                    "touched",
                )
                corrections = corrections.join(rows, "transaction_id", "left_semi")
            unmatched.replace(changes.unmatched_corrections(pending, rows))
            target.upsert(
                changes.corrected_transactions(rows, corrections), str(run_id)
            )
        correction_files.mark_read()
        transaction_files.mark_read()
    output.save("quarantine/corrections", unmatched.read())
    return target.read().filter(~F.col("is_void")).drop("is_void")


def incremental_customer_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge new transactions into ``customer_metrics``, batched by the calendar quarter they were received in.

    Each run reads only new input files, drops previously seen transactions, and aggregates the rest once.
    Each quarterly batch is then merged into the affected customers' rows and recorded as applied. After an
    interruption, the next run resumes from the first unapplied quarter.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "incremental_customer_metrics", output_dir)
    transaction_files = _create_file_tracker(shop, "shop_transactions", output)
    metrics = StoredTable(
        spark,
        output.path("customer_metrics"),
        ["customer_id"],
        schema=incremental.TOTALS,
    )
    staged = StoredTable(
        spark,
        _state_path(output, "staged"),
        ["batch", "customer_id"],
        schema=incremental.BATCH_TOTALS,
        partition_by=["batch"],
    )

    if staged.exists():
        _apply_quarterly_batches(staged, metrics)
    if transaction_files.has_news() or not staged.exists():
        purchases = (
            transaction_files.rows()
            .filter(F.isnotnull("customer_id"))
            .select(*incremental.PURCHASE_COLUMNS)
        )
        event_store = Ledger(
            purchases,
            _state_path(output, "purchases"),
            key="transaction_id",
            instant="received_at",
        )
        delivery_id = len(staged.batches())
        totals = incremental.batch_totals(event_store.admit(purchases, delivery_id))
        staged.replace(totals.sortWithinPartitions("batch"), str(delivery_id))
        transaction_files.mark_read()
        _apply_quarterly_batches(staged, metrics)
    return incremental.stored_metrics((metrics if metrics.exists() else staged).read())


def membership_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save ``membership_history``: the validity periods of each customer's membership levels (SCD Type 2)."""
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "membership_history", output_dir)
    history = membership.membership_history(
        shop.customers, shop.read("customer_updates")
    )
    return output.save("membership_history", history)


def revenue_by_membership_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the buyer's membership level at the time of purchase."""
    shop = Shop(spark, data_dir)
    updates = shop.read("customer_updates")
    return membership.revenue_by_membership_at_purchase(
        shop.customers, updates, shop.transactions
    )


def _apply_quarterly_batches(staged: StoredTable, metrics: StoredTable) -> None:
    totals = staged.read()
    delivery_id = staged.batches()[-1]
    for quarter in _list_staged_quarters(totals):
        batch_id = f"{quarter}-of-delivery-{delivery_id}"
        if batch_id not in metrics.batches():
            updates = totals.filter(F.col("batch") == quarter).drop("batch")
            if metrics.exists():
                updates = incremental.merge_totals(
                    metrics.read(keys_of=updates), updates
                )
            metrics.upsert(updates, batch_id)


def _list_staged_quarters(totals: DataFrame) -> list[int]:
    """List staged quarters, oldest first, scanning the data only if the partition paths do not identify them."""
    partition_values = {
        file.split("/")[-2].removeprefix("batch=") for file in totals.inputFiles()
    }
    if all(value.isdigit() for value in partition_values):
        return sorted(map(int, partition_values))
    return sorted(row.batch for row in totals.select("batch").distinct().collect())


def _create_file_tracker(shop: Shop, table: str, output: JobOutput) -> InputFileTracker:
    return InputFileTracker(shop, table, _state_path(output, f"files_of_{table}"))


def _state_path(output: JobOutput, name: str) -> str:
    return output.path(f"job_state/{output.job}/{name}")
