"""Maintain customer segments and churn alerts from a stream of purchases.

Both jobs are streaming aggregations in update mode. Purchases are pre-aggregated before the shuffle, so
high-volume customers do not cause skew, and each batch emits only the customers that it updated.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import ANALYSIS_DATE, DEFAULT_POLICY, Policy
from patronage.operators.churn import churn_risk
from patronage.operators.profile import filter_by_date, purchase_days, purchase_totals
from patronage.operators.rfm import segment_totals
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput
from patronage.sources.stored_table import StoredTable
from patronage.streaming.runner import run_stream


def stream_customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
    files_per_batch: int | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Maintain each buyer's totals, segment and churn tier in ``live_segments``, using the batch jobs' rules.

    The returned labels are recomputed from the stored totals, so they are correct for ``as_of`` even for
    customers with no purchases since an earlier run.
    """
    output = JobOutput(spark, "stream_customer_segments", output_dir)
    purchases = Shop(spark, data_dir).stream("shop_transactions", files_per_batch)
    total_cols = [
        "customer_id",
        "total_transactions",
        "spent_cents",
        "last_purchase_date",
    ]
    label_cols = [
        "total_spent",
        "recency_days",
        "rfm_score",
        "customer_segment",
        "churn_risk",
    ]

    def add_labels(df: DataFrame) -> DataFrame:
        return churn_risk(
            segment_totals(df.select(total_cols), as_of, policy), policy
        ).select(total_cols + label_cols)

    updates_df = add_labels(
        purchase_totals(purchases.filter(F.isnotnull("customer_id")), "customer_id")
    )
    stored_df = _upsert_stream(updates_df, output, "live_segments", trigger_seconds)
    return add_labels(stored_df).select(
        "customer_id", "total_transactions", *label_cols
    )


def stream_churn_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
    files_per_batch: int | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Record an alert in ``churn_alerts`` each time a buyer becomes high-risk, with the date they returned, if any.

    A customer's alerts are stored as one array and replaced together, so a late purchase can add, update or
    retract them. The array includes the future alert that applies if the customer does not return. Only alerts
    due by ``as_of`` are returned, so they appear as the date advances, even without new purchases. Stored alerts
    reflect the ``policy`` they were created with; to change it, start over in a new ``output_dir``.
    """
    output = JobOutput(spark, "stream_churn_alerts", output_dir)
    purchases = filter_by_date(
        Shop(spark, data_dir).stream("shop_transactions", files_per_batch)
    )
    updates_df = purchase_days(purchases).select(
        "customer_id", _build_churn_alerts(policy).alias("alerts")
    )
    stored_df = _upsert_stream(updates_df, output, "churn_alerts", trigger_seconds)
    return (
        stored_df.select("customer_id", F.inline("alerts"))
        .filter(F.col("alert_date") <= as_of)
        .withColumn(
            "returned_on", F.when(F.col("returned_on") <= as_of, F.col("returned_on"))
        )
    )


def _build_churn_alerts(policy: Policy) -> Column:
    """Build an alert for each gap in a customer's sorted purchase ``days`` that is long enough to be high-risk."""

    def build_gap(purchase_date: Column, index: Column) -> Column:
        return F.struct(
            purchase_date.alias("last_purchase_date"),
            F.date_add(purchase_date, policy.high_risk_days + 1).alias("alert_date"),
            F.get("days", index + 1).alias("returned_on"),
        )

    def is_high_risk(gap: Column) -> Column:
        return gap["returned_on"].isNull() | (gap["returned_on"] > gap["alert_date"])

    return F.filter(F.transform("days", build_gap), is_high_risk)


def _upsert_stream(
    updates_df: DataFrame,
    output: JobOutput,
    table_name: str,
    trigger_seconds: int | None,
) -> DataFrame:
    table = StoredTable(output.spark, output.path(table_name), ["customer_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in table.batches():
            # Spark only commits a batch's state when its rows are computed, so a replayed batch must still run.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, str(batch_id))
            table.expire()

    run_stream(
        updates_df, upsert_batch, output, mode="update", trigger_seconds=trigger_seconds
    )
    return table.read()
