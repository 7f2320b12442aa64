"""Jobs that score and segment customers and track segments over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import ANALYSIS_DATE, DEFAULT_POLICY, Policy
from patronage.functions.dates import month_end, month_ends
from patronage.operators import rfm, snapshots
from patronage.plans.profiles import build_profile, build_segmented_profile
from patronage.sources.shop import TpchShop, Shop
from patronage.sources.storage import JobOutput, materialize, overwrite_partitions
from patronage.sources.stored_table import StoredTable

# The wholesale (TPC-H) dataset ends on this date. Its large, infrequent orders need their own thresholds.
ORDERS_ANALYSIS_DATE = date(2001, 8, 1)
ORDERS_POLICY = Policy(
    recency_cuts=(60, 120, 240, 480),
    frequency_cuts=(14, 11, 9, 7),
    monetary_cuts=(3_500_000, 2_700_000, 2_200_000, 1_700_000),
)

_MEASURES = ("recency_days", "total_transactions", "total_spent")


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, and assign a segment."""
    segments_df = build_segmented_profile(Shop(spark, data_dir), as_of, policy)
    return segments_df.select(
        "customer_id", *_MEASURES, *rfm.SCORES, "rfm_score", "customer_segment"
    )


def segment_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the customer count, average spend and average transaction count per segment, largest first."""
    return rfm.segment_distribution(
        build_segmented_profile(Shop(spark, data_dir), as_of, policy)
    )


def rfm_segments_from_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ORDERS_ANALYSIS_DATE,
    policy: Policy = ORDERS_POLICY,
) -> DataFrame:
    """Segment customers from TPC-H ``customer`` and ``orders`` tables using dataset-specific thresholds."""
    segments_df = build_segmented_profile(TpchShop(spark, data_dir), as_of, policy)
    return segments_df.select(
        "customer_id", *_MEASURES, "rfm_score", "customer_segment"
    )


def rfm_quintile_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score and segment buyers by quintile, for datasets where fixed thresholds are unsuitable."""
    buyers_df = build_profile(Shop(spark, data_dir), as_of).filter(
        F.col("total_transactions") > 0
    )
    buyers_df = materialize(buyers_df.select("customer_id", *_MEASURES), "buyers")
    segments_df = rfm.rfm_segments(buyers_df, rfm.quintile_policy(buyers_df, policy))
    return segments_df.select("customer_id", *rfm.SCORES, "customer_segment")


def payment_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Break down each segment's transactions by payment method."""
    shop = Shop(spark, data_dir)
    return rfm.payment_by_segment(
        shop.customers, shop.transactions, as_of=as_of, policy=policy
    )


def category_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each segment's category preferences with those of the overall customer base."""
    shop = Shop(spark, data_dir)
    return rfm.category_by_segment(
        shop.customers, shop.transactions, as_of=as_of, policy=policy
    )


def monthly_segment_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
    months: int = 12,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Backfill customer segments for the last ``months`` month ends and summarize each snapshot.

    ``segment_snapshots`` is partitioned by date. Only the computed partitions are overwritten, so
    ``months=1`` recomputes a single snapshot.
    """
    shop = Shop(spark, data_dir)
    dates = month_ends(as_of, months)
    path = JobOutput(spark, "monthly_segment_snapshots", output_dir).path(
        "segment_snapshots"
    )
    snapshots_df = _build_snapshots(shop, dates, policy)
    overwrite_partitions(snapshots_df, path, ["snapshot_date"])
    stored_df = (
        spark.read.schema(snapshots_df.schema)
        .parquet(path)
        .filter(F.col("snapshot_date").isin(dates))
    )
    return snapshots.summarize_snapshots(stored_df, policy)


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count customers per segment transition since the month end three months before ``as_of``."""
    shop = Shop(spark, data_dir)
    transitions_df = snapshots.segment_migration(
        shop.customers,
        shop.transactions,
        start=month_end(as_of, months_back=3),
        end=as_of,
        policy=policy,
    )
    return transitions_df.withColumnRenamed("revenue", "quarter_revenue")


def segment_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    months: int = 12,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast segment sizes ``months`` ahead, assuming the transition rates of the last 12 snapshots hold."""
    return snapshots.segment_forecast(
        _build_snapshots(Shop(spark, data_dir), month_ends(as_of, 12), policy),
        months,
        policy,
    )


def refresh_segment_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally refresh the stored ``segment_export`` to ``as_of`` and report label changes.

    The first run initializes the export as of the previous month end. Only new and changed customers are
    upserted into the export and written to ``segment_changes/<as_of>``, which downstream systems should
    consume. Refreshes are idempotent. Returns every customer with current and previous labels.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "refresh_segment_export", output_dir)
    export_table = StoredTable(spark, output.path("segment_export"), ["customer_id"])

    def compute_labels(snapshot_date: date) -> DataFrame:
        return snapshots.compute_labels_as_of(
            shop.customers, shop.transactions, snapshot_date, policy
        )

    if not export_table.exists():
        initial_date = month_end(as_of, months_back=1)
        export_table.replace(
            compute_labels(initial_date), batch=initial_date.isoformat()
        )
    batch_id = as_of.isoformat()
    applied_batches = export_table.batches()
    if batch_id not in applied_batches[1:] and batch_id <= applied_batches[-1]:
        raise ValueError(
            f"cannot refresh to {batch_id}: the export is already at {applied_batches[-1]}"
        )
    previous_df = export_table.read(
        through=max(batch for batch in applied_batches if batch < batch_id)
    )

    if batch_id not in applied_batches:
        changes_df = snapshots.detect_label_changes(
            compute_labels(as_of), previous_df
        ).filter(F.col("change_type") != "same")
        changes_df = output.save(f"segment_changes/{batch_id}", changes_df)
        export_table.upsert(changes_df.select(previous_df.columns), batch=batch_id)
    return snapshots.detect_label_changes(
        export_table.read(through=batch_id), previous_df
    )


def _build_snapshots(shop: Shop, dates: Sequence[date], policy: Policy) -> DataFrame:
    return snapshots.segment_snapshots(shop.customers, shop.transactions, dates, policy)
