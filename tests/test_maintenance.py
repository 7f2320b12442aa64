"""Stored tables are consistent across split, out-of-order and replayed input, and interrupted runs."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pytest

from patronage.plans import maintenance, segments
from patronage.sources import stored_table
from patronage.sources.storage import write_with_marker
from patronage.sources.stored_table import StoredTable
from tests.results import assert_tables_equal, query, run_reference_sql
from tests.shops import (
    append_input_file,
    make_input_df,
    noon,
    make_edge_case_tables,
    make_purchase,
    write_shop,
)
from tests.stops import stopped_while_writing

TABLES = make_edge_case_tables()


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def corrupt_table_files(shop, table_name):
    """Zero out a table's files so that any read fails, preserving their size and modification time."""
    for path in Path(shop, f"{table_name}.parquet").iterdir():
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


@pytest.mark.parametrize(
    ("job", "feed", "instant", "table"),
    [
        (
            maintenance.merge_customer_updates,
            "customer_updates",
            "changed_at",
            "customer_master",
        ),
        (
            maintenance.apply_transaction_corrections,
            "transaction_corrections",
            "corrected_at",
            "corrected_trans",
        ),
    ],
)
def test_merge_handles_out_of_order_batches_failure_and_replay(
    spark, odd_shop, tmp_path, job, feed, instant, table
):
    rows = sorted(TABLES[feed], key=lambda row: row[instant], reverse=True)
    midpoint = len(rows) // 2
    newer_shop = write_shop(tmp_path / "newer", **TABLES | {feed: rows[:midpoint]})
    older_shop = write_shop(tmp_path / "older", **TABLES | {feed: rows[midpoint:]})
    output_dir = tmp_path / "output"
    expected = run_reference_sql(job.__name__, odd_shop)

    job(spark, newer_shop, output_dir=output_dir)
    with stopped_while_writing(table):
        job(spark, older_shop, output_dir=output_dir)
    assert_tables_equal(job(spark, older_shop, output_dir=output_dir), expected)
    assert_tables_equal(job(spark, odd_shop, output_dir=output_dir), expected)


def test_unmatched_corrections_are_quarantined_until_transaction_arrives(
    spark, odd_shop, tmp_path
):
    partial_shop = write_shop(
        tmp_path / "early",
        **TABLES | {"shop_transactions": TABLES["shop_transactions"][:500]},
    )
    unmatched_sql = "SELECT DISTINCT * FROM transaction_corrections ANTI JOIN shop_transactions USING (transaction_id)"
    for shop in (partial_shop, odd_shop):
        corrected_df = maintenance.apply_transaction_corrections(
            spark, shop, output_dir=tmp_path / "output"
        )
        assert_tables_equal(
            corrected_df, run_reference_sql("apply_transaction_corrections", shop)
        )
        expected = query(shop, unmatched_sql)
        quarantine_df = spark.read.parquet(
            str(tmp_path / "output/quarantine/corrections")
        )
        assert_tables_equal(quarantine_df.select(expected.column_names), expected)


def test_metrics_extend_partial_quarter_and_resume_after_failure(
    spark, odd_shop, tmp_path
):
    received = [
        row
        for row in TABLES["shop_transactions"]
        if row["received_at"] < datetime(2023, 8, 15)
    ]
    output_dir = tmp_path / "output"
    maintenance.incremental_customer_metrics(
        spark, write_shop(tmp_path, shop_transactions=received), output_dir=output_dir
    )
    initial_mtimes = get_parquet_mtimes(output_dir)

    with stopped_while_writing("20241-of-delivery"):
        maintenance.incremental_customer_metrics(spark, odd_shop, output_dir=output_dir)
    assert (
        StoredTable(spark, str(output_dir / "customer_metrics"), ["customer_id"])
        .batches()[-1]
        .startswith("20234")
    )

    for _ in range(2):
        metrics_df = maintenance.incremental_customer_metrics(
            spark, odd_shop, output_dir=output_dir
        )
        assert_tables_equal(
            metrics_df, run_reference_sql("incremental_customer_metrics", odd_shop)
        )
    assert initial_mtimes.items() <= get_parquet_mtimes(output_dir).items()


def test_metrics_with_late_and_duplicate_purchases_match_full_recompute(
    spark, tmp_path
):
    q2_date = date(2024, 5, 10)
    q4_date = date(2024, 11, 10)
    initial_rows = [
        make_purchase("T1", "C1", q2_date),
        make_purchase("T2", "C1", q4_date),
    ]
    at_watermark = make_purchase("T3", "C2", q4_date)
    before_watermark = make_purchase("T4", "C3", date(2024, 11, 9))
    late_rows = [
        at_watermark,
        before_watermark,
        make_purchase("T5", "C1", date(2024, 5, 11)),
        initial_rows[0],
    ]
    shop = write_shop(tmp_path / "shop", shop_transactions=initial_rows)
    output_dir = tmp_path / "output"
    maintenance.incremental_customer_metrics(spark, shop, output_dir=output_dir)

    corrupt_table_files(shop, "shop_transactions")
    append_input_file(shop, "shop_transactions", late_rows)
    resumed_df = maintenance.incremental_customer_metrics(
        spark, shop, output_dir=output_dir
    )
    counts_df = resumed_df.select("customer_id", "total_transactions", "batches_seen")
    assert sorted(counts_df.collect()) == [("C1", 3, 2), ("C2", 1, 1), ("C3", 1, 1)]
    full_shop = write_shop(
        tmp_path / "whole", shop_transactions=initial_rows + late_rows
    )
    assert_tables_equal(
        resumed_df, run_reference_sql("incremental_customer_metrics", full_shop)
    )


def test_quarterly_merge_joins_once_and_prunes_staged_partitions(
    spark, odd_shop, written_plans
):
    metrics_df = maintenance.incremental_customer_metrics(spark, odd_shop)
    assert_tables_equal(
        metrics_df, run_reference_sql("incremental_customer_metrics", odd_shop)
    )
    merge_plans = [plan for plan in written_plans if "/customer_metrics/" in plan]
    assert len(merge_plans) > 4
    for plan in merge_plans:
        scans = [line for line in plan.splitlines() if "FileScan" in line]
        assert plan.count("LeftOuter") == 1 and len(scans) <= 4
        assert all(
            "PartitionFilters: [isnotnull(batch" in scan
            for scan in scans
            if "/staged/" in scan
        )


def test_metrics_resume_from_unpartitioned_staged_totals(spark, tmp_path, monkeypatch):
    rows = [
        make_purchase(f"T{month}", "C1", date(2024, month, 10)) for month in (2, 5, 8)
    ]
    shop = write_shop(tmp_path / "shop", shop_transactions=rows)
    output_dir = tmp_path / "output"
    with monkeypatch.context() as patch, stopped_while_writing("20242-of-delivery"):
        patch.setattr(
            stored_table,
            "write_with_marker",
            lambda df, path, *_: write_with_marker(df, path),
        )
        maintenance.incremental_customer_metrics(spark, shop, output_dir=output_dir)
    resumed_df = maintenance.incremental_customer_metrics(
        spark, shop, output_dir=output_dir
    )
    assert_tables_equal(
        resumed_df, run_reference_sql("incremental_customer_metrics", shop)
    )


def test_metrics_handle_null_empty_and_duplicate_batches(spark, tmp_path):
    null_id_row = make_purchase("T1", None, date(2024, 5, 10))
    blank_row = make_purchase("T2", "", None, amount=None)
    shop = write_shop(tmp_path / "shop")
    for rows in ([null_id_row], [], [blank_row, blank_row], [blank_row]):
        append_input_file(shop, "shop_transactions", rows)
        metrics_df = maintenance.incremental_customer_metrics(
            spark, shop, output_dir=tmp_path / "output"
        )
        assert_tables_equal(
            metrics_df, run_reference_sql("incremental_customer_metrics", shop)
        )


def test_replaced_file_is_reprocessed(spark, tmp_path):
    rows = [make_purchase(f"T{i}", "C1", date(2024, 5, 10)) for i in range(3)]
    shop = write_shop(tmp_path / "shop", shop_transactions=rows[:1])
    maintenance.incremental_customer_metrics(
        spark, shop, output_dir=tmp_path / "output"
    )
    Path(shop, "shop_transactions.parquet/part-000.parquet").unlink()
    append_input_file(shop, "shop_transactions", rows)
    metrics_df = maintenance.incremental_customer_metrics(
        spark, shop, output_dir=tmp_path / "output"
    )
    assert metrics_df.first().total_transactions == 3


def test_incremental_read_preserves_partition_columns(spark, tmp_path):
    purchases_df = make_input_df(
        spark, "shop_transactions", [make_purchase("T1", "C1", date(2024, 5, 10))]
    )
    purchases_df.write.partitionBy("transaction_date").parquet(
        f"{tmp_path}/a shop/shop_transactions.parquet"
    )
    metrics_df = maintenance.incremental_customer_metrics(spark, f"{tmp_path}/a shop")
    assert metrics_df.first().last_purchase_date == date(2024, 5, 10)


def test_new_correction_rewrites_only_affected_row(spark, tmp_path):
    day = date(2024, 5, 10)
    shop = write_shop(
        tmp_path / "shop",
        shop_transactions=[make_purchase(f"T{i}", "C1", day) for i in range(500)],
    )
    maintenance.apply_transaction_corrections(spark, shop, output_dir=tmp_path)

    corrupt_table_files(shop, "shop_transactions")
    correction = {
        "correction_id": 1,
        "transaction_id": "T7",
        "corrected_at": noon(day),
        "is_void": False,
    }
    append_input_file(shop, "transaction_corrections", [correction | {"amount": 3.0}])
    corrected_df = maintenance.apply_transaction_corrections(
        spark, shop, output_dir=tmp_path
    )
    assert corrected_df.count() == 500
    assert corrected_df.filter("correction_count > 0").collect() == [
        ("T7", "C1", day, "Books", 3.0, 1)
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/corrected_transactions/*-changes-*").count()
        == 1
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine/corrections").isEmpty()


@pytest.mark.parametrize("stop_at", ["segment_changes", "changes-2024-12-31"])
def test_segment_export_refresh_is_idempotent(spark, odd_shop, tmp_path, stop_at):
    expected = run_reference_sql("refresh_segment_export", odd_shop)
    with stopped_while_writing(stop_at):
        segments.refresh_segment_export(spark, odd_shop, output_dir=tmp_path)
    for _ in range(2):
        assert_tables_equal(
            segments.refresh_segment_export(spark, odd_shop, output_dir=tmp_path),
            expected,
        )
        changes_df = spark.read.parquet(str(tmp_path / "segment_changes/2024-12-31"))
        assert_tables_equal(
            changes_df, expected.filter(pc.field("change_type") != "same")
        )
    with pytest.raises(ValueError, match="already at 2024-12-31"):
        segments.refresh_segment_export(
            spark, odd_shop, output_dir=tmp_path, as_of=date(2024, 12, 15)
        )


def test_snapshot_rerun_overwrites_only_its_partition(spark, odd_shop, tmp_path):
    segments.monthly_segment_snapshots(spark, odd_shop, output_dir=tmp_path)
    snapshot_dir = tmp_path / "segment_snapshots"
    initial_mtimes = get_parquet_mtimes(snapshot_dir)
    expected = spark.read.parquet(str(snapshot_dir)).toArrow()
    assert len({path.parent for path in initial_mtimes}) == 12

    segments.monthly_segment_snapshots(
        spark, odd_shop, output_dir=tmp_path, as_of=date(2024, 6, 30), months=1
    )
    overwritten = {
        path.parent.name
        for path, _ in initial_mtimes.items() ^ get_parquet_mtimes(snapshot_dir).items()
    }
    assert overwritten == {"snapshot_date=2024-06-30"}
    assert_tables_equal(spark.read.parquet(str(snapshot_dir)), expected)
