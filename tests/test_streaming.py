"""Streams give the batch answer whatever the arrival order, batch boundaries, copies and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from patronage.streaming import conversions, customers, feed, ledger, revenue
from patronage.streaming.ledger import Ledger
from patronage.streaming.runner import run_stream, split_union
from tests.results import assert_tables_equal, run_reference_sql
from tests.shops import (
    append_input_file,
    make_input_df,
    make_edge_case_tables,
    make_purchase,
    write_shop,
)
from tests.stops import stopped_while_writing
from tests.together import run_concurrent_subtests

TABLES = make_edge_case_tables()
STREAMED_TABLES = ("shop_transactions", "transaction_feed", "campaign_contacts")
LAST_WRITES = {
    feed.stream_feed_ingest: "/quarantine/",
    customers.stream_customer_segments: "/live_segments/",
    customers.stream_churn_alerts: "/churn_alerts/",
    revenue.stream_daily_category_revenue: "/daily_category_revenue/",
    revenue.stream_location_revenue: "/location_revenue/",
    conversions.stream_campaign_conversions: "/conversions/",
}


def get_batch_rows(table, number):
    return TABLES[table][number::4]


def test_shuffled_batches_with_stops_during_and_after_a_write(
    spark, odd_shop, tmp_path, subtests
):
    def check(job):
        folder = tmp_path / job.__name__
        last_write = LAST_WRITES[job]
        shop = write_shop(
            folder / "shop",
            **TABLES | {table: get_batch_rows(table, 0) for table in STREAMED_TABLES},
        )

        def run():
            return job(spark, shop, output_dir=folder / "output", files_per_batch=1)

        assert_tables_equal(run(), run_reference_sql(job.__name__, shop))
        for table in STREAMED_TABLES:
            for rows in (
                get_batch_rows(table, 1),
                [],
                get_batch_rows(table, 2) + get_batch_rows(table, 3),
            ):
                append_input_file(shop, table, rows)
        with stopped_while_writing(last_write):
            run()
        with stopped_while_writing(last_write, finished=True):
            run()
        assert_tables_equal(run(), run_reference_sql(job.__name__, odd_shop))

    run_concurrent_subtests(subtests, check, LAST_WRITES)
    assert not spark.streams.active


@pytest.mark.parametrize("behind", ["campaign_contacts", "shop_transactions"])
def test_either_stream_may_run_ahead(spark, odd_shop, tmp_path, behind):
    shop = write_shop(tmp_path / "shop", **TABLES | {behind: []})
    assert conversions.stream_campaign_conversions(
        spark, shop, output_dir=tmp_path / "output"
    ).isEmpty()
    append_input_file(shop, behind, TABLES[behind])
    matches = conversions.stream_campaign_conversions(
        spark, shop, output_dir=tmp_path / "output"
    )
    assert_tables_equal(
        matches, run_reference_sql("stream_campaign_conversions", odd_shop)
    )


def test_a_ledger_scans_only_the_files_of_its_own_stream(spark, tmp_path, monkeypatch):
    scanned, stop = [], StreamingQuery.stop

    def record(query):
        scanned.extend(
            [source.numInputRows for source in progress.sources]
            for progress in query.recentProgress
        )
        stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record)
    shop = write_shop(tmp_path / "shop", **TABLES)
    output = tmp_path / "output"
    messages = TABLES["campaign_contacts"]
    purchases = TABLES["shop_transactions"]
    conversions.stream_campaign_conversions(spark, shop, output_dir=output)
    assert scanned == [[len(messages), len(purchases)]]

    # A later batch takes one more pass, for the days on which to look for copies.
    append_input_file(shop, "campaign_contacts", messages)
    append_input_file(shop, "shop_transactions", purchases)
    matches = conversions.stream_campaign_conversions(spark, shop, output_dir=output)
    assert scanned[1:] == [[2 * len(messages), 2 * len(purchases)]]
    assert_tables_equal(matches, run_reference_sql("stream_campaign_conversions", shop))


@pytest.mark.parametrize("plain_union", [True, False])
def test_rows_without_an_id_match_nothing_and_copies_match_once(
    spark, odd_shop, tmp_path, monkeypatch, plain_union
):
    def run_coalesced(stream, *arguments, **options):
        run_stream(stream.coalesce(1), *arguments, **options)

    if not plain_union:
        monkeypatch.setattr(conversions, "run_stream", run_coalesced)
    for table, key in (
        ("campaign_contacts", "contact_id"),
        ("shop_transactions", "transaction_id"),
    ):
        rows = make_input_df(spark, table, TABLES[table] * 2).coalesce(1)
        rows.unionByName(rows.drop(key), allowMissingColumns=True).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    matches = conversions.stream_campaign_conversions(spark, str(tmp_path))
    assert_tables_equal(
        matches, run_reference_sql("stream_campaign_conversions", odd_shop)
    )


def test_a_table_that_is_no_stream_batch_is_left_whole(spark):
    table = spark.range(3)
    assert [part.count() for part in split_union(table, 2)] == [3, 3]


def test_alerts_fall_due_and_late_purchases_amend_and_withdraw_them(spark, tmp_path):
    first = date(2024, 1, 1)
    due = first + timedelta(91)
    shop = write_shop(
        tmp_path / "shop", shop_transactions=[make_purchase("T0", "C1", first)]
    )

    def alerts(*days, as_of=date(2024, 6, 1)):
        append_input_file(
            shop,
            "shop_transactions",
            [make_purchase(f"T{day}", "C1", day) for day in days],
        )
        return customers.stream_churn_alerts(
            spark, shop, output_dir=tmp_path / "output", as_of=as_of
        ).collect()

    assert alerts(as_of=due - timedelta(1)) == []
    assert alerts(as_of=due) == [("C1", first, due, None)]
    assert alerts(due + timedelta(1)) == [("C1", first, due, due + timedelta(1))]
    assert alerts(due) == []


def test_a_ledger_reads_only_the_months_that_are_asked_for(spark, tmp_path):
    days = [date(2024, month, 15) for month in (1, 2, 3)]
    events = make_input_df(
        spark,
        "shop_transactions",
        [make_purchase(f"T{day.month}", "C1", day) for day in days],
    )
    ledger = Ledger(events, str(tmp_path), key="transaction_id", instant="received_at")
    assert ledger.admit(events.union(events), 0).count() == 3
    assert ledger.admit(events, 1).count() == 0
    february = ledger.earlier(2, {days[1]})
    assert [row.transaction_id for row in february.collect()] == ["T2"]
    assert all("month=2024-02-01" in path for path in february.inputFiles())


def test_folders_opened_and_kept_stay_few_over_many_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_UNMERGED_FOLDERS", 3)
    opened, read = [], Ledger._read
    monkeypatch.setattr(
        Ledger,
        "_read",
        lambda self, folders: opened.append(len(folders)) or read(self, folders),
    )
    rows = [
        make_purchase(f"T{number}", "C1", date(2024, 3, 1 + number % 5))
        for number in range(14)
    ]
    shop = write_shop(tmp_path / "shop")
    output = tmp_path / "output"
    for number, row in enumerate(rows):
        append_input_file(shop, "shop_transactions", [row, rows[number // 2]])

    def run():
        return revenue.stream_daily_category_revenue(
            spark, shop, output_dir=output, files_per_batch=1
        )

    assert_tables_equal(run(), run_reference_sql("stream_daily_category_revenue", shop))
    assert len(list(output.glob("stream_state/*/purchases/month=*/*"))) <= 4
    assert len(list(output.glob("daily_category_revenue/*"))) <= 4

    for row in rows[:4]:
        append_input_file(
            shop,
            "shop_transactions",
            [row, row | {"transaction_id": f"{row['transaction_id']} again"}],
        )
    with stopped_while_writing("batches="):
        run()
    assert_tables_equal(run(), run_reference_sql("stream_daily_category_revenue", shop))
    assert max(opened) <= 4


def test_a_running_stream_picks_up_new_files(spark, tmp_path):
    shop = write_shop(
        tmp_path / "shop",
        shop_transactions=[make_purchase("T1", "C1", date(2024, 12, 1))],
    )

    def wait_for_batch(number):
        deadline = time.monotonic() + 120
        while not (
            tmp_path
            / f"output/stream_state/stream_customer_segments/checkpoint/commits/{number}"
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job = customers.stream_customer_segments
        running = pool.submit(
            job, spark, shop, output_dir=tmp_path / "output", trigger_seconds=1
        )
        try:
            wait_for_batch(0)
            later = Path(
                write_shop(
                    tmp_path / "later",
                    shop_transactions=[make_purchase("T2", "C1", date(2024, 12, 2))],
                )
            )
            next(later.glob("shop_transactions.parquet/*")).rename(
                f"{shop}/shop_transactions.parquet/later.parquet"
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert running.result().select(
            "customer_id", "total_transactions"
        ).collect() == [("C1", 2)]
