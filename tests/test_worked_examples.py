"""Tests on small datasets with expected results calculated by hand, independently of the reference SQL."""

import json
from datetime import date, datetime

import pytest
from pytest import approx

from patronage.jobs import all_jobs
from tests.shops import customer, make_purchase, write_shop

JOBS = all_jobs()
day = date.fromisoformat
instant = datetime.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, customers=(), purchases=(), **tables):
        shop = write_shop(
            tmp_path / job,
            shop_customers=customers,
            shop_transactions=purchases,
            **tables,
        )
        return sorted(
            JOBS[job](spark, shop).collect(),
            key=lambda row: [(value is None, value) for value in row],
        )

    return run_job


def make_purchases(customer_id, *dates, amount=10.0, category="Books"):
    return [
        make_purchase(
            f"{customer_id} {date_str} {amount} {category}",
            customer_id,
            day(date_str),
            amount,
            category,
        )
        for date_str in dates
    ]


def message(
    contact_id, customer_id, campaign, contacted_at, *, held_out=False, channel="email"
):
    contact = {
        "contact_id": contact_id,
        "customer_id": customer_id,
        "campaign": campaign,
        "channel": channel,
    }
    return contact | {"contacted_at": instant(contacted_at), "is_holdout": held_out}


def make_membership_update(update_id, customer_id, changed_at, level):
    update = {
        "update_id": update_id,
        "changed_at": instant(changed_at),
        "received_at": instant(changed_at),
        "is_deleted": not level,
    }
    return customer(customer_id, level=level) | update


def test_cohort_retention(run):
    customers = [customer("A", day("2024-10-05")), customer("B", day("2024-10-31"))]
    purchases = make_purchases(
        "A", "2024-09-30", "2024-10-06", "2024-10-07", "2024-12-01"
    ) + make_purchases("B", "2024-12-31", amount=30.0)
    assert run("cohort_retention", customers, purchases) == [
        ("2024-10", 0, 2, 1, 0.5, 20, 10),
        ("2024-10", 1, 2, 0, 0, 0, 10),
        ("2024-10", 2, 2, 2, 1, 40, 30),
    ]


def test_customer_survival_curve(run):
    # A churns on day 0 and B on day 10. C and D are still active (censored) on days 10 and 20.
    purchases = (
        make_purchases("A", "2024-01-01")
        + make_purchases("B", "2024-09-21", "2024-10-01")
        + make_purchases("C", "2024-09-22", "2024-10-02")
    )
    purchases += make_purchases("D", "2024-12-01", "2024-12-21")
    assert run("customer_survival_curve", list(map(customer, "ABCDE")), purchases) == [
        ("Plus", 0, 4, 1, 0, approx(3 / 4)),
        ("Plus", 10, 3, 1, 1, approx(1 / 2)),
        ("Plus", 20, 1, 0, 1, approx(1 / 2)),
    ]


def test_membership_history_and_revenue_by_membership_at_purchase(run):
    updates = [
        make_membership_update(1, "A", "2024-01-10T09:00", "Silver"),
        make_membership_update(2, "A", "2024-01-10T09:00", "Gold"),
        make_membership_update(3, "A", "2024-01-15T09:00", "Gold"),
        make_membership_update(4, "A", "2024-01-20T00:00", None),
        make_membership_update(5, "A", "2024-02-01T00:00", "Gold"),
    ]
    assert run("membership_history", [customer("A")], customer_updates=updates) == [
        ("A", 1, "Plus", None, instant("2024-01-10T09:00")),
        ("A", 2, "Gold", instant("2024-01-10T09:00"), instant("2024-01-20")),
        ("A", 3, "Gold", instant("2024-02-01"), None),
    ]
    purchases = make_purchases(
        "A", "2024-01-10", "2024-01-11", "2024-01-20", "2024-02-01"
    ) + make_purchases("?", "2024-01-05", amount=1.0)
    assert run(
        "revenue_by_membership_at_purchase",
        [customer("A")],
        purchases,
        customer_updates=updates,
    ) == [
        ("2024-01", False, None, 2, 11),
        ("2024-01", True, "Gold", 1, 10),
        ("2024-01", True, "Plus", 1, 10),
        ("2024-02", True, "Gold", 1, 10),
    ]


def test_segment_migration(run):
    customers = [customer("A"), customer("B"), customer("C", day("2024-10-01"))]
    purchases = (
        make_purchases("A", "2024-09-30")
        + make_purchases("B", "2024-09-30")
        + make_purchases("B", "2024-12-30", amount=4990.0)
    )
    assert run("segment_migration", customers, purchases) == [
        ("New", "Lost", 1, 1, 0),
        ("Potential Loyalists", "Loyal Customers", 1, 0.5, 4990),
        ("Potential Loyalists", "Regular", 1, 0.5, 0),
    ]


def test_segment_forecast(run):
    # Both are Potential Loyalists in November. Only B becomes Regular in December, so the monthly transition rate is 50%.
    customers = [customer(customer_id, day("2024-11-02")) for customer_id in "AB"]
    forecast = run(
        "segment_forecast",
        customers,
        make_purchases("A", "2024-11-20", "2024-12-20")
        + make_purchases("B", "2024-11-20"),
    )
    assert len(forecast) == 91
    assert [row for row in forecast if row.expected_customers] == [
        (month, segment, approx(size))
        for month in range(13)
        for segment, size in (
            ("Potential Loyalists", 0.5**month),
            ("Regular", 2 - 0.5**month),
        )
    ]


def test_rfm_quintile_scores(run):
    purchases = (
        make_purchases("A", "2024-01-01", amount=50.0)
        + make_purchases("B", "2024-02-01")
        + make_purchases("C", "2024-03-01")
    )
    purchases += make_purchases("D", "2024-04-01", "2024-04-02") + make_purchases(
        "E", "2024-05-01", "2024-05-02", "2024-05-03"
    )
    assert run("rfm_quintile_scores", list(map(customer, "ABCDEF")), purchases) == [
        ("A", 1, 1, 5, "Big Spenders"),
        ("B", 2, 1, 1, "Regular"),
        ("C", 3, 1, 1, "At Risk"),
        ("D", 4, 4, 3, "Regular"),
        ("E", 5, 5, 4, "Potential Loyalists"),
    ]


def test_rolling_active_customers(run):
    customers = [customer("A", day("2024-01-02")), customer("B", day("2024-02-01"))]
    metrics_by_date = {
        str(row[0]): row[1:]
        for row in run(
            "rolling_active_customers", customers, make_purchases("A", "2024-01-01")
        )
    }
    assert len(metrics_by_date) == 366
    assert metrics_by_date["2024-01-01"] == (0, 0, 0, None)
    assert (
        metrics_by_date["2024-01-02"] == metrics_by_date["2024-01-31"] == (1, 1, 1, 100)
    )
    assert (
        metrics_by_date["2024-02-01"] == metrics_by_date["2024-03-31"] == (2, 0, 1, 50)
    )
    assert metrics_by_date["2024-04-01"] == (2, 0, 0, 0)


def test_monthly_buyer_flows(run):
    purchases = make_purchases(
        "A", "2024-01-05", "2024-01-06", "2024-02-29"
    ) + make_purchases("B", "2024-01-31", "2024-04-01")
    assert run(
        "monthly_buyer_flows",
        purchases=purchases
        + make_purchases("C", "2024-04-30")
        + make_purchases(None, "2024-05-01"),
    ) == [
        ("2024-01", 2, 2, 0, 0, 0),
        ("2024-02", 1, 0, 1, 0, 1),
        ("2024-03", 0, 0, 0, 0, 1),
        ("2024-04", 2, 1, 0, 1, 0),
    ]


def test_purchase_intervals(run):
    purchases = make_purchases(
        "A", "2024-12-01", "2024-12-03", "2024-12-03", "2024-12-04", "2024-12-13"
    )
    purchases += make_purchases(
        "B", "2024-12-11", "2024-12-21", "2025-01-02"
    ) + make_purchases("C", "2024-06-01")
    assert run("purchase_intervals", purchases=purchases) == [
        ("A", 4, 2, 9, 4, 2, 18, True),
        ("B", 2, *[10] * 5, False),
    ]


def test_campaign_lift(run):
    contacts = [
        message(n, customer_id, "x", "2024-03-01T18:00", held_out=customer_id > "B")
        for n, customer_id in enumerate("ABCDEF")
    ]
    purchases = (
        make_purchases("A", "2024-03-15")
        + make_purchases("B", "2024-03-01", "2024-03-16")
        + make_purchases("C", "2024-03-02")
    )
    purchases += make_purchases("D", "2024-03-05", amount=-5.0)
    assert run(
        "campaign_lift", purchases=purchases, campaign_contacts=contacts * 2
    ) == [("x", 2, 1, 4, 1, 0.5, 0.25, 2)]


def test_category_affinity_and_frequent_sets(run):
    baskets = {"A": "xy", "B": "xy", "C": "x", "D": "z"}
    purchases = [
        make_purchases(customer_id, "2024-03-01", category=item)[0]
        for customer_id, items in baskets.items()
        for item in items
    ]
    assert run("category_affinity", purchases=purchases * 2) == [
        ("x", "y", 2, 0.5, approx(2 / 3), approx(4 / 3)),
        ("y", "x", 2, 0.5, 1, approx(4 / 3)),
    ]
    expected = [
        ("x", 1, 3, 0.75),
        ("x|y", 2, 2, 0.5),
        ("y", 1, 2, 0.5),
        ("z", 1, 1, 0.25),
    ]
    assert run("frequent_category_sets", purchases=purchases * 2) == expected


def test_duplicated_purchase_is_attributed_once_to_last_eligible_contact(run):
    contacts = [
        message(1, "A", "early", "2024-03-01T09:00"),
        message(2, "A", "last", "2024-03-04T09:00"),
        message(3, "A", "held out", "2024-03-04T10:00", held_out=True),
        message(4, "A", "same day", "2024-03-05T01:00"),
    ]
    purchases = make_purchases("A", "2024-03-05", amount=100.0) * 3 + make_purchases(
        "A", "2024-03-20"
    )
    assert run(
        "campaign_attribution", purchases=purchases, campaign_contacts=contacts
    ) == [
        ("last", "email", 1, 100),
        (None, None, 1, 10),
    ]


def test_amount_outlier_is_detected_despite_duplicates(run):
    (outlier,) = make_purchases("A", "2024-03-04", amount=1000.0)
    purchases = (
        make_purchases("A", "2024-03-01", "2024-03-02", "2024-03-03") + [outlier] * 4
    )
    assert run("amount_outliers", purchases=purchases) == [
        (outlier["transaction_id"], "A", "Books", 1000, 1000, 10)
    ]


def test_repeat_purchase_funnel(run):
    customers = [customer(customer_id, day("2024-01-01")) for customer_id in "ABC"]
    purchases = make_purchases(
        "A", "2024-01-11", "2024-01-11", "2024-01-16"
    ) + make_purchases("B", "2024-03-31", "2024-06-30")
    purchases += make_purchases("C", "2024-04-01")
    assert run("repeat_purchase_funnel", customers, purchases) == [
        ("2024-01", 3, 2, 1, 50, 5, True)
    ]


def test_revenue_bridge(run):
    purchases = (
        make_purchases("lost", "2023-05-01")
        + make_purchases("new", "2024-05-01")
        + make_purchases("back", "2020-01-01", "2024-05-01")
    )
    purchases += make_purchases(
        "grew", "2023-05-01", "2024-05-01", "2024-06-01"
    ) + make_purchases("steady", "2023-05-01", "2024-05-01")
    assert run(
        "revenue_bridge", purchases=purchases + make_purchases(None, "2024-05-01")
    ) == [
        ("anonymous", 0, 0, 10, 10),
        ("grew", 1, 10, 20, 10),
        ("lost", 1, 10, 0, -10),
        ("new", 1, 0, 10, 10),
        ("reactivated", 1, 0, 10, 10),
        ("steady", 1, 10, 10, 0),
    ]


def test_totals_include_amounts_beyond_decimal_range(run):
    amounts = [
        (1, 1e37),
        (1, 5.0),
        (2, 1e300),
        (2, -1e300),
        (2, 0.125),
        (3, 9e35),
        (3, 9e35),
    ]
    lines = [
        {
            "line_id": line_id,
            "file_name": str(file_id),
            "received_at": instant("2024-03-01"),
        }
        | {
            "raw_line": json.dumps(
                {
                    "transaction_id": "T",
                    "transaction_date": "2024-03-01",
                    "amount": amount,
                }
            )
        }
        for line_id, (file_id, amount) in enumerate(amounts)
    ]
    assert [
        row.total_amount for row in run("stream_feed_ingest", transaction_feed=lines)
    ] == [1e37, 0.13, 1.8e36]
    orders = [
        {"o_custkey": key, "o_totalprice": price}
        for key, price in [*amounts, (2, float("nan"))]
    ]
    segments = run(
        "rfm_segments_from_orders",
        customer=[{"c_custkey": key} for key in (1, 2, 3)],
        orders=orders,
    )
    assert [row.total_spent for row in segments] == [1e37, 0.13, 1.8e36]
