"""Builders for small shop test datasets. All customers, purchases and malformed lines are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from patronage.sources.schemas import TABLE_SCHEMAS, TRANSACTION_SCHEMA

AS_OF = date(2024, 12, 31)
WALK_IN_CUSTOMER_ID = "CUST_0000000"

# The last two labels sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_LABELS = [
    "",
    " Books",
    "BOOKS",
    "Café",
    "Café",
    "it's",
    "x" * 2000,
    "～",
    "\U0001f600",
]


def customer(
    customer_id,
    registered=date(2023, 1, 1),
    age=40,
    gender="F",
    location="North",
    level="Plus",
):
    return {
        "customer_id": customer_id,
        "age": age,
        "gender": gender,
        "location": location,
        "membership_level": level,
        "registration_date": registered,
    }


def make_purchase(
    transaction_id,
    customer_id,
    transaction_date,
    amount=10.0,
    category="Books",
    **overrides,
):
    return {
        "transaction_id": transaction_id,
        "customer_id": customer_id,
        "transaction_date": transaction_date,
        "product_category": category,
        "amount": amount,
        "quantity": 1,
        "payment_method": "Cash",
        "hour_of_day": 12,
        "received_at": noon(transaction_date or AS_OF),
    } | overrides


def noon(day):
    return datetime(day.year, day.month, day.day, 12)


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from rows, using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_input_file(shop_dir, table_name, rows):
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(shop_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_shop(shop_dir, files=1, **tables):
    """Write every input table, split round-robin across ``files`` part files. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        for file_index in range(files):
            append_input_file(
                shop_dir, table_name, tables.get(table_name, [])[file_index::files]
            )
    return str(shop_dir)


def make_edge_case_tables(seed=7):
    """Generate input tables with many nulls, duplicates, ties, boundary values, unusual labels and one hot key."""
    rng = random.Random(seed)
    ids = [
        WALK_IN_CUSTOMER_ID,
        "",
        "cust_0000001",
        "CUST_10000000",
        *(f"CUST_{i:07d}" for i in range(1, 131)),
    ]
    buyers = [
        *ids[:115],
        *ids[:8] * 6,
        *[WALK_IN_CUSTOMER_ID] * 80,
        None,
        None,
        "CUST_0000001 ",
        "CUST_9999999",
    ]
    purchases = _random_purchases(rng, buyers, rare_buyers=ids[115:120])
    return {
        "shop_customers": [_random_customer(rng, customer_id) for customer_id in ids],
        "shop_transactions": _with_duplicates(rng, purchases),
        "customer_updates": _with_duplicates(
            rng, [_random_update(rng, i, buyers) for i in range(400)]
        ),
        "transaction_corrections": _with_duplicates(
            rng, [_random_correction(rng, i) for i in range(200)]
        ),
        "campaign_contacts": _with_duplicates(
            rng, [_random_contact(rng, i, purchases) for i in range(400)]
        ),
        "transaction_feed": [
            _random_till_line(rng, i, purchases) for i in rng.sample(range(300), 300)
        ],
        "signup_feed": [
            _random_signup_line(rng, i) for i in rng.sample(range(200), 200)
        ],
        "label_spellings": [
            {
                "spelling": "books",
                "field_name": "product_category",
                "proper_label": "Books",
            },
            {
                "spelling": "café",
                "field_name": "product_category",
                "proper_label": "Café",
            },
            {
                "spelling": "cash",
                "field_name": "payment_method",
                "proper_label": "Cash",
            },
            {"spelling": "toys", "field_name": "location", "proper_label": "Toy Town"},
        ],
        "customer": [{"c_custkey": key} for key in range(-1, 30)],
        "orders": [_random_order(rng) for _ in range(300)],
    }


def _sample_with_edge_cases(rng, default, edge_cases, edge_case_rate=0.1):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _random_date(rng):
    boundaries = [
        AS_OF - timedelta(days)
        for days in (-31, -1, 0, 30, 31, 60, 61, 89, 90, 91, 92, 180, 181, 306, 366)
    ]
    return _sample_with_edge_cases(
        rng, AS_OF - timedelta(rng.randrange(730)), [date(2020, 1, 1), *boundaries], 0.2
    )


def _random_timestamp(rng, day):
    offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(hours=6),
        timedelta(1, microseconds=-1),
    ]
    return (
        noon(day)
        - timedelta(hours=12)
        + _sample_with_edge_cases(
            rng, timedelta(seconds=rng.randrange(86400)), offsets, 0.4
        )
    )


def _random_customer(rng, customer_id):
    return customer(
        customer_id,
        registered=_random_date(rng),
        age=_sample_with_edge_cases(rng, rng.randint(18, 75), [-3, 0, 17, 76, 124]),
        gender=_sample_with_edge_cases(rng, rng.choice("FM"), EDGE_CASE_LABELS),
        location=_sample_with_edge_cases(
            rng, rng.choice(["North", "South", "East"]), EDGE_CASE_LABELS, 0.2
        ),
        level=_sample_with_edge_cases(
            rng, rng.choice(["Plus", "Elite"]), EDGE_CASE_LABELS
        ),
    )


def _random_purchases(rng, buyers, rare_buyers):
    rows = []
    for i in range(1500):
        day = _random_date(rng)
        # DST transitions in the test time zone: the first timestamp is in a skipped hour, the second in a repeated one.
        dst_timestamps = [datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 30)]
        received_at = _random_timestamp(
            rng, day + timedelta(_sample_with_edge_cases(rng, 0, [-3, 7, 8, 45], 0.2))
        )
        rows.append(
            make_purchase(
                f"TXN_{i:09d}",
                rng.choice(buyers),
                _sample_with_edge_cases(rng, day, [None], 0.05),
                _sample_with_edge_cases(
                    rng,
                    rng.randrange(1, 60000) / 100,
                    [None, 0.0, -19.99, -700.0, 0.1, 500.0],
                ),
                _sample_with_edge_cases(
                    rng,
                    rng.choice(["Books", "Toys", "Food", "Home", "Pets"]),
                    [None] * 9 + EDGE_CASE_LABELS,
                    0.06,
                ),
                quantity=_sample_with_edge_cases(
                    rng, rng.randint(1, 10), [None, -1, 0, 11]
                ),
                payment_method=_sample_with_edge_cases(
                    rng, rng.choice(["Cash", "Card"]), [None, " CASH ", "\tCash", ""]
                ),
                hour_of_day=_sample_with_edge_cases(
                    rng, rng.randrange(24), [None, -1, 24]
                ),
                received_at=_sample_with_edge_cases(
                    rng, received_at, dst_timestamps, 0.02
                ),
            )
        )
    (
        null_date_id,
        null_amount_id,
        at_threshold_id,
        above_threshold_id,
        refund_only_id,
    ) = rare_buyers
    old_date = date(2024, 2, 29)
    edge_cases = [
        (null_date_id, None, 1500.0),
        (null_amount_id, old_date, None),
        (above_threshold_id, old_date, 1000.01),
        (refund_only_id, old_date, -5.0),
    ]
    edge_cases += [
        (at_threshold_id, old_date, amount)
        for amount in (333.1, 333.2, 333.3, 0.1, 0.1, 0.2)
    ]
    edge_cases += [
        (WALK_IN_CUSTOMER_ID, old_date, amount) for amount in (59_900.0, -59_900.0)
    ]
    return rows + [
        make_purchase(f"TXN_S{i}", *row, category=None)
        for i, row in enumerate(edge_cases)
    ]


def _random_update(rng, update_id, buyers):
    burst_time = datetime(2024, 3, 10, 1) + timedelta(minutes=5 * rng.randrange(40))
    is_deleted = rng.random() < 0.15
    row = _random_customer(rng, rng.choice(buyers) or "CUST_8888888")
    row["membership_level"] = rng.choice(["Plus", "Plus", "Elite", None])
    if is_deleted:
        row = {"customer_id": row["customer_id"]}
    changed_at = _sample_with_edge_cases(
        rng, _random_timestamp(rng, _random_date(rng)), [burst_time], 0.5
    )
    return row | {
        "update_id": update_id,
        "changed_at": changed_at,
        "received_at": noon(AS_OF),
        "is_deleted": is_deleted,
    }


def _random_correction(rng, correction_id):
    return {
        "correction_id": correction_id,
        "transaction_id": _sample_with_edge_cases(
            rng, f"TXN_{rng.randrange(60):09d}", ["TXN_unknown", ""]
        ),
        "corrected_at": noon(AS_OF - timedelta(rng.randrange(3))),
        "is_void": rng.random() < 0.3,
        "customer_id": rng.choice([None, None, WALK_IN_CUSTOMER_ID, "CUST_0000002"]),
        "product_category": rng.choice([None, None, "", "Toys"]),
        "amount": rng.choice([None, 0.0, 12.34, -1.0]),
        "reason": rng.choice([None, "", "wrong till"]),
    }


def _random_contact(rng, contact_id, purchases):
    purchase = rng.choice(purchases)
    lead_times = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(7),
        timedelta(7, microseconds=1),
    ]
    return {
        "contact_id": contact_id,
        "customer_id": purchase["customer_id"],
        "campaign": _sample_with_edge_cases(
            rng, rng.choice(["retention", "loyalty"]), ["Loyalty"], 0.01
        ),
        "contacted_at": purchase["received_at"]
        - rng.choice([*lead_times, timedelta(14), timedelta(15), timedelta(40)]),
        "channel": ["email", "push", None][contact_id % 3],
        "is_holdout": rng.random() < 0.25,
    }


def _random_till_line(rng, line_id, purchases):
    record = {name: rng.choice(purchases)[name] for name in TRANSACTION_SCHEMA.names}
    record["transaction_id"] = f"TXN_{rng.randrange(1450, 1650):09d}"
    if rng.random() < 0.3:
        record[rng.choice(TRANSACTION_SCHEMA.names)] = rng.choice(
            [None, 7, 1.005, "7", True, [], "2023-02-29", 2**31]
        )
    line = json.dumps(record, default=str)
    return {
        "line_id": line_id,
        "file_name": f"till-{line_id % 3}.jsonl",
        "received_at": noon(_random_date(rng)),
        "raw_line": _sample_with_edge_cases(
            rng,
            line,
            [None, "", "null", "17", line[:-1], line + " x", f"[{line}]"],
            0.15,
        ),
    }


def _random_signup_line(rng, line_id):
    fields = [
        f"CUST_{rng.randrange(110, 220):07d}",
        "34",
        "F",
        "North",
        "Plus",
        "2024-11-05",
    ]
    if rng.random() < 0.5:
        fields[rng.randrange(6)] = rng.choice(
            ["", '""', '"a, ""b"""', '"open', 'a"b', " 7", "007", "2024-2-3", "a,b"]
        )
    line = _sample_with_edge_cases(
        rng,
        ",".join(fields),
        [None, "", ",".join(TABLE_SCHEMAS["shop_customers"].names)],
    )
    return {"line_id": line_id, "file_name": "desk.csv", "raw_line": line}


def _random_order(rng):
    edge_case_prices = [
        None,
        float("nan"),
        float("inf"),
        0.125,
        -0.125,
        1.005,
        3_500_000.0,
        1e18,
    ]
    return {
        "o_custkey": _sample_with_edge_cases(rng, rng.randrange(25), [None, 99]),
        "o_totalprice": _sample_with_edge_cases(
            rng, rng.randrange(10**7, 5 * 10**7) / 100, edge_case_prices, 0.2
        ),
        "o_orderdate": _sample_with_edge_cases(
            rng, datetime(2001, 8, 5, 23, 59) - timedelta(rng.randrange(2500)), [None]
        ),
    }
