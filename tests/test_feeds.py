"""Tests for parsing and loading raw feed lines. All malformed lines are synthetic."""

import csv
import io
import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.operators import skew
from patronage.plans import ingest
from patronage.sources import feeds
from patronage.sources.schemas import CUSTOMER_SCHEMA, TRANSACTION_SCHEMA
from patronage.sources.storage import create_small_df
from tests.results import assert_tables_equal, query, run_reference_sql
from tests.stops import stopped_while_writing

REQUIRED_FIELDS_JSON = (
    '"transaction_id":"T1","transaction_date":"2024-02-29","amount":5'
)
VALID_LINE = "{" + REQUIRED_FIELDS_JSON + "}"
DEEPLY_NESTED_VALUE = (
    '{"a":' * (feeds.MAX_NESTING - 1) + "1" + "}" * (feeds.MAX_NESTING - 1)
)


def make_line_with_field(field_json):
    return "{" + REQUIRED_FIELDS_JSON + "," + field_json + "}"


JSON_LINES = {
    "valid": [
        VALID_LINE,
        f" \t{VALID_LINE}\r\n",
        make_line_with_field('"quantity":2147483647,"hour_of_day":0,"customer_id":""'),
        make_line_with_field(
            '"quantity":null,"promo":{"amount":"x","amount":[1,{}]},"_seal":"x"'
        ),
        make_line_with_field('"Quantity":"ignored, since names compare exactly"'),
        VALID_LINE.replace("5", "-1.5e2"),
        VALID_LINE.replace("amount", "\\u0061mount"),
        make_line_with_field(f'"{"n" * 60_000}":1,"payment_method":"[card]"'),
        make_line_with_field(f'"serial":{"9" * 1200}'),
        make_line_with_field(f'"history":{DEEPLY_NESTED_VALUE}'),
    ],
    "malformed": [
        None,
        "",
        "null",
        '"text"',
        f"[{VALID_LINE}]",
        VALID_LINE[:-1],
        VALID_LINE + " x",
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
        VALID_LINE + "]",
        VALID_LINE + ',{"_seal":0}]',
        VALID_LINE.replace('"', "'"),
        VALID_LINE.replace("5", "NaN"),
        VALID_LINE.replace("5", "05"),
        VALID_LINE.replace("5", "5."),
        make_line_with_field(""),
        make_line_with_field(f'"{"n" * 60_000}\\q":1'),
        make_line_with_field(f'"customer_id":{"[" * 30_000}{"]" * 30_000}'),
        make_line_with_field('"note":"bad \\q escape"'),
        make_line_with_field('"payment_method":"raw\ttab"'),
    ],
    "missing": [
        "{}",
        VALID_LINE.replace("5", "null"),
        '{"transaction_id":7,"amount":"x"}',
        '{"line":' + VALID_LINE + "}",
    ],
    "invalid": [
        *(
            VALID_LINE.replace("5", amount)
            for amount in ('"5"', "true", "[5]", "1e999")
        ),
        *(
            VALID_LINE.replace("2024-02-29", day)
            for day in ("2023-02-29", "2024-2-9", "2024-02-29 ", "0000-01-01", "")
        ),
        VALID_LINE.replace("2024-02-29", "2024-02-29\\n"),
        VALID_LINE.replace('"T1"', "1"),
        *(
            make_line_with_field(f'"quantity":{value}')
            for value in ("0", "1.0", "1e1", '"1"', "2147483648", "9" * 30)
        ),
        *(
            make_line_with_field(f'"hour_of_day":{value}')
            for value in ("-1", "24", "false")
        ),
        *(
            make_line_with_field(f'"customer_id":{value}')
            for value in ("17", "{}", "[]", '{"a":1,"a":2}', DEEPLY_NESTED_VALUE)
        ),
        make_line_with_field('"quantity":[{"a":1,"a":2}]'),
        *(VALID_LINE.replace("5", amount) for amount in ('{"a":1,"a":2}', "9" * 1200)),
    ],
}

CSV_LINES = {
    "valid": [
        "C1,007,F,North,Plus,2024-02-29",
        '"C1","7"," ",",","""","2024-02-29"',
        'C1,7,F,5" nail,a\\,2024-01-01',
    ],
    "malformed": [
        None,
        "",
        "C1,7,F,North,Plus",
        "C1,7,F,North,Plus,2024-02-29,",
        'C1,7,F,"North,Plus,2024-02-29',
    ],
    "header": [",".join(CUSTOMER_SCHEMA.names), '"customer_id",,,,,'],
    "missing": [",,,,,", 'C1,x,"",North,Plus,2024-02-29', "C1,7,F,North,Plus,"],
    "invalid": [
        *(
            f"C1,{age},F,North,Plus,2024-02-29"
            for age in ("-1", " 7", "1000", "2.5", "٧")
        ),
        *(
            f"C1,7,F,North,Plus,{day}"
            for day in ("2023-02-29", "2024-02-29\n", "2024", "29.02.2024")
        ),
    ],
}


def parse(spark, parser, lines):
    return parser(
        create_small_df(spark, [(line,) for line in lines], "raw_line string")
    ).collect()


@pytest.mark.parametrize(
    ("parser", "cases"),
    [
        (feeds.parse_transaction_lines, JSON_LINES),
        (feeds.parse_signup_lines, CSV_LINES),
    ],
)
def test_parser_assigns_expected_statuses(spark, parser, cases):
    expected = {line: status for status, lines in cases.items() for line in lines}
    assert {
        row.raw_line: row.status for row in parse(spark, parser, expected)
    } == expected


TEXT = st.text(min_size=1)
DAYS = st.dates(date(1900, 1, 1), date(9999, 12, 31))
PURCHASES = st.tuples(
    st.text(),
    st.none() | st.text(),
    DAYS,
    st.none() | st.text(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.none() | st.integers(1, 2**31 - 1),
    st.none() | st.text(),
    st.none() | st.integers(0, 23),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(PURCHASES, min_size=20, max_size=40),
    st.booleans(),
    st.sampled_from([(",", ":"), (", ", ": ")]),
)
def test_purchases_round_trip_through_json(spark, purchases, ascii_only, separators):
    records = [
        dict(zip(TRANSACTION_SCHEMA.names, purchase, strict=True))
        for purchase in purchases
    ]
    lines = [
        json.dumps(record, default=str, ensure_ascii=ascii_only, separators=separators)
        for record in records
    ]
    parsed = parse(spark, feeds.parse_transaction_lines, lines)
    assert [row[1:] for row in parsed] == [
        ("valid", *purchase) for purchase in purchases
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(TEXT, st.integers(0, 999), TEXT, TEXT, TEXT, DAYS),
        min_size=20,
        max_size=40,
    )
)
def test_customers_round_trip_through_csv(spark, customers):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    customers = [(f"C{customer_id}", *rest) for customer_id, *rest in customers]
    parsed = parse(spark, feeds.parse_signup_lines, map(to_csv_line, customers))
    assert [row[1:] for row in parsed] == [("valid", *fields) for fields in customers]


def test_long_fields_are_not_truncated(spark):
    text = 'a,"b" ' * 50_000
    (signup,) = parse(
        spark,
        feeds.parse_signup_lines,
        ['C1,7,F,"' + text.replace('"', '""') + '",Plus,2024-01-01'],
    )
    (purchase,) = parse(
        spark,
        feeds.parse_transaction_lines,
        [make_line_with_field(f'"payment_method":{json.dumps(text)}')],
    )
    assert signup.location == purchase.payment_method == text


@pytest.mark.parametrize(
    ("job", "feed", "name"),
    [
        (ingest.load_transaction_feed, "transaction_feed", "transactions"),
        (ingest.load_signup_feed, "signup_feed", "customers"),
    ],
)
def test_rerun_after_failure_loads_or_quarantines_each_record_once(
    spark, odd_shop, tmp_path, job, feed, name
):
    with stopped_while_writing("quarantine"):
        job(spark, odd_shop, output_dir=tmp_path)
    expected = run_reference_sql(job.__name__, odd_shop)
    assert_tables_equal(job(spark, odd_shop, output_dir=tmp_path), expected)

    statuses = {row["line_id"]: row["status"] for row in expected.to_pylist()}
    raw_lines = {
        row["line_id"]: row["raw_line"]
        for row in query(odd_shop, f"FROM {feed}").to_pylist()
    }
    loaded = spark.read.parquet(str(tmp_path / f"new_{name}")).collect()
    quarantined = spark.read.parquet(str(tmp_path / "quarantine" / name)).collect()
    assert sorted(row.line_id for row in loaded) == sorted(
        line_id for line_id in statuses if statuses[line_id] == "loaded"
    )
    assert sorted(
        (row.line_id, row.status, row.raw_line) for row in quarantined
    ) == sorted(
        (line_id, status, raw_lines[line_id])
        for line_id, status in statuses.items()
        if status not in ("loaded", "header")
    )


def test_clean_transactions_reports_unmatched_labels(spark, odd_shop, tmp_path):
    ingest.clean_transactions(spark, odd_shop, output_dir=tmp_path)
    sql = """
        SELECT field_name, label, count(*) AS row_count
        FROM (UNPIVOT shop_transactions ON product_category, payment_method INTO NAME field_name VALUE label) t
        ANTI JOIN label_spellings s ON s.field_name = t.field_name AND spelling = lower(trim(label, ' '))
        GROUP BY ALL
    """
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "reports/unmatched_labels")),
        query(odd_shop, sql),
    )


def test_feed_load_matches_reference_when_too_large_to_broadcast(
    spark, odd_shop, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert_tables_equal(
        ingest.load_transaction_feed(spark, odd_shop),
        run_reference_sql("load_transaction_feed", odd_shop),
    )
