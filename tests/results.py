"""Fetching and comparing results."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from patronage.sources.schemas import TABLE_SCHEMAS
from patronage.statements import load_statements

STATEMENTS = load_statements()


def query(shop, sql):
    """Run SQL in DuckDB over a shop's tables, and return an Arrow table."""
    with duckdb.connect() as database:
        for name in TABLE_SCHEMAS:
            path = Path(shop) / f"{name}.parquet"
            database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return database.sql(sql).to_arrow_table()


def run_reference_sql(job, shop):
    """What a job's SQL statement gives for a shop."""
    return query(shop, STATEMENTS[job])


def index_by_customer(table):
    """An Arrow table or DataFrame as a pandas frame, indexed and sorted by customer."""
    return _to_arrow(table).to_pandas().set_index("customer_id").sort_index()


def to_row_tuples(table, ordered=False):
    """The rows of an Arrow table as tuples. Unless ``ordered``, they are sorted, by their exact values first."""
    rows = list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    positions = sorted(
        range(table.num_columns),
        key=lambda position: table.schema.types[position] == "double",
    )
    return (
        rows
        if ordered
        else sorted(
            rows, key=lambda row: [(row[at] is None, row[at]) for at in positions]
        )
    )


def assert_tables_equal(table, expected, ordered=False):
    """A DataFrame or Arrow table has the columns, types and rows of the expected Arrow table."""
    actual = _to_arrow(table)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        to_row_tuples(actual, ordered), to_row_tuples(expected, ordered), strict=True
    ):
        if got != wanted:
            assert got == tuple(map(_approx_if_float, wanted))


def _to_arrow(table):
    return table.toArrow() if isinstance(table, DataFrame) else table


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-10, abs=1e-10)
        if isinstance(value, float)
        else value
    )
