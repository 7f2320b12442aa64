"""Column expressions. All use only Spark built-in functions, so they benefit from code generation."""

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a ``Column`` for a column or column name, as Spark's built-in functions accept either."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return reduce(and_, map(F.isnotnull, columns))


def constant(values: list, data_type: str) -> Column:
    """Build an array literal, possibly nested, sent to the JVM as one JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
