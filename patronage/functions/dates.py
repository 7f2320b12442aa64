"""Date arithmetic that is independent of the session time zone."""

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName, as_column

# Sunday and Saturday in Spark's dayofweek numbering.
WEEKEND_DAYS = (1, 7)
# November and December.
HOLIDAY_MONTHS = (11, 12)


def is_weekend(day: ColumnOrName) -> Column:
    """Return 1 for Saturday or Sunday, and 0 for other days or a null date."""
    return F.when(F.dayofweek(day).isin(*WEEKEND_DAYS), 1).otherwise(0)


def is_holiday_season(
    day: ColumnOrName, holiday_months: Sequence[int] = HOLIDAY_MONTHS
) -> Column:
    """Return 1 for a date in ``holiday_months``, and 0 for other months or a null date."""
    return F.when(F.month(day).isin(*holiday_months), 1).otherwise(0)


def month_number(day: ColumnOrName) -> Column:
    """Return months since January of year 0, a compact grouping key in which consecutive months differ by 1."""
    return F.year(day) * 12 + F.month(day) - 1


def month_number_from_date(day: date) -> int:
    """Return the ``month_number`` of a Python date."""
    return day.year * 12 + day.month - 1


def month_label(month_index: ColumnOrName) -> Column:
    """Format a ``month_number`` as ``yyyy-MM``."""
    month_index = as_column(month_index)
    year = F.floor(month_index / 12).cast("string")
    month = (month_index % 12 + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


def month_end(day: date, months_back: int = 0) -> date:
    """Return the last day of the month ``months_back`` months before ``day``."""
    year, month = divmod(month_number_from_date(day) - months_back, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def month_ends(as_of: date, months: int) -> list[date]:
    """Return the last ``months`` month-end dates on or before ``as_of``, oldest first."""
    latest_offset = 0 if month_end(as_of) == as_of else 1
    return [
        month_end(as_of, latest_offset + offset) for offset in reversed(range(months))
    ]


def hour_number(timestamp: ColumnOrName) -> Column:
    """Return the whole hours from 1970-01-01 00:00 to a ``timestamp_ntz`` value."""
    return F.unix_date(F.to_date(timestamp)) * 24 + F.hour(timestamp)


def ceil_to_date(timestamp: ColumnOrName) -> Column:
    """Round a ``timestamp_ntz`` value up to a date. A value at exactly midnight keeps its date."""
    day = F.to_date(timestamp)
    return F.when(day.cast("timestamp_ntz") == as_column(timestamp), day).otherwise(
        F.date_add(day, 1)
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid. A plain cast is far more lenient."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
