"""Exact money arithmetic.

Floating-point sums depend on summation order, and the error is enough to move a customer across a
threshold such as 1000.00. Amounts are therefore summed as 64-bit integer cents and converted
back to currency units only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName, as_column


def to_cents(amount: ColumnOrName = "amount") -> Column:
    """Convert an amount with at most two decimal places to integer cents."""
    return F.rint(as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert cents to currency units, as the double nearest to the exact value."""
    return as_column(cents) / 100.0


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to a two-place decimal, with ties away from zero. Return null for NaN, infinity or overflow."""
    return as_column(amount).try_cast("decimal(26,2)")


def oversized_amount_or_null(amount: ColumnOrName) -> Column:
    """Return a finite amount that overflows ``round_to_cents`` (whose type reserves digits for sums), else null."""
    return F.when(
        round_to_cents(amount).isNull() & (F.abs(amount) < float("inf")),
        as_column(amount),
    )


def add_oversized_total(total: Column, oversized_total: Column) -> Column:
    """Add the rounded and oversized totals as a double. Return null only if both are null."""
    return F.coalesce(total + oversized_total, total.cast("double"), oversized_total)


def sum_cents(amount: ColumnOrName = "amount") -> Column:
    """Aggregate: return the sum in cents, or 0 if there are no non-null amounts."""
    return F.zeroifnull(F.sum(to_cents(amount)))


def exact_sum(amount: ColumnOrName = "amount") -> Column:
    """Aggregate: return the sum, exact to the cent, or null if there are no non-null amounts."""
    return from_cents(F.sum(to_cents(amount)))


def mean_of_cents(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean in currency units from a total in cents, or null if ``count`` is 0."""
    return F.try_divide(total_cents, as_column(count) * 100.0)


def exact_mean(amount: ColumnOrName = "amount") -> Column:
    """Aggregate: return the mean of the non-null amounts, independent of row order."""
    return mean_of_cents(F.sum(to_cents(amount)), F.count(amount))
