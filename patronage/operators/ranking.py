"""Exact ranks over tables that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName

# With this many buckets per factor of e, each bucket has a relative width of 0.4%, and all 64-bit
# integers fall into fewer than 23,000 buckets.
_BUCKETS_PER_LOG_UNIT = 256


def top_n(df: DataFrame, n: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``n`` rows in the given order. Each task keeps only its local top ``n``."""
    return df.orderBy(*order_by).limit(n)


def with_rows_before(
    df: DataFrame,
    *,
    order_by: Sequence[ColumnOrName],
    bucket: Column,
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``rows_before`` (the number of preceding rows in the group) and ``rows_total`` (the group size).

    A plain window would sort a whole group in one task. Instead, ``bucket`` range-partitions each group so
    that buckets are sorted independently and only their sizes are summed in one task. ``bucket`` must be
    non-decreasing along ``order_by`` and have bounded cardinality. If ``weight`` is given, that column is
    summed instead of counting rows.
    """
    bucketed_df = df.withColumns(
        {
            "_group": F.struct(F.lit(0), *group_by),
            "_bucket": bucket,
            "_weight": F.col(weight) if weight else F.lit(1),
        }
    )
    group_window = Window.partitionBy("_group")
    offsets_df = (
        bucketed_df.groupBy("_group", "_bucket")
        .agg(F.sum("_weight").alias("_size"))
        .select(
            "_group",
            "_bucket",
            (
                F.sum("_size").over(group_window.orderBy("_bucket")) - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("rows_total"),
        )
    )
    prior_window = (
        Window.partitionBy("_group", "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = F.col("_offset") + F.zeroifnull(F.sum("_weight").over(prior_window))
    return bucketed_df.join(offsets_df, ["_group", "_bucket"]).select(
        *df.columns, rows_before.alias("rows_before"), "rows_total"
    )


def value_ranks(
    df: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rows``, ``rows_before`` and ``rows_total`` for each distinct value of a non-null integer column.

    Ties are aggregated before sorting, so even a heavily skewed value takes only one row.
    """
    counts_df = df.groupBy(*group_by, value_col).agg(F.count("*").alias("rows"))
    log_bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    return with_rows_before(
        counts_df,
        order_by=[value_col],
        bucket=log_bucket,
        group_by=group_by,
        weight="rows",
    )
