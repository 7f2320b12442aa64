"""Point-in-time lookups of customer attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(facts: DataFrame, changes: DataFrame, value_col: str) -> DataFrame:
    """Add ``value_col`` to each fact from the latest change for its ``customer_id`` on or before its ``day``.

    A change with a null day is the initial value. Both inputs are unioned and forward-filled per customer,
    so each fact matches at most one change. Reduce each input to one row per customer and day first, so
    that the date range bounds the size of every window partition.
    """
    events_df = facts.withColumn("_is_fact", F.lit(True)).unionByName(
        changes.select("customer_id", "day", value_col, F.lit(False).alias("_is_fact")),
        allowMissingColumns=True,
    )
    window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_first("day"), "_is_fact"
    )
    latest = F.last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return events_df.withColumn(value_col, latest).filter("_is_fact").drop("_is_fact")
