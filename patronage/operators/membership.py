"""Membership level history and point-in-time revenue.

A customer's ``state`` holds their membership flag and level. Customers in the master table have an initial
state with no start time, and each update sets a new state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import (
    ceil_to_date,
    hour_number,
    month_label,
    month_number,
)
from patronage.functions.money import from_cents
from patronage.operators.profile import daily_purchases
from patronage.operators.timeline import as_of_join


def membership_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per customer and period at a level, ``valid_from`` to ``valid_to``.

    A shared account can heavily skew the feed, so no window spans all of a customer's updates.
    Updates are sorted within each hour, and only one summary row per hour is then sorted per customer.
    """
    # The initial state has a null hour; wrapping it in a struct makes the join key null-safe.
    states = _latest_states(customers, updates, F.col("changed_at")).withColumn(
        "hour", F.struct("customer_id", hour_number("since").alias("number"))
    )
    changes = _changes_within_hours(states)
    changes_with_context = changes.join(_adjacent_hour_context(changes), "hour")
    is_period_start = F.col("state.is_member") & (
        ~F.col("is_first") | F.col("first_is_change")
    )
    return changes_with_context.filter(is_period_start).select(
        "customer_id",
        (F.col("opened_by_first") + F.col("opened_since_first"))
        .cast("int")
        .alias("period_number"),
        "state.membership_level",
        F.col("since").alias("valid_from"),
        F.coalesce("next_change", "next_change_after_hour").alias("valid_to"),
    )


def revenue_by_membership_at_purchase(
    customers: DataFrame, updates: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate monthly purchases and revenue by the buyer's membership level as of 00:00 on the purchase date."""
    states = _latest_states(
        customers, updates, ceil_to_date("changed_at")
    ).withColumnRenamed("since", "day")
    totals = (
        as_of_join(daily_purchases(transactions), states, "state")
        .groupBy(
            month_number("day").alias("purchase_month"),
            F.coalesce("state.is_member", F.lit(False)).alias("is_member"),
            "state.membership_level",
        )
        .agg(
            F.sum("purchases").alias("transaction_count"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )
    return totals.withColumn("purchase_month", month_label("purchase_month"))


def _latest_states(
    customers: DataFrame, updates: DataFrame, effective_at: Column
) -> DataFrame:
    """Return the latest ``state`` per customer and effective time (``since``), plus the initial states."""

    def build_state(is_member: Column) -> Column:
        level = F.when(is_member, F.col("membership_level"))
        return F.struct(is_member.alias("is_member"), level.alias("membership_level"))

    updated_states = updates.groupBy("customer_id", effective_at.alias("since")).agg(
        F.max_by(
            build_state(~F.col("is_deleted")), F.struct("changed_at", "update_id")
        ).alias("state")
    )
    initial_states = customers.select(
        "customer_id", build_state(F.lit(True)).alias("state")
    )
    return updated_states.unionByName(initial_states, allowMissingColumns=True)


def _changes_within_hours(states: DataFrame) -> DataFrame:
    """Return the first state per customer and hour, and each later state that differs from the previous one."""
    hour_window = Window.partitionBy("hour").orderBy("since")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = (
        states.withColumn("previous", F.lag("state").over(hour_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .withColumn("is_first", F.isnull("previous"))
    )
    period_start_count = F.count_if(~F.col("is_first") & F.col("state.is_member"))
    return changes.withColumns(
        {
            "next_change": F.lead("since").over(hour_window),
            "opened_since_first": period_start_count.over(hour_window),
            "opened_after_first": period_start_count.over(full_hour_window),
            "last_state": F.last("state").over(full_hour_window),
        }
    )


def _adjacent_hour_context(changes: DataFrame) -> DataFrame:
    """Compute each hour's boundary change flag, period number offset and the customer's next change after it."""
    customer_window = Window.partitionBy("customer_id")
    ascending_window = customer_window.orderBy(F.asc_nulls_first("since"))
    lookahead_window = customer_window.orderBy(F.desc_nulls_last("since")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hourly_summaries = changes.filter("is_first").withColumn(
        "first_is_change",
        ~F.col("state").eqNullSafe(F.lag("last_state").over(ascending_window)),
    )
    earliest_change = F.when(F.col("first_is_change"), F.col("since")).otherwise(
        F.col("next_change")
    )
    period_start_count = (F.col("first_is_change") & F.col("state.is_member")).cast(
        "int"
    ) + F.col("opened_after_first")
    return hourly_summaries.select(
        "hour",
        "first_is_change",
        (
            F.sum(period_start_count).over(ascending_window)
            - F.col("opened_after_first")
        ).alias("opened_by_first"),
        F.min(earliest_change).over(lookahead_window).alias("next_change_after_hour"),
    )
