"""Revenue and customer value aggregations by customer and demographic group."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.config import DEFAULT_POLICY, Policy
from patronage.functions import all_not_null
from patronage.functions.money import from_cents, mean_of_cents, sum_cents, to_cents
from patronage.operators.churn import is_high_risk
from patronage.operators.profile import filter_by_date, purchase_totals
from patronage.operators.ranking import value_ranks

AGE_BAND_YEARS = 10
CUBE_DIMENSIONS = ("age_band", "gender", "location", "membership_level")


def revenue_concentration(profile: DataFrame) -> DataFrame:
    """Aggregate revenue by exact customer spend percentile, highest spenders first.

    Customers with equal spend are interchangeable here, so only distinct amounts are ranked. When tied
    customers span several percentile buckets, their revenue is allocated by the number in each bucket.
    """

    def get_bucket_index(position: str) -> Column:
        return F.expr(f"int(100 * ({position}) div rows_total)")

    def get_bucket_start(bucket: str) -> Column:
        return F.expr(f"(({bucket}) * rows_total + 99) div 100")

    amounts = value_ranks(
        profile.select((-to_cents("total_spent")).alias("negated_cents")),
        "negated_cents",
    )
    bucket_indices = F.sequence(
        get_bucket_index("rows_before"), get_bucket_index("rows_before + rows - 1")
    )
    overlap_start = F.greatest("rows_before", get_bucket_start("hundredth"))
    overlap_end = F.least(
        F.col("rows_before") + F.col("rows"), get_bucket_start("hundredth + 1")
    )
    cents = -F.col("negated_cents")
    bucket_totals = (
        amounts.withColumn("hundredth", F.explode(bucket_indices))
        .filter(overlap_end > overlap_start)
        .groupBy((F.col("hundredth") + 1).alias("spend_percentile"))
        .agg(
            F.sum(overlap_end - overlap_start).alias("customer_count"),
            from_cents(F.min(cents)).alias("min_spent"),
            from_cents(F.max(cents)).alias("max_spent"),
            F.sum((overlap_end - overlap_start) * cents).alias("cents"),
        )
    )
    # Unpartitioned windows are safe here because the input has at most 100 rows.
    cumulative_window = Window.orderBy("spend_percentile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(
        F.sum("cents").over(cumulative_window), F.sum("cents").over(total_window)
    )
    return bucket_totals.withColumns(
        {"revenue": from_cents("cents"), "cumulative_share": share}
    ).drop("cents")


def revenue_bridge(transactions: DataFrame, *, as_of: date) -> DataFrame:
    """Break down the revenue change between the last two 12-month periods by customer movement.

    Buyers are classified as ``new``, ``reactivated``, ``lost``, ``grew``, ``shrank`` or ``steady``.
    Transactions with a null customer ID are ``anonymous``, so the rows reconcile with the shop's totals.
    """
    transaction_date = F.col("transaction_date")
    is_current = transaction_date > F.add_months(F.lit(as_of), -12)
    is_older = transaction_date <= F.add_months(F.lit(as_of), -24)
    buyers = (
        filter_by_date(transactions, until=as_of)
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(is_current, F.zeroifnull(to_cents()))).alias("current"),
            F.sum(F.when(~is_current & ~is_older, F.zeroifnull(to_cents()))).alias(
                "previous"
            ),
            F.bool_or(is_older).alias("bought_before"),
        )
    )
    movement = (
        F.when(F.isnull("customer_id"), "anonymous")
        .when(F.isnull("current"), "lost")
        .when(
            F.isnull("previous"),
            F.when(F.col("bought_before"), "reactivated").otherwise("new"),
        )
        .when(F.col("current") > F.col("previous"), "grew")
        .when(F.col("current") < F.col("previous"), "shrank")
        .otherwise("steady")
    )
    previous, current = (
        F.zeroifnull(F.sum(period)) for period in ("previous", "current")
    )
    return (
        buyers.dropna(how="all", subset=["previous", "current"])
        .groupBy(movement.alias("movement"))
        .agg(
            F.count("customer_id").alias("customer_count"),
            from_cents(previous).alias("previous_revenue"),
            from_cents(current).alias("current_revenue"),
            from_cents(current - previous).alias("revenue_change"),
        )
    )


def demographic_value_cube(
    profile: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate customer, buyer and high-risk counts and spend for every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping ID: a bitmask of the rolled-up dimensions, with the first dimension as the
    most significant bit. The cube expands its input 16x, so customers are pre-aggregated to the finest grain.
    """
    age_band = (F.floor(F.col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS).cast("int")
    base_totals = (
        profile.withColumn("age_band", age_band)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("total_transactions") > 0).alias("buyers"),
            F.count_if(is_high_risk(policy)).alias("high_risk"),
            sum_cents("total_spent").alias("cents"),
        )
    )
    measures = {
        "customer_count": F.sum("customers"),
        "buyer_count": F.sum("buyers"),
        "high_risk_count": F.sum("high_risk"),
        "total_spent": from_cents(F.sum("cents")),
        "avg_lifetime_value": mean_of_cents(F.sum("cents"), F.sum("customers")),
    }
    cube = base_totals.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return cube.select("rolled_up", *CUBE_DIMENSIONS, *measures)


def top_customers_by_category(
    customers: DataFrame, transactions: DataFrame, top: int = 10
) -> DataFrame:
    """Return the ``top`` known customers by spend in each category, breaking ties by customer ID.

    Filtering on the rank directly after the window lets each task emit only its local top rows, so a
    skewed category is never sorted in full on a single partition.
    """
    valid_transactions = transactions.filter(all_not_null("product_category", "amount"))
    spend = purchase_totals(valid_transactions, "customer_id", "product_category").join(
        customers, "customer_id"
    )
    rank_window = Window.partitionBy("product_category").orderBy(
        F.desc("spent_cents"), "customer_id"
    )
    ranked = spend.select(
        "product_category",
        F.row_number().over(rank_window).alias("spend_rank"),
        "customer_id",
        "membership_level",
        from_cents("spent_cents").alias("category_spent"),
        F.col("total_transactions").alias("purchase_count"),
    )
    return ranked.filter(F.col("spend_rank") <= top)
