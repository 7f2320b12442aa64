"""Campaign audience selection, holdout assignment and performance measurement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.config import DEFAULT_POLICY, SEED, Policy
from patronage.functions.draws import UniformSampler
from patronage.functions.money import from_cents
from patronage.operators.churn import is_high_value_at_risk
from patronage.operators.profile import daily_purchases, purchase_days
from patronage.operators.ranking import with_rows_before
from patronage.operators.skew import salted_join
from patronage.operators.timeline import as_of_join

# Conversion window: a message converts if the customer purchases within this many days after the send date.
CONVERSION_DAYS = 14
# Response window: a purchase is a direct response if it is received within this many days after the message.
RESPONSE_DAYS = 7

# The leading bits of the random value split each stratum into 16,384 evenly sized buckets.
_DRAW_BUCKET_BITS = 14


def campaign_audiences(
    segments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per customer and ``campaign`` they are eligible for."""
    segment = F.col("customer_segment")
    eligibility_rules = {
        "retention": is_high_value_at_risk(policy),
        "loyalty": segment == "Potential Loyalists",
        "reactivation": (segment == "Lost") & (F.col("total_transactions") > 0),
    }
    campaigns = F.array(
        *(
            F.when(condition, campaign)
            for campaign, condition in eligibility_rules.items()
        )
    )
    return segments.withColumn("campaign", F.explode(campaigns)).filter(
        F.isnotnull("campaign")
    )


def holdout_split(
    audiences: DataFrame, *, balance_by: str, one_in: int = 10, seed: int = SEED
) -> DataFrame:
    """Assign a holdout group, stratified by campaign and ``balance_by``.

    Each stratum holds out exactly ``stratum_size // one_in`` rows. The rows with the lowest seeded random
    values are selected, so the split is deterministic for a given seed and audience.
    """
    random_bits = UniformSampler(seed, ["campaign", "customer_id"]).bits("holdout")
    ranked = with_rows_before(
        audiences,
        order_by=[random_bits, "customer_id"],
        bucket=F.shiftright(random_bits, 64 - _DRAW_BUCKET_BITS),
        group_by=["campaign", balance_by],
    )
    is_holdout = (F.col("rows_before") + 1) * one_in <= F.col("rows_total")
    return ranked.select(
        *audiences.columns,
        F.col("rows_total").alias("stratum_size"),
        is_holdout.alias("is_holdout"),
    )


def contact_outcomes(
    contacts: DataFrame, transactions: DataFrame, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Count distinct ``contacts`` per customer, day, campaign and experiment arm, with a ``converted`` flag.

    Both sides are pre-aggregated by day before the join, which avoids a messages-by-purchases fan-out for
    high-volume accounts.
    """
    contact_date = F.to_date("contacted_at").alias("contact_date")
    daily_contacts = (
        contacts.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id", contact_date, "campaign", "is_holdout")
        .agg(F.count_distinct("contact_id").alias("contacts"))
    )
    purchase_dates = purchase_days(transactions.filter(F.col("amount") > 0))
    converted = F.exists(
        "days",
        lambda purchase_date: F.datediff(purchase_date, "contact_date").between(
            1, days
        ),
    )
    return daily_contacts.join(purchase_dates, "customer_id", "left").select(
        *daily_contacts.columns, F.coalesce(converted, F.lit(False)).alias("converted")
    )


def conversion_rates(
    outcomes: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute contacts, conversions and rates for each group's sent and holdout arms, plus ``extra_aggs``."""
    arms = {"sent": ~F.col("is_holdout"), "holdout": F.col("is_holdout")}

    def count_contacts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("contacts")).otherwise(0))

    count_aggs = []
    for arm, in_arm in arms.items():
        count_aggs.append(count_contacts(in_arm).alias(f"{arm}_contacts"))
        count_aggs.append(
            count_contacts(in_arm & F.col("converted")).alias(f"{arm}_conversions")
        )
    rates = {
        f"{arm}_rate": F.try_divide(f"{arm}_conversions", f"{arm}_contacts")
        for arm in arms
    }
    return outcomes.groupBy(group_col).agg(*count_aggs, *extra_aggs).withColumns(rates)


def campaign_lift(
    contacts: DataFrame, transactions: DataFrame, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Compute lift per campaign: the sent conversion rate divided by the holdout conversion rate."""
    rates = conversion_rates(contact_outcomes(contacts, transactions, days), "campaign")
    return rates.withColumn("lift", F.try_divide("sent_rate", "holdout_rate"))


def last_touch_revenue(
    contacts: DataFrame, transactions: DataFrame, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Attribute sales to the campaign and channel of the buyer's last message, sent 1 to ``days`` days earlier.

    Sales are deduplicated, so each is attributed once. Unattributed sales are grouped in the row with a null
    campaign.
    """
    message = F.struct("contacted_at", "contact_id", "campaign", "channel")
    messages = (
        contacts.filter(F.isnotnull("customer_id") & ~F.col("is_holdout"))
        .groupBy("customer_id", F.date_add(F.to_date("contacted_at"), 1).alias("day"))
        .agg(F.max(message).alias("message"))
    )
    sales = transactions.filter(F.col("amount") > 0).select(
        "transaction_id", "customer_id", "transaction_date", "amount"
    )
    daily_sales = as_of_join(daily_purchases(sales.distinct()), messages, "message")
    in_attribution_window = F.datediff("day", F.to_date("message.contacted_at")) <= days
    return (
        daily_sales.withColumn(
            "message", F.when(in_attribution_window, F.col("message"))
        )
        .groupBy("message.campaign", "message.channel")
        .agg(
            F.sum("purchases").alias("transaction_count"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )


def responses(
    messages: DataFrame, purchases: DataFrame, days: int = RESPONSE_DAYS
) -> DataFrame:
    """Join each message to the customer's purchases received within ``days`` days after it.

    The join key includes a time bucket of that length. A message can only match purchases in its own bucket
    or the next, so it is never compared with an account's full purchase history. Hot keys are also salted,
    since a streaming micro-batch falls within a single bucket.
    """

    def to_time_bucket(timestamp_col: str) -> Column:
        return F.floor(F.unix_date(F.to_date(timestamp_col)) / days)

    bucketed_purchases = purchases.withColumn("period", to_time_bucket("received_at"))
    bucketed_messages = messages.withColumn(
        "period",
        F.explode(
            F.array(to_time_bucket("contacted_at"), to_time_bucket("contacted_at") + 1)
        ),
    )
    window_end = F.col("contacted_at") + F.make_dt_interval(F.lit(days))
    return (
        salted_join(bucketed_purchases, bucketed_messages, ["customer_id", "period"])
        .filter(
            (F.col("received_at") > F.col("contacted_at"))
            & (F.col("received_at") <= window_end)
        )
        .select("contact_id", "transaction_id", "campaign", "customer_id", "amount")
    )
