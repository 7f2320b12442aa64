"""Customer preferences, category affinity and recommendations.

Category sets are deduplicated, so their size is bounded by label cardinality rather than purchase count.
"""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.sets import count_value_sets, collect_value_sets
from patronage.operators.skew import lookup_join
from patronage.sources.storage import materialize

# A row with this many count columns still uses less memory than unpivoting a purchase into two label rows.
MAX_LABEL_COLUMNS = 16


def category_sets(transactions: DataFrame) -> DataFrame:
    """Return the sorted distinct ``categories`` for each customer ID with at least one category."""
    return collect_value_sets(
        transactions, ["customer_id"], "product_category", "categories"
    )


def co_occurrence(combinations: DataFrame) -> DataFrame:
    """Count the sets containing each pair ``category_a`` <= ``category_b``. Self-pairs count a single category.

    Expects one row per distinct set of ``categories`` with its ``count``, so each combination is exploded only
    once regardless of its frequency.
    """
    # Spark infers a filter from a non-outer explode, which would expand every set before the sets are counted.
    exploded = combinations.select(
        "*", F.posexplode_outer("categories").alias("position", "category_a")
    )
    suffix = F.slice("categories", F.col("position") + 1, F.size("categories"))
    return (
        exploded.select("category_a", F.explode(suffix).alias("category_b"), "count")
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("count"))
    )


def category_affinity(transactions: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for category pairs bought by a customer on the same day."""
    combinations = count_value_sets(
        transactions,
        ["customer_id", "transaction_date"],
        "product_category",
        "categories",
    )
    a, b = F.col("category_a"), F.col("category_b")
    symmetric_pairs = F.array(
        F.struct(a, b), F.struct(b.alias("category_a"), a.alias("category_b"))
    )
    pairs = co_occurrence(combinations).select(
        F.inline(F.array_distinct(symmetric_pairs)),
        F.col("count").alias("pair_baskets"),
    )

    def get_basket_count(category: Column) -> Column:
        return F.max(F.when(a == b, F.col("pair_baskets"))).over(
            Window.partitionBy(category)
        )

    # This reuses the shuffle that counted the combinations.
    total_baskets = combinations.agg(F.sum("count")).scalar()
    confidence = F.col("pair_baskets") / get_basket_count(a)
    metrics = {
        "support": F.col("pair_baskets") / total_baskets,
        "confidence": confidence,
        "lift": confidence / (get_basket_count(b) / total_baskets),
    }
    return pairs.withColumns(metrics).filter(a != b)


def minimum_count(fraction: float, total: int) -> int:
    """Return ``ceil(fraction * total)``, using exact arithmetic to avoid floating-point error."""
    return ceil(Fraction(str(fraction)) * total)


def frequent_category_sets(
    transactions: DataFrame, min_support: float = 0.02
) -> DataFrame:
    """Mine frequent itemsets: category sets of any size purchased by at least ``min_support`` of buyers.

    Each iteration extends the itemsets by one category. Buyers with the same prefix (``items``) and suffix
    (``rest``) share a row, so the work scales with the distinct combinations and is distributed across them.
    """
    combinations = count_value_sets(
        transactions, ["customer_id"], "product_category", "rest"
    )
    prefixes = materialize(combinations, "category-sets").withColumn(
        "items", F.array().cast("array<string>")
    )
    buyer_count = prefixes.agg(F.sum("count")).first()[0] or 1
    count_agg = F.sum("count").alias("count")
    itemsets_by_size = []
    while not itemsets_by_size or not itemsets_by_size[-1].isEmpty():
        exploded = prefixes.select("*", F.posexplode("rest").alias("position", "item"))
        suffix = F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest")
        candidates = exploded.groupBy(
            F.array_append("items", F.col("item")).alias("items"), suffix
        ).agg(count_agg)
        candidates = materialize(candidates, "grown-sets")
        frequent = (
            candidates.groupBy("items")
            .agg(count_agg)
            .filter(F.col("count") >= minimum_count(min_support, buyer_count))
        )
        itemsets_by_size.append(materialize(frequent, "frequent-sets"))
        prefixes = candidates.join(itemsets_by_size[-1], "items", "left_semi")
    return reduce(lambda acc, df: acc.union(df), itemsets_by_size).select(
        F.array_join("items", "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("count").alias("customer_count"),
        (F.col("count") / buyer_count).alias("support"),
    )


def label_counts(transactions: DataFrame) -> DataFrame:
    """Count purchases per customer and ``label``. ``is_category`` distinguishes categories from payment methods.

    A first pass finds the most frequent labels, which are counted in wide format, so each task shuffles one row
    per customer for them, without the label strings. The remaining labels are counted in long format.
    """
    unpivoted = transactions.unpivot(
        "customer_id", ["product_category", "payment_method"], "field", "label"
    )
    ranked_labels = (
        unpivoted.groupBy("field", "label")
        .count()
        .dropna()
        .sort(F.desc("count"), "field", "label")
    )
    top_labels = sorted(
        {(row.field, row.label) for row in ranked_labels.take(MAX_LABEL_COLUMNS)}
    )

    other_labels, stack_args = unpivoted.dropna(), []
    for field, label in top_labels:
        other_labels = other_labels.filter(
            (F.col("field") != field) | (F.col("label") != label)
        )
        stack_args += [
            F.lit(field == "product_category"),
            F.lit(label),
            F.count_if(F.col(field) == label),
        ]
    is_category = (F.col("field") == "product_category").alias("is_category")
    other_counts = other_labels.groupBy("customer_id", is_category, "label").count()
    if not top_labels:
        return other_counts

    stacked = F.stack(F.lit(len(top_labels)), *stack_args).alias(
        "is_category", "label", "count"
    )
    top_counts = (
        transactions.dropna(subset="customer_id").groupBy("customer_id").agg(stacked)
    )
    # Both inputs are partitioned by customer, so their union can be grouped and joined without another shuffle.
    return top_counts.filter(F.col("count") > 0).unionByName(
        other_counts.repartition("customer_id")
    )


def customer_preferences(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each customer's top category, top payment method and distinct category count."""
    counts = label_counts(transactions)
    is_category = F.col("is_category")

    def get_top_label(condition: Column) -> Column:
        return F.min(F.when(condition, F.struct(-F.col("count"), "label")))["label"]

    category_count = F.when(is_category, F.col("count"))
    preferences = counts.groupBy("customer_id").agg(
        F.count_if(is_category).alias("distinct_categories"),
        get_top_label(is_category).alias("top_category"),
        (F.max(category_count) / F.sum(category_count)).alias("top_category_share"),
        get_top_label(~is_category).alias("top_payment_method"),
    )
    all_customers = customers.select("customer_id").join(
        preferences, "customer_id", "left"
    )
    return all_customers.fillna(0, ["distinct_categories"])


def recommend_popular_categories(
    members: DataFrame, transactions: DataFrame, group: str = "cluster"
) -> DataFrame:
    """Recommend the most popular category in each member's ``group`` that they have not purchased.

    Categories are ranked once per group into a lookup array, which avoids joining every member to every
    category. For a member with n purchased categories, only the top n + 1 need to be checked.
    """
    purchased = category_sets(transactions)
    members = materialize(
        members.select("customer_id", group).join(purchased, "customer_id", "left"),
        "members",
    )
    buyer_counts = (
        members.select(group, F.explode("categories").alias("category"))
        .groupBy(group, "category")
        .count()
    )
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("count"), "category", "count"))
    )
    rankings = buyer_counts.groupBy(group).agg(
        ranking["category"].alias("ranked"), ranking["count"].alias("buyers")
    )

    member_categories = F.coalesce("categories", F.array())
    offer = F.get(
        F.array_except(
            F.slice("ranked", 1, F.size(member_categories) + 1), member_categories
        ),
        0,
    )
    offer_buyer_count = F.get(
        "buyers", F.expr("int(array_position(ranked, offer_category)) - 1")
    )
    return (
        lookup_join(members, rankings, group, "left")
        .withColumn("offer_category", offer)
        .select(
            "customer_id",
            group,
            "offer_category",
            offer_buyer_count.alias(f"{group}_buyers"),
        )
    )
