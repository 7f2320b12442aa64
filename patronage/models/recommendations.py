"""Category recommendations using collaborative filtering.

A category's score is the probability that a short random walk ends there, penalized by its popularity. The walk
goes from a category the customer has purchased, to one of its buyers, to one of that buyer's categories (Paudel
et al., "Updatable, Accurate, Diverse, and Scalable Recommendations for Interactive Applications", 2016). The
model is a table of category pairs and scoring is a join, so it scales to any number of categories.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.categories import minimum_count
from patronage.operators.skew import lookup_join
from patronage.sources.storage import materialize

OFFERS = 3
MIN_BUYER_SHARE = 0.02
# Sum probabilities as fixed-point integers so floating-point error never breaks ties between equal scores.
_FIXED_POINT_SCALE = 10**9


@dataclass(frozen=True)
class Recommender:
    """Fitted ``candidates`` (product_category, popularity_rank) and ``weights`` (owned, product_category, weight)."""

    candidates: DataFrame
    weights: DataFrame

    def by_popularity(self) -> "Recommender":
        """Return a non-personalized baseline in which all scores tie, so categories rank by popularity."""
        return Recommender(self.candidates, self.weights.limit(0))


def fit_recommender(
    category_sets: DataFrame, min_buyer_share: float = MIN_BUYER_SHARE
) -> Recommender:
    """Fit on one ``categories`` set per customer. Materialize ``category_sets`` first; it is read three times."""
    customer_count = category_sets.count()
    buyer_counts = (
        category_sets.select(F.explode("categories").alias("product_category"))
        .groupBy("product_category")
        .count()
    )
    # The minimum share bounds the candidate count: at 2%, it is at most 50 times the mean categories per customer.
    frequent_df = buyer_counts.filter(
        F.col("count") >= minimum_count(min_buyer_share, customer_count)
    )
    frequent_df = frequent_df.withColumnRenamed("count", "buyers")
    rank = F.row_number().over(Window.orderBy(F.desc("buyers"), "product_category"))
    candidates = materialize(
        frequent_df.withColumn("popularity_rank", rank), "candidates"
    )

    set_counts = category_sets.groupBy("categories").count()
    walks = (
        set_counts.selectExpr(
            "categories",
            f"count * ({_FIXED_POINT_SCALE} DIV size(categories)) AS walks",
        )
        .withColumn("owned", F.explode("categories"))
        .join(
            candidates.selectExpr("product_category AS owned", "buyers AS owners"),
            "owned",
        )
        .withColumn("product_category", F.explode("categories"))
        .groupBy("owned", "owners", "product_category")
        .agg(F.sum("walks").alias("walks"))
        .join(candidates, "product_category")
    )
    weight = F.floor(
        F.col("walks") / F.col("owners") / F.sqrt(F.col("buyers") / customer_count)
    ).alias("weight")
    return Recommender(
        candidates,
        materialize(walks.select("owned", "product_category", weight), "pair-weights"),
    )


def recommend(
    model: Recommender, category_sets: DataFrame, top_n: int = OFFERS
) -> DataFrame:
    """Recommend up to ``top_n`` categories each customer has not purchased, with ``offer_rank`` 1 for the best.

    Each distinct category set is scored once, regardless of how many customers share it.
    """
    category_sets = category_sets.withColumn("set_id", F.xxhash64("categories"))
    distinct_sets = category_sets.select("set_id", "categories").distinct()
    purchased_df = distinct_sets.select(
        "set_id", F.explode("categories").alias("owned")
    )
    # Include enough popular candidates to fill the top N even when the random walk reaches none.
    ranks = F.explode(F.sequence(F.lit(1), F.size("categories") + top_n)).alias(
        "popularity_rank"
    )
    popular_df = distinct_sets.select("set_id", ranks).join(
        model.candidates, "popularity_rank"
    )
    contributions = (
        purchased_df.join(model.weights, "owned")
        .selectExpr("set_id", "product_category", "weight", "false AS is_owned")
        .union(popular_df.selectExpr("set_id", "product_category", "0", "false"))
        .union(purchased_df.selectExpr("set_id", "owned", "0", "true"))
    )
    rank_window = Window.partitionBy("set_id").orderBy(
        F.desc("score"), "popularity_rank"
    )
    offers = (
        contributions.groupBy("set_id", "product_category")
        .agg(
            (F.sum("weight") / _FIXED_POINT_SCALE).alias("score"),
            F.bool_or("is_owned").alias("is_owned"),
        )
        .filter("NOT is_owned")
        .join(model.candidates, "product_category")
        .select(
            "set_id",
            F.row_number().over(rank_window).alias("offer_rank"),
            "product_category",
            "score",
        )
        .filter(F.col("offer_rank") <= top_n)
    )
    return lookup_join(
        category_sets.select("customer_id", "set_id"),
        materialize(offers, "offers"),
        "set_id",
    ).drop("set_id")


def count_hits(
    offers_by_method: dict[str, DataFrame], future_sets: DataFrame
) -> DataFrame:
    """Count ``hits`` per ``method``: customers who later purchased a category it recommended to them."""
    hit_counts = (
        offers.join(future_sets, "customer_id")
        .filter(F.array_contains("categories", F.col("product_category")))
        .agg(
            F.lit(method).alias("method"), F.count_distinct("customer_id").alias("hits")
        )
        for method, offers in offers_by_method.items()
    )
    return reduce(lambda acc, df: acc.union(df), hit_counts)
