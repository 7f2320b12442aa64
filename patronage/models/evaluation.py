"""Rank-based evaluation metrics, computed from counts per distinct value so that ties add no overhead."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.ranking import value_ranks


def area_under_roc(
    df: DataFrame, label_col: str, scores: dict[str, Column]
) -> DataFrame:
    """Compute ROC AUC per ``method``: the probability that its integer score ranks a positive above a negative.

    Ties count as 0.5. ``area_under_roc`` is null unless both classes are present.
    """
    scored = _unpivot_scores(df, F.col(label_col), scores)
    positives = (
        scored.filter("actual")
        .groupBy("method", "score")
        .agg(F.count("*").alias("positives"))
    )
    ranked = _average_ranks(scored, "score").join(
        positives, ["method", "score"], "left"
    )
    n_positives = F.sum("positives").cast("double")
    u_statistic = (
        F.sum(F.col("positives") * F.col("score_rank"))
        - n_positives * (n_positives + 1) / 2
    )
    auc = F.try_divide(u_statistic, n_positives * (F.max("rows_total") - n_positives))
    return ranked.groupBy("method").agg(auc.alias("area_under_roc"))


def rank_correlation(
    df: DataFrame, actual: Column, scores: dict[str, Column]
) -> DataFrame:
    """Compute Spearman's ``rank_correlation`` per ``method``, between its integer score and the integer ``actual``."""
    scored = _unpivot_scores(df, actual, scores)
    pairs = (
        scored.groupBy("method", "score", "actual")
        .count()
        .join(_average_ranks(scored, "score"), ["method", "score"])
        .join(_average_ranks(scored, "actual").drop("rows_total"), ["method", "actual"])
    )
    x, y = (
        F.col(rank_col) - (F.col("rows_total") + 1) / 2
        for rank_col in ("score_rank", "actual_rank")
    )
    xy, xx, yy = (F.sum(F.col("count") * product) for product in (x * y, x * x, y * y))
    return pairs.groupBy("method").agg(
        F.try_divide(xy, F.sqrt(xx * yy)).alias("rank_correlation")
    )


def _unpivot_scores(
    df: DataFrame, actual: Column, scores: dict[str, Column]
) -> DataFrame:
    wide = df.select(
        actual.alias("actual"),
        *(score.cast("bigint").alias(name) for name, score in scores.items()),
    )
    return wide.unpivot("actual", list(scores), "method", "score")


def _average_ranks(df: DataFrame, column: str) -> DataFrame:
    """Return the 1-based average rank of each distinct value in ``column``, per method."""
    mid_rank = F.col("rows_before") + (F.col("rows") + 1) / 2
    return value_ranks(df, column, ["method"]).select(
        "method", column, mid_rank.alias(f"{column}_rank"), "rows_total"
    )
