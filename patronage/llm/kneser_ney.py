"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998), implemented with aggregations and joins.

The symbols are UTF-8 bytes, so the model needs no vocabulary or word boundaries and works for any script. Each
n-gram is packed losslessly into an integer: a sentinel bit followed by its bytes. Shifting off the last byte
gives its context. A context has at most 256 continuations and an n-gram at most 256 extensions, so no n-gram
is a hot join key.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.scratch import materialize_step
from patronage.operators.skew import lookup_join

# Two bytes that never occur in UTF-8 serve as the start padding and the end-of-text marker.
TEXT_START, TEXT_END = 0xFE, 0xFF
PREDICTED_SYMBOLS = 255
MAX_ORDER = 7


def estimate_model(counts: DataFrame, order: int) -> DataFrame:
    """Estimate the model from the (language, gram, count) rows of the highest n-gram ``order``.

    Returns one row per ``language`` and ``context`` of any length. ``shares`` maps each observed next byte to
    its discounted probability, and ``backoff`` is the probability mass left for the next shorter context.
    """
    counts_by_order = [
        counts.select("language", "gram", "count", F.lit(order).alias("order"))
    ]
    for lower_order in range(order - 1, 0, -1):
        # Lower orders use continuation counts (distinct preceding bytes), except at the start of a text,
        # where no byte can precede the n-gram.
        is_text_start = F.shiftright("gram", 8 * lower_order - 8) == 256 + TEXT_START
        suffixes = (
            counts_by_order[-1]
            .withColumn("gram", _gram_suffix(lower_order))
            .groupBy("language", "gram")
        )
        count = F.sum(F.when(is_text_start, F.col("count")).otherwise(1))
        counts_by_order.append(
            suffixes.agg(count.alias("count"), F.lit(lower_order).alias("order"))
        )
    ngrams = materialize_step(
        reduce(lambda acc, df: acc.unionByName(df), counts_by_order), "all-orders"
    )
    ngrams = ngrams.withColumn("level", F.xxhash64("language", "order"))

    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    contexts = (
        lookup_join(ngrams, _estimate_discounts(ngrams), "level")
        .groupBy("language", F.shiftright("gram", 8).alias("context"))
        .agg(
            F.sum("count").alias("total"),
            F.sort_array(
                F.collect_list(F.struct(_last_byte(), F.col("count") - discount))
            ).alias("discounted"),
        )
    )
    probabilities = F.transform_values(
        F.map_from_entries("discounted"), lambda _, count: count / F.col("total")
    )
    backoff = F.aggregate(
        F.map_values("shares"), F.lit(1.0), lambda acc, probability: acc - probability
    )
    return contexts.select(
        "language", "context", probabilities.alias("shares")
    ).withColumn("backoff", backoff)


def with_probability(ngrams: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """Add the conditional ``probability`` of the last byte given its context to distinct (language, gram) rows.

    Each order joins its distinct n-grams to their contexts and to the next lower order. An unseen context
    has a backoff weight of 1, and unigrams back off to the uniform distribution.
    """
    contexts = model.filter(
        F.col("context").between(256 ** (order - 1), 2 * 256 ** (order - 1) - 1)
    )
    joined = ngrams.withColumn("context", F.shiftright("gram", 8)).join(
        contexts, ["language", "context"], "left"
    )
    joined = joined.select(
        *ngrams.columns,
        F.try_element_at("shares", _last_byte()).alias("share"),
        "backoff",
    )
    if order == 1:
        joined = joined.withColumn("lower", F.lit(1 / PREDICTED_SYMBOLS))
    else:
        suffixes = ngrams.select(
            "language", _gram_suffix(order - 1).alias("gram")
        ).distinct()
        lower_order_probs = with_probability(suffixes, model, order - 1).toDF(
            "language", "suffix", "lower"
        )
        joined = joined.withColumn("suffix", _gram_suffix(order - 1)).join(
            lower_order_probs, ["language", "suffix"]
        )
    probability = F.zeroifnull("share") + F.coalesce("backoff", F.lit(1.0)) * F.col(
        "lower"
    )
    return joined.select(*ngrams.columns, probability.alias("probability"))


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate discounts for counts of 1, 2 and 3+ per language and order; use half the count if data is too sparse."""
    counts_of_counts = ngrams.groupBy("level").agg(
        *(
            F.count_if(F.col("count") == count).alias(f"seen_{count}")
            for count in (1, 2, 3, 4)
        )
    )
    scale = F.try_divide("seen_1", F.col("seen_1") + 2 * F.col("seen_2"))

    def compute_discount(count: int) -> Column:
        discount = count - (count + 1) * scale * F.try_divide(
            f"seen_{count + 1}", f"seen_{count}"
        )
        return F.when((discount > 0) & (discount < count), discount).otherwise(
            count / 2
        )

    return counts_of_counts.select(
        "level", F.array(*map(compute_discount, (1, 2, 3))).alias("discounts")
    )


def _gram_suffix(length: int) -> Column:
    return F.col("gram").bitwiseAND(256**length - 1) + 256**length


def _last_byte() -> Column:
    return F.col("gram").bitwiseAND(255).cast("int")
