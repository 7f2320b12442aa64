"""Mix sources to target weights by capped water-filling, using only DataFrame functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.draws import UniformSampler
from patronage.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    with_doc_key,
    row_text,
    with_results,
)
from patronage.llm.scratch import materialize_step
from patronage.operators.ranking import with_rows_before
from patronage.operators.skew import fits_broadcast, salted_join
from patronage.sources.storage import ScratchScope


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42
) -> DataFrame:
    """Compute how often each document is repeated in a mix of ``total_share`` times the corpus word count.

    The word budget is allocated in proportion to ``weights`` (source, weight). Each source is capped at
    ``max_epochs`` times its own size, and any excess is redistributed until no source exceeds its cap. A document
    appears once per full epoch of its source. For the fractional epoch, documents are sampled in a seeded order
    until the target is met, so a source misses it by at most half a document, regardless of input partitioning.

    Adds the document's ``size`` in words, its source's ``source_size`` and ``target``, its ``repetitions``, and
    the words it contributes (``taken``). These overwrite input columns of the same names; all others are preserved.

    Null is treated as a regular source. Sources without a positive weight and null or empty texts are never
    sampled. Multiple weights for one source are summed. Rows with the same id (including null) and text are each
    counted, but are sampled together as one document. If the budget exceeds the combined caps, every source stops
    at its cap. Texts are counted in full regardless of length. Empty input produces empty output.
    """
    if total_share < 0 or not 0 <= max_epochs < math.inf:
        raise ValueError(
            "total_share must not be negative, and max_epochs must be finite and not negative"
        )
    rows = with_doc_key(docs).withColumns(
        {
            "source_key": _source_key("row.source"),
            "size": F.regexp_count(row_text(), F.lit(WORD_PATTERN)).cast("long"),
            "draw": UniformSampler(seed, DOC_KEY).bits("mix"),
        }
    )
    with ScratchScope() as scratch:
        sizes = materialize_step(
            rows.groupBy("source_key", "draw").agg(F.sum("size").alias("size")), "sizes"
        )
        sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        valid_weights = weights.filter(
            (F.col("weight") > 0) & (F.col("weight") < math.inf)
        )
        valid_weights = valid_weights.groupBy(_source_key("source")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = materialize_step(
            sources.join(valid_weights, "source_key", "left"), "sources"
        )
        quotas = _with_sampling_cutoff(
            _allocate_capped_targets(sources, total_share, max_epochs), sizes
        )
        quotas = scratch.keep(materialize_step(quotas, "quotas"))

    is_sampled = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
    repetitions = F.when(
        F.col("size") > 0, F.col("epochs") + is_sampled.cast("long")
    ).otherwise(0)
    return with_results(
        _join_sources(rows, quotas),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        repetitions=repetitions,
        taken=repetitions * F.col("size"),
    )


def repeat_documents(mix: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``repetitions`` times."""
    copies = F.array_repeat(F.lit(0), F.col("repetitions").cast("int"))
    return mix.select(
        F.struct("*").alias("row"), F.explode(copies).alias("copy")
    ).select("row.*")


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with null last."""
    sources = docs.select(
        F.col("source").cast("string"), _source_key("source")
    ).distinct()
    partitioned = materialize_step(
        sources.repartitionByRange("source_key").withColumn(
            "range", F.spark_partition_id()
        ),
        "ranges",
    )
    ranked = with_rows_before(
        partitioned, order_by=["source_key"], bucket=F.col("range")
    )
    weight_index = (F.col("rows_before") % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _source_key(source_col: str) -> Column:
    """Build a non-null join key that preserves the source's sort order, with null last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col(source_col).cast("string")), F.lit("-")
    ).alias("source_key")


def _allocate_capped_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's capped ``target``: its weight times a scale raised until no further source exceeds its cap."""
    (corpus_size,) = sources.agg(F.zeroifnull(F.sum("source_size"))).first()
    weight = F.zeroifnull("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale > cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = max(scale, (corpus_size * total_share - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _with_sampling_cutoff(sources: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each source's number of full ``epochs`` and ``last_draw``, the inclusive cutoff for one extra repetition."""
    sources = sources.withColumn(
        "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    )
    # The leading bits of the sampling hash split each source into 4,096 range buckets that are summed separately.
    running_totals = with_rows_before(
        sizes,
        order_by=["draw"],
        bucket=F.shiftright("draw", 52),
        group_by=["source_key"],
        weight="size",
    )
    remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
    sampled = _join_sources(running_totals, sources).filter(
        F.col("rows_before") + F.col("size") / 2 < remaining_words
    )
    return sources.join(
        sampled.groupBy("source_key").agg(F.max("draw").alias("last_draw")),
        "source_key",
        "left",
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    if fits_broadcast(sources, "source_key"):
        return df.join(F.broadcast(sources), "source_key")
    return salted_join(df, sources, ["source_key"])
