"""Perplexity-based document filtering using a language model trained on trusted text."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.buffers import (
    lengths_to_offsets,
    uint64_sort_keys,
    flatten_texts,
    iter_slices,
)
from patronage.llm.kneser_ney import (
    MAX_ORDER,
    TEXT_END,
    TEXT_START,
    estimate_model,
    with_probability,
)
from patronage.llm.scratch import materialize_step
from patronage.operators.ranking import value_ranks
from patronage.sources.storage import ScratchScope

# Surprisal is summed in fixed point (millionths of a nat) so that totals do not depend on row order.
_UNITS_PER_NAT = 10**6
_MIN_HOT_COUNT = 16


@dataclass(frozen=True)
class LanguageModel:
    """A Kneser-Ney model for each language. ``contexts`` is a plain DataFrame that can be saved and reloaded."""

    contexts: DataFrame
    order: int


def fit_language_model(trusted_docs: DataFrame, *, order: int = 5) -> LanguageModel:
    """Count all byte n-grams in the trusted documents per ``lang`` and smooth the counts, without pruning.

    A null ``lang`` is its own language. Null and empty texts are ignored, and rows are not deduplicated.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    with ScratchScope() as scratch:
        counts = materialize_step(
            _count_grams(_texts(trusted_docs), order), "trusted-grams"
        )
        return LanguageModel(
            scratch.keep(
                materialize_step(estimate_model(counts, order), "language-model")
            ),
            order,
        )


def perplexity_verdicts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    keep_quantile: float = 0.9,
    max_hot_grams: int = 2**20,
) -> DataFrame:
    """Compute each document's perplexity and flag those at or below the ``keep_quantile`` of their language.

    Returns one row per input row with its ``doc_id``, ``lang``, per-byte ``perplexity``, ``threshold`` (the
    language's exact quantile) and a ``kept`` flag. All documents tied at the threshold are kept.

    Each distinct n-gram in the corpus gets its probability from joins with the model. Joining those back to
    the documents would be skewed by the most frequent n-grams, so up to ``max_hot_grams`` of them are
    broadcast and only the rest are joined. This setting does not affect the result.

    Each row is scored independently, regardless of id and without truncation. A null or empty text has null
    perplexity, is not kept and is excluded from the quantile. A language with no trusted text, including null,
    falls back to the uniform distribution, so its documents tie and are all kept. Trusted documents score
    somewhat better than unseen ones. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    texts = _texts(docs)
    with ScratchScope() as scratch:
        counts = materialize_step(_count_grams(texts, model.order), "corpus-grams")
        ngrams = with_probability(counts, model.contexts, model.order)
        surprisal = (
            F.rint(-F.log("probability") * _UNITS_PER_NAT)
            .cast("long")
            .alias("surprise")
        )
        ngrams = materialize_step(
            ngrams.select("language", "gram", "count", surprisal), "gram-surprises"
        )

        partial_scores = _score_hot_grams(
            texts, _collect_hot_grams(ngrams, max_hot_grams), model.order
        )
        partial_scores = materialize_step(
            partial_scores.withColumn("serial", F.monotonically_increasing_id()),
            "partial-scores",
        )
        rare_scores = partial_scores.select(
            "serial", "language", F.explode("rare_grams").alias("gram")
        )
        rare_scores = (
            rare_scores.join(ngrams, ["language", "gram"])
            .groupBy("serial")
            .agg(F.sum("surprise").alias("rare_surprise"))
        )
        mean_surprisal = F.expr(
            "(hot_surprise + zeroifnull(rare_surprise)) DIV nullif(symbols, 0)"
        ).alias("surprise")
        scores = partial_scores.join(rare_scores, "serial", "left").select(
            "doc_id", "lang", "language", mean_surprisal
        )
        scores = scratch.keep(materialize_step(scores, "scores"))

    ranks = value_ranks(
        scores.where(F.isnotnull("surprise")), "surprise", group_by=["language"]
    )
    within_quantile = ranks.where(
        F.col("rows_before") / F.col("rows_total") < keep_quantile
    )
    thresholds = materialize_step(
        within_quantile.groupBy("language").agg(F.max("surprise").alias("limit")),
        "limits",
    )
    return scores.join(thresholds, "language", "left").select(
        "doc_id",
        "lang",
        F.exp(F.col("surprise") / _UNITS_PER_NAT).alias("perplexity"),
        F.exp(F.col("limit") / _UNITS_PER_NAT).alias("threshold"),
        F.coalesce(F.col("surprise") <= F.col("limit"), F.lit(False)).alias("kept"),
    )


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.col("lang").cast("string")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(
        F.col("doc_id").cast("long"),
        lang,
        F.xxhash64(lang).alias("language"),
        text.alias("text"),
    )


def _count_grams(texts: DataFrame, order: int) -> DataFrame:
    """Return (language, gram, count) rows, pre-aggregating each batch before the shuffle."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            ngram_chunks = (
                _extract_byte_grams(batch["text"][chunk], order)[0]
                for chunk in iter_slices(batch["text"])
            )
            chunk_counts = pa.concat_tables(
                pa.table(list(np.unique_counts(ngrams)), ["gram", "count"])
                for ngrams in ngram_chunks
            )
            batch_counts = chunk_counts.group_by("gram", use_threads=False).aggregate(
                [("count", "sum")]
            )
            columns = [
                np.full(len(batch_counts), language),
                batch_counts["gram"],
                batch_counts["count_sum"],
            ]
            yield from pa.table(columns, ["language", "gram", "count"]).to_batches()

    partial_counts = texts.select("language", "text").mapInArrow(
        count_ngrams, "language long, gram long, count long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def _collect_hot_grams(ngrams: DataFrame, max_hot_grams: int) -> pa.Table:
    """Collect frequent n-grams, using the lowest power-of-two count cutoff that selects at most ``max_hot_grams``."""
    frequent = ngrams.where(F.col("count") >= _MIN_HOT_COUNT).withColumn(
        "magnitude", F.floor(F.log2("count"))
    )
    selected_magnitudes = []
    remaining_capacity = max_hot_grams
    for magnitude, num_ngrams in sorted(
        frequent.groupBy("magnitude").agg(F.count("*")).collect(), reverse=True
    ):
        remaining_capacity -= num_ngrams
        if remaining_capacity >= 0:
            selected_magnitudes.append(magnitude)
    return (
        frequent.where(F.col("magnitude").isin(selected_magnitudes))
        .select("language", "gram", "surprise")
        .toArrow()
    )


def _score_hot_grams(texts: DataFrame, hot_table: pa.Table, order: int) -> DataFrame:
    """Replace each text with its ``symbols`` count, hot n-gram surprisal (``hot_surprise``) and unscored ``rare_grams``."""
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in hot_table.columns]
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            languages, hot_ngrams, hot_surprisals = hot_broadcast.value
            index = pd.Index(hot_ngrams[languages == language])
            # get_indexer returns -1 for a missing n-gram, so append a zero surprisal as a sentinel.
            surprisals = np.append(hot_surprisals[languages == language], 0)
            for chunk in iter_slices(batch["text"]):
                ngrams, offsets = _extract_byte_grams(batch["text"][chunk], order)
                hot_indices = index.get_indexer(ngrams)
                rare_positions = np.flatnonzero(hot_indices < 0)
                columns = {
                    name: batch[name][chunk] for name in ("doc_id", "lang", "language")
                } | {
                    "symbols": np.diff(offsets),
                    "hot_surprise": np.diff(
                        lengths_to_offsets(surprisals[hot_indices])[offsets]
                    ),
                    "rare_grams": pa.ListArray.from_arrays(
                        np.searchsorted(rare_positions, offsets).astype(np.int32),
                        ngrams[rare_positions],
                    ),
                }
                yield pa.record_batch(columns)

    schema = "doc_id long, lang string, language long, symbols long, hot_surprise long, rare_grams array<long>"
    return texts.mapInArrow(score_partition, schema)


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["language"].to_numpy()
        yield from (
            (language, batch.filter(languages == language))
            for language in np.unique(languages)
        )


def _extract_byte_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker of the non-empty texts, and each text's offsets into them."""
    start_padding = bytes([TEXT_START] * (order - 1))
    end_marker = bytes([TEXT_END])
    padded = np.frombuffer(
        b"".join(
            start_padding + text + end_marker for text in texts.to_pylist() if text
        ),
        np.uint8,
    )
    lengths = np.diff(flatten_texts(texts)[1])
    symbol_counts = lengths + (lengths > 0)
    run_lengths = np.column_stack([symbol_counts, (lengths > 0) * (order - 1)]).ravel()
    is_valid_start = np.repeat(np.tile([True, False], len(texts)), run_lengths)
    return (uint64_sort_keys(padded)[is_valid_start] >> (64 - 8 * order)).view(
        np.int64
    ) + 256**order, lengths_to_offsets(symbol_counts)
