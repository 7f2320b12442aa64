import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from patronage.llm import jobs, kneser_ney
from patronage.llm.perplexity import fit_language_model, perplexity_verdicts
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

NGRAM_ORDER = 3
TRUSTED_DOCS = [
    (n, generate_text(("trusted", n), 5 + n % 7, lang), lang)
    for n in range(12)
    for lang in ("north", "east")
]
START, END = b"\xfe", b"\xff"


def extract_ngrams(text, order):
    data = START * (order - 1) + text.encode() + END
    return [data[i : i + order] for i in range(len(data) - order + 1)]


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing, following the textbook definition."""

    def __init__(self, texts):
        self.following = defaultdict(dict)
        self.discounts = {}
        for order in range(1, NGRAM_ORDER + 1):
            counts = Counter(
                ngram for text in texts for ngram in extract_ngrams(text, order)
            )
            if order < NGRAM_ORDER:
                continuation_counts = Counter(
                    ngram[1:]
                    for ngram in {
                        ngram
                        for text in texts
                        for ngram in extract_ngrams(text, order + 1)
                    }
                )
                counts = {
                    ngram: (
                        count if ngram.startswith(START) else continuation_counts[ngram]
                    )
                    for ngram, count in counts.items()
                }
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            for k in (1, 2, 3):
                discount = (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if n[k] and n[1]
                    else 0
                )
                self.discounts[order, k] = discount if 0 < discount < k else k / 2

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 255
        if not (counts := self.following[ngram[:-1]]):
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram), min(count, 3)]
            for byte, count in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngram_counts = Counter(extract_ngrams(text, NGRAM_ORDER))
        return math.exp(
            -sum(
                count * math.log(self.probability(ngram))
                for ngram, count in ngram_counts.items()
            )
            / ngram_counts.total()
        )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, [*TRUSTED_DOCS, (None, None, None), (5, "", "north")]),
        order=NGRAM_ORDER,
    )


@pytest.mark.parametrize("max_hot_grams", [0, 40, 10**6])
def test_edge_cases_match_reference_model(spark, model, max_hot_grams):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, 20, lang), lang)
        for n, lang in enumerate(["north", "east", "south"] * 10)
    ]
    rows = [(*row, "north")[:3] for row in rows]
    reference_models = {
        lang: ReferenceKneserNeyModel(
            [row[1] for row in TRUSTED_DOCS if row[2] == lang]
        )
        for _, _, lang in rows
    }
    expected = sort_rows(
        (doc_id, lang, reference_models[lang].perplexity(text) if text else None)
        for doc_id, text, lang in rows
    )

    result_df = perplexity_verdicts(
        documents(spark, rows), model, keep_quantile=0.8, max_hot_grams=max_hot_grams
    )
    for row, (doc_id, lang, perplexity) in zip(
        sort_rows(result_df.collect()), expected, strict=True
    ):
        scores = [
            score for _, other_lang, score in expected if other_lang == lang and score
        ]
        threshold = np.quantile(scores, 0.8, method="inverted_cdf")
        should_keep = perplexity is not None and perplexity <= threshold * (1 + 1e-9)
        expected_metrics = (
            metric and pytest.approx(metric, 1e-5) for metric in (perplexity, threshold)
        )
        assert row == (doc_id, lang, *expected_metrics, should_keep)


def test_probabilities_sum_to_one_for_any_context(spark, model):
    (language_hash,) = spark.sql("SELECT xxhash64('north')").first()
    contexts = [START * 2, START + b"s", b"sk", b"?k", b"??"]
    ngrams = [
        (language_hash, int.from_bytes(b"\x01" + context + bytes([byte])), context_id)
        for context_id, context in enumerate(contexts)
        for byte in range(256)
        if byte != kneser_ney.TEXT_START
    ]
    ngrams = spark.createDataFrame(ngrams, "language long, gram long, number long")
    totals_df = (
        kneser_ney.with_probability(ngrams, model.contexts, NGRAM_ORDER)
        .groupBy("number")
        .sum("probability")
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx(
        [1] * len(contexts)
    )


def test_keeps_held_out_high_quality_docs_and_drops_most_low_quality_docs(
    spark, medium_shop
):
    kept_by_doc_id = dict(
        jobs.perplexity_filter(spark, medium_shop).select("doc_id", "kept").collect()
    )
    labels = read_rows(medium_shop, "labels")
    assert len(kept_by_doc_id) == len(read_rows(medium_shop, "documents"))
    # Toxic documents are excluded from training, so the high-quality ones serve as a held-out set.
    assert (
        np.mean(
            [
                kept_by_doc_id[label["doc_id"]]
                for label in labels
                if label["quality"] and label["toxic"]
            ]
        )
        > 0.9
    )
    assert (
        np.mean(
            [
                kept_by_doc_id[label["doc_id"]]
                for label in labels
                if not label["quality"]
            ]
        )
        < 0.45
    )


def test_empty_input_and_empty_training_set(spark):
    untrained_model = fit_language_model(documents(spark, []), order=2)
    assert perplexity_verdicts(documents(spark, []), untrained_model).isEmpty()
    result = perplexity_verdicts(
        documents(spark, [(1, "text"), (2, None)]), untrained_model
    ).collect()
    assert sort_rows((row.perplexity, row.kept) for row in result) == [
        (pytest.approx(255), True),
        (None, False),
    ]
