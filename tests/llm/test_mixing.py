import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from patronage.llm import jobs, mixing
from patronage.llm.documents import WORD_PATTERN
from patronage.operators import skew
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


def count_words(text):
    return len(re.findall(WORD_PATTERN, text or ""))


def targets_by_bisection(sizes, weights, budget_ratio=1.5, max_epochs=2):
    low, high = 0.0, 1e12
    for _ in range(200):
        scale = (low + high) / 2
        targets = {
            source: min(max_epochs * size, scale * weights.get(source, 0))
            for source, size in sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < budget_ratio * sum(sizes.values())
            else (low, scale)
        )
    return targets


def make_weights_df(spark, weights):
    return spark.createDataFrame(weights, "source string, weight double")


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, assert_native):
    doc_counts = {"a": 10, "b": 22, "c": 68}
    rows = [
        (None, generate_text((source, n), 10), "north", source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    mix_df = mixing.mix_sources(
        documents(spark, rows),
        make_weights_df(spark, [("a", 6.0), ("b", 2.0), ("c", 2.0)]),
    )
    assert_native(mix_df)
    # With a 1500-word budget, a is capped immediately and b only after receiving a's excess; c gets the remainder.
    totals = mix_df.groupBy("source", "source_size", "target").sum("taken").collect()
    assert sort_rows(totals) == [
        ("a", 100, 200.0, 200),
        ("b", 220, 440.0, 440),
        ("c", 680, 860.0, 860),
    ]
    repetition_counts = Counter(
        row.text for row in mixing.repeat_documents(mix_df).collect()
    )
    assert repetition_counts == {row.text: row.repetitions for row in mix_df.collect()}


def test_sample_corpus_meets_source_targets(spark, medium_shop):
    docs_by_id = {doc["doc_id"]: doc for doc in read_rows(medium_shop, "documents")}
    rows_by_source = defaultdict(list)
    for row in jobs.source_mix(spark, medium_shop).collect():
        assert row.size == count_words(
            docs_by_id[row.doc_id]["text"]
        ) and row.taken in (0, row.size, 2 * row.size)
        rows_by_source[docs_by_id.pop(row.doc_id)["source"]].append(row)
    assert not docs_by_id
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = targets_by_bisection(sizes, dict(zip(sorted(sizes), cycle((3, 1, 2)))))
    for source, rows in rows_by_source.items():
        assert {(row.source_size, round(row.target, 4)) for row in rows} == {
            (sizes[source], round(targets[source], 4))
        }
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )


def test_edge_case_results_are_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    sources = ("Z", "a", "\uff5e", "😀", "")
    rows = make_edge_case_rows() + [
        (n, generate_text(n, 400), "north", sources[n % 5]) for n in range(60)
    ]
    weights = dict(
        zip(["", "Z", "a", "web", "\uff5e", "😀", None], cycle((3.0, 1.0, 2.0)))
    )

    def run_mix(num_partitions):
        docs_df = documents(spark, rows, num_partitions)
        weights_df = mixing.cyclic_weights(docs_df, (3, 1, 2))
        assert dict(weights_df.collect()) == weights
        return mixing.mix_sources(docs_df, weights_df).collect()

    result = run_mix(1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert sort_rows(run_mix(7)) == sort_rows(result)
    assert sort_rows((row.doc_id, row.size) for row in result) == sort_rows(
        (row[0], count_words(row[1])) for row in rows
    )
    targets = targets_by_bisection(
        {row.source: row.source_size for row in result}, weights
    )
    assert all(
        row.target == pytest.approx(targets[row.source]) and row.weight == "theirs"
        for row in result
    )
    assert {row.repetitions for row in result if not row.size} == {0}
    assert len({row.repetitions for row in result if row.doc_id == 906}) == 1


def test_excludes_sources_without_positive_weight_even_when_under_budget(spark):
    rows = [
        (n, generate_text(n, 10), "north", source) for n, source in enumerate("abcd")
    ]
    weights_df = make_weights_df(
        spark, [("a", 1.0), ("b", 0.0), ("c", float("nan")), ("absent", 5.0)]
    )
    mix_df = mixing.mix_sources(documents(spark, rows), weights_df).select(
        "source", "taken"
    )
    assert dict(mix_df.collect()) == {"a": 20, "b": 0, "c": 0, "d": 0}


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert mixing.mix_sources(docs_df, mixing.cyclic_weights(docs_df, (1,))).isEmpty()
