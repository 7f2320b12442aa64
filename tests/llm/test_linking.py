import random

import pytest
from pyspark.sql import functions as F

from patronage.llm import linking, union_find
from tests.llm.corpora import find_connected_components


def get_component_roots(components):
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def link_sets(spark, sets, buckets, monkeypatch):
    """Link sets with at least 80% mutual overlap and return the component roots and the number of pairs compared."""
    pair_counts = []
    original_verify = linking._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", count_and_verify)
    texts_df = spark.createDataFrame(
        [(node, sorted(elements)) for node, elements in sets.items()],
        "node long, text array<long>",
    )
    similarity = linking.Similarity(
        holds=lambda a, b: 5 * F.size(F.array_intersect(a, b))
        >= 4 * F.greatest(F.size(a), F.size(b)),
        elements=lambda numbers: F.transform(
            numbers, lambda number: F.xxhash64(number)
        ),
        threshold=0.79,
        least_overlap=lambda a, b: 0.79 * F.greatest(a, b),
    )
    buckets = spark.createDataFrame(buckets, "bucket long, node long")
    roots_df = linking.link_similar(
        buckets, lambda nodes_df: texts_df.join(nodes_df, "node"), similarity
    )
    return dict(roots_df.collect()), sum(pair_counts)


def test_union_find_merges_chains_stars_and_incremental_edges(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-1000, 1000), 300)
    edges = [
        *zip(nodes[:60], nodes[1:61], strict=True),
        *((nodes[61], node) for node in nodes[61:120]),
    ]
    edges += [tuple(rng.choices(nodes[120:], k=2)) for _ in range(120)]
    rng.shuffle(edges)
    initial_edges_df, new_edges_df = (
        spark.createDataFrame(batch, "left long, right long")
        for batch in (edges[:220], edges[200:])
    )
    expected = find_connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert dict(
        union_find.merge_components(
            union_find.find_roots(initial_edges_df), new_edges_df
        ).collect()
    ) == get_component_roots(expected)


@pytest.mark.parametrize("max_outsiders", [8, linking.MAX_OUTSIDERS])
def test_large_bucket_preserves_components_with_or_without_splitting(
    spark, monkeypatch, max_outsiders
):
    monkeypatch.setattr(linking, "MAX_OUTSIDERS", max_outsiders)
    rng = random.Random(1)
    sets = {
        node: frozenset(rng.sample(range(19), rng.randint(9, 11)))
        for node in range(150)
    }
    expected = find_connected_components(
        sets,
        lambda a, b: 5 * len(sets[a] & sets[b]) >= 4 * max(len(sets[a]), len(sets[b])),
    )
    assert 10 < len(set(expected.values())) < 140
    overlapping_buckets = [
        (-divisor, node)
        for divisor in (1, 2, 3)
        for node in sets
        if node % divisor == 0
    ]
    assert link_sets(spark, sets, overlapping_buckets, monkeypatch)[
        0
    ] == get_component_roots(expected)


def test_large_buckets_of_similar_or_dissimilar_sets_need_few_comparisons(
    spark, monkeypatch
):
    similar_sets = {node: {*range(19), 1000 + node} for node in range(500)}
    dissimilar_sets = {
        node: {*range(100, 112), *range(node * 100, node * 100 + 8)}
        for node in range(500, 1000)
    }
    sets = similar_sets | dissimilar_sets | {1000: dissimilar_sets[700] - {100}}
    roots, comparison_count = link_sets(
        spark, sets, [(int(node in similar_sets), node) for node in sets], monkeypatch
    )
    assert roots == {node: 0 for node in range(1, 500)} | {1000: 700}
    assert comparison_count <= len(sets)
