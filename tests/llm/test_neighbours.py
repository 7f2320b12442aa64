from collections import defaultdict

import numpy as np
import pytest

from patronage.llm import jobs
from patronage.llm.kmeans_tree import KMeansTree
from patronage.llm.neighbours import build_index, nearest_neighbours
from patronage.sources.storage import create_small_df
from tests.llm.corpora import sort_rows, read_rows, with_conflicting_columns


def make_vector_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, list(rows), "vec_id long, embedding array<double>"
        ).repartition(3)
    )


def compute_recall(result, vectors, query_ids, k):
    """Return recall@k against brute-force search, asserting that the result's scores and ranks are correct."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(result, key=lambda row: row.rank):
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12, abs=1e-14
        )
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == sorted(query_ids)
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id, rows in neighbours_by_query.items():
        assert [
            row.rank for row in sorted(rows, key=lambda row: (-row.score, row.vec_id))
        ] == list(range(1, k + 1))
        ranking = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        hits += len(
            {row.vec_id for row in rows} & set(ranking[ranking != query_id][:k])
        )
    return hits / (k * len(neighbours_by_query))


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    return centres[rng.integers(30, size=count)] + rng.normal(
        scale=0.3, size=(count, 16)
    )


def test_sample_embeddings_meet_target_recall(spark, large_shop):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(large_shop, "embeddings")
    }
    result = jobs.similar_embeddings(spark, large_shop).collect()
    recall = compute_recall(
        result, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert 0.95 <= recall < 1 and recall == pytest.approx(result[0].calibrated_recall)


def test_calibration_generalizes_with_varying_norms_and_duplicate_vectors(spark):
    points = make_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        sigma=0.3, size=(3000, 1)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_vector_df(spark, vectors.items())
    index = build_index(vectors_df, sample_rows=1000, branching=4)
    assert sum(index.leaf_sizes.values()) == len(vectors)
    result_df = nearest_neighbours(
        index,
        vectors_df.filter("vec_id % 5 = 0"),
        k=10,
        calibration_queries=100,
        block_rows=40,
    )
    assert compute_recall(result_df.collect(), vectors, range(0, 3000, 5), 10) > 0.9


def test_best_bin_first_search_visits_nearest_neighbour_leaf_early():
    points = make_clustered_vectors(4000)
    tree = KMeansTree.fit(points, leaf_size=50, branching=4, seed=0)
    leaves = tree.leaves_of(points)
    probe_orders = [list(tree.best_bins_first(query)) for query in points[:100]]
    assert all(
        sorted(order) == sorted(set(probe_orders[0]) | set(leaves))
        for order in probe_orders
    )
    best_leaf_ranks = [
        order.index(leaves[(points @ query).argmax()])
        for order, query in zip(probe_orders, points, strict=False)
    ]
    assert np.quantile(best_leaf_ranks, 0.9) < len(probe_orders[0]) / 10


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (3, [1.0, 0.0]),
        (-1, [1.0, 5.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [9.0, 9.0]),
        (4, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_vector_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])]
    )
    result = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 3 OR vec_id >= 10")
    ).collect()
    assert sort_rows(row[:4] for row in result) == [
        (3, 1, -1, 1.0),
        (3, 2, 2, 1.0),
        (3, 3, 4, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_result_without_vectors_candidates_or_queries(spark, rows):
    vectors_df = make_vector_df(spark, rows)
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0")
    )
    assert result_df.isEmpty() and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
        "double",
    ]
