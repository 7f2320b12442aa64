import numpy as np
import pytest

from patronage.models import neighbours
from patronage.plans.campaigns import champion_lookalikes
from patronage.sources.storage import create_small_df
from tests.clusters import pairwise_squared_distances
from tests.results import index_by_customer, run_reference_sql
from tests.together import run_concurrent_subtests

RNG = np.random.default_rng(5)
POINT_CLOUD = RNG.normal(size=(600, 4))

LAYOUTS = {
    "mixed": (RNG.normal(size=(300, 4)), POINT_CLOUD),
    "far apart": (RNG.normal(size=(300, 4)) + [0, 50, 0, -9], POINT_CLOUD),
    "a grid full of ties": (
        RNG.integers(0, 6, (300, 4)) / 2,
        RNG.integers(0, 3, (600, 4)) * 1.0,
    ),
    "crowded spots": (
        np.vstack([POINT_CLOUD[:50] + 0.1, np.ones((250, 4))]),
        np.vstack([POINT_CLOUD[:200], np.zeros((400, 4))]),
    ),
    "one target": (POINT_CLOUD[:20], POINT_CLOUD[:1]),
}


def vectors(spark, points):
    return create_small_df(
        spark, list(enumerate(points.tolist())), "number int, vector array<double>"
    ).selectExpr("string(number) AS id", "vector")


def assert_exact_neighbours(matches, queries, targets):
    distances = np.sqrt(pairwise_squared_distances(queries, targets))
    assert sorted(int(row.id) for row in matches) == list(range(len(queries)))
    for row in matches:
        target_distances = distances[int(row.id)]
        assert row.distance == pytest.approx(
            target_distances[int(row.neighbour)], abs=1e-9
        )
        assert row.distance == pytest.approx(target_distances.min(), abs=1e-9)


def test_search_over_many_cells_is_exact(spark, subtests):
    def check(layout):
        queries, targets = LAYOUTS[layout]
        matches_df = neighbours.nearest_neighbours(
            vectors(spark, queries), vectors(spark, targets), targets_per_cell=2
        )
        assert_exact_neighbours(matches_df.collect(), queries, targets)

    run_concurrent_subtests(subtests, check, LAYOUTS)


def test_multilevel_search_is_exact_and_bounds_cell_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELLS_PER_SPLIT", 3)
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 25)
    splits, original_divide = [], neighbours._divide
    monkeypatch.setattr(
        neighbours,
        "_divide",
        lambda *args: splits.append(original_divide(*args)) or splits[-1],
    )
    queries, targets = LAYOUTS["mixed"]
    matches_df = neighbours.nearest_neighbours(
        vectors(spark, queries), vectors(spark, targets), targets_per_cell=70
    )
    assert_exact_neighbours(matches_df.collect(), queries, targets)
    assert len(splits) > 1
    assert (
        max(size for _, size in splits[-1][1].groupBy("cell").count().collect()) <= 70
    )


def test_slack_bounds_approximation_error(spark):
    queries, targets = LAYOUTS["mixed"]
    matches = neighbours.nearest_neighbours(
        vectors(spark, queries), vectors(spark, targets), 8, slack=1.5
    ).collect()
    min_distances = np.sqrt(pairwise_squared_distances(queries, targets).min(axis=1))
    assert (
        1.01 < max(row.distance / min_distances[int(row.id)] for row in matches) <= 1.5
    )


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_matches_each_potential_loyalist_to_nearest_champion(spark, request, shop):
    shop = request.getfixturevalue(shop)
    points = index_by_customer(run_reference_sql("scale_features", shop))
    segments = index_by_customer(
        run_reference_sql("rfm_segments", shop)
    ).customer_segment
    prospects = points[segments == "Potential Loyalists"]
    champions = points[segments == "Champions"]
    matches = index_by_customer(champion_lookalikes(spark, shop))
    distances = np.sqrt(pairwise_squared_distances(prospects, champions))
    assert list(matches.index) == list(prospects.index)
    assert list(matches.champion_id) == list(champions.index[distances.argmin(axis=1)])
    np.testing.assert_allclose(matches.distance, distances.min(axis=1))


def test_lookalikes_are_empty_without_champions(spark, idle_shop):
    assert champion_lookalikes(spark, idle_shop).collect() == []
