"""Validate clustering against brute-force results on features computed independently by the reference SQL."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from patronage.models import geometry, personas
from patronage.models.features import FEATURES, LABEL_FEATURES, scale_features
from patronage.operators import skew
from patronage.operators.profile import customer_profile
from patronage.plans import personas as jobs
from patronage.plans.profiles import materialize_profile
from patronage.sources.shop import Shop
from patronage.sources.storage import create_small_df
from tests.clusters import (
    assert_valid_clusters,
    silhouette_scores,
    pairwise_squared_distances,
    within_share,
)
from tests.results import (
    assert_tables_equal,
    index_by_customer,
    query,
    run_reference_sql,
)
from tests.shops import (
    AS_OF,
    customer,
    make_input_df,
    make_edge_case_tables,
    make_purchase,
    write_shop,
)
from tests.together import run_concurrent_subtests


def get_scaled_features(shop):
    return index_by_customer(run_reference_sql("scale_features", shop))


def make_collinear_points(spark, rows):
    """Build points that differ only in their first feature from (customer_id, x, initial cluster) rows."""
    first_feature, *other_features = FEATURES
    point = F.struct(
        F.col("x").alias(first_feature),
        *(F.lit(0.0).alias(name) for name in other_features),
    )
    return create_small_df(
        spark, rows, "customer_id string, x double, start int"
    ).withColumn("point", point)


def test_cluster_assignments_are_valid_and_consistent_with_centers(
    spark, small_shop, odd_shop, idle_shop, tmp_path, subtests
):
    def check(shop):
        output_dir = tmp_path / Path(shop).name
        points = get_scaled_features(shop)
        actual = index_by_customer(
            jobs.customer_clusters(spark, shop, output_dir=output_dir)
        )
        assert list(actual.index) == list(points.index)
        assert_valid_clusters(points, actual.cluster)
        report_row = spark.read.parquet(str(output_dir / "reports/silhouette")).first()
        assert report_row.silhouette == pytest.approx(
            silhouette_scores(points, actual.cluster).mean()
        )

        centers = (
            jobs.cluster_centers(spark, shop)
            .toPandas()
            .pivot(index="cluster", columns="feature")
        )
        distances = pairwise_squared_distances(
            points, centers.center_scaled[list(FEATURES)]
        )
        assert list(actual.cluster) == list(distances.argmin(axis=1))
        assert list(actual.squared_distance) == pytest.approx(
            distances.min(axis=1), abs=1e-9
        )
        assert list(centers["size"].age) == list(np.bincount(actual.cluster))
        age_stddev = index_by_customer(
            run_reference_sql("customer_profile", shop)
        ).age.std()
        assert list(centers.center_original.age) == pytest.approx(
            list(centers.center_scaled.age * age_stddev)
        )

    run_concurrent_subtests(subtests, check, [small_shop, odd_shop, idle_shop])


def test_features_and_silhouette_match_mllib(spark, small_shop):
    profile_df = materialize_profile(Shop(spark, small_shop), AS_OF)
    stages = [
        StringIndexer(
            inputCols=list(LABEL_FEATURES), outputCols=list(LABEL_FEATURES.values())
        ),
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
    ]
    features_df = (
        Pipeline(stages=stages).fit(profile_df).transform(scale_features(profile_df))
    )
    rows = features_df.select("point", "features").collect()
    np.testing.assert_allclose(
        [row.point for row in rows], [row.features.toArray() for row in rows]
    )
    expected = ClusteringEvaluator(predictionCol="recency_score").evaluate(features_df)
    assert geometry.mean_silhouette(
        features_df, "recency_score"
    ).first().silhouette == pytest.approx(expected)


def test_recovers_well_separated_clusters_regardless_of_partitioning(spark):
    groups = [(20 + 12 * i, f"place {i}") for i in range(5)]
    rows = [
        customer(f"C{n:03d}", age=groups[n % 5][0] + n % 2, location=groups[n % 5][1])
        for n in range(200)
    ]
    profile_df = customer_profile(
        make_input_df(spark, "shop_customers", rows),
        make_input_df(spark, "shop_transactions", []),
        as_of=AS_OF,
    )
    single_partition, multi_partition = (
        index_by_customer(
            personas.assign_clusters(
                personas.fit_clusters(profile_df.repartition(num_partitions)),
                profile_df,
            )
        )
        for num_partitions in (1, 5)
    )
    assert single_partition.groupby("cluster").location.nunique().tolist() == [1] * 5
    assert list(single_partition.cluster) == list(multi_partition.cluster)


def test_each_distinct_point_gets_own_cluster_when_at_most_k_exist(
    spark, tmp_path, subtests
):
    def check(ages):
        customers = [customer(f"C{n:03d}", age=age) for n, age in enumerate(ages)]
        shop = write_shop(tmp_path / str(sum(ages)), shop_customers=customers)
        actual = index_by_customer(jobs.customer_clusters(spark, shop))
        assert (
            len(set(zip(ages, actual.cluster, strict=True)))
            == actual.cluster.nunique()
            == len(set(ages))
        )
        assert list(actual.squared_distance) == pytest.approx([0] * len(ages), abs=1e-9)

    run_concurrent_subtests(
        subtests,
        check,
        [[30], [30, 30, 30], [30, 30, 60], [20] * 300 + [21, 22, 23, 124]],
    )


def test_cluster_profile_matches_saved_assignments(spark, odd_shop, tmp_path):
    report = jobs.cluster_profile(spark, odd_shop, output_dir=tmp_path).toPandas()
    assignments = index_by_customer(
        spark.read.parquet(str(tmp_path / "cluster_assignments"))
    )
    by_cluster = index_by_customer(
        run_reference_sql("customer_profile", odd_shop)
    ).groupby(assignments.cluster)
    means = by_cluster[
        ["age", "total_spent", "total_transactions", "recency_days"]
    ].mean()
    assert list(report.cluster) == list(means.index)
    assert list(report["size"]) == list(by_cluster.size())
    np.testing.assert_allclose(report.iloc[:, 2:], means)


def test_cluster_segment_value_matches_saved_assignments(spark, odd_shop, tmp_path):
    report_df = jobs.cluster_segment_value(spark, odd_shop, output_dir=tmp_path).sort(
        "cluster", "customer_segment"
    )
    assignments = index_by_customer(
        spark.read.parquet(str(tmp_path / "cluster_assignments"))
    )
    high_value = (
        index_by_customer(run_reference_sql("rfm_segments", odd_shop))
        .assign(cluster=assignments.cluster)
        .query("total_spent > 1000")
    )
    expected = high_value.groupby(["cluster", "customer_segment"]).total_spent.agg(
        ["count", "mean"]
    )
    assert report_df.collect() == [
        (*key, count, pytest.approx(mean)) for key, count, mean in expected.itertuples()
    ]


@pytest.mark.parametrize("shop", ["odd_shop", "idle_shop"])
def test_offers_most_popular_unpurchased_category_in_cluster(spark, request, shop):
    shop = request.getfixturevalue(shop)
    offers = jobs.cluster_offers(spark, shop).collect()
    assert sorted(row.customer_id for row in offers) == list(
        get_scaled_features(shop).index
    )
    pairs = (
        query(
            shop, "SELECT DISTINCT customer_id, product_category FROM shop_transactions"
        )
        .to_pandas()
        .dropna()
    )
    pairs["cluster"] = pairs.customer_id.map(
        {row.customer_id: row.cluster for row in offers}
    )
    for row in offers:
        buyer_counts = pairs[
            pairs.cluster == row.cluster
        ].product_category.value_counts()
        unpurchased = buyer_counts.drop(
            pairs[pairs.customer_id == row.customer_id].product_category
        )
        assert row[2:] == min(
            unpurchased.items(),
            key=lambda item: (-item[1], item[0]),
            default=(None, None),
        )


def test_new_customers_are_assigned_without_affecting_model(spark, odd_shop, tmp_path):
    tables = make_edge_case_tables()
    for customer_id, location in (("NEW_1", "never seen"), ("NEW_2", "nor this")):
        tables["shop_customers"].append(
            customer(
                customer_id, registered=date(2024, 10, 1), age=900, location=location
            )
        )
        tables["shop_transactions"].append(
            make_purchase(f"T_{customer_id}", customer_id, AS_OF, 1e6)
        )
    before = index_by_customer(jobs.assign_new_customers(spark, odd_shop))
    after = index_by_customer(
        jobs.assign_new_customers(spark, write_shop(tmp_path, **tables))
    )
    assert list(after.cluster[before.index]) == list(before.cluster)
    np.testing.assert_allclose(
        after.squared_distance[before.index], before.squared_distance, atol=1e-9
    )
    assert list(after.loc["NEW_1"]) == list(after.loc["NEW_2"])

    established = [
        row
        for row in tables["shop_customers"]
        if row["registration_date"] <= date(2024, 9, 30)
    ]
    train_points = get_scaled_features(
        write_shop(tmp_path / "established", **tables | {"shop_customers": established})
    )
    assert list(after.index[~after.is_new]) == list(train_points.index)
    assert_valid_clusters(train_points, after.cluster[train_points.index])


def test_reproducible_clusters_match_reference_lloyd_iterations(
    spark, medium_shop, odd_shop, idle_shop, subtests
):
    def check(shop):
        points = get_scaled_features(shop)
        initial_labels = (
            index_by_customer(run_reference_sql("rfm_segments", shop)).recency_score - 1
        )
        labels = initial_labels.to_numpy()
        centers = points.groupby(initial_labels).mean()
        for _ in range(20):
            centers.update(points.groupby(labels).mean())
            labels = centers.index[
                pairwise_squared_distances(points, centers).argmin(axis=1)
            ].to_numpy()
        actual = index_by_customer(jobs.reproducible_clusters(spark, shop))
        assert list(actual.start_cluster) == list(initial_labels)
        assert list(actual.cluster) == list(labels)

    run_concurrent_subtests(subtests, check, [medium_shop, odd_shop, idle_shop])


def test_ties_break_by_lowest_cluster_id_and_empty_cluster_keeps_center(spark):
    # Clusters 1 and 4 both start at x=2, so the tie-break empties 4. It regains points once center 1 moves.
    rows = [("a", 0.0, 1), ("b", 4.0, 1), ("c", 2.0, 4), ("d", 10.0, 3), ("e", 90.0, 3)]
    labels = [
        index_by_customer(
            personas.refine_clusters(make_collinear_points(spark, rows), "start", n)
        ).cluster
        for n in (1, 20)
    ]
    assert list(labels[0]) == [1, 1, 1, 1, 3]
    assert list(labels[1]) == [4, 1, 4, 1, 3]


def test_silhouette_matches_brute_force(spark):
    rows = [
        ("a", 0.0, 0),
        ("b", 0.0, 0),
        ("c", 3.0, 0),
        ("d", 2.5, 1),
        ("e", 7.0, 1),
        ("alone", 9.0, 2),
    ]
    actual = index_by_customer(
        geometry.with_silhouette(make_collinear_points(spark, rows), "start")
    )
    assert list(actual.silhouette) == pytest.approx(
        silhouette_scores(actual[["x"]], actual.start)
    )
    assert actual.silhouette["alone"] == 0


def test_sweep_metrics_match_saved_assignments(spark, small_shop, tmp_path):
    fits = (
        jobs.cluster_count_sweep(spark, small_shop, output_dir=tmp_path)
        .sort("k")
        .collect()
    )
    points = get_scaled_features(small_shop)
    assignments = index_by_customer(
        spark.read.parquet(str(tmp_path / "sweep_assignments"))
    )
    assert [fit.k for fit in fits] == list(range(2, 9))
    for fit in fits:
        labels = assignments[assignments.k == fit.k].cluster
        sizes = np.bincount(labels)
        assert len(sizes) == fit.k
        assert (
            pairwise_squared_distances(points, points.groupby(labels).mean()).argmin(
                axis=1
            )
            == labels
        ).mean() >= 0.9
        assert fit.customer_count == Shop(spark, small_shop).customers.count()
        assert (fit.smallest_size, fit.largest_size) == (sizes.min(), sizes.max())
        assert fit.within_share == pytest.approx(within_share(points, labels))
        assert fit.silhouette == pytest.approx(silhouette_scores(points, labels).mean())
    assert [fit for fit in fits if fit.is_best] == [
        max(fits, key=lambda fit: fit.silhouette)
    ]
    assert fits[-1].within_share < min(0.9, fits[0].within_share)


def test_constant_feature_scales_to_zero_regardless_of_partitioning(
    spark, tmp_path, subtests
):
    customers = [
        customer(f"C{n:03d}", age=20 + n % 50, location=f"place {n % 4}")
        for n in range(147)
    ]
    purchases = [
        make_purchase(f"T{n}", f"C{n:03d}", AS_OF - timedelta(n * 2), 10.0 + n)
        for n in range(147)
    ]
    unsplit_shop = write_shop(
        tmp_path / "whole", shop_customers=customers, shop_transactions=purchases
    )
    split_shop = write_shop(
        tmp_path / "split",
        files=3,
        shop_customers=customers,
        shop_transactions=purchases,
    )
    assert set(
        index_by_customer(jobs.scale_features(spark, split_shop)).purchase_frequency
    ) == {0}
    assert_valid_clusters(
        get_scaled_features(unsplit_shop),
        index_by_customer(jobs.customer_clusters(spark, split_shop)).cluster,
    )

    def check(job):
        assert_tables_equal(job(spark, split_shop), job(spark, unsplit_shop).toArrow())

    run_concurrent_subtests(
        subtests,
        check,
        [jobs.silhouette_score, jobs.reproducible_clusters, jobs.cluster_centers],
    )


def test_empty_and_missing_clusters_are_reseeded_at_farthest_points(spark):
    points_df = make_collinear_points(
        spark, [("a", 0.0, 0), ("b", 1.0, 0), ("c", 5.0, 0), ("d", 20.0, 0)]
    )
    initial_centers = [
        [position] + [0.0] * (len(FEATURES) - 1) for position in (-50.0, 1.0)
    ]
    centers, sizes = personas.fill_empty_clusters(points_df, initial_centers, [0, 4], 3)
    assert ([center[0] for center in centers], sizes) == ([1, 20, 5], [2, 1, 1])


def test_assignments_are_unchanged_when_labels_exceed_broadcast_limit(
    spark, odd_shop, monkeypatch
):
    expected = jobs.assign_new_customers(spark, odd_shop).toArrow()
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 1)
    assert_tables_equal(jobs.assign_new_customers(spark, odd_shop), expected)


def test_silhouette_supports_hundreds_of_clusters(spark):
    rows = [(str(n), float(n**1.5), n // 2) for n in range(600)]
    actual = index_by_customer(
        geometry.with_silhouette(make_collinear_points(spark, rows), "start")
    )
    assert list(actual.silhouette) == pytest.approx(
        silhouette_scores(actual[["x"]], actual.start)
    )


def test_most_new_customers_are_assigned_to_nearest_cluster_mean(
    spark, medium_shop, tmp_path
):
    assignments = index_by_customer(
        jobs.assign_new_customers(spark, medium_shop, output_dir=tmp_path)
    )
    feature_space = personas.PersonaModel.load(
        spark, str(tmp_path / "established_persona_model")
    ).space
    scaled_df = scale_features(
        materialize_profile(Shop(spark, medium_shop), AS_OF), feature_space
    )
    points = index_by_customer(scaled_df.select("customer_id", "point.*"))
    is_new = assignments.is_new
    nearest = pairwise_squared_distances(
        points[is_new], points[~is_new].groupby(assignments.cluster).mean()
    ).argmin(axis=1)
    assert (
        is_new.sum() >= 100 and (nearest == assignments.cluster[is_new]).mean() >= 0.85
    )
