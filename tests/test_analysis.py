"""End-to-end tests for the full analysis pipeline and the CLI."""

import json

import numpy as np
import pytest

from patronage import cli
from patronage.jobs import all_jobs
from patronage.models.personas import PersonaModel, assign_clusters
from patronage.plans.analysis import full_analysis_run
from patronage.plans.profiles import build_profile
from patronage.sources.shop import Shop
from tests.clusters import assert_valid_clusters, silhouette_scores
from tests.results import assert_tables_equal, index_by_customer, run_reference_sql
from tests.stops import stopped_while_writing

REPORTS = [
    "data_exploration",
    "customer_sample",
    "segment_distribution",
    "weekday_patterns",
    "category_revenue",
    "payment_usage",
    "cohort_metrics",
    "churn_distribution",
    "high_value_at_risk",
    "executive_summary",
]


@pytest.fixture(scope="module")
def saved(spark, small_shop, odd_shop, tmp_path_factory):
    """Return a reader for the outputs of a run that overwrites a failed run on different data."""
    output_dir = tmp_path_factory.mktemp("analysis")
    with stopped_while_writing("customer_segments"):
        full_analysis_run(spark, small_shop, output_dir=output_dir)
    full_analysis_run(spark, odd_shop, output_dir=output_dir)
    return lambda name: spark.read.parquet(str(output_dir / name))


def test_export_has_one_labeled_row_per_customer(saved, odd_shop):
    rfm_columns = [
        "customer_id",
        "customer_segment",
        "total_spent",
        "total_transactions",
    ]
    for job, columns in (
        ("rfm_segments", rfm_columns),
        ("churn_risk", ["customer_id", "churn_risk"]),
    ):
        assert_tables_equal(
            saved("customer_segments").select(columns),
            run_reference_sql(job, odd_shop).select(columns),
        )


def test_export_cluster_profile_and_silhouette_are_consistent(saved, odd_shop):
    export = index_by_customer(saved("customer_segments"))
    features = index_by_customer(run_reference_sql("scale_features", odd_shop))
    assert_valid_clusters(features, export.cluster)
    assert saved("reports/silhouette").first().silhouette == pytest.approx(
        silhouette_scores(features, export.cluster).mean()
    )
    cluster_stats = saved("cluster_analysis").sort("cluster").toPandas()
    assert list(cluster_stats["size"]) == list(np.bincount(export.cluster))
    np.testing.assert_allclose(
        cluster_stats.avg_spent, export.groupby("cluster").total_spent.mean()
    )


def test_saved_model_reproduces_exported_cluster_assignments(
    spark, odd_shop, tmp_path, written_plans
):
    export_df = full_analysis_run(spark, odd_shop, output_dir=tmp_path)
    assert sum(plan.count("shop_transactions.parquet") for plan in written_plans) == 2
    model = PersonaModel.load(spark, str(tmp_path / "persona_model"))
    assigned_df = assign_clusters(model, build_profile(Shop(spark, odd_shop)))
    assert_tables_equal(
        assigned_df.select("customer_id", "cluster"),
        export_df.select("customer_id", "cluster").toArrow(),
    )


def test_writes_single_row_reports_when_there_are_no_purchases(
    spark, idle_shop, tmp_path
):
    full_analysis_run(spark, idle_shop, output_dir=tmp_path)
    for name in ("data_exploration", "executive_summary"):
        assert_tables_equal(
            spark.read.parquet(str(tmp_path / "reports" / name)),
            run_reference_sql(name, idle_shop),
        )


def test_cli_applies_as_of_date_and_policy_and_writes_output(
    spark, odd_shop, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(json.dumps({"medium_risk_days": 100, "high_risk_days": 200}))
    options = [
        "--input",
        odd_shop,
        "--output",
        str(tmp_path),
        "--as-of",
        "2025-01-10",
        "--policy",
        str(policy_path),
    ]
    cli.main(["churn_risk", *options])
    assert "churn_risk" in capsys.readouterr().out

    actual = index_by_customer(
        spark.read.parquet(str(tmp_path / "churn_risk"))
    ).dropna()
    assert list(actual.recency_days) == list(
        index_by_customer(run_reference_sql("churn_risk", odd_shop))
        .dropna()
        .recency_days
        + 10
    )
    assert list(actual.churn_risk == "Medium") == list(
        actual.recency_days.between(101, 200)
    )


def test_cli_lists_all_jobs_and_reports_invalid_policy(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())

    policy_path = tmp_path / "policy.json"
    policy_path.write_text(json.dumps({"recency_cuts": [1, 2]}))
    with pytest.raises(SystemExit):
        cli.main(["churn_risk", "--input", "shop", "--policy", str(policy_path)])
    assert "four bounds" in capsys.readouterr().err
