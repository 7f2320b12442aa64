"""Jobs that fit, analyze and apply k-means customer clusters (personas)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.concurrency import run_concurrently
from patronage.config import ANALYSIS_DATE, DEFAULT_POLICY, SEED, Policy
from patronage.functions.dates import month_end
from patronage.models import features, geometry, personas
from patronage.models.personas import CLUSTERS
from patronage.operators.categories import recommend_popular_categories
from patronage.plans.profiles import materialize_profile
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput, materialize


def save_assignments(
    output: JobOutput, profile: DataFrame, k: int, seed: int
) -> DataFrame:
    """Fit k-means and save each profile row with its scaled features and cluster as ``cluster_assignments``.

    The model is saved as ``persona_model`` so that new customers can be assigned to the same clusters.
    """
    spark = output.spark
    model = personas.fit_clusters(profile, k, seed)
    writes = [
        lambda: output.save(
            "cluster_assignments", personas.assign_clusters(model, profile)
        ),
        lambda: model.save(spark, output.path("persona_model")),
    ]
    return run_concurrently(spark, writes)[0]


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode gender, location and membership level as indices, starting at 0 for the most frequent label."""
    indexed = features.index_categories(Shop(spark, data_dir).customers)
    return indexed.select("customer_id", *features.LABEL_FEATURES.values())


def scale_features(
    spark: SparkSession, data_dir: str, *, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return each customer's ten clustering features, scaled to unit standard deviation."""
    return features.scale_features(
        materialize_profile(Shop(spark, data_dir), as_of)
    ).select("customer_id", "point.*")


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
    k: int = CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Assign every customer to one of ``k`` clusters and report the mean ``silhouette`` score."""
    output = JobOutput(spark, "customer_clusters", output_dir)
    assignments = save_assignments(
        output, materialize_profile(Shop(spark, data_dir), as_of), k, seed
    )
    output.report("silhouette", geometry.mean_silhouette(assignments))
    return assignments.select("customer_id", "cluster", "squared_distance")


def cluster_centers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    k: int = CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Return each cluster's centroid by feature, in both scaled and original units."""
    model = personas.fit_clusters(
        materialize_profile(Shop(spark, data_dir), as_of), k, seed
    )
    return personas.cluster_centers(spark, model)


def cluster_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
    k: int = CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Summarize each cluster's size, age, spend, purchases and recency, saved as ``cluster_analysis``."""
    output = JobOutput(spark, "cluster_profile", output_dir)
    assignments = save_assignments(
        output, materialize_profile(Shop(spark, data_dir), as_of), k, seed
    )
    return output.save("cluster_analysis", personas.cluster_profile(assignments)).sort(
        "cluster"
    )


def cluster_segment_value(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
    k: int = CLUSTERS,
    seed: int = SEED,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Break down high-value customers by cluster and segment. The model is trained on all customers."""
    output = JobOutput(spark, "cluster_segment_value", output_dir)
    assignments = save_assignments(
        output, materialize_profile(Shop(spark, data_dir), as_of, policy), k, seed
    )
    return personas.cluster_segment_value(assignments, policy)


def cluster_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    k: int = CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Recommend to each customer the most popular category in their cluster that they have not yet purchased."""
    shop = Shop(spark, data_dir)
    profile = materialize_profile(shop, as_of)
    assignments = personas.assign_clusters(
        personas.fit_clusters(profile, k, seed), profile
    )
    return recommend_popular_categories(assignments, shop.transactions)


def assign_new_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
    k: int = CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Assign the last quarter's sign-ups to clusters using a model trained only on earlier customers.

    The model is saved as ``established_persona_model`` and then reloaded to assign all customers. The
    assignments are saved as ``placed_customers``.
    """
    output = JobOutput(spark, "assign_new_customers", output_dir)
    is_new = F.col("registration_date") > month_end(as_of, months_back=3)
    profile = materialize_profile(Shop(spark, data_dir), as_of)
    model = personas.fit_clusters(profile.filter(~is_new), k, seed)
    if not model.centers and not profile.isEmpty():
        raise ValueError(
            "all customers are new, so there is nobody to learn personas from"
        )
    path = output.path("established_persona_model")
    model.save(spark, path)

    assignments = personas.assign_clusters(
        personas.PersonaModel.load(spark, path), profile
    )
    columns = ["customer_id", is_new.alias("is_new"), "cluster", "squared_distance"]
    return output.save("placed_customers", assignments.select(columns))


def silhouette_score(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the silhouette score (-1 to 1) in the scaled feature space, per segment and overall."""
    points = features.scale_features(
        materialize_profile(Shop(spark, data_dir), as_of, policy)
    )
    return geometry.silhouette_score(points, "customer_segment")


def reproducible_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run k-means initialized from the five recency scores, giving deterministic clusters and IDs without a seed."""
    scaled = features.scale_features(
        materialize_profile(Shop(spark, data_dir), as_of, policy)
    )
    initial_cluster = (F.col("recency_score") - 1).alias("start_cluster")
    points = materialize(
        scaled.select("customer_id", initial_cluster, "point"), "points"
    )
    return personas.refine_clusters(points, "start_cluster").select(
        "customer_id", "start_cluster", "cluster"
    )


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
    max_k: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means for each k from 2 to ``max_k`` and flag the k with the best silhouette score.

    Each model's assignments are saved under ``sweep_assignments/k=<k>``.
    """
    output = JobOutput(spark, "cluster_count_sweep", output_dir)
    scaled = features.scale_features(materialize_profile(Shop(spark, data_dir), as_of))
    points = materialize(scaled.select("customer_id", "point"), "points")

    def save_sweep_assignments(k: int, assignments: DataFrame) -> None:
        output.save(f"sweep_assignments/k={k}", assignments)

    return personas.compare_cluster_counts(
        points, range(2, max_k + 1), seed, save_sweep_assignments
    )
