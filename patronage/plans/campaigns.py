"""Jobs for marketing campaign targeting and measurement."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.concurrency import run_concurrently
from patronage.config import ANALYSIS_DATE, DEFAULT_POLICY, SEED, Policy
from patronage.models import uplift
from patronage.models.features import scale_features
from patronage.models.neighbours import nearest_neighbours
from patronage.operators import campaigns
from patronage.plans.profiles import build_segmented_profile, materialize_profile
from patronage.sources.shop import Shop
from patronage.sources.storage import JobOutput, materialize

# Number of most recent days of contacts held out to validate an uplift model trained on earlier contacts.
UPLIFT_VALIDATION_DAYS = 180
# Approximation factor: a match may be up to this multiple of the nearest Champion's distance, which prunes most cells.
LOOKALIKE_SLACK = 1.1


def campaign_audiences(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the audiences for the retention, loyalty and reactivation campaigns.

    Retention targets high-value customers at high churn risk, loyalty targets Potential Loyalists, and
    reactivation targets Lost customers with a prior purchase. A customer can belong to several audiences.
    """
    segments = build_segmented_profile(Shop(spark, data_dir), as_of, policy)
    return campaigns.campaign_audiences(segments, policy).select(
        "customer_id", "campaign"
    )


def campaign_holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    seed: int = SEED,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Hold out a reproducible random 10% of each audience as a control group, stratified by membership level."""
    audiences = campaigns.campaign_audiences(
        build_segmented_profile(Shop(spark, data_dir), as_of, policy), policy
    )
    audiences = materialize(
        audiences.select("campaign", "customer_id", "membership_level"), "audiences"
    )
    return campaigns.holdout_split(audiences, balance_by="membership_level", seed=seed)


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion within two weeks of contact between each campaign's treatment and control groups."""
    shop = Shop(spark, data_dir)
    return campaigns.campaign_lift(shop.read("campaign_contacts"), shop.transactions)


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last-touch revenue attribution by campaign and channel, using a two-week lookback window."""
    shop = Shop(spark, data_dir)
    return campaigns.last_touch_revenue(
        shop.read("campaign_contacts"), shop.transactions
    )


def campaign_uplift_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = ANALYSIS_DATE,
) -> DataFrame:
    """Estimate the uplift in purchase probability from a contact at ``as_of``, per customer and campaign.

    The scores, saved as ``uplift_scores``, come from a model trained on all past contacts. The
    ``uplift_by_fifth`` report validates a model trained on earlier contacts against the last six months,
    by quintile. Uplift is null for campaigns without a control group, as they have no baseline.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, "campaign_uplift_scores", output_dir)
    experiments, customers = uplift.build_uplift_datasets(
        shop.customers, shop.read("campaign_contacts"), shop.transactions, as_of=as_of
    )
    is_training = F.col("contact_date") <= as_of - timedelta(UPLIFT_VALIDATION_DAYS)

    def score() -> DataFrame:
        return output.save(
            "uplift_scores",
            uplift.uplift_scores(uplift.fit_uplift(experiments), customers),
        )

    def validate() -> DataFrame:
        model = uplift.fit_uplift(experiments.filter(is_training))
        return output.report(
            "uplift_by_fifth",
            uplift.uplift_by_fifth(model, experiments.filter(~is_training)),
        )

    scores, _ = run_concurrently(spark, [score, validate])
    return scores


def champion_lookalikes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = ANALYSIS_DATE,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Match each Potential Loyalist to the approximate nearest Champion; closer matches are better prospects."""
    points = scale_features(materialize_profile(Shop(spark, data_dir), as_of, policy))
    vectors = points.filter(
        F.col("customer_segment").isin("Potential Loyalists", "Champions")
    ).select(
        F.col("customer_id").alias("id"),
        F.array("point.*").alias("vector"),
        (F.col("customer_segment") == "Champions").alias("is_champion"),
    )
    vectors = materialize(vectors, "vectors")
    nearest = nearest_neighbours(
        vectors.filter("NOT is_champion"),
        vectors.filter("is_champion"),
        slack=LOOKALIKE_SLACK,
    )
    return nearest.toDF("customer_id", "champion_id", "distance")
