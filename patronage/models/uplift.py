"""Uplift modelling: estimate how much a campaign's message increases a customer's purchase probability.

A response model favours customers who would buy anyway, so messaging them adds nothing. Past campaigns held
out a randomized control group, which makes it possible to estimate the treatment effect. One logistic model,
shared by all campaigns, predicts the odds of conversion from behavioural features. Each campaign adds baseline
coefficients common to both arms and treatment effect coefficients for the difference between them. A campaign
is therefore compared only with its own control group, and any number of campaigns can be fitted independently.
"""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.models.history import (
    BEHAVIOR_COLUMNS,
    behavior_features,
    build_observations,
    purchase_history,
)
from patronage.models.linear import LinearModel, fit_linear, snapped
from patronage.operators.campaigns import (
    CONVERSION_DAYS,
    contact_outcomes,
    conversion_rates,
)
from patronage.operators.profile import filter_by_date
from patronage.operators.ranking import value_ranks
from patronage.sources.storage import materialize

# Behavioural features that a campaign's baseline and treatment effect can depend on.
_EFFECT_MODIFIERS = ("recency", "year_visits")
_NEWTON_STEPS = 50
_DIGITS = 8
_UPLIFT_STEPS = 1_000_000


@dataclass(frozen=True)
class UpliftModel:
    """A shared base model (``habits``) and a table of per-campaign ``if_sent`` and ``if_held_out`` coefficients."""

    habits: LinearModel
    campaigns: DataFrame

    def with_chances(self, df: DataFrame) -> DataFrame:
        """Add each arm's probability and ``uplift`` to ``purchase_history`` rows joined to campaign coefficients."""
        features = behavior_features()

        def predict_probability(coefs: Column) -> Column:
            adjustment = sum(
                coefs[index] * features[name]
                for index, name in enumerate(_EFFECT_MODIFIERS, 1)
            )
            return 1 / (
                1 + F.exp(-(self.habits.score(features) + coefs[0] + adjustment))
            )

        probs = {
            f"probability_{arm}": predict_probability(F.col(arm))
            for arm in ("if_sent", "if_held_out")
        }
        return df.withColumns(probs).withColumn(
            "uplift", F.expr("probability_if_sent - probability_if_held_out")
        )


def build_uplift_datasets(
    customers: DataFrame, contacts: DataFrame, transactions: DataFrame, *, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return past contacts with their outcomes and prior-day history, and every customer's history at ``as_of``.

    Excludes contacts with an unknown customer or a conversion window that is still open.
    """
    observed_df = filter_by_date(transactions, until=as_of)
    closed_contacts = contacts.filter(
        F.to_date("contacted_at") <= as_of - timedelta(CONVERSION_DAYS)
    )
    outcomes = contact_outcomes(closed_contacts, observed_df).join(
        customers, "customer_id", "left_semi"
    )
    outcomes = materialize(
        outcomes.withColumn("cutoff", F.date_sub("contact_date", 1)), "outcomes"
    )

    join_keys = ["customer_id", "cutoff"]
    observations = (
        outcomes.select(join_keys)
        .distinct()
        .unionByName(build_observations(customers, [as_of]))
    )
    history = materialize(
        purchase_history(observations, observed_df).select(
            *join_keys, *BEHAVIOR_COLUMNS
        ),
        "history",
    )
    return outcomes.join(history, join_keys), history.filter(F.col("cutoff") == as_of)


def fit_uplift(experiments: DataFrame) -> UpliftModel:
    """Fit an uplift model on past contacts, skipping campaigns that sent no messages."""
    features = behavior_features()
    base_model = fit_linear(
        experiments, features, F.col("converted"), "binomial", F.col("contacts")
    )
    inputs = {"log_odds": base_model.score(features)} | {
        name: features[name] for name in _EFFECT_MODIFIERS
    }
    means = (
        (F.sum(value * F.col("contacts")) / F.sum("contacts")).alias(name)
        for name, value in inputs.items()
    )
    # Bin similar contacts on a grid to bound the rows per campaign regardless of contact volume.
    cells = experiments.groupBy(
        "campaign", "is_holdout", F.array(*map(snapped, inputs.values())).alias("cell")
    ).agg(
        *means,
        F.sum("contacts").alias("contacts"),
        F.expr("sum(if(converted, contacts, 0)) AS conversions"),
    )
    schema = "campaign string, if_sent array<double>, if_held_out array<double>"
    coefs_df = (
        cells.groupBy("campaign")
        .applyInArrow(_fit_campaign, schema)
        .filter(F.isnotnull("if_sent"))
    )
    numbered_df = coefs_df.withColumn(
        "number", F.row_number().over(Window.orderBy("campaign"))
    )
    return UpliftModel(base_model, materialize(numbered_df, "campaign-terms"))


def uplift_scores(model: UpliftModel, history: DataFrame) -> DataFrame:
    """Return the treatment and control probabilities and ``uplift`` for every customer and campaign."""
    campaign_numbers = F.explode(F.sequence(F.lit(1), F.lit(model.campaigns.count())))
    scored_df = model.with_chances(
        history.withColumn("number", campaign_numbers).join(model.campaigns, "number")
    )
    return scored_df.select(
        "customer_id",
        "campaign",
        "probability_if_sent",
        "probability_if_held_out",
        "uplift",
    )


def uplift_by_fifth(model: UpliftModel, experiments: DataFrame) -> DataFrame:
    """Evaluate a model on unseen contacts by quintile of predicted uplift, in ascending order.

    ``observed_uplift``, the treatment conversion rate minus the control rate, should increase with the quintile.
    """
    scored_df = model.with_chances(
        experiments.join(model.campaigns.filter(F.isnotnull("if_held_out")), "campaign")
    )
    scored_df = scored_df.withColumn("step", F.floor(F.col("uplift") * _UPLIFT_STEPS))
    scored_df = materialize(
        scored_df.select("step", "is_holdout", "converted", "contacts"), "validation"
    )
    quintiles = value_ranks(scored_df, "step").select(
        "step", F.expr("int(1 + 5 * rows_before div rows_total) AS fifth")
    )
    binned_df = scored_df.groupBy("step", "is_holdout", "converted").agg(
        F.sum("contacts").alias("contacts")
    )
    predicted_uplift = (
        F.sum(F.col("step") * F.col("contacts")) / F.sum("contacts") / _UPLIFT_STEPS
    )
    rates = conversion_rates(
        binned_df.join(quintiles, "step"),
        "fifth",
        predicted_uplift.alias("predicted_uplift"),
    )
    return rates.withColumn(
        "observed_uplift", F.col("sent_rate") - F.col("holdout_rate")
    ).sort("fifth")


def _fit_campaign(cells: pa.Table) -> pa.Table:
    """Fit one campaign's coefficients by Newton's method with standard normal priors. An empty arm gets null."""
    contacts, conversions, log_odds = (
        cells[name].to_numpy() for name in ("contacts", "conversions", "log_odds")
    )
    is_sent = ~cells["is_holdout"].to_numpy()
    modifiers = np.column_stack(
        [np.ones(len(cells)), *(cells[name] for name in _EFFECT_MODIFIERS)]
    )
    # Mean-centre the treatment indicator so the effect cannot absorb the prior's shrinkage of the baseline.
    sent_share = np.average(is_sent, weights=contacts)
    design_matrix = np.hstack([modifiers, modifiers * (is_sent - sent_share)[:, None]])
    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-(log_odds + design_matrix @ coefs)))
        hessian = (
            design_matrix.T * contacts * probs * (1 - probs)
        ) @ design_matrix + np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (conversions - contacts * probs) - coefs
        )
        coefs += step / max(1, np.abs(design_matrix @ step).max())

    baseline, effect = coefs.reshape(2, -1)
    arms = {
        "if_sent": (
            (baseline + (1 - sent_share) * effect).round(_DIGITS)
            if is_sent.any()
            else None
        ),
        "if_held_out": (
            None if is_sent.all() else (baseline - sent_share * effect).round(_DIGITS)
        ),
    }
    columns = {
        name: pa.array([arm_coefs], pa.list_(pa.float64()))
        for name, arm_coefs in arms.items()
    }
    return pa.table({"campaign": cells["campaign"][:1]} | columns)
