"""Builders for the customer profile tables that most jobs use as input."""

from datetime import date

from pyspark.sql import DataFrame

from patronage.config import ANALYSIS_DATE, DEFAULT_POLICY, Policy
from patronage.models.features import FEATURE_INPUTS
from patronage.operators.profile import customer_profile
from patronage.operators.rfm import rfm_segments
from patronage.sources.shop import Shop
from patronage.sources.storage import materialize

_STORED_COLUMNS = (
    "customer_id",
    *FEATURE_INPUTS,
    "registration_date",
    "last_purchase_date",
    "spent_cents",
    "recency_score",
    "customer_segment",
)


def build_profile(shop: Shop, as_of: date = ANALYSIS_DATE) -> DataFrame:
    """Return all customers with their lifetime metrics."""
    return customer_profile(shop.customers, shop.transactions, as_of=as_of)


def build_segmented_profile(shop: Shop, as_of: date, policy: Policy) -> DataFrame:
    """Return the customer profile with RFM scores and segments."""
    return rfm_segments(build_profile(shop, as_of), policy)


def materialize_profile(
    shop: Shop, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Materialize the segmented profile so that models do not re-aggregate transactions on every pass."""
    return materialize(
        build_segmented_profile(shop, as_of, policy).select(*_STORED_COLUMNS), "profile"
    )
