"""Jobs for web shop customers and marketing profiles: identity resolution, purchase behaviour and segmentation."""

from trastienda.customers.baskets import basket_pairs
from trastienda.customers.cohorts import cohort_retention, recency_migration
from trastienda.customers.interests import purchase_labels
from trastienda.customers.profiles import (
    campaign_audience,
    customer_identity,
    profile_dimension,
)
from trastienda.customers.purchases import (
    customer_metrics,
    customer_order_lines,
    customer_recency,
    order_gaps,
)
from trastienda.customers.segments import (
    approx_pareto_tiers,
    customer_segments,
    customer_value_tiers,
    pareto_cutoff,
)

__all__ = [
    "approx_pareto_tiers",
    "basket_pairs",
    "campaign_audience",
    "cohort_retention",
    "customer_identity",
    "customer_metrics",
    "customer_order_lines",
    "customer_recency",
    "customer_segments",
    "customer_value_tiers",
    "order_gaps",
    "pareto_cutoff",
    "profile_dimension",
    "purchase_labels",
    "recency_migration",
]
