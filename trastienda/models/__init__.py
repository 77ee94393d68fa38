"""Forecasting, scoring and recommendation models. Each is retrained from scratch on the data before its cutoff."""

from trastienda.models.categories import product_category_model
from trastienda.models.customers import customer_clusters, repeat_purchase_scores
from trastienda.models.demand import demand_forecast
from trastienda.models.recommendations import (
    post_product_suggestions,
    product_recommendations,
)
from trastienda.models.stock import stockout_risk

__all__ = [
    "customer_clusters",
    "demand_forecast",
    "post_product_suggestions",
    "product_category_model",
    "product_recommendations",
    "repeat_purchase_scores",
    "stockout_risk",
]
