"""Orders from the online channels: the storefront and the marketplace."""

from trastienda.orders.demand import online_sku_demand
from trastienda.orders.marketplace import (
    delivery_times,
    marketplace_orders,
    marketplace_shipping_fields,
)
from trastienda.orders.storefront import backfill_storefront_orders

__all__ = [
    "backfill_storefront_orders",
    "delivery_times",
    "marketplace_orders",
    "marketplace_shipping_fields",
    "online_sku_demand",
]
