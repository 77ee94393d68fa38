"""Loads and reports for invoice lines from the legacy and current ERPs."""

from trastienda.sales.audits import (
    erp_migration_overlap,
    invalid_sales_dates,
    invoice_reconciliation,
)
from trastienda.sales.daily import (
    load_daily_sales,
    sales_daily_load,
    sales_history_catch_up,
    sales_lookback_load,
)
from trastienda.sales.estimates import (
    approx_heavy_skus,
    approx_rolling_buyers,
    approx_sku_buyers,
    approx_ticket_quantiles,
)
from trastienda.sales.exchange import sales_csv_exchange
from trastienda.sales.history import (
    deduplicated_sales_history,
    legacy_sales_refresh,
    load_legacy_sales,
    sales_backfill,
    sales_history,
)
from trastienda.sales.matrices import monthly_sales_by_sku, weekly_sales_by_sku
from trastienda.sales.reports import (
    category_best_sellers,
    channel_revenue_monthly,
    discount_to_list_price,
    sku_revenue_classes,
    sku_weekly_trend,
)

__all__ = [
    "approx_heavy_skus",
    "approx_rolling_buyers",
    "approx_sku_buyers",
    "approx_ticket_quantiles",
    "category_best_sellers",
    "channel_revenue_monthly",
    "deduplicated_sales_history",
    "discount_to_list_price",
    "erp_migration_overlap",
    "invalid_sales_dates",
    "invoice_reconciliation",
    "legacy_sales_refresh",
    "load_daily_sales",
    "load_legacy_sales",
    "monthly_sales_by_sku",
    "sales_backfill",
    "sales_csv_exchange",
    "sales_daily_load",
    "sales_history",
    "sales_history_catch_up",
    "sales_lookback_load",
    "sku_revenue_classes",
    "sku_weekly_trend",
    "weekly_sales_by_sku",
]
