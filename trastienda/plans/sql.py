"""DuckDB reference query for the nightly refresh, run against the raw tables."""

from trastienda.catalog import sql as catalog
from trastienda.inventory import sql as inventory
from trastienda.manufacturing import sql as manufacturing
from trastienda.sales import sql as sales

_OUTPUTS = (
    ("erp_product_dimension", "dim", "FROM erp_products"),
    ("erp_tag_dimension", "dim", catalog.ERP_TAG_DIMENSION_SQL),
    ("bom_dimension", "dim", manufacturing.BOM_DIMENSION_SQL),
    ("legacy_sales_refresh", "history", sales.LEGACY_SALES_REFRESH_SQL),
    ("sales_backfill", "history", sales.SALES_BACKFILL_SQL),
    ("sales_history", "history", sales.SALES_HISTORY_SQL),
    ("weekly_sales_by_sku", "history", sales.WEEKLY_SALES_BY_SKU_SQL),
    ("monthly_sales_by_sku", "history", sales.MONTHLY_SALES_BY_SKU_SQL),
    ("finished_stock_history", "history", inventory.FINISHED_SNAPSHOTS),
    ("materials_stock_history", "history", inventory.MATERIALS_SNAPSHOTS),
    ("finished_stockout_report", "history", inventory.FINISHED_STOCKOUT_REPORT_SQL),
    ("materials_stockout_report", "history", inventory.MATERIALS_STOCKOUT_REPORT_SQL),
)

NIGHTLY_REFRESH_SQL = "\nUNION ALL ".join(
    f"SELECT '{job}' AS job, '{zone}' AS zone, count(*) AS row_count FROM ({query})"
    for job, zone, query in _OUTPUTS
)
