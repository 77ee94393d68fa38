"""Inventory jobs: stock history, valuation and stockouts."""

from trastienda.inventory.levels import (
    stock_days_of_cover,
    stock_movements,
    stockout_lost_sales,
    stockout_spells,
    store_stock_mismatch,
)
from trastienda.inventory.locations import stock_by_location, stock_sheet_discrepancies
from trastienda.inventory.sheets import load_stock_sheet
from trastienda.inventory.stockouts import (
    finished_stockout_report,
    materials_stockout_report,
    unlisted_products,
)
from trastienda.inventory.valuation import inventory_value_history, load_inventory_value

__all__ = [
    "finished_stockout_report",
    "inventory_value_history",
    "load_inventory_value",
    "load_stock_sheet",
    "materials_stockout_report",
    "stock_by_location",
    "stock_days_of_cover",
    "stock_movements",
    "stock_sheet_discrepancies",
    "stockout_lost_sales",
    "stockout_spells",
    "store_stock_mismatch",
    "unlisted_products",
]
