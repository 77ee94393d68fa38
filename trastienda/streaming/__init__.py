"""Structured Streaming jobs that incrementally process a landing directory.

Each call processes the files that arrived since the previous run, then returns. Progress is tracked in
a checkpoint next to the job's table and is committed only after a micro-batch is written. Writes are
idempotent, so replaying a micro-batch after a failure neither loses nor double-counts records.
Watermarks are not used because late records must never be dropped. A table and its checkpoint must
stay in sync: to reprocess from scratch, use a new storage root.
"""

from trastienda.streaming.catalog import update_catalog_state
from trastienda.streaming.customers import update_customer_totals
from trastienda.streaming.orders import ingest_storefront_orders, update_daily_sku_units
from trastienda.streaming.sales import append_booked_lines
from trastienda.streaming.shipments import update_order_outcomes
from trastienda.streaming.stock import append_stockout_alerts

__all__ = [
    "append_booked_lines",
    "append_stockout_alerts",
    "ingest_storefront_orders",
    "update_catalog_state",
    "update_customer_totals",
    "update_daily_sku_units",
    "update_order_outcomes",
]
